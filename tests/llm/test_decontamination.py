"""Tests for benchmark contamination detection and removal."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.decontamination import (
    decontaminate,
    find_contamination,
    min_substring_edit_distance,
)
from loadloom.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import numbered, normalize_rows
from tests.support import get_executed_plan


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert min_substring_edit_distance(pattern, text) == brute_force.min_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    ("error_rate", "part_bytes"), [(0.2, 10**6), (0.2, 200), (0.0, 10**6)]
)
def test_find_contamination_matches_brute_force(spark, error_rate, part_bytes):
    rng = random.Random(11)
    vocabulary = list("abcdefg")
    items = [
        rng.choices(vocabulary, k=size) for size in (3, 5, 9, 10, 14, 25, 40, 70, 130)
    ]
    texts = []
    for _ in range(90):
        # Simulate contamination with random word substitutions, deletions and insertions.
        mutated = list(rng.choice(items))
        for _ in range(rng.randrange(len(mutated) // 3 + 1)):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + rng.randrange(2)] = rng.choices(
                "xy", k=rng.randrange(2)
            )
        padding = rng.choices(vocabulary, k=rng.choice([0, 30]))
        texts.append(padding[:10] + mutated + padding[10:])

    def find_expected_matches(text):
        distances = (brute_force.min_edit_distance(item, text) for item in items)
        return [
            (item_id, distance)
            for item_id, distance in enumerate(distances)
            if distance <= int(error_rate * len(items[item_id]))
        ]

    result = find_contamination(
        numbered(spark, map(" ".join, texts)),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
        error_rate=error_rate,
        max_broadcast_bytes=part_bytes,
    )
    expected = normalize_rows(enumerate(map(find_expected_matches, texts)))
    assert normalize_rows(result.select("doc_id", "matches")) == expected
    assert ("Exchange" in get_executed_plan(result)) == (part_bytes == 200)


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    items = [
        (1, "Où est l'été, dit-il ?"),
        (1, "où est l été dit il"),
        (None, "東京は首都です"),
    ]
    texts = [
        "«OÙ EST L’ÉTÉ»\ndit—il",
        "さて東京は首都ですね",
        "où est l'été",
        "dit-il",
        None,
    ]
    benchmark = make_benchmark_df(spark, [*items, (2, None), (3, " ?! ")])
    result = find_contamination(numbered(spark, texts), benchmark).select(
        "doc_id", "matches"
    )
    assert normalize_rows(result) == [
        (0, [(1, 0)]),
        (1, [(None, 0)]),
        (2, []),
        (3, []),
        (4, []),
    ]


@pytest.mark.parametrize("n_items", [0, 2])
def test_decontaminate_drops_only_contaminated_rows(spark, odd_docs, odd_rows, n_items):
    items = [row.text[:300] for row in odd_rows[30:33:2]][:n_items]
    clean_df = decontaminate(odd_docs, make_benchmark_df(spark, enumerate(items)))
    expected = [
        row for row in odd_rows if not any(item in (row.text or "") for item in items)
    ]
    assert clean_df.columns == odd_docs.columns
    assert normalize_rows(
        clean_df.select("doc_id", "text", "source")
    ) == normalize_rows(expected)
