"""Tests for word-, byte- and line-level deduplication."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from loadloom.llm.substring_dedup import remove_repeated_words
from loadloom.llm.suffix_array import build_permuted_lcp_array, build_suffix_array
from loadloom.llm.suffix_dedup import remove_repeated_bytes
from loadloom.llm.tally import ShardedCounter
from tests.llm import brute_force
from tests.llm.corpora import numbered, generate_text, normalize_rows
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize(("window", "first_length"), [(35, 9), (5, 1), (1, 9)])
def test_repeated_words_match_brute_force(odd_docs, odd_rows, window, first_length):
    sequences = [tuple(brute_force.words(row.text)) for row in odd_rows]
    expected = [
        (
            row.doc_id,
            brute_force.drop_masked(words, mask),
            len(words),
            brute_force.masked_spans(mask),
        )
        for row, words, mask in zip(
            odd_rows, sequences, brute_force.duplicate_window_masks(sequences, window)
        )
    ]
    result = remove_repeated_words(
        odd_docs, window=window, first_length=first_length
    ).collect()
    actual = [
        (row.doc_id, brute_force.words(row.text), row.n_words, row.spans)
        for row in result
    ]
    assert normalize_rows(actual) == normalize_rows(expected)
    assert all(
        row.n_removed == sum(end - start for start, end in row.spans) for row in result
    )


def test_word_dedup_preserves_remaining_whitespace(spark):
    docs = numbered(spark, [" a\tb x y  z\nc\n\nd ", "x y z", "e x y", "z f"])
    deduped_df = remove_repeated_words(docs, window=3).select("doc_id", "text")
    assert collect_sorted_rows(deduped_df) == [
        (0, " a\tb c\n\nd "),
        (1, ""),
        (2, "e x y"),
        (3, "z f"),
    ]


def test_window_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    calls, original_totals = [], ShardedCounter.totals
    monkeypatch.setattr(
        ShardedCounter,
        "totals",
        lambda *args: calls.append(1) or original_totals(*args),
    )
    docs = numbered(spark, [" ".join(map(str, range(100)))])
    assert remove_repeated_words(docs, window=64, first_length=1).first().n_removed == 0
    assert len(calls) == 2


@pytest.mark.parametrize(
    ("length", "limits"),
    [
        (200, {}),
        (200, {"shard_bytes": 3000, "crowded_above": 4}),
        (20, {"shard_bytes": 50_000, "crowded_above": 30}),
        (1, {}),
    ],
)
def test_repeated_bytes_match_brute_force(odd_docs, odd_rows, length, limits):
    texts = [(row.text or "").encode() for row in odd_rows]
    expected = [
        (
            row.doc_id,
            bytes(brute_force.drop_masked(text, mask)),
            len(text),
            sum(mask),
            brute_force.masked_spans(mask),
        )
        for row, text, mask in zip(
            odd_rows, texts, brute_force.duplicate_window_masks(texts, length)
        )
    ]
    result = remove_repeated_bytes(odd_docs, length=length, **limits)
    assert normalize_rows(result) == normalize_rows(expected)


def test_byte_dedup_requires_full_length_match_within_one_document(spark):
    text = generate_text(random.Random(1), 200).encode("ascii", "replace").decode()
    docs = numbered(spark, [text, text[:200], text[300:499], text[499:600]])
    removed_counts = remove_repeated_bytes(docs).select("doc_id", "n_removed")
    assert collect_sorted_rows(removed_counts) == [(0, 200), (1, 200), (2, 0), (3, 0)]


def test_byte_dedup_uses_bucketed_scans_to_avoid_shuffling_texts(odd_docs):
    plan_lines = get_executed_plan(remove_repeated_bytes(odd_docs)).splitlines()
    scans = [line for line in plan_lines if "FileScan" in line]
    assert scans and all("Bucketed: true" in scan for scan in scans)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"ab", b"ba" * 40, b"\xff" * 70]), max_size=30
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == expected
    adjacent_pairs = zip([len(text), *expected], expected)
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs
    ]
    assert build_permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected_lcp


def test_suffix_array_is_sorted_with_many_distinct_substrings():
    data = np.tile(np.random.default_rng(0).integers(0, 256, 300_000, np.uint8), 2)
    suffixes = build_suffix_array(data)
    rank = np.full(len(data) + 1, -1)
    rank[suffixes] = np.arange(len(data))
    assert np.all(
        np.diff((data[suffixes].astype(np.int64) << 32) + rank[suffixes + 1]) > 0
    )


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_repeated_lines_match_brute_force(spark, min_run):
    rng = random.Random(min_run)
    lines = ["a", "b", " a\r", "c", "", " \t", *map(str, range(40))]
    weights = [25, 25, 5, 15, 4, 2, *[0.3] * 40]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randrange(25))) for _ in range(80)
    ]
    result = remove_repeated_lines(numbered(spark, texts), min_run=min_run)
    expected = brute_force.without_repeated_lines(texts, min_run)
    assert collect_sorted_rows(result.select("doc_id", "text")) == list(
        enumerate(expected)
    )
    assert expected != texts


@pytest.mark.parametrize(
    ("min_run", "min_words", "min_documents"),
    [(3, 99, 99), (5, 99, 99), (2, 4, 99), (4, 5, 30)],
)
def test_line_dedup_thresholds_match_brute_force(
    spark, min_run, min_words, min_documents
):
    """No run reaches 99 words or documents, so those cases rely solely on winnowing."""
    rng = random.Random(min_run)
    lines = [
        "a",
        "b b",
        " a\r",
        "c \t c\vc c",
        "",
        " \t",
        "d\xa0d\xa0d d",
        *map(str, range(40)),
    ]
    weights = [25, 25, 5, 15, 4, 2, 3, *[0.3] * 40]
    texts = [
        "\n".join(rng.choices(lines, weights, k=rng.randrange(25))) for _ in range(80)
    ]
    thresholds = {
        "min_run": min_run,
        "min_words": min_words,
        "min_documents": min_documents,
    }
    result = remove_repeated_lines(numbered(spark, texts), **thresholds)
    expected = brute_force.without_repeated_lines(texts, **thresholds)
    assert collect_sorted_rows(result.select("doc_id", "text")) == list(
        enumerate(expected)
    )
    assert expected != texts


def test_line_dedup_removes_short_runs_of_at_least_twenty_words(spark):
    rng, texts, expected = random.Random(1), [], []
    for n_words, line_words in [
        (680, 680),
        (52, 26),
        (20, 20),
        (20, 10),
        (19, 19),
        (19, 10),
    ]:
        passage = generate_text(rng, n_words, line_words)
        prefix = generate_text(rng, 8)
        suffix = generate_text(rng, 8)
        case_texts = [passage, f"{prefix}\n{passage}\n{suffix}", passage]
        texts += case_texts
        expected += (
            [passage, f"{prefix}\n{suffix}", ""] if n_words >= 20 else case_texts
        )
    result = remove_repeated_lines(numbered(spark, texts))
    assert collect_sorted_rows(result.select("doc_id", "text")) == list(
        enumerate(expected)
    )


def test_line_dedup_removes_short_line_found_in_ten_documents(spark):
    """The "rare" line occurs more often, but in only nine documents. Duplicate rows count once."""
    base_texts = [f"rare\n{i}\nrare" for i in range(9)]
    docs = numbered(spark, ["common", *(f"{text}\ncommon" for text in base_texts)])
    result = remove_repeated_lines(docs.union(docs))
    assert collect_sorted_rows(result.select("doc_id", "text")) == sorted(
        [*enumerate(["common", *base_texts])] * 2
    )


def test_repeated_run_references_first_occurrence_of_whole_run(spark):
    """The run's lines first appear in an earlier document, but not consecutively."""
    docs = numbered(spark, ["a\nx\nb\ny\nc\nz", "q\na\nb\nc", "a\n\nb\nc\nr"])
    runs = find_repeated_runs(docs).select("key.doc_id", "*").drop("key")
    assert collect_sorted_rows(runs) == [(2, 0, 3, 1, 1)]


def test_line_dedup_removes_duplicate_half_of_large_document(spark):
    half = "\n".join(map(str, range(60_000)))
    (row,) = remove_repeated_lines(numbered(spark, [f"{half}\n{half}"])).collect()
    assert (row.n_lines, row.n_removed, row.text == half) == (120_000, 60_000, True)


def test_line_dedup_preserves_edge_case_rows_and_columns(odd_docs, odd_rows):
    sorted_docs = sorted(
        {row[:2] for row in odd_rows if row.text},
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    deduped_texts = brute_force.without_repeated_lines(
        [text for _, text in sorted_docs], 3
    )
    deduped_by_doc = dict(zip(sorted_docs, deduped_texts))
    expected = [
        (row.doc_id, deduped_by_doc.get(row[:2], row.text), "theirs")
        for row in odd_rows
    ]
    result = remove_repeated_lines(odd_docs)
    assert result.columns == [*odd_docs.columns, "n_lines"]
    assert normalize_rows(result.select("doc_id", "text", "key")) == normalize_rows(
        expected
    )
