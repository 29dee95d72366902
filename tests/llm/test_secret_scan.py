"""Tests for trigram queries and secret scanning. All credentials in this file are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.errors import ModelNotFoundError
from loadloom.llm.secret_scan import RULES, Rule, scan_secrets
from loadloom.llm.trigram_index import TrigramIndex
from loadloom.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpora import (
    Document,
    make_documents_df,
    numbered,
    normalize_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FAKE_SECRETS = [
    '😀 é PassWord" : "not-a-real-one" and API_KEY=12345678, apikey=1234567',
    "token=secret: swallowed-by-the-short-match; to\N{KELVIN SIGN}en=kelvin-sign-here",
    "AKIA" + "X" * 12 + " AKIA" + "X" * 11 + " akia" + "X" * 16,
    "secret=" + "0f" * 20 + " " + "a" * 31 + " " + "A" * 40,
    "-----BEGIN TEST PRIVATE KEY-----\n" + "Zm9v" * 8 + "\n-----END",
    "Authorization: Bearer " + ".".join(["eyJ" + "x" * 10] * 3),
    "see postgresql://user:made-up@db.example/test and https://example.org:80/a@b",
    "ghp_" + "Z" * 36 + " xoxb-" + "Z" * 20 + " sk_live_" + "Z" * 24,
]

ATOMS = st.sampled_from(
    ["a", "B", "abc", "é", "[ab]", "[^a]", "[a-z]", ".", r"\b", r"\d", "(?!b)"]
)
QUANTIFIERS = st.sampled_from(["?", "*", "+", "{2}", "{2,5}", "{4}"])
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=5).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds("(?:{}){}".format, inner, QUANTIFIERS),
        inner.map("(?i:{})".format),
    ),
    max_leaves=8,
)


def matches_query(text: str, query) -> bool:
    if isinstance(query, bytes):
        return query in text.encode().lower()
    combine = all if isinstance(query, AllOf) else any
    return combine(matches_query(text, part) for part in query.parts)


@settings(deadline=None, max_examples=600, database=None)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "A", "b", "B", "abc", "é", "1", " "]), max_size=10),
)
def test_trigram_query_has_no_false_negatives(pattern, parts):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(match[0], query)
        for match in re.finditer(pattern, "".join(parts), re.A)
    )


def test_trigram_query_is_as_selective_as_pattern_allows():
    def all_of(*parts):
        return AllOf(frozenset(parts))

    assert build_trigram_query("AKIA[A-Z0-9]+") == all_of(b"aki", b"kia")
    assert build_trigram_query("(abc|xyzw).*end") == all_of(
        AnyOf(frozenset([b"abc", all_of(b"xyz", b"yzw")])), b"end"
    )
    assert build_trigram_query("abc|x") == build_trigram_query("(abc)?") == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_posting_lists_select_only_documents_matching_query(spark):
    texts = ["TOKEN", "tok oke", "tok", "en ken oke tok", None, "secret", "sec"]
    index = TrigramIndex.build(numbered(spark, texts).coalesce(1))
    (candidates,) = index.candidates(
        {"rule": build_trigram_query("token|secret")}
    ).collect()
    assert sorted(candidates.rows["rule"]) == [0, 3, 5]


def test_indexed_scan_finds_all_secrets(spark, odd_rows):
    rows = [*odd_rows, *(Document(None, text) for text in FAKE_SECRETS * 2)]
    index = TrigramIndex.build(with_conflicting_columns(make_documents_df(spark, rows)))
    spans_by_row = [
        [span for rule in RULES for span in rule.spans(row.text or "")] for row in rows
    ]
    expected = [
        (row[0], sorted(spans, key=lambda span: span[1]))
        for row, spans in zip(rows, spans_by_row)
    ]
    assert normalize_rows(scan_secrets(index)) == normalize_rows(expected)
    assert {kind for spans in spans_by_row for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }

    full_scan = scan_secrets(index, [Rule("digits", r"\d{8}")])
    assert sum(len(row.spans) for row in full_scan.collect()) == 2


def test_saved_index_supports_new_rules(spark, tmp_path):
    docs = numbered(spark, ["badge-1234", None, "badge-x badge-77"])
    index_dir = str(tmp_path)
    with pytest.raises(ModelNotFoundError):
        TrigramIndex.load(spark, index_dir)
    TrigramIndex.build(docs, index_dir)
    with pytest.raises(FileExistsError):
        TrigramIndex.build(docs, index_dir)

    result = scan_secrets(
        TrigramIndex.load(spark, index_dir), [Rule("badge", r"badge-\d+")]
    )
    assert normalize_rows(result) == [
        (0, [("badge", 0, 10)]),
        (1, []),
        (2, [("badge", 8, 16)]),
    ]


def test_redacts_secrets_and_preserves_near_misses(spark):
    index = TrigramIndex.build(numbered(spark, FAKE_SECRETS[:4]))
    redacted_rows = collect_sorted_rows(scan_secrets(index, redact_with="#"), "doc_id")
    assert [text for _, _, text in redacted_rows] == [
        '😀 é #" and #, apikey=1234567',
        FAKE_SECRETS[1],
        "#" + FAKE_SECRETS[2][16:],
        "#" + FAKE_SECRETS[3][47:],
    ]
    assert redacted_rows[0][1][0] == ("assign", 4, 31)
    assert redacted_rows[3][1] == [("assign", 0, 47), ("hex", 7, 47)]
    with pytest.raises(ValueError, match="kind of its own"):
        scan_secrets(index, RULES * 2)
