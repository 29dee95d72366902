"""Scan documents for credentials with regular expressions, prefiltered by a trigram index."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from loadloom.llm.blocks import Block
from loadloom.llm.trigram_index import TrigramIndex
from loadloom.llm.trigram_query import MATCH_ALL, build_trigram_query

_RESULT_SCHEMA = (
    "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Finds the leftmost non-overlapping matches of `pattern` under `re.ASCII`, then drops those
    whose capture `group` is shorter than `min_length`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield self.kind, *match.span()


# Password and key assignments, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus other publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(\s+[A-Za-z0-9+/=]{16,})*",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: *bearer +[\w.~+/=-]{16,}"),
    Rule(
        "url_password",
        r"\b(https?|ftp|postgres(ql)?|mysql|mongodb|redis)://[^\s:/@]+:[^\s/@]+@",
    ),
    Rule("code_host_token", r"\bgh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abp]-[A-Za-z0-9-]{20,}"),
    Rule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
)


def scan_secrets(
    index: TrigramIndex,
    rules: Sequence[Rule] = RULES,
    *,
    redact_with: str | None = None,
) -> DataFrame:
    """Find the secrets in each indexed document.

    Each rule runs only on documents that match its trigram query. Rules with no required trigram,
    such as `hex`, run on every document.

    Returns one row per document: `doc_id` and `spans` (`kind`, `start`, `end`; code point offsets,
    end exclusive), sorted by start and then by rule order. If `redact_with` is set, also returns
    `text` with each group of overlapping spans replaced by that string.

    Null or empty texts have no spans. IDs are passed through, so they may be null or duplicated,
    and duplicate rows are reported separately. Other columns are ignored.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if len(queries) < len(rules):
        raise ValueError("each rule needs a kind of its own")
    selective = {kind: query for kind, query in queries.items() if query != MATCH_ALL}
    verify = partial(
        _verify_candidates, tuple(rules), frozenset(selective), redact_with
    )
    schema = _RESULT_SCHEMA if redact_with is None else f"{_RESULT_SCHEMA}, text string"
    return index.blocks.apply(verify, schema, index.candidates(selective))


def _verify_candidates(
    rules: tuple[Rule, ...],
    selective: frozenset[str],
    redact_with: str | None,
    block: Block,
    candidates: pa.Table,
) -> pa.Table:
    texts = [
        text.decode(errors="replace") for text in block.texts.to_arrow().to_pylist()
    ]
    rows_by_kind = dict(
        entry for rows in candidates["rows"].to_pylist() for entry in rows
    )
    matches = [[] for _ in texts]
    for rule in rules:
        rows = (
            rows_by_kind.get(rule.kind, ())
            if rule.kind in selective
            else range(len(texts))
        )
        for row in rows:
            matches[row].extend(rule.spans(texts[row]))
    spans = [sorted(doc_spans, key=lambda span: span[1]) for doc_spans in matches]

    result = {"doc_id": block.doc_ids, "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
    if redact_with is not None:
        result["text"] = [
            redact_with.join(_split_around_spans(text, doc_spans))
            for text, doc_spans in zip(texts, spans)
        ]
    return pa.table(result)


def _split_around_spans(text: str, spans: list[tuple[str, int, int]]) -> Iterator[str]:
    """Yield the substrings before, between and after the spans."""
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]
