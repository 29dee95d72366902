"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadloom.session import create_small_dataframe

_SYLLABLES = ["an", "ble", "é", "ing", "ño", "on", "re", "Sch", "th", "tion", "語"]
# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMNS = (
    "key document row block salt count turn deleted hits first leader fingerprint digest"
    " size origin label x matches score n_removed spans a.b"
).split()


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "web"


def generate_text(rng: random.Random, n_words: int, line_words: int = 9) -> str:
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    lines = (
        words[start : start + line_words] for start in range(0, n_words, line_words)
    )
    return "\n".join(" ".join(line) + "." for line in lines)


def make_edge_case_documents() -> list[Document]:
    """Build a corpus with exact duplicates, near-duplicates, shared passages and edge cases."""
    rng = random.Random(7)
    base_texts = [generate_text(rng, rng.randint(5, 300)) for _ in range(40)]
    passage = generate_text(rng, 63)
    hot_text = generate_text(rng, 80)
    texts = [
        *base_texts,
        *base_texts[:3],
        *(text.replace(" ", " \t ") for text in base_texts[3:5]),
        *(text.replace(".", "!", 1) for text in base_texts[5:15]),
        *(
            f"{generate_text(rng, 20)}\n{passage}\n{generate_text(rng, 11)}"
            for _ in range(12)
        ),
        *[hot_text] * 45,
        f"{base_texts[20]}\n\n \n{base_texts[20]}",
        passage.replace("\n", " \r\n\n"),
        generate_text(rng, 25_000) + "\n" + base_texts[21],
        *("spam " * 400, "a" * 900, "ab" * 100, "x\n" * 50),
        *(
            None,
            None,
            "",
            "",
            " \t\n",
            "one",
            "ONE",
            "one two",
            "\x00 \x00",
            "no\xa0break 😀",
        ),
    ]
    ids = rng.sample(range(-5, 1000), len(texts))
    sources = rng.choices(
        ["web", "Wiki", "épopée", "", None], [12, 3, 2, 1, 2], k=len(texts)
    )
    rows = list(map(Document, ids, texts, sources))
    return [
        *rows,
        rows[30],
        Document(rows[31].doc_id, generate_text(rng, 50)),
        Document(None, base_texts[32]),
        Document(None, generate_text(rng, 50), "rare"),
        Document(None, None, "wordless"),
        Document(2**62, generate_text(rng, 40)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df(spark, (Document(*entry) for entry in enumerate(texts)))


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(lit("theirs").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def read_documents(data_dir: Path) -> list[Document]:
    table = pq.read_table(
        data_dir / "documents.parquet", columns=list(Document._fields)
    )
    return [Document(**row) for row in table.to_pylist()]


def write_data_dir(
    data_dir: Path, docs_df: DataFrame, benchmark_texts=(), labels=()
) -> str:
    """Write documents, benchmark texts and (doc_id, quality) labels, and return the folder path."""
    tables = {
        "documents": docs_df.toArrow(),
        "benchmark": _to_arrow_table(
            enumerate(benchmark_texts), item_id=pa.int64(), text=pa.string()
        ),
        "labels": _to_arrow_table(labels, doc_id=pa.int64(), quality=pa.int32()),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def normalize_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Convert rows to plain nested tuples and lists, sorted in a null-safe order."""

    def normalize(value):
        if isinstance(value, tuple | list):
            return (list if isinstance(value, list) else tuple)(map(normalize, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return sorted(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=repr,
    )


def _to_arrow_table(rows: Iterable[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
