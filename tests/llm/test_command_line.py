"""Tests for the corpus operator CLI commands."""

import pyarrow.parquet as pq
import pytest

from loadloom.llm.cli import main
from tests.llm.corpora import Document, make_documents_df, write_data_dir

# Synthetic test data; the password is fake.
ROWS = [
    Document(0, "one two three"),
    Document(1, "one  two three"),
    Document(2, "use password=not-a-real-one", "mail"),
    Document(3, "x\ny\nx\ny", "mail"),
]
COMMANDS = [
    ("quality --labels {data}/labels.parquet --threshold 0.6", "doc_id", []),
    ("exact-dedup --index {data}/index --buckets 2", "doc_id", [0, 2, 3]),
    ("near-dedup --max-distance 0", "doc_id", [0, 2, 3]),
    ("line-dedup --min-run 2", "n_removed", [0, 0, 0, 2]),
    ("substring-dedup --window 3", "n_removed", [3, 3, 0, 0]),
    ("suffix-dedup --length 10", "n_removed", [10, 10, 0, 0]),
    (
        "decontaminate --benchmark {data}/benchmark.parquet --error-rate 0.4",
        "doc_id",
        [2, 3],
    ),
    (
        "secrets --redact-with #",
        "text",
        [ROWS[0].text, ROWS[1].text, "use #", ROWS[3].text],
    ),
    ("score", "n_unknown", [0, 0, 2, 4]),
    ("mix --weights mail=1 --max-epochs 1", "n_words", [6]),
]


@pytest.fixture
def data(spark, tmp_path) -> str:
    return write_data_dir(tmp_path, make_documents_df(spark, ROWS), ["one two four"])


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    COMMANDS,
    ids=[line.split()[0] for line, _, _ in COMMANDS],
)
def test_command_runs_operator_with_options(data, line, column, expected):
    args = [arg.format(data=data) for arg in line.split()]
    assert main([*args, f"{data}/documents.parquet", "--output", f"{data}/out"]) == 0
    table = pq.read_table(f"{data}/out")
    assert table.sort_by(table.column_names[0])[column].to_pylist() == expected


def test_existing_output_is_not_overwritten(data, caplog):
    documents_path = f"{data}/documents.parquet"
    assert main(["line-dedup", documents_path, "--output", documents_path]) == 1
    assert "exists already" in caplog.text
    assert pq.read_table(documents_path).num_rows == len(ROWS)
