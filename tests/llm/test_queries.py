"""Tests for the built-in reports and the pipeline on realistic, edge-case and empty tables."""

import hashlib
import random
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from loadloom.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    numbered,
    generate_text,
    read_documents,
    normalize_rows,
    write_data_dir,
)
from tests.support import assert_same_rows, read_report

QUERY_SQL_PAIRS = [
    (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
    (queries.language_model_scores, queries_sql.LANGUAGE_MODEL_SCORES),
    (queries.repeated_lines, queries_sql.REPEATED_LINES),
    (queries.repeated_words, queries_sql.REPEATED_WORDS),
]
ALL_JOBS = [
    *(query for query, _ in QUERY_SQL_PAIRS),
    queries.benchmark_contamination,
    queries.source_mix,
    queries.near_duplicates,
    queries.quality_scores,
    queries.secrets,
    queries.repeated_bytes,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_report_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, str(data_dir)), pa.table(connection.sql(statement))
        )


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_tables_produce_empty_result(spark, tmp_path, job):
    assert (
        job(spark, write_data_dir(tmp_path, make_documents_df(spark, []))).collect()
        == []
    )


def test_repeated_bytes_report_matches_brute_force(spark, data_root):
    rows = read_documents(data_root / "sf0.001")
    texts = [row.text.encode() for row in rows]
    expected = [
        (
            row.doc_id,
            len(text),
            sum(mask),
            len(brute_force.masked_spans(mask)),
            hashlib.sha256(bytes(brute_force.drop_masked(text, mask))).hexdigest(),
        )
        for row, text, mask in zip(
            rows, texts, brute_force.duplicate_window_masks(texts, 200)
        )
    ]
    report = queries.repeated_bytes(spark, str(data_root / "sf0.001"))
    assert normalize_rows(report) == normalize_rows(expected)


def test_fingerprints_are_reported_as_sixteen_hex_digits(spark, data_root):
    rows = read_documents(data_root / "sf0.001")
    expected = [(row.doc_id, f"{brute_force.simhash(row.text):016x}") for row in rows]
    report = queries.near_duplicates(spark, str(data_root / "sf0.001"))
    assert normalize_rows(report.drop("component_id")) == normalize_rows(expected)


def test_secrets_report_matches_full_scan(spark, data_dir):
    key_pattern = "(?i:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": (
            key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            8,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    expected = []
    for row in read_documents(data_dir):
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, row.text)
            if len(match[1]) >= min_length
        ]
        counts = [sum(span[0] == kind for span in spans) for kind in patterns]
        spans.sort(key=lambda span: span[1])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert normalize_rows(queries.secrets(spark, str(data_dir))) == normalize_rows(
        expected
    )
    assert any(row[-1] for row in expected)


def test_contamination_report_flags_documents_containing_benchmark_items(
    spark, data_dir
):
    items = pq.read_table(data_dir / "benchmark.parquet")["text"].to_pylist()
    rows = read_documents(data_dir)
    contaminated_ids = {
        row.doc_id for row in rows if any(item in row.text for item in items)
    }
    report = queries.benchmark_contamination(spark, str(data_dir)).collect()
    assert len(report) == len(rows) and contaminated_ids
    assert {row.doc_id for row in report if row.contaminated} == contaminated_ids


def test_quality_report_is_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    true_labels = {row["doc_id"]: row["quality"] for row in labels}
    report = queries.quality_scores(spark, str(data_dir)).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in report)
    holdout_rows = [row for row in report if row.held_out and row.doc_id in true_labels]
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in holdout_rows
    ) >= 0.97 * len(holdout_rows)

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in true_labels.items()
    ]
    input_dir = write_data_dir(
        tmp_path,
        make_documents_df(spark, read_documents(data_dir)),
        labels=flipped_labels,
    )
    assert normalize_rows(queries.quality_scores(spark, input_dir)) == normalize_rows(
        report
    )


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(9)
    clean = [generate_text(rng, rng.randint(60, 200)) for _ in range(60)]
    # Add synthetic low-quality texts, duplicates and a leaked benchmark item.
    low_quality = [text.replace(" ", "%%% ") for text in clean[:30]]
    benchmark_item = generate_text(rng, 27)
    one_line = generate_text(rng, 100, line_words=100)
    duplicates = [
        clean[0],
        f"{generate_text(rng, 90)}\n{clean[1]}",
        one_line,
        one_line.lower(),
    ]
    texts = [
        *clean,
        *low_quality,
        *duplicates,
        f"{generate_text(rng, 90)}\n{benchmark_item}",
    ]
    docs = numbered(spark, texts).withColumn("n_chars", length("text").cast("long"))
    labels = [
        (doc_id, int(text not in low_quality)) for doc_id, text in enumerate(texts)
    ]
    input_dir = write_data_dir(tmp_path, docs, [benchmark_item], labels)

    blocks = corpus_pipeline.run(
        spark, input_dir, output_dir=str(tmp_path / "out")
    ).collect()
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.schema.names == docs.columns for table in stage_outputs)
    ids = [
        set(range(len(texts))),
        *(set(table["doc_id"].to_pylist()) for table in stage_outputs),
    ]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [set(range(60, 90)), {90}, {93}, {94}]

    rows_by_id = {row["doc_id"]: row for row in stage_outputs[-1].to_pylist()}
    assert rows_by_id[91]["text"] == texts[91].removesuffix(f"\n{clean[1]}")
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_id.values())
    mixed_words = sorted(word for block in blocks for word in block.text.split(" "))
    assert mixed_words == sorted(
        word for row in rows_by_id.values() for word in row["text"].split()
    )


@pytest.mark.parametrize(
    ("n_words", "line_words", "n_documents"),
    [(52, 52, 2), (52, 26, 2), (3, 3, 10)],
    ids=["one line", "two lines", "boilerplate"],
)
def test_line_dedup_stage_keeps_first_occurrence_of_shared_passage(
    spark, tmp_path, n_words, line_words, n_documents
):
    rng = random.Random(3)
    # Insert the same synthetic passage into otherwise distinct generated texts.
    passage = generate_text(rng, n_words, line_words)
    unique_parts = [
        (generate_text(rng, 30), generate_text(rng, 30)) for _ in range(n_documents)
    ]
    texts = [f"{prefix}\n{passage}\n{suffix}" for prefix, suffix in unique_parts]
    docs = numbered(spark, [*texts, passage]).withColumn("n_chars", length("text"))
    deduped_df = corpus_pipeline.dedup_lines(spark, docs, str(tmp_path)).drop("source")
    expected = [texts[0], *map("\n".join, unique_parts[1:])]
    assert normalize_rows(deduped_df) == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected)
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_passes_through_edge_case_rows_and_extra_columns(
    spark, odd_docs, odd_rows, tmp_path, stage
):
    input_dir = write_data_dir(
        tmp_path, odd_docs, [None, odd_rows[0].text], [(None, None)]
    )
    result = stage(spark, odd_docs, input_dir)
    assert result.dtypes == odd_docs.dtypes
    rows = result.collect()
    assert {value for row in rows for value in row[3:]} == {"theirs"}
    assert odd_rows[-1] in [row[:3] for row in rows]


def test_failed_pipeline_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch):
    input_dir = write_data_dir(tmp_path, numbered(spark, list("abcde")))
    output_dir = str(tmp_path / "out")

    def run_pipeline(*stages, resume=False) -> int:
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", list(zip(("first", "second"), stages))
        )
        return corpus_pipeline.run(
            spark, input_dir, output_dir=output_dir, resume=resume
        ).count()

    def make_drop_stage(*texts):
        return lambda spark, docs, sf_dir: docs.filter(~col("text").isin(*texts))

    def failing_stage(spark, docs, sf_dir):
        raise RuntimeError("stopped")

    assert run_pipeline(make_drop_stage("a"), make_drop_stage("b"), resume=True) == 3
    with pytest.raises(RuntimeError, match="stopped"):
        run_pipeline(make_drop_stage("a", "e"), failing_stage)
    assert read_report(output_dir, "stages") == {"first": 3}
    assert run_pipeline(failing_stage, make_drop_stage("b"), resume=True) == 2
    assert read_report(output_dir, "stages") == {"first": 3, "second": 2}

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("second", failing_stage), ("third", make_drop_stage("c"))],
    )
    corpus_pipeline.main([input_dir, "--output", output_dir, "--resume"])
    assert read_report(output_dir, "stages")["third"] == 1
