"""Ingestion tests. All input files and their data quality errors are synthetic."""

import gzip
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from loadloom.errors import InvalidDataError, MissingColumnsError
from loadloom.operators import cleaning
from loadloom.operators.cleaning import READING_COLUMNS, Roles
from loadloom.plans import ingest, samples
from loadloom.session import create_small_dataframe
from loadloom.sources import csv_files
from loadloom.sources.workspace import Workspace
from tests.support import (
    read_csv_headers,
    get_executed_plan,
    read_report,
    collect_sorted_rows,
    write_tables,
)

NEW_YEAR = datetime(2024, 1, 1)


def read_text(spark, tmp_path, text, **options):
    (tmp_path / "file.csv").write_text(text)
    return csv_files.read_csv_as_text(spark, str(tmp_path / "file.csv"), **options)


def write_uploads(tmp_path, *csv_texts) -> str:
    files = [
        (file_id, "upload.csv", NEW_YEAR, text)
        for file_id, text in enumerate(csv_texts)
    ]
    return str(write_tables(tmp_path / "data", upload_files=files))


def test_strict_load_resolves_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    text = " Horodate ;note.fr;PDL;Puissance_kW;energy_kwh\n2024-01-01T01:00+01:00;ok;007;0.45;-1\n"
    loaded_df = cleaning.load_strict(read_text(spark, tmp_path, text, sep=";"))
    assert loaded_df.first()["note.fr"] == "ok"
    assert collect_sorted_rows(loaded_df.select(*READING_COLUMNS)) == [
        ("007", NEW_YEAR, 0.45, 0.225)
    ]


def test_strict_load_accepts_explicit_column_roles_without_id(spark, tmp_path):
    raw_df = read_text(spark, tmp_path, "time,t.utc,kw,net\nlater,2024-01-01,9,2\n")
    loaded_df = cleaning.load_strict(
        raw_df, Roles(time="t.utc", power="net"), interval_hours=0.25
    )
    assert collect_sorted_rows(loaded_df.select(*READING_COLUMNS)) == [
        (None, NEW_YEAR, 2.0, 0.5)
    ]


def test_strict_load_error_reports_column_and_invalid_row_count(spark, tmp_path):
    raw_df = read_text(
        spark, tmp_path, "date,kw\n2024-01-01,1\n2024-01-02,1d\n2024-01-03,\n"
    )
    with pytest.raises(InvalidDataError, match="'kw' is unreadable in 2 of 3"):
        cleaning.load_strict(raw_df)


def test_lenient_load_requires_id_time_and_power_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="valeur.*id_pdl"):
        cleaning.clean_lines(
            read_text(spark, tmp_path, "horodate,other\n2024-01-01,1\n")
        )


def test_lenient_load_can_require_numeric_ids(spark, tmp_path):
    raw_df = read_text(
        spark, tmp_path, "ID,HORODATE,Valeur\nCUST_1,2024-01-1,1\n12,2024-01-1,1\n"
    )
    assert cleaning.clean_lines(raw_df).count() == 2
    assert cleaning.clean_lines(raw_df, numeric_ids=True).first().customer_id == "12"


def test_cleaning_parses_once_and_does_not_shuffle(spark, tmp_path):
    plan = get_executed_plan(
        cleaning.clean_lines(read_text(spark, tmp_path, "id,time,kw\n1,2024-01-01,1\n"))
    )
    assert plan.count("RLIKE") == 2
    assert "Exchange" not in plan


def test_invalid_lines_are_quarantined_with_error_codes(spark, tmp_path):
    lines = [(1, "a.csv", "7", "2024-01-01", "1"), (2, "a.csv", " ", "soon", "1")]
    ingest.clean_meter_export(
        spark, str(write_tables(tmp_path, meter_export=lines)), output_dir=str(tmp_path)
    )
    (invalid,) = cleaning.get_quarantined_lines(
        spark.read.parquet(str(tmp_path / "lines"))
    ).collect()
    assert (invalid.line_id, invalid.line.horodate, invalid.faults) == (
        2,
        "soon",
        "bad_id,bad_time",
    )
    expected_counts = {
        "n_lines": 2,
        "bad_ids": 1,
        "bad_times": 1,
        "bad_powers": 0,
        "n_kept": 1,
    }
    assert read_report(tmp_path, "cleaning") == expected_counts


def test_generated_line_ids_preserve_export_order(spark, tmp_path):
    (tmp_path / "day_1.csv").write_text("valeur\n3\n1\n")
    (tmp_path / "day_2.csv").write_text(
        "valeur\n" + "".join(f"{n}\n" for n in range(500, 0, -1))
    )
    lines = csv_files.read_export(spark, str(tmp_path)).collect()
    assert [
        int(line.valeur) for line in sorted(lines, key=lambda line: line.line_id)
    ] == [3, 1, *range(500, 0, -1)]


def test_strict_upload_load_writes_sorted_rows_with_raw_cells(spark, tmp_path):
    valid_csv = (
        'id,taken,kw,note\nB,2024-01-01,1,"a,b"\nA,2024-01-02,2,\nA,2024-01-01,3,\n'
    )
    data_dir = write_uploads(
        tmp_path, valid_csv, "kw,taken\nx,2024-01-01\n,2024-01-02\n", "time,kw\n"
    )
    ingest.load_consumption_files(
        spark, data_dir, output_dir=str(tmp_path), roles=Roles(time="Taken")
    )
    stored_rows = pq.read_table(tmp_path / "readings").to_pylist()
    assert [row["power_kw"] for row in stored_rows] == [3.0, 2.0, 1.0]
    assert stored_rows[-1]["cells"] == ["B", "2024-01-01", "1", "a,b"]
    assert sorted(
        tuple(row.values()) for row in read_report(tmp_path, "rejected_files")
    ) == [
        (1, "bad_power", 1, 2),
        (2, "no_time_column", None, None),
    ]


def test_lenient_upload_load_reports_row_counts_and_missing_columns_per_file(
    spark, tmp_path
):
    data_dir = write_uploads(
        tmp_path, "id,time,kw\n1,2024-01-1,1\n1,never,1\n", "time,y\n2024-01-01,1\n"
    )
    ingest.clean_upload_files(spark, data_dir, output_dir=str(tmp_path))
    assert sorted(tuple(row.values()) for row in read_report(tmp_path, "cleaning")) == [
        (0, 2, 1, []),
        (1, 1, 0, ["id", "power"]),
    ]
    assert read_csv_headers(tmp_path, "readings") == {
        "file_id,record_no,customer_id,read_at,power_kw"
    }


def test_export_rerun_overwrites_only_previous_export(spark, tmp_path):
    readings = [(2**62 + 1, 1, datetime(2024, 3, 10, 2, 30, 0, 1), 0.1 + 0.2, NEW_YEAR)]
    data_dir = str(write_tables(tmp_path, meter_readings=readings))
    for _ in range(2):
        exported_df = ingest.export_readings_csv(spark, data_dir, output_dir=data_dir)
        assert collect_sorted_rows(exported_df.drop("energy_kwh")) == [readings[0][:4]]


def test_exported_readings_are_gzipped_unless_disabled(spark, tmp_path):
    readings = [(i, 7, NEW_YEAR, i / 8, NEW_YEAR) for i in range(1000)]
    data_dir = str(write_tables(tmp_path, meter_readings=readings))
    csv_dir = tmp_path / "csv"
    ingest.export_readings_csv(spark, data_dir, output_dir=data_dir)
    (compressed,) = [file.read_bytes() for file in csv_dir.glob("readings/part-*")]
    ingest.export_readings_csv(spark, data_dir, output_dir=data_dir, gzip=False)
    (uncompressed,) = [file.read_bytes() for file in csv_dir.glob("readings/part-*")]
    assert uncompressed.startswith(
        b"reading_id,customer_id,read_at,power_kw,energy_kwh\n"
    )
    assert gzip.decompress(compressed) == uncompressed
    assert len(compressed) < len(uncompressed) / 3


def test_export_splits_partition_by_max_rows_per_file(spark, workspace, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_FILE_ROWS", 10)
    rows = [(line_id, f"two\nlines {line_id}") for line_id in range(25)]
    df = create_small_dataframe(spark, rows, "line_id bigint, valeur string").coalesce(
        1
    )
    lines_df = csv_files.read_export(
        spark, workspace.write_csv("export", df), multiLine=True
    )
    assert len(lines_df.inputFiles()) == 3
    assert collect_sorted_rows(lines_df) == rows


def test_samples_without_label_column_are_rejected(spark, workspace):
    samples_dir = workspace.write_csv(
        "samples",
        create_small_dataframe(spark, [(1, 2.0)], "sample_id bigint, feature_1 double"),
    )
    with pytest.raises(MissingColumnsError, match="residence_type"):
        samples.read_samples_csv(spark, samples_dir)


def test_strict_load_parses_files_once(spark, tmp_path, monkeypatch):
    writes, original_write = [], Workspace.write_table

    def spy_write_table(workspace, name, df):
        writes.append((name, "csv_text" in get_executed_plan(df)))
        return original_write(workspace, name, df)

    monkeypatch.setattr(Workspace, "write_table", spy_write_table)
    data_dir = write_uploads(tmp_path, "time,kw\n2024-01-01,1\n")
    assert ingest.load_consumption_files(spark, data_dir).count() == 1
    assert writes == [("records", True), ("verdicts", False), ("readings", False)]


def test_large_file_load_is_all_or_nothing(workspace, tmp_path):
    valid = "time,kw\n" + "".join(f"2024-01-01,{power}\n" for power in range(1, 101))
    texts = {
        "small": "kw,time\n0,2024-01-01",
        "large": valid.strip(),
        "bad": f"{valid}never,1\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in texts.items():
        (tmp_path / "in" / f"{name}.csv").write_text(text)
    loaded_df = ingest.load_upload_folder(
        str(tmp_path / "in"), workspace, max_row_bytes=100
    )
    expected = [
        (0.0, 1),
        *((float(record_no), record_no) for record_no in range(1, 101)),
    ]
    assert collect_sorted_rows(loaded_df.select("power_kw", "record_no")) == expected
    assert [row["status"] for row in read_report(workspace.root, "rejected_files")] == [
        "bad_time"
    ]
