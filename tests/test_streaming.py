"""Test that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from loadloom.operators import behavior
from loadloom.operators.corrections import current_readings
from loadloom.operators.readings import normalize_readings
from loadloom.plans import classification, evaluation, features, ingest
from loadloom.session import create_small_dataframe
from loadloom.sources import batch_tables
from loadloom.sources.batch_tables import KeyedTable
from loadloom.sources.tables import SCHEMAS, read_landing_stream, read_table
from loadloom.streaming.consumption import Occupancy
from loadloom.streaming.corrections import CurrentFeatures, CurrentReadings
from loadloom.streaming.intake import ExportCleaner, UploadIntake
from loadloom.streaming.monitoring import ForecastMonitor, ResidenceScorer
from tests import planted
from tests.odd_tables import write_edge_case_tables
from tests.planted import HOUR, MONDAY
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    write_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    return str(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Map table names to the executed plan of their last write, truncated at InMemoryRelation."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        plans[Path(path).parent.name] = get_executed_plan(writer._df).partition(
            "InMemoryRelation"
        )[0]
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def run_with_crash_and_restart(job, data_dir: str):
    """Stream the table in two random halves, simulating a crash before the first checkpoint commit."""
    spark = job.workspace.spark
    root = Path(job.workspace.root)
    rows = read_table(spark, data_dir, job.table).collect()
    random.Random(0).shuffle(rows)
    landing_dir = root / "landing"
    landing_dir.mkdir(parents=True)

    write_rows(landing_dir / "first.parquet", job.table, rows[::2])
    job.drain(read_landing_stream(spark, str(landing_dir), job.table))
    for commit_file in (root / "progress" / "commits").iterdir():
        commit_file.unlink()
    write_rows(landing_dir / "second.parquet", job.table, rows[1::2])
    return job.drain(read_landing_stream(spark, str(landing_dir), job.table))


def test_export_lines_are_loaded_or_quarantined_exactly_once(spark, odd_dir, workspace):
    job = ExportCleaner(workspace)
    readings_df = run_with_crash_and_restart(job, odd_dir)
    assert_same_rows(readings_df, ingest.clean_meter_export(spark, odd_dir))
    line_ids_df = readings_df.select("line_id").union(
        job.quarantine().select("line_id")
    )
    assert_same_rows(
        line_ids_df, read_table(spark, odd_dir, "meter_export").select("line_id")
    )


def test_uploads_are_loaded_atomically(spark, odd_dir, workspace):
    job = UploadIntake(workspace)
    registry_df = run_with_crash_and_restart(job, odd_dir)
    common_columns = ["file_id", "status", "n_records"]
    assert_same_rows(
        registry_df.select(*common_columns),
        ingest.validate_upload_files(spark, odd_dir).select(*common_columns),
    )
    loaded_df = ingest.load_consumption_files(spark, odd_dir)
    assert_same_rows(job.readings.read().select(*loaded_df.columns), loaded_df)
    registry_totals = registry_df.agg(F.sum("n_loaded"), F.sum("energy_kwh")).first()
    assert registry_totals == loaded_df.agg(count("*"), F.sum("energy_kwh")).first()


def test_late_readings_update_daily_energy_and_occupancy(spark, odd_dir, workspace):
    job = Occupancy(workspace)
    daily_df = features.daily_energy(spark, odd_dir)
    occupancy_df = run_with_crash_and_restart(job, odd_dir)
    assert_same_rows(job.days.read(), daily_df)
    assert_same_rows(
        occupancy_df, behavior.occupancy(daily_df).select(*occupancy_df.columns)
    )
    assert not Path(workspace.path("progress", "state")).exists()


def test_streamed_samples_are_scored_and_counted_exactly_once(
    spark, odd_dir, workspace
):
    job = ResidenceScorer(workspace, read_table(spark, odd_dir, "scorecards"))
    summary_df = run_with_crash_and_restart(job, odd_dir)
    predictions_df = classification.score_residences(spark, odd_dir)
    assert_same_rows(job.predictions.read(), predictions_df)
    expected = predictions_df.groupBy("model_name", "predicted_type").agg(
        count("*"), avg("confidence")
    )
    assert_same_rows(summary_df, expected.toDF(*summary_df.columns))


def test_forecast_errors_reflect_revised_actuals(spark, odd_dir, workspace):
    errors_df = run_with_crash_and_restart(
        ForecastMonitor(workspace, read_table(spark, odd_dir, "issued_forecasts")),
        odd_dir,
    )
    grouped_residuals = evaluation.forecast_residuals(spark, odd_dir).groupBy(
        "model_name", col("target_at").cast("date")
    )
    metrics = (
        "count(*)",
        "avg(residual)",
        "avg(abs(residual))",
        "sqrt(avg(residual * residual))",
    )
    assert_same_rows(
        errors_df, grouped_residuals.agg(*map(expr, metrics)).toDF(*errors_df.columns)
    )
    assert not Path(workspace.path("progress", "state")).exists()


def test_corrections_take_precedence_when_batches_are_out_of_order(
    spark, odd_dir, workspace
):
    job = CurrentReadings(workspace)
    expected = features.merge_reading_corrections(spark, odd_dir)
    assert_same_rows(run_with_crash_and_restart(job, odd_dir), expected)
    job.apply(
        read_table(spark, odd_dir, "meter_readings").filter("reading_id < 500"),
        batch_id=2,
    )
    assert_same_rows(job.result(), expected)


def test_batch_is_deduplicated_and_written_with_one_shuffle(
    spark, workspace, written_plans
):
    original = (1, 7, MONDAY, 1.0, MONDAY)
    corrected = (2, 7, MONDAY, 3.0, MONDAY + HOUR)
    job = CurrentReadings(workspace)
    rows = [corrected, original, corrected]
    job.apply(
        create_small_dataframe(spark, rows, SCHEMAS["meter_readings"]), batch_id=0
    )
    assert written_plans["current_readings"].count("Exchange") == 1
    assert collect_sorted_rows(job.readings.read_batch(0)) == [
        (7, MONDAY, 2, 3.0, 1.5, MONDAY + HOUR)
    ]


def test_catch_up_resumes_partial_batch_and_is_idempotent(
    spark, odd_dir, workspace, monkeypatch
):
    readings_df = read_table(spark, odd_dir, "meter_readings")
    original_upsert = KeyedTable.upsert

    def fail_on_features_upsert(table, rows, batch_id):
        if table.path.endswith("features"):
            raise KeyboardInterrupt
        original_upsert(table, rows, batch_id)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "upsert", fail_on_features_upsert)
        CurrentFeatures(workspace).catch_up(readings_df, n_batches=2)

    job = CurrentFeatures(workspace)
    resumed_df = job.catch_up(readings_df, n_batches=1)
    assert_same_rows(
        resumed_df,
        behavior.behavioral_features(
            features.merge_reading_corrections(spark, odd_dir)
        ),
    )
    files = set(Path(workspace.root).rglob("*"))
    assert_same_rows(job.catch_up(readings_df), resumed_df)
    assert set(Path(workspace.root).rglob("*")) == files

    next_batch_id = job.features.last_batch() + 1
    job.apply(readings_df.filter("customer_id = 8"), next_batch_id)
    assert collect_sorted_rows(
        job.features.read_batch(next_batch_id).select("customer_id")
    ) == [(8,)]


def test_features_add_no_shuffle_after_corrections(spark, workspace, written_plans):
    job = CurrentFeatures(workspace)
    for batch_id, power in enumerate((1.0, 3.0)):
        rows = [
            (10 * batch_id + customer, customer, MONDAY, power, MONDAY)
            for customer in range(3)
        ]
        job.apply(
            create_small_dataframe(spark, rows, SCHEMAS["meter_readings"]), batch_id
        )
    assert (
        "Exchange hashpartitioning(customer_id"
        not in written_plans["behavioral_features"]
    )
    assert (
        collect_sorted_rows(job.result().select("n_readings", "mean_daily_kwh"))
        == [(1, 1.5)] * 3
    )


def test_hot_keys_are_refreshed_only_when_updated(
    spark, workspace, hot_keys, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MAX_BROADCAST_BYTES", 0)
    job = CurrentFeatures(workspace)
    schema = SCHEMAS["meter_readings"]
    initial_rows = [
        (
            1000 * customer + hour,
            customer,
            MONDAY + hour * HOUR,
            float(hour % 5),
            MONDAY,
        )
        for customer, n_hours in enumerate((100, 100, 10, 10))
        for hour in range(n_hours)
    ]
    corrections = [
        (9000 + customer, customer, MONDAY, 9.0, MONDAY + HOUR) for customer in (0, 2)
    ]
    for batch_id, rows in enumerate((initial_rows, corrections)):
        job.apply(create_small_dataframe(spark, rows, schema), batch_id)
    assert collect_sorted_rows(job.features.read_batch(1).select("customer_id")) == [
        (0,),
        (2,),
    ]
    latest_df = current_readings(
        normalize_readings(
            create_small_dataframe(spark, initial_rows + corrections, schema)
        )
    )
    assert_same_rows(job.result(), behavior.behavioral_features(latest_df))


def test_rerun_processes_new_readings_regardless_of_received_time(spark, tmp_path):
    received_at = MONDAY + 48 * HOUR
    initial_rows = [(1, 1, MONDAY, 1.0, received_at), (2, 2, MONDAY, 2.0, received_at)]
    backdated_rows = [(3, 2, MONDAY + HOUR, 3.0, MONDAY)]
    tied_corrections = [(4, 1, MONDAY, 9.0, received_at)]
    new_customer_duplicates = [(5, 3, MONDAY, 4.0, received_at)] * 2
    rows, output_dir = [], str(tmp_path / "out")
    for batch in (
        initial_rows,
        backdated_rows,
        tied_corrections,
        new_customer_duplicates,
        initial_rows,
    ):
        rows += batch
        data_dir = str(write_tables(tmp_path / "data", meter_readings=rows))
        expected = current_readings(
            normalize_readings(read_table(spark, data_dir, "meter_readings"))
        )
        features_df = features.refresh_behavioral_features(
            spark, data_dir, output_dir=output_dir
        )
        assert_same_rows(features_df, behavior.behavioral_features(expected))
        merged_df = features.merge_reading_corrections(
            spark, data_dir, output_dir=f"{output_dir}2"
        )
        assert_same_rows(merged_df, expected.select(*merged_df.columns))
    assert collect_sorted_rows(merged_df.select("power_kw")) == [
        (2.0,),
        (3.0,),
        (4.0,),
        (9.0,),
    ]


def test_single_customer_batch_reads_and_compacts_only_its_partitions(
    spark, workspace, monkeypatch
):
    job = Occupancy(workspace)
    schema = SCHEMAS["meter_readings"]
    job.days = replace(job.days, compact_after=1)
    readings = planted.make_home_readings(20, n_days=15)
    late_reading = (-1, 7, MONDAY, 8.0, MONDAY)
    job.apply(create_small_dataframe(spark, readings, schema), batch_id=0)
    initial_files = set(Path(workspace.root).rglob("*.parquet"))
    read_files = set()
    original_scan = KeyedTable._scan

    def scan_spy(table, folders):
        read_files.update(map(Path, original_scan(table, folders).inputFiles()))
        return original_scan(table, folders)

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_scan", scan_spy)
        job.apply(create_small_dataframe(spark, [late_reading], schema), batch_id=1)

    def find_dirs(files, prefix):
        return {
            part for file in files for part in file.parts if part.startswith(prefix)
        }

    new_files = set(Path(workspace.root).rglob("*.parquet")) - initial_files
    assert (
        len(find_dirs(initial_files, "by_bucket="))
        > 1
        == len(find_dirs(read_files | new_files, "by_bucket="))
    )
    assert (
        len(find_dirs(initial_files, "by_week="))
        > 1
        == len(find_dirs(new_files, "by_week="))
    )
    assert find_dirs(new_files, "snapshot") == {"snapshot-1"}
    all_readings_df = normalize_readings(
        create_small_dataframe(spark, [*readings, late_reading], schema)
    )
    assert_same_rows(job.days.read(), behavior.daily_energy(all_readings_df))


def test_keyed_table_compacts_and_ignores_uncommitted_batches(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], compact_after=2
    )
    assert table.read().isEmpty()
    for batch_id in range(8, 12):
        table.upsert(
            create_small_dataframe(spark, [(0, batch_id), (batch_id, 0)], table.schema),
            batch_id,
        )
    create_small_dataframe(spark, [(0, -1)], table.schema).write.parquet(
        str(tmp_path / "changes-12")
    )

    assert collect_sorted_rows(table.read()) == [
        (0, 11),
        (8, 0),
        (9, 0),
        (10, 0),
        (11, 0),
    ]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot-10",
        "changes-11",
    }
    with pytest.raises(ValueError, match="older than batch 11"):
        table.upsert(table.read(), 3)
