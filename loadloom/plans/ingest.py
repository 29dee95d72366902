"""Jobs that ingest grid operator exports and uploaded files, and export readings to CSV."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from loadloom.errors import NotEnoughDataError
from loadloom.operators import cleaning, uploads
from loadloom.operators.cleaning import READING_COLUMNS, Roles
from loadloom.plans import inputs
from loadloom.sources import csv_files
from loadloom.sources.workspace import Workspace


def clean_and_store_lines(
    lines: DataFrame, workspace: Workspace, *, must_keep_some: bool = False
) -> DataFrame:
    """Clean export lines, quarantine invalid ones and collect validation counts in one pass."""
    observation = Observation()
    validated = cleaning.parse_and_validate_lines(lines, "line_id").observe(
        observation, *cleaning.build_error_count_aggs()
    )
    stored = workspace.write_table("lines", validated, partition_by="outcome")
    workspace.report("cleaning", observation.get)
    if must_keep_some and not observation.get["n_kept"]:
        raise NotEnoughDataError(
            f"none of the export's {observation.get['n_lines']} lines is usable"
        )
    return cleaning.get_valid_readings(stored)


def clean_meter_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the grid operator's text export into typed readings with UTC timestamps.

    Lines without a valid ID, timestamp and power value are quarantined to avoid data loss.
    """
    return clean_and_store_lines(
        inputs.read_export_lines(spark, data_dir), Workspace.open(spark, output_dir)
    )


def export_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors per export file to identify files that need to be resent."""
    parsed = cleaning.parse_lines(inputs.read_export_lines(spark, data_dir))
    return cleaning.cleaning_report(parsed, "export_file")


def export_readings_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    gzip: bool = True,
) -> DataFrame:
    """Export valid readings to CSV for tools that cannot read Parquet.

    CSV is much larger than the source table, so the files are gzipped by default.
    The result is read back from the files so that it matches what downstream consumers see.
    """
    readings = inputs.readings(spark, data_dir).select("reading_id", *READING_COLUMNS)
    folder = Workspace.open(spark, output_dir).write_csv(
        "readings", readings, gzip=gzip
    )
    return csv_files.read_csv(spark, folder, readings.schema)


def resolve_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map column roles to header positions for each upload before loading it."""
    return uploads.resolve_columns(inputs.upload_files(spark, data_dir)).drop(
        "header", "records"
    )


def validate_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the strict load and return each upload's status and invalid field counts."""
    records = uploads.parse_records(
        inputs.upload_files(spark, data_dir), repair_dates=False
    )
    return uploads.validate(records).select(
        "file_id", "n_records", "bad_times", "bad_powers", "status"
    )


def load_consumption_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    roles: Roles = Roles(),
) -> DataFrame:
    """Load all uploads that pass validation into a single readings table.

    Each file is accepted or rejected in full, so a partial load cannot be mistaken for a full one.
    """
    files = inputs.upload_files(spark, data_dir)
    return load_uploads(files, Workspace.open(spark, output_dir), roles)


def load_upload_folder(
    folder: str,
    workspace: Workspace,
    roles: Roles = Roles(),
    *,
    max_row_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Run `load_uploads` on a folder, reading files larger than `max_row_bytes` in chunks."""
    spark = workspace.spark
    is_large = col("n_bytes") > max_row_bytes
    files = csv_files.read_upload_folder(spark, folder).filter(~is_large)
    chunks = None
    if not csv_files.list_uploads(spark, folder).filter(is_large).isEmpty():
        chunks = csv_files.read_upload_pieces(spark, folder, above_bytes=max_row_bytes)
    return load_uploads(files, workspace, roles, pieces=chunks)


def load_uploads(
    files: DataFrame,
    workspace: Workspace,
    roles: Roles = Roles(),
    *,
    pieces: DataFrame | None = None,
) -> DataFrame:
    """Write readings from valid files along with their raw fields, and report rejected files."""
    parsed = uploads.parse_records(files, roles, repair_dates=False, pieces=pieces)
    records = workspace.write_table("records", parsed)
    validation_results = workspace.write_table("verdicts", uploads.validate(records))
    rejected = validation_results.filter(col("status") != uploads.ACCEPTED)
    workspace.report_table(
        "rejected_files",
        rejected.select("file_id", "status", "bad_column", "bad_records"),
    )
    readings = uploads.accepted_readings(records, validation_results)
    sorted_readings = readings.orderBy("customer_id", "read_at", "file_id", "record_no")
    return workspace.write_table("readings", sorted_readings).drop("header", "cells")


def clean_upload_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the valid or repairable records from the uploads and report what was dropped."""
    workspace = Workspace.open(spark, output_dir)
    records = uploads.parse_records(
        inputs.upload_files(spark, data_dir), repair_dates=True
    )
    records = workspace.write_table("records", records.drop("header", "cells"))
    workspace.report_table("cleaning", uploads.cleaning_report(records))
    readings = uploads.usable_records(records)
    workspace.write_csv("readings", readings)
    return readings
