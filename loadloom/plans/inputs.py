"""Input table readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from loadloom.functions.numbers import is_finite
from loadloom.operators import series
from loadloom.operators.feature_table import filter_complete_rows, filter_labelled_rows
from loadloom.operators.readings import has_customer_and_timestamp, normalize_readings
from loadloom.session import spread
from loadloom.sources.tables import SAMPLE_FEATURES, read_table

# Break timestamp ties by reading ID. Duplicate messages are identical, so also order by file row
# index, which allows even a large number of duplicates to be split across partitions.
TIE_BREAK_COLUMNS = ("reading_id", "file_row")
READING_ORDER = ("read_at", *TIE_BREAK_COLUMNS)
# Adjacent lines usually belong to the same customer, so partition them in contiguous chunks.
_LINES_PER_CHUNK = 1024


def read_keyed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that have a customer ID and timestamp, without validating power."""
    raw_readings = read_table(spark, data_dir, "meter_readings")
    return raw_readings.withColumn("file_row", col("_metadata.row_index")).filter(
        has_customer_and_timestamp()
    )


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings with a derived energy column."""
    return normalize_readings(read_keyed_readings(spark, data_dir))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "meter_export")
    return spread(lines, floor(col("line_id") / _LINES_PER_CHUNK))


def upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "upload_files"), "file_id")


def read_trial_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_profiles").filter(is_finite("power_kw"))


def read_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who declared exactly one of the two residence types."""
    return filter_labelled_rows(
        read_table(spark, data_dir, "known_residences"), "residence_type"
    )


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_samples")


def read_complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_rows(samples(spark, data_dir), SAMPLE_FEATURES)


def read_meter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's hourly time series, keyed by `customer_id`."""
    return series.build_hourly_series(readings(spark, data_dir))


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building and feeder load series, keyed by `series_id`."""
    return series.compute_mean_per_timestamp(
        read_table(spark, data_dir, "load_series"), "series_id", "ds", "y"
    )
