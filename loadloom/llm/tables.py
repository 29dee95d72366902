"""Readers for the corpus tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from loadloom.sources.filesystem import join_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `source` and any additional columns."""
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.parquet(join_path(data_dir, "benchmark.parquet"))


def is_held_out() -> Column:
    """Return a predicate matching the one third of IDs whose labels are held out for testing."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `doc_id` and `quality` (1 for good) for labelled documents outside the holdout set."""
    return spark.read.parquet(join_path(data_dir, "labels.parquet")).filter(
        ~is_held_out()
    )
