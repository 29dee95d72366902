"""Deduplication of repeated and corrected rows, keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

READING_KEY = ("customer_id", "read_at")
# Keep the most recently received reading, breaking ties by the highest reading id.
READING_PRECEDENCE = ("received_at", "reading_id")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by `order_cols` in descending order.

    Spark also applies the rank limit before the shuffle, so each task shuffles one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    ranked_df = df.withColumn("_rank", row_number().over(window))
    return ranked_df.filter(col("_rank") == 1).drop("_rank")


def current_readings(
    readings: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate readings by customer and timestamp, keeping the latest correction.

    `partition_cols` must be derived from those two keys. Input that is already partitioned by
    `partition_cols` needs no additional shuffle.
    """
    return get_latest_per_key(
        readings, [*partition_cols, *READING_KEY], READING_PRECEDENCE
    )
