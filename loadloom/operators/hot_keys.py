"""Data skew utilities that prevent a hot key from overloading a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, octet_length, struct, to_json

from loadloom.session import materialize, get_parallelism

# Keys at or below this row count are never treated as hot. The default covers over five years of
# half-hourly readings, which take a few megabytes when collected.
HOT_KEY_ROWS_SETTING = "spark.loadloom.hotKeyRows"
HOT_KEY_ROWS = 100_000
# A stage is considered balanced when no key has more than a quarter of an average task's rows, or
# when there are several splits per core even on a very large cluster.
_SPLITS_PER_TASK = 4
_MAX_SPLITS = 2**15
MAX_BROADCAST_BYTES = 32 * 2**20


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))


def count_pieces(spark: SparkSession) -> int:
    """Return the number of equal-sized splits needed to balance load across a stage's tasks."""
    return min(_SPLITS_PER_TASK * get_parallelism(spark), _MAX_SPLITS)


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to at most `count_pieces` partitions, without a shuffle.

    A single task merges a group's sketches, one per partition. Coalescing makes the number of
    sketches scale with cluster size rather than data volume.
    """
    return df.coalesce(count_pieces(df.sparkSession))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size in bytes from its JSON-serialized rows."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


@dataclass(frozen=True)
class HotKeySplit:
    """Rows split by key frequency. An `ordinary` key's rows are safe to collect into an array."""

    key: str
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        counts_df: DataFrame | None = None,
        *,
        limit: int | None = None,
    ) -> Self:
        """Split off hot keys: those with more than `limit` rows (default `get_hot_key_threshold`).

        Pass `counts_df`, a materialized table of keys and their row counts, to avoid an extra scan.
        """
        if counts_df is None:
            counts_df = materialize(df.groupBy(key).count())
        hot_keys_df = counts_df.filter(
            counts_df[1] > (limit or get_hot_key_threshold(df.sparkSession))
        ).select(key)
        size_bytes = estimate_size_bytes(hot_keys_df)
        if size_bytes == 0:
            return cls(key, df, None)
        if size_bytes <= MAX_BROADCAST_BYTES:
            hot_keys_df = broadcast(hot_keys_df)
        ordinary_df, hot_df = (
            df.join(hot_keys_df, key, how) for how in ("left_anti", "left_semi")
        )
        return cls(key, ordinary_df, hot_df)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Perform a skew-aware inner or left join to a lookup table with one row per key.

    Broadcast the whole lookup if its estimated size is small enough. Otherwise, broadcast only its
    rows for the most frequent keys (a fixed number per task) and shuffle join the remaining keys.
    """
    join_keys = list(join_keys)
    if estimate_size_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(broadcast(lookup_df), join_keys, how)

    key_counts_df = df.groupBy(*join_keys).count().orderBy(desc("count"))
    top_keys_df = key_counts_df.limit(count_pieces(df.sparkSession)).drop("count")
    hot_keys_df = broadcast(materialize(top_keys_df))
    hot_lookup_df = broadcast(lookup_df.join(hot_keys_df, join_keys, "left_semi"))
    hot_df = df.join(hot_keys_df, join_keys, "left_semi").join(
        hot_lookup_df, join_keys, how
    )
    ordinary_df = df.join(hot_keys_df, join_keys, "left_anti").join(
        lookup_df, join_keys, how
    )
    return hot_df.unionByName(ordinary_df)
