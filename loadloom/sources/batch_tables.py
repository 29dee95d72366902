"""Crash-safe Parquet tables with idempotent batch writes.

Each batch writes its own directory, followed by a commit marker. Readers only see committed
batches, and a batch that is already committed is not written again.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, floor, lit, pmod, unix_date, xxhash64
from pyspark.sql.types import StructType

from loadloom.functions.times import day_of
from loadloom.operators.corrections import get_latest_per_key
from loadloom.operators.hot_keys import (
    MAX_BROADCAST_BYTES,
    HotKeySplit,
    estimate_size_bytes,
)
from loadloom.session import materialize
from loadloom.sources import filesystem

# Bucket count for new tables. Defaults to one per core, capped at _MAX_DEFAULT_BUCKETS.
BUCKETS_SETTING = "spark.loadloom.tableBuckets"
_MAX_DEFAULT_BUCKETS = 256

PARTITION_COLUMNS = ("by_week", "by_bucket")

_RECEIPTS = "_receipts"
_LIVE = "_live.json"
_BATCH = "_batch"
_DAY = "_day"


@dataclass(frozen=True)
class _BatchTable:
    spark: SparkSession
    path: str
    schema: str

    def batches(self) -> list[int]:
        marker_names = filesystem.list_names(self.spark, self._at(_RECEIPTS))
        return sorted(int(name.rpartition("-")[2]) for name in marker_names)

    def last_batch(self) -> int | None:
        return max(self.batches(), default=None)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by the given batch."""
        return self._scan([_format_changes_dir(batch_id)]).drop(_BATCH)

    def _at(self, *names: str) -> str:
        return filesystem.join_path(self.path, *names)

    def _scan(self, dirs: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {_BATCH} bigint")
        return reader.parquet(*map(self._at, dirs), recursiveFileLookup=True)

    def _stamp(self, rows: DataFrame, batch_id: int, *kept: str) -> DataFrame:
        partition_fields = [field for field in rows.schema if field.name in kept]
        schema = StructType([*self._scan([]).schema, *partition_fields])
        return rows.withColumn(_BATCH, lit(batch_id)).to(schema)

    def _leave_receipt(self, batch_id: int) -> None:
        marker_path = self._at(_RECEIPTS, _format_changes_dir(batch_id))
        filesystem.write_json(self.spark, marker_path, {"batch_id": batch_id})


@dataclass(frozen=True)
class AppendTable(_BatchTable):
    """An append-only table with exactly-once batch writes."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id not in self.batches():
            batch_dir = self._at(_format_changes_dir(batch_id))
            self._stamp(rows, batch_id).write.parquet(batch_dir, mode="overwrite")
            self._leave_receipt(batch_id)

    def read(self) -> DataFrame:
        return self._scan(
            [_format_changes_dir(batch_id) for batch_id in self.batches()]
        ).drop(_BATCH)


@dataclass(frozen=True)
class KeyedTable(_BatchTable):
    """A merge-on-read table with one current row per key. Upserts only touch affected partitions.

    The version with the highest `precedence` values is current; on a tie, or without `precedence`,
    the latest batch wins. Data is partitioned by the week of `dated_by` and a hash bucket of
    `bucketed_by`, both of which must be constant across versions of a key. A partition is compacted
    independently once it spans more than `compact_after` directories. Each batch writes a manifest
    of the live directories; cleanup of the others is left to the storage retention policy.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = ()
    dated_by: str | None = None
    bucketed_by: str | None = None
    compact_after: int = 16

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the `PARTITION_COLUMNS` and range-partition the rows by those columns and the key.

        This co-locates all versions of a key and lets `upsert` write without another shuffle. Range
        partitioning splits skewed partitions and keeps adjacent rows together, aiding compression.
        """
        partition_cols = self._partitioning(rows)
        return rows.withColumns(partition_cols).repartitionByRange(
            *partition_cols, *self.keys
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace rows. Keys must be unique in `rows` and batch IDs must not decrease."""
        committed = self.batches()
        if batch_id in committed:
            return
        if committed and batch_id < committed[-1]:
            raise ValueError(
                f"batch {batch_id} is older than batch {committed[-1]} of {self.path}"
            )
        manifest, changes_dir, snapshot_dir = (
            self._live(),
            _format_changes_dir(batch_id),
            f"snapshot-{batch_id}",
        )
        for partition in self._write(rows, batch_id, changes_dir):
            manifest.setdefault(partition, []).append(changes_dir)
        if to_compact := {
            name: dirs
            for name, dirs in manifest.items()
            if len(dirs) > self.compact_after
        }:
            self._write(self._current(to_compact), batch_id, snapshot_dir)
            manifest |= dict.fromkeys(to_compact, [snapshot_dir])
        filesystem.write_json(self.spark, self._at(changes_dir, _LIVE), manifest)
        self._leave_receipt(batch_id)

    def read(self, filter_keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join with `filter_keys`.

        Each column of `filter_keys` must be `bucket` or be constant across versions of a key.
        Partitions that cannot match are pruned.
        """
        return self._current(self._live_for(filter_keys), filter_keys)

    def read_by_owner(self, filter_keys: DataFrame) -> list[DataFrame]:
        """Read the current rows for the given distinct `bucketed_by` values, isolating hot keys.

        The first DataFrame is partitioned by `bucketed_by`, so grouping by it needs no further
        shuffle. A second, disjoint DataFrame holds the hot keys too large for one task, if any.
        """
        join_key = self.bucketed_by
        filter_keys = materialize(filter_keys)
        manifest = self._live_for(filter_keys)
        versions = self._versions(manifest)
        key_counts = materialize(versions.groupBy(join_key).count())
        # Without a hint, Spark would shuffle for the join, then broadcast and shuffle again.
        join_hint = (
            "broadcast"
            if estimate_size_bytes(filter_keys) <= MAX_BROADCAST_BYTES
            else "shuffle_hash"
        )
        regular_rows = HotKeySplit.of(versions, join_key, key_counts).ordinary
        regular_rows = regular_rows.join(
            filter_keys.hint(join_hint), join_key, "left_semi"
        ).repartition(join_key)
        hot_rows = HotKeySplit.of(
            versions, join_key, key_counts.join(filter_keys, join_key, "left_semi")
        ).hot
        if _may_have_duplicate_keys(manifest):
            regular_rows = get_latest_per_key(
                regular_rows, self.keys, [*self.precedence, _BATCH]
            )
            hot_rows = None if hot_rows is None else self._latest(hot_rows)
        columns = versions.drop(_BATCH).columns
        return [
            part.select(*columns)
            for part in (regular_rows, hot_rows)
            if part is not None
        ]

    def bucket(self) -> Column:
        return pmod(
            xxhash64(col(self.bucketed_by).cast("string")), lit(self._n_buckets)
        )

    @cached_property
    def _n_buckets(self) -> int:
        """The bucket count, persisted once per parent directory so sibling tables' buckets align."""
        config_path = filesystem.join_path(
            filesystem.parent_path(self.path), "_buckets.json"
        )
        if not filesystem.exists(self.spark, config_path):
            default = min(
                self.spark.sparkContext.defaultParallelism, _MAX_DEFAULT_BUCKETS
            )
            n_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(default)))
            filesystem.write_json(self.spark, config_path, n_buckets)
        return filesystem.read_json(self.spark, config_path)

    def _partitioning(self, frame: DataFrame) -> dict[str, Column]:
        """Return expressions for the partition columns that can be derived from `frame`."""
        partition_cols = {}
        if self.dated_by in frame.columns:
            partition_cols["by_week"] = floor(unix_date(day_of(self.dated_by)) / 7)
        if "bucket" in frame.columns:
            partition_cols["by_bucket"] = col("bucket")
        elif self.bucketed_by in frame.columns:
            partition_cols["by_bucket"] = self.bucket()
        return partition_cols

    def _live(self) -> dict[str, list[str]]:
        """Load the latest manifest, which maps each partition to its live directories."""
        last_batch_id = self.last_batch()
        if last_batch_id is None:
            return {}
        return filesystem.read_json(
            self.spark, self._at(_format_changes_dir(last_batch_id), _LIVE)
        )

    def _live_for(self, filter_keys: DataFrame | None) -> dict[str, list[str]]:
        """Return the manifest pruned to the partitions that can match `filter_keys`."""
        manifest = self._live()
        if (
            filter_keys is not None
            and manifest
            and (partition_cols := self._partitioning(filter_keys))
        ):
            path_segments = [
                concat_ws("=", lit(name), value)
                for name, value in partition_cols.items()
            ]
            target_partitions = set(
                filter_keys.select(*path_segments).distinct().collect()
            )
            manifest = {
                name: dirs
                for name, dirs in manifest.items()
                if _select_partition_segments(name, partition_cols) in target_partitions
            }
        return manifest

    def _versions(self, manifest: dict[str, list[str]]) -> DataFrame:
        return self._scan(
            [
                f"{batch_dir}/{name}"
                for name, dirs in manifest.items()
                for batch_dir in dirs
            ]
        )

    def _write(self, rows: DataFrame, batch_id: int, batch_dir: str) -> set[str]:
        """Write rows and return their partition paths. Rebalancing splits skewed partitions."""
        batch_rows = self._stamp(rows, batch_id, *PARTITION_COLUMNS)
        partition_cols = self._partitioning(batch_rows)
        if not set(partition_cols) <= set(batch_rows.columns):
            batch_rows = batch_rows.withColumns(partition_cols).hint(
                "rebalance", *partition_cols
            )
        batch_rows.write.parquet(
            self._at(batch_dir), mode="overwrite", partitionBy=list(partition_cols)
        )
        files = self._scan([batch_dir]).inputFiles()
        return {
            "/".join(file.split("/")[-1 - len(partition_cols) : -1]) for file in files
        }

    def _current(
        self, manifest: dict[str, list[str]], filter_keys: DataFrame | None = None
    ) -> DataFrame:
        versions = self._versions(manifest)
        columns = versions.drop(_BATCH).columns
        if filter_keys is not None:
            if "bucket" in filter_keys.columns:
                versions = versions.withColumn(
                    "bucket", self._partitioning(versions)["by_bucket"]
                )
            versions = versions.join(filter_keys, filter_keys.columns, "left_semi")
        if _may_have_duplicate_keys(manifest):
            versions = self._latest(versions)
        return versions.select(*columns)

    def _latest(self, versions: DataFrame) -> DataFrame:
        """Deduplicate to the current version of each key.

        Shuffling by `bucketed_by` and day keeps related rows together, which improves compression.
        """
        keys = list(self.keys)
        if self.dated_by in keys and self.bucketed_by in keys:
            with_day = versions.withColumn(_DAY, day_of(self.dated_by))
            versions = with_day.repartition(self.bucketed_by, _DAY)
            keys.append(_DAY)
        return get_latest_per_key(versions, keys, [*self.precedence, _BATCH])


def _format_changes_dir(batch_id: int) -> str:
    return f"changes-{batch_id}"


def _may_have_duplicate_keys(manifest: dict[str, list[str]]) -> bool:
    """Return whether any partition spans multiple directories. Keys are unique within each one."""
    return any(len(dirs) > 1 for dirs in manifest.values())


def _select_partition_segments(
    partition_path: str, names: dict[str, Column]
) -> tuple[str, ...]:
    """Return the `column=value` segments of a partition path for the named columns."""
    return tuple(
        segment
        for segment in partition_path.split("/")
        if segment.partition("=")[0] in names
    )
