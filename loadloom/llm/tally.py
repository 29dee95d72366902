"""Count hashed keys across a corpus and join the totals back to their source blocks.

This is equivalent to `groupBy(key).count()` followed by a join on `key`, but scales to one key per
word in the corpus. Each block pre-aggregates its keys, so a hot key is shuffled only once per block.
The block then emits one row of packed keys per hash partition ("shard"), which costs a few bytes
per key instead of a full shuffle row. Totals are returned in the same order as the keys, so
positions do not need to be shuffled.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from loadloom.llm.texts import (
    Texts,
    binary_array,
    bounds_from_start_mask,
    bounds_from_lengths,
    mark_run_starts,
)
from loadloom.session import get_parallelism

COUNTS = "block long, shard int, keys binary, counts binary"
_TOTALS = "block long, shard int, counts binary"

_SHARD_KEYS = 2**19
_MIN_SHARDS = 64


@dataclass(frozen=True)
class ShardedCounter:
    """A distributed counter for 64-bit hashes, partitioned into shards.

    The high bits select the shard, and the low `key_bytes` bytes are compared within it. Shard size
    stays bounded as the corpus grows, and so does the collision probability per key: at most 2**-13
    with four bytes and 2**-21 with five. With eight, only identical hashes are counted together.
    """

    shards: int
    key_bytes: int

    @classmethod
    def sized_for(cls, n_keys: int, key_bytes: int = 8) -> Self:
        return cls(max(math.ceil(n_keys / _SHARD_KEYS), _MIN_SHARDS), key_bytes)

    def count(self, block: int, keys: np.ndarray) -> pa.Table:
        """Pre-aggregate all keys of a block into `COUNTS` rows. Runs on executors."""
        keys, counts = np.unique(keys, return_counts=True)
        shard_ids = ((keys >> np.uint64(32)) * np.uint64(self.shards)) >> np.uint64(32)
        bounds = bounds_from_start_mask(mark_run_starts(shard_ids))
        return self._rows(
            block, shard_ids[bounds[:-1]].astype(np.int32), keys, counts, bounds
        )

    def totals(self, counts: DataFrame) -> DataFrame:
        """Return the corpus-wide totals for each block's keys."""

        def compute_shard_totals(rows: pa.Table) -> pa.Table:
            _, sums, inverse_indices = self._sum(rows)
            return self._answer(rows, sums[inverse_indices])

        return _group_by_shard(counts).applyInArrow(compute_shard_totals, _TOTALS)

    def merge(self, counts: DataFrame) -> DataFrame:
        """Merge per-block counts into a reusable lookup table with one `COUNTS` row per shard."""

        def merge_shard(rows: pa.Table) -> pa.Table:
            keys, sums, _ = self._sum(rows)
            return self._rows(
                0, rows["shard"][:1], keys, sums, np.array([0, len(keys)])
            )

        return _group_by_shard(counts).applyInArrow(merge_shard, COUNTS)

    def look_up(
        self, counts: DataFrame, merged_df: DataFrame, n_keys: int
    ) -> DataFrame:
        """Look up each block's keys in a merged count table, returning 0 for missing keys.

        `n_keys` is an upper bound on the number of keys across all blocks. The table is replicated
        enough times to keep each cogroup about the size of a shard.
        """

        def look_up_shard(rows: pa.Table, merged_rows: pa.Table) -> pa.Table:
            keys = self._keys(rows)
            merged_keys = self._keys(merged_rows)
            starts, ends = (
                np.searchsorted(merged_keys, keys, side) for side in ("left", "right")
            )
            prefix_sums = bounds_from_lengths(_decode_varints(merged_rows["counts"]))
            return self._answer(rows, prefix_sums[ends] - prefix_sums[starts])

        n_replicas = max(math.ceil(n_keys / (self.shards * _SHARD_KEYS)), 1)
        salted_df = counts.withColumn("copy", pmod(F.hash("block"), lit(n_replicas)))
        replicated_df = merged_df.withColumn(
            "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        cogrouped = salted_df.groupBy("shard", "copy").cogroup(
            replicated_df.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(look_up_shard, _TOTALS)

    def _rows(self, block, shard_ids, keys, counts, bounds) -> pa.Table:
        low_bytes = keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
        return pa.table(
            {
                "block": np.full(len(shard_ids), block),
                "shard": shard_ids,
                "keys": binary_array(
                    low_bytes[:, : self.key_bytes], bounds * self.key_bytes
                ),
                "counts": _encode_varints(counts, bounds),
            }
        )

    def _keys(self, rows: pa.Table) -> np.ndarray:
        low_bytes = Texts.of(rows["keys"]).data.reshape(-1, self.key_bytes)
        return np.pad(low_bytes, ((0, 0), (0, 8 - self.key_bytes))).ravel().view("<u8")

    def _sum(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a shard's distinct keys, their summed counts, and each input key's index into them."""
        keys, inverse_indices = np.unique(self._keys(rows), return_inverse=True)
        return (
            keys,
            np.bincount(inverse_indices, _decode_varints(rows["counts"])).astype(
                np.int64
            ),
            inverse_indices,
        )

    def _answer(self, rows: pa.Table, totals: np.ndarray) -> pa.Table:
        bounds = Texts.of(rows["keys"]).bounds // self.key_bytes
        return rows.select(["block", "shard"]).append_column(
            "counts", [_encode_varints(totals, bounds)]
        )


def get_distinct_totals(totals: pa.Table) -> np.ndarray:
    """Return the totals for a block's distinct keys, in key order. Runs on executors."""
    return _decode_varints(totals.sort_by("shard")["counts"])


def lookup_totals(keys: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Return the total for each of `keys`, which must be the keys the block counted. Runs on executors."""
    return get_distinct_totals(totals)[np.unique(keys, return_inverse=True)[1]]


def _group_by_shard(counts: DataFrame) -> GroupedData:
    """Group by shard, assigning the equally sized shards to partitions round-robin to balance tasks."""
    shard_col = col("shard")
    return counts.repartitionById(
        get_parallelism(counts.sparkSession), shard_col
    ).groupBy(shard_col)


def _encode_varints(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each slice of counts as base-128 varints, since nearly all counts fit in one byte."""
    widths = np.ones(len(counts), np.uint8)
    for bits in range(7, int(counts.max(initial=0)).bit_length(), 7):
        widths += counts >= 1 << bits
    offsets = bounds_from_lengths(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(counts):
        has_more = counts > 0x7F
        data[positions] = counts.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    return binary_array(data, offsets[bounds])


def _decode_varints(column: pa.ChunkedArray) -> np.ndarray:
    data = Texts.of(column).data
    positions = np.flatnonzero(data <= 0x7F)
    counts = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 0x7F)
    while len(pending):
        positions[pending] -= 1
        counts[pending] = (counts[pending] << 7) | (data[positions[pending]] & 0x7F)
        pending = pending[data[positions[pending] - 1] > 0x7F]
    return counts
