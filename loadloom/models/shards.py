"""Numeric rows cached on the executors as small matrices, for iterative algorithms.

A row's shard and its sort order within the shard depend only on its id and the table's row count.
Training is therefore deterministic across clusters and file layouts, and a shard lost to an
executor failure is recomputed exactly.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    flatten,
    floor,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

# Shards stay small until there are enough to saturate one machine, then grow to the maximum size.
_SMALL_SHARD_ROWS = 1024
_ENOUGH_SHARDS = 16
MAX_SHARD_ROWS = 32_768
MAX_TASK_SHARDS = 16
# Above this task count, partial sums are reduced in a shuffle before being collected to the driver.
MAX_FETCHED_SUMS = 64

ShardFunction = Callable[[int, np.ndarray], np.ndarray]
ShardGroup = Sequence[tuple[int, np.ndarray]]
ShardGroupFunction = Callable[[ShardGroup], Iterable[np.ndarray]]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row. Inverse of `as_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


@dataclass(frozen=True)
class Shards:
    """Cached shard matrices. Summation order is fixed because training amplifies rounding error."""

    matrices: DataFrame
    n_shards: int
    n_tasks: int

    def total(self, shard_fn: ShardFunction) -> np.ndarray:
        """Sum the fixed-length vectors returned by `shard_fn(shard_id, matrix)` in one pass."""
        return self.total_in_groups(lambda group: [shard_fn(*group[0])], 1)

    def total_in_groups(self, group_fn: ShardGroupFunction, size: int) -> np.ndarray:
        """Like `total`, but process the shards in groups of up to `size`.

        `group_fn` takes a sequence of `(shard_id, matrix)` pairs and returns one vector per shard.
        """
        collect_per_shard = self.n_shards <= MAX_FETCHED_SUMS

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = (
                (
                    shard_id.as_py(),
                    flat_matrix.values.to_numpy().reshape(n_rows.as_py(), -1),
                )
                for batch in batches
                for shard_id, n_rows, flat_matrix in zip(*batch.columns, strict=True)
            )
            vectors = [
                vector for group in batched(shards, size) for vector in group_fn(group)
            ]
            if vectors:
                partial_sums = np.stack(
                    vectors if collect_per_shard else [sum(vectors)]
                )
                yield pa.record_batch({"sum": as_vectors(partial_sums)})

        sums_df = self.matrices.mapInArrow(sum_partition, "sum array<double>")
        if self.n_tasks <= MAX_FETCHED_SUMS:
            return as_matrix(sums_df.toArrow()["sum"].combine_chunks()).sum(axis=0)
        sorted_sum = aggregate(
            sort_array(collect_list("col")), lit(0.0), lambda acc, x: acc + x
        )
        totals_df = (
            sums_df.select(posexplode("sum"))
            .groupBy("pos")
            .agg(sorted_sum.alias("sum"))
        )
        return totals_df.toArrow().sort_by("pos")["sum"].to_numpy()


def _count_shards(n_rows: int) -> int:
    n_shards = 1
    while n_rows > n_shards * (
        _SMALL_SHARD_ROWS if n_shards < _ENOUGH_SHARDS else MAX_SHARD_ROWS
    ):
        n_shards *= 2
    return n_shards


def _count_tasks(n_shards: int, n_cores: int) -> int:
    """Return the task count for the fewest full waves of tasks that fit all shards.

    The count is kept low because every pass incurs each task's startup overhead.
    """
    return min(n_shards, n_cores * math.ceil(n_shards / (n_cores * MAX_TASK_SHARDS)))


@contextmanager
def sharded(
    frame: DataFrame, id_col: str, vector: Column, n_rows: int
) -> Iterator[Shards]:
    """Cache the row vectors as shard matrices for the duration of the `with` block.

    Ids must be unique and vectors must contain only non-null doubles.
    """
    n_shards = _count_shards(n_rows)
    n_tasks = _count_tasks(n_shards, frame.sparkSession.sparkContext.defaultParallelism)
    keyed_df = frame.select(
        pmod(xxhash64(id_col), lit(n_shards)).cast("int").alias("shard"),
        struct(id_col, vector.alias("vector")).alias("row"),
    )
    flat_matrix = flatten(sort_array(collect_list("row")).vector)
    partition_id = floor(col("shard") / n_shards * n_tasks).cast("int")
    partitioned_df = keyed_df.withColumn("task", partition_id).repartitionById(
        n_tasks, "task"
    )
    matrices = (
        partitioned_df.groupBy("task", "shard")
        .agg(count("*"), flat_matrix)
        .drop("task")
    )
    matrices = (
        matrices.toDF("shard", "n_rows", "cells")
        .sortWithinPartitions("shard")
        .persist()
    )
    try:
        yield Shards(matrices, n_shards, n_tasks)
    finally:
        matrices.unpersist()
