"""Corpus storage in size-bounded blocks, for operators that make multiple passes over the text.

Blocks are written once, to a table bucketed by block. Intermediate results are shuffled to match
that bucketing, so the text itself is never shuffled, and a retried task reads exactly the same
block as the failed attempt.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from loadloom.errors import require_columns
from loadloom.llm import storage
from loadloom.llm.documents import text_or_empty
from loadloom.llm.texts import Texts, bounds_from_lengths, iter_slices
from loadloom.sources import filesystem

# Target block size in bytes. Documents are never split, so the last one may exceed the limit.
BLOCK_BYTES_SETTING = "spark.loadloom.textBlockBytes"
BLOCK_BYTES = 8 * 2**20
# Per-row overhead, so that empty documents also count towards the block size.
_ROW_BYTES = 64
_SCHEMA = "block long, row long, doc_id long, text binary, n_bytes long, n_words long"
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class Block:
    """The documents in one block, in deterministic order."""

    number: int
    doc_ids: pa.ChunkedArray
    texts: Texts

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        rows = rows.sort_by("row")
        return cls(rows["block"][0].as_py(), rows["doc_id"], Texts.of(rows["text"]))


@dataclass(frozen=True)
class BlockStore:
    """A corpus stored as blocks. Each row is a separate document, regardless of its id."""

    table: DataFrame
    n_bytes: int
    n_words: int

    @classmethod
    def store(cls, docs: DataFrame, folder: str | None = None) -> Self:
        """Write blocks to an empty folder, defaulting to an application-scoped scratch folder."""
        require_columns(docs, "doc_id", "text")
        spark = docs.sparkSession
        block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(BLOCK_BYTES)))
        folder = folder or storage.create_scratch_folder(spark)
        buckets = storage.default_buckets(spark)
        storage.require_empty(spark, folder)
        filesystem.create_folder(spark, folder)
        texts = docs.select(
            col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
        with _temporary_table(spark, folder, buckets) as table_name:
            texts.mapInArrow(
                partial(_assign_blocks, block_bytes), _SCHEMA
            ).write.insertInto(table_name)
            n_bytes, n_words = (
                spark.table(table_name).agg(F.sum("n_bytes"), F.sum("n_words")).first()
            )
        layout = {"buckets": buckets, "n_bytes": n_bytes or 0, "n_words": n_words or 0}
        filesystem.write_json(spark, filesystem.join_path(folder, _LAYOUT_FILE), layout)
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        layout = filesystem.read_json(spark, filesystem.join_path(folder, _LAYOUT_FILE))
        with _temporary_table(spark, folder, layout["buckets"]) as table_name:
            table = spark.table(table_name).drop("n_bytes", "n_words")
        return cls(table, layout["n_bytes"], layout["n_words"])

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Call `func` with each `Block` and the rows of each side input that match on `block`."""
        blocks = self.table.groupBy("block")
        if not side_inputs:
            return blocks.applyInArrow(lambda rows: func(Block.of(rows)), schema)

        side_cols = [f"side_{i}" for i in range(len(side_inputs))]
        nested = [
            df.select("block", struct("*").alias(name))
            for df, name in zip(side_inputs, side_cols)
        ]
        unioned = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), nested
        )

        def apply_to_cogroup(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            side_arrays = (
                side_rows[name].combine_chunks().drop_null() for name in side_cols
            )
            return func(Block.of(rows), *map(pa.Table.from_struct_array, side_arrays))

        return blocks.cogroup(unioned.groupBy("block")).applyInArrow(
            apply_to_cogroup, schema
        )


@contextmanager
def _temporary_table(spark: SparkSession, folder: str, buckets: int) -> Iterator[str]:
    """Temporarily register the folder as a table. DataFrames read from it stay valid after exit."""
    table_name = storage.register_bucketed_table(
        spark, folder, _SCHEMA, "block", buckets
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _assign_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_block = TaskContext.get().partitionId() << 32
    batch_offset = 0
    for batch in batches:
        n_bytes = np.diff(Texts.of(batch["text"]).bounds)
        n_words = [
            Texts.of(chunk).count_words() for chunk in iter_slices(batch["text"])
        ]
        offsets = batch_offset + bounds_from_lengths(n_bytes + _ROW_BYTES)
        batch_offset = offsets[-1]
        yield pa.record_batch(
            {
                "block": first_block + offsets[:-1] // block_bytes,
                "row": offsets[:-1],
                "doc_id": batch["doc_id"],
                "text": batch["text"],
                "n_bytes": n_bytes,
                "n_words": np.concatenate(n_words),
            }
        )
