"""Inverted index that maps trigrams to the documents containing them."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    try_element_at,
)

from loadloom.errors import ModelNotFoundError
from loadloom.llm import storage
from loadloom.llm.blocks import Block, BlockStore
from loadloom.llm.texts import bounds_from_start_mask, mark_run_starts
from loadloom.llm.trigram_query import AllOf, Query, iter_trigrams
from loadloom.sources import filesystem

_POSTINGS_SCHEMA = "block long, trigram int, rows array<int>"
# Parquet's delta encoding stores ascending row numbers in about one byte each.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
# Written last as a completion marker: an index with incomplete postings would silently miss matches.
_SUMMARY_FILE = "index.json"


@dataclass(frozen=True)
class TrigramIndex:
    """Stored documents and their posting lists (`rows`), keyed by block and trigram.

    Posting lists are partitioned by block, so they stay short even for a trigram that occurs in
    every document. Queries intersect them block by block. The index is reusable across searches.
    """

    blocks: BlockStore
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> Self:
        """Build the index in `folder`, which must be empty.

        Defaults to a scratch folder that lasts for the lifetime of the application. The folder
        also stores a copy of the texts, used to verify candidate matches.
        """
        spark = docs.sparkSession
        folder = folder or storage.create_scratch_folder(spark)
        storage.require_empty(spark, folder)
        blocks = BlockStore.store(docs, filesystem.join_path(folder, "blocks"))
        writer = blocks.apply(_build_postings, _POSTINGS_SCHEMA).write.options(
            **_DELTA_ENCODING_OPTIONS
        )
        writer.parquet(filesystem.join_path(folder, "postings"), compression="zstd")
        summary = {"n_bytes": blocks.n_bytes}
        filesystem.write_json(
            spark, filesystem.join_path(folder, _SUMMARY_FILE), summary
        )
        return cls(blocks, _read_postings(spark, folder))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a previously built index so it can be searched with new rules."""
        if not filesystem.exists(spark, filesystem.join_path(folder, _SUMMARY_FILE)):
            raise ModelNotFoundError(f"{folder} holds no finished trigram index")
        blocks = BlockStore.load(spark, filesystem.join_path(folder, "blocks"))
        return cls(blocks, _read_postings(spark, folder))

    def candidates(self, queries: Mapping[str, Query]) -> DataFrame:
        """Return each `block` with a `rows` map from query name to matching row numbers.

        Reads only the postings for the queried trigrams. Each query must contain at least one trigram.
        """
        trigram_codes = {
            _encode_trigram(trigram)
            for query in queries.values()
            for trigram in iter_trigrams(query)
        }
        postings_df = self.postings.filter(col("trigram").isin(sorted(trigram_codes)))
        posting_lists = map_from_entries(collect_list(struct("trigram", "rows")))
        query_names = lit(list(queries)).cast("array<string>")
        candidate_rows = array(*map(_matching_rows, queries.values())).cast(
            "array<array<int>>"
        )
        block_postings_df = postings_df.groupBy("block").agg(
            posting_lists.alias("lists")
        )
        return block_postings_df.select(
            "block", map_from_arrays(query_names, candidate_rows).alias("rows")
        )


def _read_postings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_POSTINGS_SCHEMA).parquet(
        filesystem.join_path(folder, "postings")
    )


def _encode_trigram(trigram: bytes) -> int:
    return int.from_bytes(trigram, "little")


def _matching_rows(query: Query) -> Column:
    if isinstance(query, bytes):
        return coalesce(try_element_at("lists", lit(_encode_trigram(query))), array())
    subquery_rows = [_matching_rows(subquery) for subquery in query.parts]
    if isinstance(query, AllOf):
        return reduce(array_intersect, subquery_rows)
    return array_distinct(concat(*subquery_rows))


def _build_postings(block: Block) -> pa.Table:
    padded_bytes = block.texts.data.tobytes().lower() + bytes(4)
    byte_windows = np.ndarray(len(padded_bytes) - 3, "<u4", padded_bytes, strides=(1,))
    entries = []
    for row, (start, end) in enumerate(pairwise(block.texts.bounds.tolist())):
        trigrams = np.sort(byte_windows[start : max(end - 2, start)] & 0xFFFFFF)
        entries.append(trigrams[mark_run_starts(trigrams)].astype(np.int64) << 32 | row)
    entries = np.sort(np.concatenate(entries))
    trigrams = (entries >> 32).astype(np.int32)
    rows = entries.astype(np.int32)
    bounds = bounds_from_start_mask(mark_run_starts(trigrams))
    return pa.table(
        {
            "block": np.full(len(bounds) - 1, block.number),
            "trigram": trigrams[bounds[:-1]],
            "rows": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows),
        }
    )
