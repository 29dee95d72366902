"""Exact deduplication against a persistent index of text digests."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from loadloom.errors import require_columns
from loadloom.llm import storage
from loadloom.llm.documents import (
    document_key,
    keep_documents,
    salted_join,
    collapse_whitespace,
    text_or_empty,
)
from loadloom.session import materialize
from loadloom.sources import filesystem

_INDEX_SCHEMA = "digest binary, keep_id long"


@dataclass(frozen=True)
class DigestIndex:
    """An index mapping the SHA-256 digest of every text seen so far to its canonical document id.

    The index is a Parquet table bucketed and sorted by digest. Each batch is shuffled into the same
    buckets for a sort-merge join, so the index is never shuffled or rewritten, and duplicates are
    identified without shuffling any text. Adding a batch is idempotent, including after a failure.
    Concurrent writers are not supported.

    Texts are compared after collapsing each run of whitespace to one space; null counts as empty.
    """

    spark: SparkSession
    folder: str
    table: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, *, buckets: int | None = None
    ) -> Self:
        """Open or create the index in `folder`. An existing index keeps its bucket count."""
        layout_path = filesystem.join_path(folder, "index.json")
        if not filesystem.exists(spark, layout_path):
            layout = {"buckets": buckets or storage.default_buckets(spark)}
            filesystem.write_json(spark, layout_path, layout)
        buckets = filesystem.read_json(spark, layout_path)["buckets"]
        filesystem.create_folder(spark, _digests_path(folder))
        table = storage.register_bucketed_table(
            spark, _digests_path(folder), _INDEX_SCHEMA, "digest", buckets
        )
        return cls(spark, folder, table, buckets)

    def close(self) -> None:
        """Drop the index from the catalog. Its files remain, and results from `add` stay valid."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def compacted(self, folder: str, *, buckets: int | None = None) -> Self:
        """Write a copy with one file per bucket to an empty folder, leaving this index unchanged.

        Each batch adds a file to every bucket, and buckets grow with the corpus. Switch to a
        compacted copy periodically, and increase `buckets` once they become large.
        """
        storage.require_empty(self.spark, folder)
        target = self.open(self.spark, folder, buckets=buckets or self.buckets)
        digests = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            _digests_path(self.folder)
        )
        digests.repartition(target.buckets, "digest").write.insertInto(target.table)
        return target

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return self._merge(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and map each row to the canonical document for its text.

        The canonical document is the one already indexed, or else the one with the smallest id in
        the batch. Returns `doc_id`, `keep_id`, `group_size` (batch rows with this text), `kept` and
        `text_sha256`. Null ids sort last, and only one copy of a duplicated row is kept. An empty
        batch is a no-op. Other columns are ignored.
        """
        return self._decide(docs).drop("key")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """`add` a batch and return its kept rows, with all their columns."""
        return keep_documents(docs, self._decide(docs).filter("kept").select("key"))

    def _merge(self, digests: DataFrame, how: str) -> DataFrame:
        bucketed = digests.repartition(self.buckets, "digest")
        return bucketed.join(self.entries().hint("merge"), "digest", how)

    def _decide(self, docs: DataFrame) -> DataFrame:
        require_columns(docs, "doc_id", "text")
        digest = unhex(sha2(collapse_whitespace(text_or_empty()), 256))
        row_id = struct(document_key(), monotonically_increasing_id().alias("number"))
        digests = materialize(docs.select(digest.alias("digest"), row_id.alias("row")))
        groups = digests.groupBy("digest").agg(
            F.min("row").alias("first"), count("*").alias("size")
        )
        groups = materialize(groups)

        self.unseen(groups).select("digest", "first.key.doc_id").write.insertInto(
            self.table
        )

        joined = salted_join(
            digests, materialize(self._merge(groups, "inner")), "digest", "row"
        )
        doc_id = col("row.key.doc_id")
        return joined.select(
            "row.key",
            doc_id,
            "keep_id",
            col("size").alias("group_size"),
            ((col("row") == col("first")) & doc_id.eqNullSafe(col("keep_id"))).alias(
                "kept"
            ),
            lower(F.hex("digest")).alias("text_sha256"),
        )


def _digests_path(folder: str) -> str:
    return filesystem.join_path(folder, "digests")
