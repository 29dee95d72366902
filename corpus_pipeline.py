"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from loadloom.llm import decontamination, line_dedup, mixing, simhash, tables
from loadloom.llm.documents import strip
from loadloom.llm.quality import QualityClassifier
from loadloom.llm.queries import SOURCE_WEIGHTS
from loadloom.session import build_session
from loadloom.sources import filesystem
from loadloom.sources.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`.

    Null text is treated as empty. If there are no usable labels, all documents are kept.
    """
    return QualityClassifier.fit(
        docs, tables.load_training_labels(spark, sf_dir)
    ).keep_good(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long or frequent line sequences, keeping the first occurrence.

    A sequence qualifies if it has at least three lines or 20 words, or appears in at least ten
    input documents. `n_chars` is recomputed for modified texts. Documents left blank by
    deduplication are dropped, while those that were already null or blank are unchanged.
    """
    metadata = struct("*").withField("text", lit(""))
    nested_df = docs.select("doc_id", "text", metadata.alias("document"))
    text = col("text")
    has_removed_lines = col("n_removed") > 0
    document = col("document").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        n_chars = when(has_removed_lines, length).otherwise(col("document.n_chars"))
        document = document.withField("n_chars", n_chars)
    deduped_df = line_dedup.remove_repeated_lines(nested_df).filter(
        ~has_removed_lines | (strip(text) != "")
    )
    return deduped_df.select(document.alias("document")).select("document.*")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each SimHash group.

    Duplicate rows fall into the same group, as do all null and empty texts.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Null texts are kept."""
    return decontamination.decontaminate(docs, tables.benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks and sample shards, assigning source weights 5, 2, 1 round-robin.

    Returns one row per sampled block. A null source is treated as its own source, and documents
    with no words produce no output.
    """
    return mixing.mix_sources(
        docs, mixing.round_robin_weights(*SOURCE_WEIGHTS)
    ).blocks()


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    output_dir: str | None = None,
    resume: bool = False
) -> DataFrame:
    """Run the pipeline on `documents`, writing each stage's output by name and reading it back.

    `reports/stages.json` records the completed stages and their row counts. With `resume`, stages
    already recorded in `output_dir` are skipped; the input must not have changed.
    """
    workspace = Workspace.open(spark, output_dir)
    report_path = workspace.path("reports", "stages.json")
    completed_stages = {}
    if resume and filesystem.exists(spark, report_path):
        completed_stages = filesystem.read_json(spark, report_path)
    workspace.report("stages", completed_stages)

    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        if name in completed_stages:
            docs = spark.read.parquet(workspace.path(name))
        else:
            docs = workspace.write_table(name, stage(spark, docs, sf_dir))
            completed_stages[name] = docs.count()
            workspace.report("stages", completed_stages)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder for the stages' tables")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.data, output_dir=args.output, resume=args.resume)


if __name__ == "__main__":
    main()
