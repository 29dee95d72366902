"""Predefined reports that run each operator on the `documents` table of a data directory.

Each report returns one row per document. When an operator outputs text, most reports return its
SHA-256 digest instead, so two runs can be compared without storing the corpus twice.
"""

from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
    trim,
)

from loadloom.llm import (
    decontamination,
    line_dedup,
    mixing,
    ngram_model,
    secret_scan,
    simhash,
    storage,
    substring_dedup,
    suffix_dedup,
    tables,
)
from loadloom.llm.documents import collapse_whitespace
from loadloom.llm.exact_dedup import DigestIndex
from loadloom.llm.quality import QualityClassifier
from loadloom.llm.trigram_index import TrigramIndex

SOURCE_WEIGHTS = (5, 2, 1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words changed."""
    docs = tables.documents(spark, data_dir)
    items = tables.benchmark(spark, data_dir)
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        array_min("matches.distance").alias("least_distance"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Select the canonical document of each exact-duplicate group and add it to a digest index."""
    with closing(
        DigestIndex.open(spark, index_dir or storage.create_scratch_folder(spark))
    ) as index:
        return index.add(tables.documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return ngram_model.score_leave_one_out(tables.documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long or frequent line sequences, keeping the first occurrence of each."""
    deduplicated = line_dedup.remove_repeated_lines(tables.documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document in a mix with round-robin source weights 5, 2, 1."""
    weights = mixing.round_robin_weights(*SOURCE_WEIGHTS)
    return mixing.mix_sources(tables.documents(spark, data_dir), weights).usage()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively connected by a SimHash Hamming distance of at most 2."""
    groups = simhash.group_near_duplicates(tables.documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on two thirds of the labels."""
    docs = tables.documents(spark, data_dir)
    classifier = QualityClassifier.fit(
        docs, tables.load_training_labels(spark, data_dir)
    )
    return classifier.score(docs).select(
        "doc_id",
        tables.is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the passwords, keys and tokens in each document."""
    findings = secret_scan.scan_secrets(
        TrigramIndex.build(tables.documents(spark, data_dir))
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word sequences that occur more than once."""
    deduplicated = substring_dedup.remove_repeated_words(
        tables.documents(spark, data_dir)
    )
    digest = sha2(trim(collapse_whitespace("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return suffix_dedup.remove_repeated_bytes(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
