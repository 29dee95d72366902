"""Tests for mixing sources according to target weights."""

import random
import statistics
from collections import Counter
from itertools import cycle

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from loadloom.llm.mixing import (
    mix_sources,
    permute_index,
    weights_by_name,
    weights_by_size,
    round_robin_weights,
)
from tests.llm import brute_force
from tests.llm.corpora import Document, make_documents_df, normalize_rows


@pytest.fixture(scope="module")
def traceable_rows():
    """Return documents in which each word encodes its document ID and position."""
    rng = random.Random(2)
    sizes = [rng.choice([0, 1, 7, 16, 40, 300]) for _ in range(200)]
    texts = (
        " \n".join(f"{doc_id}:{pos}" for pos in range(size))
        for doc_id, size in enumerate(sizes)
    )
    return list(
        map(Document, range(200), texts, cycle(["a", "a", "a", "b", "c", None]))
    )


def test_each_source_meets_target_word_count(odd_docs, odd_rows):
    sizes = Counter()
    for row in odd_rows:
        sizes[row.source] += len(brute_force.words(row.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = brute_force.capped_targets(sizes, weights, sizes.total())

    mix = mix_sources(odd_docs, round_robin_weights(5, 2, 1))
    usage = mix.usage().collect()
    sampled_counts = Counter()
    for row in usage:
        sampled_counts[row.source] += row.taken
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / max(row.source_size, 1)
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert targets["rare"] == 3 * sizes["rare"]
    expected = ((row.doc_id, len(brute_force.words(row.text))) for row in odd_rows)
    assert normalize_rows(row[:2] for row in usage) == normalize_rows(expected)
    assert (
        sum(len(brute_force.words(row.text)) for row in mix.blocks().collect())
        == sampled_counts.total()
    )


def test_targets_for_many_sources_are_correct_across_partitions(spark):
    rng = random.Random(3)
    names = [*sorted(f"host-{rng.getrandbits(60)}" for _ in range(1500)), None]
    sizes = Counter({name: rng.choice([0, 1, 2, 5, 20, 60, 400]) for name in names})
    targets = brute_force.capped_targets(
        sizes, dict(zip(names, cycle([5, 2, 1]))), sizes.total()
    )
    docs = make_documents_df(
        spark, (Document(1, "word " * size, name) for name, size in sizes.items())
    )

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mix = mix_sources(docs, round_robin_weights(5, 2, 1), block_words=16)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    usage = mix.usage().collect()
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert all(abs(row.taken - row.target) <= 0.5 for row in usage)


def test_sources_without_positive_weight_are_excluded(spark):
    sizes = {"small": 16, "large": 64, "negative": 4, "not a number": 4, "unknown": 2}
    docs = make_documents_df(
        spark, (Document(1, "word " * size, name) for name, size in sizes.items())
    )
    source = col("source")
    weight = (
        when(source == "negative", -1.0)
        .when(source == "not a number", float("nan"))
        .when(source != "unknown", weights_by_size(0.5))
    )
    usage_df = (
        mix_sources(docs, weight).usage().filter("taken > 0").select("source", "taken")
    )
    assert normalize_rows(usage_df) == [("large", 60), ("small", 30)]


def test_infinite_weight_is_rejected(spark):
    with pytest.raises(PySparkException, match="weights must be below"):
        mix_sources(
            make_documents_df(spark, [Document(1, "word")]),
            round_robin_weights(float("inf")),
        )


def test_written_shards_match_planned_pieces(spark, traceable_rows, tmp_path):
    weights = weights_by_name({"a": 1, "b": 2, None: 1})
    mix = mix_sources(
        make_documents_df(spark, traceable_rows),
        weights,
        block_words=16,
        shard_blocks=20,
    )
    mix.write(str(tmp_path / "shards"))
    blocks = spark.read.parquet(str(tmp_path / "shards")).collect()

    expected = {}
    for piece in mix.pieces().orderBy("position").collect():
        positions = range(piece.first_word, piece.first_word + piece.n_words)
        words = expected.setdefault((piece.shard, piece.slot), [])
        words += [f"{piece.doc_id}:{pos}" for pos in positions]
    assert {(row.shard, row.slot): row.text.split(" ") for row in blocks} == expected
    assert all(row.n_words == len(expected[row.shard, row.slot]) for row in blocks)
    assert sum(row.n_words < 16 for row in blocks) <= 3 * 3
    assert {row.source for row in blocks} == {"a", "b", None}
    assert max(Counter((row.epoch, row.text) for row in blocks).values()) == 1

    shard_sources = [
        [row.source for row in blocks if row.shard == shard] for shard in range(25)
    ]
    b_counts = [sources.count("b") for sources in shard_sources]
    b_fraction = sum(row.source == "b" for row in blocks) / len(blocks)
    assert all(len(sources) == 20 for sources in shard_sources)
    assert statistics.mean(b_counts) == pytest.approx(20 * b_fraction, abs=1.5)
    assert (
        0.4 < statistics.variance(b_counts) / (20 * b_fraction * (1 - b_fraction)) < 2.5
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, traceable_rows):
    def collect_pieces(rows, seed):
        mix = mix_sources(
            make_documents_df(spark, rows),
            round_robin_weights(1),
            block_words=16,
            seed=seed,
        )
        return normalize_rows(mix.pieces().drop("row"))

    baseline = collect_pieces(traceable_rows, seed=1)
    assert collect_pieces(traceable_rows, seed=2) != baseline
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        assert collect_pieces(traceable_rows[::-1], seed=1) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_indices_are_permuted(spark, size):
    permuted = (
        spark.range(size).select(permute_index(col("id"), lit(size), lit(7))).collect()
    )
    assert sorted(row[0] for row in permuted) == list(range(size))
    assert sum(row[0] == index for index, row in enumerate(permuted)) < 8
