"""Mix corpus sources according to target weights, in blocks of a fixed number of words.

1. Each source's documents are concatenated in random order and split into blocks.
2. Each output shard samples its slot count per source from a multinomial distribution.
3. A source's slots, indexed across all shards, are mapped to its blocks by a per-epoch
   pseudorandom permutation, so blocks are sampled without replacement within an epoch.
4. Slots are joined to blocks on the resulting block index.

Unconstrained sampling would miss a small source's target by a wide margin and could exceed its
epoch limit. Samples beyond a source's target are therefore discarded, and trailing shards fill
any shortfall.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    pmod,
    raise_error,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from loadloom.errors import require_columns
from loadloom.functions.arrays import let
from loadloom.functions.draws import random_bits, uniform
from loadloom.llm.documents import document_key, slice_array, text_or_empty, split_words
from loadloom.operators.hot_keys import count_pieces
from loadloom.session import materialize, get_parallelism

_SHUFFLE_ROUNDS = 48
# Unlike sums of doubles, decimal sums do not depend on summation order.
_WEIGHT_DECIMAL_TYPE = "decimal(38, 18)"
_MAX_WEIGHT = 1e15


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    source = col("source")
    cases = (
        when(source.eqNullSafe(name), float(weight)) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    weight_index = (col("source_number") % len(weights)).cast("int")
    return get(lit([float(weight) for weight in weights]), weight_index)


def weights_by_size(exponent: float) -> Column:
    """Weight each source by its size raised to `exponent`. Below 1, small sources are upsampled."""
    return F.pow("source_size", lit(float(exponent)))


@dataclass(frozen=True)
class Mix:
    """A sampled mix.

    `layout` holds each document's offset within its source; `slots` assigns blocks to shards.
    """

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return each slot's document segments: `n_words` from `first_word`, at `position`."""
        segments = self.layout.select(
            "row", "key.doc_id", "origin", inline(self._pieces())
        )
        assigned = segments.join(self.slots, ["origin", "block"])
        n_words = least("n_words", col("length") - col("position")).alias("n_words")
        columns = (
            "shard",
            "slot",
            "position",
            "origin.source",
            "row",
            "doc_id",
            "first_word",
        )
        return assigned.select(*columns, n_words).filter(col("n_words") > 0)

    def usage(self) -> DataFrame:
        """Return each input row's `size`, source size and `target`, and words sampled (`taken`)."""
        sampled_words = (
            self.pieces().groupBy("row").agg(F.sum("n_words").alias("taken"))
        )
        doc_usage = self.layout.join(sampled_words, "row", "left").fillna(0, "taken")
        return doc_usage.select(
            "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `slot`, with the block's `text` and `doc_ids`."""
        texts = self.docs.select(
            document_key(), text_or_empty().alias("text")
        ).dropDuplicates(["key"])

        def with_text(words: Column, segment: Column) -> Column:
            segment_words = slice_array(
                words,
                segment["first_word"],
                segment["first_word"] + segment["n_words"] - 1,
            )
            return segment.withField("words", array_join(segment_words, " "))

        text_segments = let(
            split_words(col("text")),
            lambda words: transform(
                self._pieces(), lambda segment: with_text(words, segment)
            ),
        )
        segments = self.layout.join(texts, "key").select(
            "origin", "key.doc_id", inline(text_segments)
        )
        sorted_segments = sort_array(
            collect_list(struct("position", "doc_id", "words"))
        )
        by_block = segments.repartition("origin", "block").groupBy("origin", "block")
        packed = by_block.agg(sorted_segments.alias("pieces"))

        length = col("length")
        used_segments = F.filter("pieces", lambda segment: segment["position"] < length)
        full_text = array_join(col("pieces.words"), " ")
        return packed.join(self.slots, ["origin", "block"]).select(
            "shard",
            "slot",
            "origin.source",
            "epoch",
            length.alias("n_words"),
            used_segments["doc_id"].alias("doc_ids"),
            call_function(
                "substring_index", full_text, lit(" "), length.cast("int")
            ).alias("text"),
        )

    def write(self, output_dir: str) -> None:
        """Write the blocks to a new directory, one Parquet file per shard, sorted by slot."""
        by_shard = (
            self.blocks().repartition("shard").sortWithinPartitions("shard", "slot")
        )
        by_shard.write.partitionBy("shard").parquet(output_dir)

    def _pieces(self) -> Column:
        """Split a document in the layout into segments at block boundaries."""
        start = col("offset")
        end = col("offset") + col("size")

        def build_segment(block: Column) -> Column:
            block_start = block * self.block_words
            segment_start = greatest(start, block_start)
            return struct(
                block.alias("block"),
                (segment_start - block_start).alias("position"),
                (segment_start - start).cast("int").alias("first_word"),
                (least(end, block_start + self.block_words) - segment_start)
                .cast("int")
                .alias("n_words"),
            )

        blocks = sequence(
            _div(start, self.block_words), _div(end - 1, self.block_words)
        )
        return when(end > start, transform(blocks, build_segment))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 42,
) -> Mix:
    """Sample a mix of `budget` times the corpus word count, allocated to sources by `weight`.

    `weight` may reference `source`, `source_size` and `source_number` (zero-based, in code point
    order, nulls last). It is rounded to 18 decimal places, and sources without a positive weight
    are excluded.

    Each source's target is capped at `max_epochs` times its size; the excess is redistributed to
    the other sources by weight. Each source contributes its target, rounded to the nearest word.
    Only a source's last block and last slot may be partial. The result depends only on the input
    rows and the seed.

    Null is treated as a regular source. Null or empty texts have size 0 and contribute nothing.
    IDs may be null or duplicated, and duplicate rows count as separate documents. Other columns
    are ignored.
    """
    require_columns(docs, "doc_id", "text", "source")
    if min(block_words, shard_blocks, max_epochs) < 1 or budget < 0:
        raise ValueError(
            "sizes and epochs must be at least 1, and the budget at least 0"
        )
    doc_sizes = docs.select(
        monotonically_increasing_id().alias("row"),
        document_key(),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col("source").cast("string").alias("source")).alias("origin"),
        F.size(split_words(text_or_empty())).cast("long").alias("size"),
    )
    # Split each source's random order into buckets so no single task has to sum a skewed source.
    sort_key = uniform(seed, "document order", "key")
    bucket = floor(sort_key * count_pieces(docs.sparkSession))
    doc_sizes = materialize(doc_sizes).withColumns({"turn": sort_key, "lane": bucket})
    buckets = materialize(
        doc_sizes.groupBy("origin", "lane").agg(F.sum("size").alias("lane_size"))
    )

    source_sizes = buckets.groupBy("origin").agg(
        F.sum("lane_size").alias("source_size")
    )
    targets = _with_targets(_with_weights(source_sizes, weight), budget, max_epochs)
    sources = materialize(_with_quotas(targets, block_words))

    bucket_start = _prefix_sum(
        "lane_size", Window.partitionBy("origin").orderBy("lane")
    )
    buckets = buckets.withColumn("lane_start", bucket_start).join(sources, "origin")
    bucket_window = Window.partitionBy("origin", "lane").orderBy("turn", "key", "row")
    layout = doc_sizes.join(buckets, ["origin", "lane"]).select(
        *("row", "key", "origin", "size", "source_size", "target"),
        (col("lane_start") + _prefix_sum("size", bucket_window)).alias("offset"),
    )
    counts = _draw_shard_counts(sources, shard_blocks, seed)
    counts = counts.repartition(get_parallelism(docs.sparkSession), "shard")
    slots = _fill_slots(counts, block_words, shard_blocks, seed)
    return Mix(docs, materialize(layout), slots, block_words)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a keyed permutation of 0 to `size` - 1.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which supports any size.
    """

    def swap_or_not(current: Column, round_key: Column) -> Column:
        partner = pmod(pmod(round_key, size) - current, size)
        return when(
            xxhash64(round_key, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    round_keys = let(
        key, lambda base_key: transform(rounds, lambda i: xxhash64(base_key, i))
    )
    return aggregate(round_keys, index, swap_or_not)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _prefix_sum(column: Column | str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def _with_prefix_sum(sources: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add the exclusive prefix sum of `value` over range-partitioned sources.

    Each range is summed in its own task. Only the range totals, at most one per shuffle
    partition, are moved to a single partition and broadcast.
    """
    totals = sources.groupBy("range").agg(F.sum(value).alias("total"))
    offsets = totals.select(
        "range", _prefix_sum("total", Window.orderBy("range")).alias(output_col)
    )
    range_window = Window.partitionBy("range").orderBy(asc_nulls_last("source"))
    joined = sources.join(broadcast(offsets), "range")
    return joined.withColumn(
        output_col, col(output_col) + _prefix_sum(value, range_window)
    )


def _with_weights(source_sizes: DataFrame, weight: Column) -> DataFrame:
    """Range-partition the sources and add an index and a weight to each."""
    sources = source_sizes.withColumn("source", col("origin.source"))
    partitioned = sources.repartitionByRange(asc_nulls_last("source"))
    ranges = materialize(partitioned.withColumn("range", spark_partition_id()))
    numbered = _with_prefix_sum(ranges, "source_number", lit(1))
    clamped = greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    overflow_error = raise_error(f"weights must be below {_MAX_WEIGHT:g}")
    decimal_weight = (
        when(clamped < _MAX_WEIGHT, clamped)
        .otherwise(overflow_error)
        .cast(_WEIGHT_DECIMAL_TYPE)
    )
    return materialize(numbered.withColumn("weight", decimal_weight))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no more sources are capped.

    Each iteration runs one aggregation over the sources to update the words per unit of weight.
    """
    weight = col("weight").cast("double")
    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        remaining_words = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight"))).cast("double")
        (next_words_per_weight,) = sources.agg(
            try_divide(remaining_words, uncapped_weight)
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add the slot `quota` needed to meet each source's target, and its global slot offset."""
    size = greatest("source_size", lit(1))
    target_words = F.round("target").cast("long")
    n_blocks = _div(size + block_words - 1, block_words)
    quota = _div(target_words, size) * n_blocks + _div(
        target_words % size + block_words - 1, block_words
    )
    quotas = sources.select(
        *("range", "source", "origin", "source_size", "target"),
        target_words.alias("target_words"),
        n_blocks.alias("n_blocks"),
        quota.alias("quota"),
    )
    return _with_prefix_sum(quotas, "first_ticket", col("quota")).drop(
        "range", "source"
    )


def _draw_shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample each source's slot `count` per `shard`; `before` is its total in earlier shards."""
    spark = sources.sparkSession
    sources = sources.filter(col("quota") > 0)
    n_sources, n_slots = sources.agg(
        count("*"), coalesce(F.sum("quota"), lit(0))
    ).first()

    # Each slot samples a random integer, and each source covers a range as wide as its quota.
    # Binning the integers turns the range join into an equi-join.
    bin_size = max(n_slots // max(count_pieces(spark), n_sources), 1)
    first = col("first_ticket")
    last = col("first_ticket") + col("quota") - 1
    bins = explode(sequence(_div(first, bin_size), _div(last, bin_size)))
    sample = pmod(random_bits(seed, "source of slot", "id"), lit(max(n_slots, 1)))
    samples = spark.range(n_slots).select(
        _div(col("id"), shard_blocks).alias("shard"),
        sample.alias("ticket"),
        _div(sample, bin_size).alias("cell"),
    )
    candidates = samples.join(sources.withColumn("cell", bins), "cell")
    sampled_counts = (
        candidates.filter(col("ticket").between(first, last))
        .groupBy("shard", "origin")
        .count()
    )

    trailing_counts = sources.select(
        lit(math.ceil(n_slots / shard_blocks)), "origin", "quota"
    )
    prior_count = _prefix_sum("count", Window.partitionBy("origin").orderBy("shard"))
    counts = (
        sampled_counts.union(trailing_counts)
        .join(sources, "origin")
        .withColumn("before", prior_count)
    )
    capped_count = least("count", col("quota") - col("before"))
    return counts.withColumn("count", capped_count).filter(col("count") > 0)


def _fill_slots(
    counts: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per slot, with its assigned `block` and the number of words used (`length`).

    A source's partial block comes last in every epoch, so each sample's word offset is known.
    """
    shard_window = Window.partitionBy("shard")
    samples = counts.withColumns(
        {
            "n_slots": F.sum("count").over(shard_window),
            "first_slot": _prefix_sum("count", shard_window.orderBy("origin")),
        }
    ).withColumn("number", explode(sequence(lit(0), col("count") - 1)))

    local_index = col("number")
    size = col("source_size")
    slot_key = random_bits(seed, "slot order", "shard")
    slot_index = permute_index(
        col("first_slot") + local_index, col("n_slots"), slot_key
    )
    sample_index = col("before") + local_index
    n_full_blocks = _div(size, block_words)
    epoch = _div(sample_index, col("n_blocks"))
    index_in_epoch = sample_index % col("n_blocks")
    block = permute_index(
        index_in_epoch, n_full_blocks, random_bits(seed, "block order", "origin", epoch)
    )
    remaining_words = (
        least(size, col("target_words") - epoch * size) - index_in_epoch * block_words
    )
    slots = samples.withColumn("place", slot_index).select(
        # Only the trailing samples that fill the shortfall can overflow a shard.
        (col("shard") + _div(col("place"), shard_blocks)).alias("shard"),
        (col("place") % shard_blocks).alias("slot"),
        "origin",
        epoch.alias("epoch"),
        when(index_in_epoch < n_full_blocks, block)
        .otherwise(index_in_epoch)
        .alias("block"),
        least(remaining_words, lit(block_words)).alias("length"),
    )
    # Force a sort-merge join: Spark uses the pre-explode size estimate and would broadcast slots.
    return slots.hint("merge")
