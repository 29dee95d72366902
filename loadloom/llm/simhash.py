"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012)."""

from collections.abc import Iterator, Sequence
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    posexplode,
)

from loadloom.errors import require_columns
from loadloom.llm.components import connected_components
from loadloom.llm.documents import (
    document_key,
    keep_documents,
    salted_join,
    text_or_empty,
)
from loadloom.session import materialize, create_small_dataframe

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_COLUMNS = ["segment", "bucket"]


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row: `doc_id`, `fingerprint` and `component_id`, the smallest ID in
    the group. Fingerprints are deduplicated first, so exact duplicates never generate pairs.

    Null and empty texts have fingerprint 0, which is matched like any other. Null IDs sort last,
    so `component_id` is null only if every ID in the group is null. Rows that share an ID are
    grouped independently by their text. Other columns are ignored.
    """
    fingerprints_df, leaders_df = _fingerprint_and_group(
        docs, shingle_words, max_distance
    )
    grouped_df = salted_join(fingerprints_df, leaders_df, "fingerprint", "key")
    return grouped_df.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per `group_near_duplicates` group, choosing the smallest ID."""
    _, leaders_df = _fingerprint_and_group(docs, shingle_words, max_distance)
    return keep_documents(docs, leaders_df.select(col("leader").alias("key")))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, where each bit is 1 if it is set in over half the shingle hashes.

    ASCII letters are lowercased. Each shingle's words are joined with spaces and hashed with XXH64,
    including duplicate shingles. A text with fewer than `shingle_words` words is a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_or_empty(text).cast("binary"))


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    *,
    max_distance: int = 2,
    segments: int = 2,
    crowded_above: int = 256,
) -> DataFrame:
    """Return each pair `a`, `b` of distinct fingerprints within `max_distance` bits at least once.

    Fingerprints are indexed by segment. Any matching pair is within a smaller Hamming radius in at
    least one segment, so each fingerprint probes a small Hamming ball around each of its segments
    and the candidates are then verified. Hot buckets, with more than `crowded_above` entries, are
    excluded from this join: their probes enumerate flips of the remaining bits and look up full
    fingerprints instead. Both paths bound the work per probe.
    """
    spark = fingerprints_df.sparkSession
    segment_bounds = [
        _FINGERPRINT_BITS * segment_id // segments for segment_id in range(segments + 1)
    ]
    bit_ranges = [range(start, stop) for start, stop in pairwise(segment_bounds)]
    fingerprint_col = col("fingerprint")
    buckets = array(
        *(fingerprint_col.bitwiseAND(_bit_mask(bit_range)) for bit_range in bit_ranges)
    )
    index_df = fingerprints_df.select(
        fingerprint_col, posexplode(buckets).alias(*_BUCKET_COLUMNS)
    )

    # Pigeonhole principle: if every segment exceeded its radius, the total would exceed max_distance.
    probe_masks = [
        (segment_id, mask)
        for segment_id, bit_range in enumerate(bit_ranges)
        for mask in _hamming_ball_masks(
            bit_range, (max_distance - segment_id) // segments
        )
    ]
    probed_bucket = col("bucket").bitwiseXOR(col("flips"))
    probes_df = (
        index_df.join(
            broadcast(
                create_small_dataframe(spark, probe_masks, "segment int, flips long")
            ),
            "segment",
        )
        .filter(probed_bucket <= col("bucket"))
        .select(
            fingerprint_col.alias("a"),
            "segment",
            probed_bucket.alias("bucket"),
            "flips",
        )
    )
    entries_df = index_df.withColumnRenamed("fingerprint", "b")
    is_within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    is_match = is_within_distance & ((col("flips") != 0) | (col("a") < col("b")))

    bucket_sizes_df = index_df.groupBy(*_BUCKET_COLUMNS).count()
    hot_buckets_df = materialize(
        bucket_sizes_df.filter(col("count") > crowded_above).select(*_BUCKET_COLUMNS)
    )
    if hot_buckets_df.isEmpty():
        return (
            probes_df.join(entries_df, _BUCKET_COLUMNS)
            .filter(is_match)
            .select("a", "b")
        )

    candidates_df = probes_df.join(
        entries_df.join(hot_buckets_df, _BUCKET_COLUMNS, "left_anti"), _BUCKET_COLUMNS
    )
    remaining_bit_masks = [
        (segment_id, mask)
        for segment_id, bit_range in enumerate(bit_ranges)
        for mask in _hamming_ball_masks(
            [bit for bit in range(_FINGERPRINT_BITS) if bit not in bit_range],
            max_distance,
        )
    ]
    hot_candidates_df = (
        probes_df.join(hot_buckets_df, _BUCKET_COLUMNS, "left_semi")
        .repartition("a")
        .join(
            broadcast(
                create_small_dataframe(
                    spark, remaining_bit_masks, "segment int, more long"
                )
            ),
            "segment",
        )
        .withColumn("b", col("a").bitwiseXOR(col("flips")).bitwiseXOR(col("more")))
        .join(fingerprints_df.select(fingerprint_col.alias("b")), "b", "left_semi")
    )
    return (
        candidates_df.unionByName(hot_candidates_df.drop("more"))
        .filter(is_match)
        .select("a", "b")
    )


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and the smallest key in each fingerprint's group."""
    require_columns(docs, "doc_id", "text")
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be at least 1 and max_distance at least 0")
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(docs.select(document_key(), fingerprint_col))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )

    components_df = connected_components(
        find_near_duplicate_pairs(distinct_df, max_distance=max_distance)
    )
    matched_df = materialize(
        distinct_df.join(components_df.toDF("fingerprint", "root"), "fingerprint")
    )
    leaders_df = materialize(
        matched_df.groupBy("root").agg(F.min("first").alias("leader"))
    )
    members_df = salted_join(
        matched_df.drop("first"), leaders_df, "root", "fingerprint"
    )
    with_leader_df = distinct_df.join(members_df, "fingerprint", "left")
    return fingerprints_df, with_leader_df.select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    majority_bits = np.packbits(2 * bit_counts > n_shingles, bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def _bit_mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> Iterator[int]:
    """Yield every XOR mask that flips at most `radius` of the given bits."""
    for n_flips in range(radius + 1):
        yield from map(_bit_mask, combinations(bits, n_flips))
