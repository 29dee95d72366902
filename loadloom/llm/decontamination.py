"""Benchmark contamination detection using word-level approximate matching.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle, every
occurrence contains at least one piece unchanged. Only the regions around these exact hits are
verified, using the bit-parallel edit distance algorithm of Myers (1999).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from loadloom.errors import require_columns
from loadloom.llm.documents import document_key, key_documents, text_or_empty
from loadloom.llm.texts import Texts, Words, iter_slices, expand_ranges
from loadloom.session import materialize

# RE2 patterns for non-ASCII punctuation and whitespace, and for scripts written without spaces.
_OTHER_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_WORD_BYTE_TABLE = bytes(
    byte > 0x7F or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.2,
    max_broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Add a `matches` column listing the benchmark items (`item_id`, `text`) in each document.

    An item of n words matches if some passage is within floor(`error_rate` * n) word insertions,
    deletions or substitutions of it. Words are case-insensitive runs of letters and digits; in
    scripts without spaces, each character is a word. `matches` is a sorted array of each matching
    `item_id` and its minimum `distance`, and overwrites any existing column of that name.

    A benchmark of up to `max_broadcast_bytes` is broadcast to every task, so the documents are not
    shuffled. A larger one is searched in chunks of that size, with the same result.

    Null or empty documents and items never match. Ids are only passed through, so they may be null
    or duplicated. Duplicate items are listed once; duplicate documents each keep their own row.
    """
    require_columns(docs, "doc_id", "text")
    require_columns(benchmark, "item_id", "text")
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(
        "item_id", make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    chunks = _split_by_size(items, max_broadcast_bytes)
    if len(chunks) == 1:
        return docs.withColumn("matches", _find_matches(items, error_rate))

    hits = (
        materialize(
            docs.select(
                document_key(), explode(_find_matches(chunk, error_rate)).alias("hit")
            )
        )
        for chunk in chunks
    )
    hits_by_key = (
        reduce(DataFrame.union, hits)
        .groupBy("key")
        .agg(collect_set("hit").alias("hits"))
    )
    document = col("document").withField(
        "matches", sort_array(coalesce("hits", array()))
    )
    joined = key_documents(docs).join(hits_by_key, "key", "left")
    return joined.select(document.alias("document")).select("document.*")


def decontaminate(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Return the rows with no `find_contamination` matches, with their columns unchanged."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("document"))
    annotated = find_contamination(wrapped, benchmark, **settings)
    return annotated.filter(F.size("matches") == 0).select("document.*")


def min_substring_edit_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    The bit vectors `vp` and `vn` hold the positive and negative vertical deltas of one column of
    the dynamic programming table; `hp` and `hn` hold the horizontal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        min_distance = min(min_distance, distance)
        vp = ((hn << 1) | ~(diagonal_zero | (hp << 1))) & full_mask
        vn = (hp << 1) & diagonal_zero & full_mask
    return min_distance


def _split_by_size(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition items into chunks that exceed `max_bytes` by at most their largest item."""
    size = octet_length(to_json(struct("item_id", "text")))
    n_chunks = 1
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), lit(n_chunks))
        chunk_sizes = items.groupBy(chunk_id).agg(
            (F.sum(size) - F.max(size)).alias("size")
        )
        if chunk_sizes.filter(col("size") > max_bytes).isEmpty():
            return [items.filter(chunk_id == i) for i in range(n_chunks)]
        n_chunks *= 2


def _find_matches(items: DataFrame, error_rate: float) -> Column:
    matcher = _Matcher.of(items.toArrow(), error_rate)
    id_type = items.schema["item_id"].dataType.simpleString()

    @arrow_udf(f"array<struct<item_id: {id_type}, distance: int>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([matcher.search(chunk) for chunk in iter_slices(texts)])

    return sort_array(array_distinct(search(make_valid_utf8(text_or_empty()))))


def _tokenize_normalized(column: pa.Array | pa.ChunkedArray) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(column), _OTHER_SEPARATORS, " "
    )
    texts = Texts.of(pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 "))
    return texts.words(
        np.frombuffer(texts.data.tobytes().translate(_WORD_BYTE_TABLE), bool)
    )


@dataclass(frozen=True)
class _PieceIndex:
    """An index of equal-length pieces, sorted by hash, with each piece's item and word offset."""

    length: int
    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    # Bitmap prefilter on the low hash bits, which lets nearly all windows skip the binary search.
    sieve: np.ndarray

    @classmethod
    def of(
        cls, words: Words, length: int, items: np.ndarray, offsets: np.ndarray
    ) -> Self:
        hashes = words.window_hashes(length)[words.bounds[items] + offsets].view(
            np.int64
        )
        prefilter = np.zeros(16 << len(hashes).bit_length(), bool)
        prefilter[hashes & (len(prefilter) - 1)] = True
        order = np.argsort(hashes)
        return cls(length, hashes[order], items[order], offsets[order], prefilter)

    def hits(self, words: Words) -> np.ndarray:
        """Return one row per exact hit: text index, item index and the item's implied start word."""
        hashes = words.window_hashes(self.length).view(np.int64)
        starts = np.flatnonzero(self.sieve[hashes & (len(self.sieve) - 1)])
        left, right = (
            self.hashes.searchsorted(hashes[starts], side) for side in ("left", "right")
        )
        piece_idx, starts = expand_ranges(left, right - left), np.repeat(
            starts, right - left
        )
        text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
        hits = np.column_stack(
            [text_idx, self.items[piece_idx], starts - self.offsets[piece_idx]]
        )
        return hits[starts + self.length <= words.bounds[text_idx + 1]]


@dataclass(frozen=True)
class _Matcher:
    ids: pa.Array
    words: Words
    budgets: np.ndarray
    pieces: list[_PieceIndex]

    @classmethod
    def of(cls, items: pa.Table, error_rate: float) -> Self:
        words = _tokenize_normalized(items["text"])
        n_words = np.diff(words.bounds)
        max_edits = np.floor(error_rate * n_words).astype(np.int64)
        n_pieces = np.minimum(max_edits + 1, n_words)
        item_idx = np.repeat(np.arange(len(n_words)), n_pieces)
        piece_idx = expand_ranges(0, n_pieces)
        offsets, ends = (
            (piece_idx + shift) * n_words[item_idx] // n_pieces[item_idx]
            for shift in (0, 1)
        )
        lengths = ends - offsets
        pieces = [
            _PieceIndex.of(
                words, length, item_idx[lengths == length], offsets[lengths == length]
            )
            for length in np.unique(lengths).tolist()
        ]
        return cls(items["item_id"].combine_chunks(), words, max_edits, pieces)

    def search(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_normalized(texts)
        min_distances: dict[tuple[int, int], int] = {}
        for text_idx, item_idx, start, stop in self._regions(words):
            pattern = self.words.hashes[
                self.words.bounds[item_idx] : self.words.bounds[item_idx + 1]
            ]
            distance = min_substring_edit_distance(
                pattern.tolist(), words.hashes[start:stop].tolist()
            )
            if distance <= min_distances.get(
                (text_idx, item_idx), self.budgets[item_idx]
            ):
                min_distances[text_idx, item_idx] = distance
        text_idx, item_idx = np.array(list(min_distances), np.int64).reshape(-1, 2).T
        fields = [self.ids.take(item_idx), pa.array(min_distances.values(), pa.int32())]
        match_offsets = pa.array(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), pa.int32()
        )
        matches = pa.StructArray.from_arrays(fields, ["item_id", "distance"])
        return pa.ListArray.from_arrays(match_offsets, matches)

    def _regions(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Return candidate regions as (text index, item index, start, stop), merging overlaps."""
        hits = np.vstack(
            [np.empty((0, 3), np.int64), *(index.hits(words) for index in self.pieces)]
        )
        text_idx, item_idx, item_start = hits[np.lexsort(hits.T[::-1])].T
        max_edits = self.budgets[item_idx]
        n_words = self.words.bounds[item_idx + 1] - self.words.bounds[item_idx]
        start = np.maximum(item_start - max_edits, words.bounds[text_idx])
        stop = np.minimum(item_start + n_words + max_edits, words.bounds[text_idx + 1])
        new_region = np.ones(len(hits), bool)
        new_region[1:] = (
            (text_idx[1:] != text_idx[:-1])
            | (item_idx[1:] != item_idx[:-1])
            | (start[1:] > stop[:-1])
        )
        return zip(
            text_idx[new_region],
            item_idx[new_region],
            start[new_region],
            stop[np.roll(new_region, -1)],
        )
