"""Byte-level substring deduplication with suffix arrays (Lee et al., 2022).

The suffix array of a whole corpus does not fit in one task, so the text is sharded by content
such that identical substrings always land in the same shard:

1. Each window of the given length selects a substring as its *anchor* (minimizer), based only on
   its content. Consecutive windows with the same anchor form a *passage*.
2. Anchors are counted over the corpus. A window whose anchor is unique cannot be repeated.
3. The remaining passages are shuffled by anchor and split into shards of bounded size. Identical
   windows are adjacent in a shard's suffix array, with a common prefix of at least the window length.

An anchor with too many passages for one shard, as in boilerplate, is a hot key. To avoid skew, its
windows are instead counted individually by a 64-bit hash, which distributes them over all tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from loadloom.llm.blocks import Block, BlockStore
from loadloom.llm.suffix_array import build_permuted_lcp_array, build_suffix_array
from loadloom.llm.tally import COUNTS, ShardedCounter, lookup_totals
from loadloom.llm.texts import (
    SPANS_TYPE,
    Texts,
    mark_run_starts,
    spans_to_mask,
    expand_ranges,
    find_runs,
    span_lists,
)
from loadloom.session import materialize, get_parallelism

_PASSAGES_SCHEMA = "block long, anchor long, passage binary, places array<long>"
_REPEATS_SCHEMA = "block long, start long, end long"
_RESULT_SCHEMA = (
    f"doc_id long, kept binary, n_bytes long, n_removed long, spans {SPANS_TYPE}"
)

# An anchor hash collision only causes a passage to be shuffled unnecessarily.
_ANCHOR_KEY_BYTES = 4
_WINDOW_BATCH_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    length: int = 200,
    shard_bytes: int = 2**21,
    crowded_above: int = 4096,
) -> DataFrame:
    """Remove every sequence of `length` UTF-8 bytes that occurs more than once in the corpus.

    Duplicates are detected on the original input and all occurrences are removed, including
    overlapping ones within a document. Matches never cross document boundaries. `shard_bytes` and
    `crowded_above` (the maximum passages per anchor in a shard) bound task memory and do not
    affect the result.

    Returns one row per input row: `doc_id`, the `kept` bytes (removal may split a character),
    `n_bytes`, `n_removed` and the maximal removed `spans` (byte offsets, end exclusive).

    Null texts are returned empty, and texts shorter than `length` are unchanged. IDs are passed
    through, so they may be null or duplicated; bytes in duplicate rows count as repeats. Other
    columns are ignored.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    search = _RepeatSearch(length, shard_bytes, crowded_above)
    blocks = BlockStore.store(docs)

    anchor_counter = ShardedCounter.sized_for(
        2 * blocks.n_bytes // search.choices, _ANCHOR_KEY_BYTES
    )
    anchor_counts_df = blocks.apply(
        partial(search.count_anchors, anchor_counter), COUNTS
    )
    anchor_totals_df = materialize(anchor_counter.totals(anchor_counts_df))

    candidates_df = blocks.apply(
        partial(search.passages, 2, crowded_above), _PASSAGES_SCHEMA, anchor_totals_df
    )
    partitioned_df = candidates_df.repartition(
        get_parallelism(docs.sparkSession), "anchor"
    )
    repeats_df = partitioned_df.sortWithinPartitions("anchor").mapInArrow(
        search.find_repeats, _REPEATS_SCHEMA
    )

    select_hot_passages = partial(search.passages, crowded_above + 1, math.inf)
    hot_by_block = materialize(
        blocks.apply(select_hot_passages, _PASSAGES_SCHEMA, anchor_totals_df)
    ).groupBy("block")
    window_counter = ShardedCounter.sized_for(blocks.n_bytes)
    totals_df = window_counter.totals(
        hot_by_block.applyInArrow(
            lambda rows: search.count(window_counter, rows), COUNTS
        )
    )
    hot_repeats_df = hot_by_block.cogroup(totals_df.groupBy("block")).applyInArrow(
        lambda rows, block_totals: search.counted_repeats(rows, block_totals),
        _REPEATS_SCHEMA,
    )
    return blocks.apply(
        _remove_repeats, _RESULT_SCHEMA, repeats_df.union(hot_repeats_df)
    )


@dataclass(frozen=True)
class _Passages:
    """The distinct passages of a block, each with its anchor hash and all its start offsets."""

    contents: list[bytes]
    anchors: np.ndarray
    places: list[list[int]]


@dataclass(frozen=True)
class _RepeatSearch:
    length: int
    shard_bytes: int
    crowded_above: int

    @property
    def anchor_length(self) -> int:
        """Anchor size in bytes: long enough to be selective, short enough for many windows to share."""
        return max(self.length // 4, 1)

    @property
    def choices(self) -> int:
        return self.length - self.anchor_length + 1

    def count_anchors(self, counter: ShardedCounter, block: Block) -> pa.Table:
        """Count a block's anchors, at most twice per passage since its copies are shuffled as one row."""
        passages = self._passages(block.texts)
        is_duplicated = np.array([len(starts) > 1 for starts in passages.places], bool)
        return counter.count(
            block.number, np.append(passages.anchors, passages.anchors[is_duplicated])
        )

    def passages(
        self, min_count: int, max_count: float, block: Block, anchor_totals: pa.Table
    ) -> pa.Table:
        """Return the block's passages with an anchor total from `min_count` to `max_count`, inclusive."""
        passages = self._passages(block.texts)
        totals = lookup_totals(passages.anchors, anchor_totals)
        in_range = (min_count <= totals) & (totals <= max_count)
        return pa.table(
            {
                "block": np.full(in_range.sum(), block.number),
                "anchor": passages.anchors[in_range].view(np.int64),
                "passage": pa.array(compress(passages.contents, in_range), pa.binary()),
                "places": pa.array(
                    compress(passages.places, in_range), pa.list_(pa.int64())
                ),
            }
        )

    def find_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans in each shard. Input must be sorted by anchor.

        Passages are deduplicated before the suffix array is built.
        """
        for shard in self._shards(batches):
            encoded = shard["passage"].dictionary_encode()
            passages = Texts.of(encoded.dictionary)
            row_to_passage = encoded.indices.to_numpy()
            passage_counts = np.bincount(
                row_to_passage, pc.list_value_length(shard["places"])
            )
            repeat_starts = self._repeated_windows(passages, passage_counts)
            yield pa.record_batch(
                self._at_all_places(shard, passages, row_to_passage, repeat_starts)
            )

    def count(self, counter: ShardedCounter, hot_rows: pa.Table) -> pa.Table:
        hashes = self._window_hashes(Texts.of(hot_rows["passage"]))
        return counter.count(hot_rows["block"][0].as_py(), hashes)

    def counted_repeats(self, hot_rows: pa.Table, totals: pa.Table) -> pa.Table:
        passages = Texts.of(hot_rows["passage"])
        window_starts, row_indices = self._windows(passages)
        passage_counts = pc.list_value_length(hot_rows["places"]).to_numpy()[
            row_indices
        ]
        repeat_starts = window_starts[
            passage_counts * lookup_totals(self._window_hashes(passages), totals) > 1
        ]
        return pa.table(
            self._at_all_places(
                hot_rows, passages, np.arange(len(hot_rows)), repeat_starts
            )
        )

    def _passages(self, texts: Texts) -> _Passages:
        data = texts.data.tobytes() + bytes(8)
        starts_by_passage: dict[bytes, list[int]] = {}
        anchors, anchor_length = [], self.anchor_length
        for text_start, text_end in pairwise(texts.bounds.tolist()):
            stop = text_end - self.length + 1
            for batch_start in range(text_start, stop, _WINDOW_BATCH_SIZE):
                n_windows = min(stop - batch_start, _WINDOW_BATCH_SIZE)
                for start, end, anchor_start in self._cut_passages(
                    data, batch_start, n_windows
                ):
                    starts = starts_by_passage.setdefault(data[start:end], [])
                    if not starts:
                        anchors.append(
                            data[anchor_start : anchor_start + anchor_length]
                        )
                    starts.append(start)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, anchors), np.uint64)
        return _Passages(
            list(starts_by_passage), hashes, list(starts_by_passage.values())
        )

    def _cut_passages(
        self, data: bytes, batch_start: int, n_windows: int
    ) -> Iterator[tuple[int, int, int]]:
        """Group consecutive windows into passages and return their start, end and anchor offsets.

        A window's anchor is the leftmost candidate whose leading bytes have the minimum hash.
        """
        n_candidates = n_windows + self.choices - 1
        unused_bits = np.uint64(8 * max(8 - self.anchor_length, 0))
        min_hashes = (
            np.ndarray(n_candidates, "<u8", data, batch_start, (1,)) << unused_bits
        ) * _HASH_MULTIPLIER
        min_hashes &= ~_POSITION_MASK
        min_hashes |= np.arange(n_candidates, dtype=np.uint64)
        while len(min_hashes) > n_windows:
            step = min(n_candidates - len(min_hashes) + 1, len(min_hashes) - n_windows)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        starts = np.flatnonzero(mark_run_starts(min_hashes))
        anchor_starts = (min_hashes[starts] & _POSITION_MASK).astype(np.int64)
        ends = np.append(starts[1:], n_windows) + self.length - 1
        return zip(
            *(
                (batch_start + offsets).tolist()
                for offsets in (starts, ends, anchor_starts)
            )
        )

    def _shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split passages sorted by anchor into shards, keeping each anchor in a single shard."""
        remainder = []
        for batch in batches:
            rows = pa.concat_batches([*remainder, batch])
            group_starts = np.flatnonzero(mark_run_starts(rows["anchor"].to_numpy()))
            shard_ids = (
                Texts.of(rows["passage"]).bounds[group_starts] // self.shard_bytes
            )
            shard_starts = group_starts[mark_run_starts(shard_ids)]
            yield from (rows[start:stop] for start, stop in pairwise(shard_starts))
            remainder = [rows[start:] for start in shard_starts[-1:]]
        yield from remainder

    def _windows(self, passages: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and passage index of every window contained in a passage."""
        counts = np.diff(passages.bounds) - self.length + 1
        return expand_ranges(passages.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def _window_hashes(self, passages: Texts) -> np.ndarray:
        data = passages.data.tobytes()
        starts = self._windows(passages)[0]
        windows = (data[start : start + self.length] for start in memoryview(starts))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, windows), np.uint64)

    def _repeated_windows(
        self, passages: Texts, passage_counts: np.ndarray
    ) -> np.ndarray:
        """Return the starts of windows that occur more than once, weighted by `passage_counts`."""
        suffixes = build_suffix_array(passages.data)
        matches_previous = (
            build_permuted_lcp_array(passages.data, suffixes) >= self.length
        )
        group_ids = np.empty(len(suffixes), np.int32)
        group_ids[suffixes] = np.cumsum(~matches_previous[suffixes], dtype=np.int32)
        window_starts, passage_indices = self._windows(passages)
        occurrences = np.bincount(
            group_ids[window_starts], passage_counts[passage_indices]
        )
        return window_starts[occurrences[group_ids[window_starts]] > 1]

    def _at_all_places(
        self,
        rows: pa.Table,
        passages: Texts,
        row_to_passage: np.ndarray,
        repeat_starts: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Map repeated windows to block-relative spans for every occurrence of their passages."""
        is_repeated = np.zeros(len(passages.data), bool)
        is_repeated[repeat_starts] = True
        run_starts, run_ends = find_runs(is_repeated, passages.bounds)
        run_offsets = np.searchsorted(run_starts, passages.bounds)

        row_indices = pc.list_parent_indices(rows["places"]).to_numpy()
        passage_indices = row_to_passage[row_indices]
        n_runs = np.diff(run_offsets)[passage_indices]
        run_indices = expand_ranges(run_offsets[passage_indices], n_runs)
        shifts = (
            pc.list_flatten(rows["places"]).to_numpy()
            - passages.bounds[passage_indices]
        )
        return {
            "block": rows["block"].to_numpy()[row_indices].repeat(n_runs),
            "start": run_starts[run_indices] + shifts.repeat(n_runs),
            "end": run_ends[run_indices] + shifts.repeat(n_runs) + self.length - 1,
        }


def _remove_repeats(block: Block, repeats: pa.Table) -> pa.Table:
    texts = block.texts
    is_removed = spans_to_mask(
        repeats["start"].to_numpy(), repeats["end"].to_numpy(), len(texts.data)
    )
    starts, ends = find_runs(is_removed, texts.bounds)
    deduped_texts = texts.without(starts, ends)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "kept": deduped_texts.to_arrow(),
            "n_bytes": np.diff(texts.bounds),
            "n_removed": np.diff(texts.bounds - deduped_texts.bounds),
            "spans": span_lists(starts, ends, texts.bounds),
        }
    )
