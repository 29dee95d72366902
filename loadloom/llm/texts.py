"""Text batches stored as flat NumPy arrays for processing within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch. Text `i` spans words `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self))

    def window_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the `length` words starting at each word.

        Hashes are invalid where `room()` is less than `length`.
        """
        hashes, hashed_length = self.hashes, 1
        while hashed_length < length:
            step = min(hashed_length, length - hashed_length)
            # Mix in the step to distinguish "a b c", whose halves overlap, from "a b b c".
            combined = hashes * _HASH_MULTIPLIER + np.uint64(step)
            combined[:-step] += hashes[step:]
            combined ^= combined >> np.uint64(32)
            combined *= _MIX_MULTIPLIER
            combined ^= combined >> np.uint64(29)
            hashes = combined
            hashed_length = hashed_length + step
        return hashes


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Text `i` spans bytes `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of a string or binary column, which must not contain nulls."""
        array = column.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def to_arrow(self) -> pa.Array:
        return binary_array(self.data, self.bounds)

    def not_space(self) -> np.ndarray:
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def count_words(self) -> np.ndarray:
        starts, _ = find_runs(self.not_space(), self.bounds)
        return np.diff(np.searchsorted(starts, self.bounds))

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Tokenize into runs of bytes selected by `word_mask`, which defaults to non-whitespace."""
        word_mask = self.not_space() if word_mask is None else word_mask
        starts, ends = find_runs(word_mask, self.bounds)
        words = binary_array(
            self.data[word_mask], bounds_from_lengths(ends - starts)
        ).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return Words(
            starts,
            hashes[words.indices.to_numpy()],
            np.searchsorted(starts, self.bounds),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Return a copy with byte spans removed. Spans must be sorted, disjoint and each within one text."""
        removed_bytes = bounds_from_lengths(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return type(self)(
            self.data[~spans_to_mask(starts, ends, len(self.data))],
            self.bounds - removed_bytes,
        )


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def item_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of positions."""
    bounds = bounds_from_lengths(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def bounds_from_start_mask(start_mask: np.ndarray) -> np.ndarray:
    """Convert a mask of item start positions to item bounds."""
    return np.concatenate((start_mask.nonzero()[0], [len(start_mask)]))


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at `bounds`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by at least one span."""
    coverage = np.zeros(size + 1, np.int32)
    np.add.at(coverage, starts, np.int32(1))
    np.add.at(coverage, ends, np.int32(-1))
    return np.cumsum(coverage, out=coverage)[:-1] > 0


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def span_lists(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Group a batch's sorted spans into one `SPANS_TYPE` list per text, with text-relative offsets."""
    list_offsets = np.searchsorted(starts, bounds)
    text_starts = np.repeat(bounds[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), spans)


def iter_slices(column: pa.Array, slice_bytes: int = 2**20) -> Iterator[pa.Array]:
    """Yield slices of roughly `slice_bytes` bytes from a text column to bound task memory."""
    slice_ids = Texts.of(column).bounds[:-1] // slice_bytes
    for start, stop in pairwise(bounds_from_start_mask(mark_run_starts(slice_ids))):
        yield column[start:stop]
