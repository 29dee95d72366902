"""Suffix array and permuted longest common prefix (PLCP) array construction for a single shard.

The suffix array is built by induced sorting (SA-IS; Nong, Zhang and Chan, 2009). The PLCP array
follows Kärkkäinen, Manzini and Puglisi (2009).

A suffix is S-type if it is smaller than the suffix at the next position, and L-type if it is
larger. A leftmost S-type (LMS) suffix is an S-type suffix preceded by an L-type one.
"""

import numpy as np

from loadloom.llm.texts import (
    bounds_from_start_mask,
    bounds_from_lengths,
    mark_run_starts,
    expand_ranges,
)

_EMPTY = -1
# Limit the slots scanned at a time so the working arrays fit in the CPU cache.
_MAX_CHUNK_SIZE = 2**15
# Smaller chunks are not worth the overhead of vectorization.
_MIN_CHUNK_SIZE = 48


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte string, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.uint16)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def build_permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position, so only the remaining (irreducible) pairs are compared.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    padded = np.append(data, np.zeros(8, np.uint8))
    is_irreducible = (predecessors == 0) | (predecessors == size)
    is_irreducible[:1] = True
    is_irreducible[1:] |= data[:-1] != padded[predecessors[1:] - 1]

    uint64_view = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    match_ends = np.zeros(size, np.int64)
    starts = np.flatnonzero(is_irreducible)
    offsets = starts
    predecessor_offsets = predecessors[starts]
    while len(starts):
        diff_bits = uint64_view[offsets] ^ uint64_view[predecessor_offsets]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(offsets, predecessor_offsets))
        match_ends[starts] = offsets + step
        active = np.flatnonzero(step == 8)
        starts = starts[active]
        offsets = offsets[active] + 8
        predecessor_offsets = predecessor_offsets[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    sorted_by_substring = buckets.induce(
        lms_positions[_radix_argsort(text[lms_positions])]
    )
    sorted_lms = sorted_by_substring[is_lms[sorted_by_substring]]
    reduced_text = _rank_lms_substrings(
        text, lms_positions, (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    )
    if int(reduced_text.max()) + 1 < len(reduced_text):
        sorted_lms = lms_positions[_sort_suffixes(reduced_text)]
    return buckets.induce(sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The last suffix is always S-type."""
    run_bounds = bounds_from_start_mask(mark_run_starts(text))
    symbols = text[run_bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(run_bounds))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the rank of each substring from one LMS position to the next, inclusive."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    symbols = text[expand_ranges(starts, lengths)]
    previous_symbols = symbols[np.arange(len(symbols)) - np.repeat(lengths, lengths)]
    differs = np.logical_or.reduceat(
        symbols != previous_symbols, bounds_from_lengths(lengths)[:-1]
    )
    ranks = np.cumsum(differs | mark_run_starts(lengths)) - 1
    reduced_text = np.empty(len(order), np.min_scalar_type(ranks[-1]))
    reduced_text[order] = ranks
    return reduced_text


def _radix_argsort(symbols: np.ndarray) -> np.ndarray:
    """Argsort in 16-bit passes, since NumPy only uses radix sort for keys of up to 16 bits."""
    order = symbols.astype(np.uint16, copy=False).argsort(kind="stable")
    if symbols.itemsize > 2:
        order = order[(symbols[order] >> 16).astype(np.uint16).argsort(kind="stable")]
    return order


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type before S-type in each bucket."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self.text = text
        sizes = np.bincount(
            2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
        )
        self.bounds = bounds_from_lengths(sizes)[::2]
        self.holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # The preceding symbol if it starts an L-type (larger) or S-type (smaller) suffix, else 0.
        self.larger_before = np.roll(text * ~is_s_type, 1)
        self.smaller_before = np.roll(text * is_s_type, 1)

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the LMS suffixes: L-type first, then S-type."""
        # Position 0 induces nothing, so it is a safe placeholder for slots the first scan skips.
        suffixes = np.where(self.holds_smaller, 0, _EMPTY)
        reversed_offsets = len(suffixes) - self.bounds[1:]
        _append_to_buckets(
            suffixes[::-1],
            reversed_offsets.copy(),
            self.text[sorted_lms[::-1]],
            sorted_lms[::-1],
        )
        _scan(suffixes, self.bounds[:-1].copy(), self.larger_before)
        suffixes[1:][self.holds_smaller[1:]] = _EMPTY
        _scan(suffixes[::-1], reversed_offsets, self.smaller_before)
        return suffixes


def _scan(
    suffixes: np.ndarray, next_free: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """Scan the array once, appending each suffix's predecessor in the text to its bucket.

    Slots before the next empty slot are final, so they are processed as one chunk.
    """
    suffix_view, next_free_view, preceding_view = map(
        memoryview, (suffixes, next_free, preceding_symbols)
    )
    offset, chunk_size = 0, _MAX_CHUNK_SIZE
    while offset < len(suffixes):
        chunk = suffixes[offset : offset + chunk_size]
        first_empty = (chunk == _EMPTY).argmax()
        length = int(first_empty) or len(chunk)
        if length < _MIN_CHUNK_SIZE:
            length = 2 * _MIN_CHUNK_SIZE
            for start in suffix_view[offset : offset + length]:
                if symbol := preceding_view[start]:
                    suffix_view[next_free_view[symbol]] = start - 1
                    next_free_view[symbol] += 1
        else:
            symbols = preceding_symbols[chunk[:length]]
            order = _radix_argsort(symbols)[length - np.count_nonzero(symbols) :]
            _append_to_buckets(suffixes, next_free, symbols[order], chunk[order] - 1)
        offset = offset + length
        chunk_size = min(4 * length, _MAX_CHUNK_SIZE)


def _append_to_buckets(
    suffixes: np.ndarray, next_free: np.ndarray, symbols: np.ndarray, starts: np.ndarray
):
    """Write suffixes to the next free slots of their buckets. Input must be grouped by bucket."""
    run_bounds = bounds_from_start_mask(mark_run_starts(symbols))
    buckets = symbols[run_bounds[:-1]]
    counts = run_bounds[1:] - run_bounds[:-1]
    suffixes[
        (next_free[buckets] - run_bounds[:-1]).repeat(counts) + np.arange(len(starts))
    ] = starts
    next_free[buckets] += counts
