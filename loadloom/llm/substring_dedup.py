"""Word-level substring deduplication by prefix doubling (Karp, Miller and Rosenberg, 1972).

A window can only be repeated if both of its halves are. Short windows are counted over the whole
corpus first, and a window of twice the length is counted only if both halves are repeated.
Unique text is pruned at the first level.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadloom.llm.blocks import Block, BlockStore
from loadloom.llm.tally import COUNTS, ShardedCounter, lookup_totals
from loadloom.llm.texts import (
    SPANS_TYPE,
    Words,
    bounds_from_lengths,
    spans_to_mask,
    find_runs,
    span_lists,
)
from loadloom.session import materialize

_RESULT_SCHEMA = (
    f"doc_id long, text binary, n_words long, n_removed long, spans {SPANS_TYPE}"
)
# A hash collision before the last level only retains a candidate for one more level.
_CANDIDATE_KEY_BYTES = 4


def remove_repeated_words(
    docs: DataFrame, *, window: int = 35, first_length: int = 9
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Duplicates are detected on the original input and all occurrences are removed, including those
    within one document. The window length doubles from `first_length`, which does not affect the
    result, until it reaches `window` or no candidates remain. Full-length windows are compared by
    a 64-bit hash.

    Returns one row per input row: `doc_id`, the remaining `text` (words are removed with their
    trailing whitespace), `n_words`, `n_removed` and the removed `spans` (word offsets, end exclusive).

    Null texts are returned empty, and texts shorter than the window are unchanged. IDs are passed
    through, so they may be null or duplicated; words in duplicate rows count as repeats. Other
    columns are ignored.
    """
    if window < 1 or first_length < 1:
        raise ValueError("window and first_length must be at least 1")
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    search = _LevelSearch(tuple(lengths))

    blocks = BlockStore.store(docs)
    level_totals: list[DataFrame] = []
    for length in lengths:
        counter = ShardedCounter.sized_for(
            blocks.n_words, 8 if length == window else _CANDIDATE_KEY_BYTES
        )
        candidate_counts_df = blocks.apply(
            partial(search.count_next, counter), COUNTS, *level_totals
        )
        level_totals.append(materialize(counter.totals(candidate_counts_df)))
        if level_totals[-1].isEmpty():
            break
    result_df = blocks.apply(search.remove, _RESULT_SCHEMA, *level_totals)
    return result_df.withColumn("text", col("text").cast("string"))


@dataclass(frozen=True)
class _LevelSearch:
    """Per-block steps of the search. State is recomputed from the totals of previous levels."""

    lengths: tuple[int, ...]

    def count_next(
        self, counter: ShardedCounter, block: Block, *level_totals: pa.Table
    ) -> pa.Table:
        words = block.texts.words()
        level = len(level_totals)
        starts = self._candidates(words, level, self._repeated(words, level_totals))
        return counter.count(
            block.number, words.window_hashes(self.lengths[level])[starts]
        )

    def remove(self, block: Block, *level_totals: pa.Table) -> pa.Table:
        texts, words = block.texts, block.texts.words()
        starts = np.flatnonzero(self._repeated(words, level_totals))
        is_removed = spans_to_mask(starts, starts + self.lengths[-1], len(words))
        span_starts, span_ends = find_runs(is_removed, words.bounds)
        next_word_starts = np.append(words.starts, len(texts.data))[span_ends]
        text_ends = texts.bounds[
            np.searchsorted(words.bounds, span_starts, side="right")
        ]
        deduped_texts = texts.without(
            words.starts[span_starts], np.minimum(next_word_starts, text_ends)
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "text": deduped_texts.to_arrow(),
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(bounds_from_lengths(is_removed)[words.bounds]),
                "spans": span_lists(span_starts, span_ends, words.bounds),
            }
        )

    def _repeated(self, words: Words, level_totals: tuple[pa.Table, ...]) -> np.ndarray:
        """Return a mask of the window starts that are repeated at every level counted so far."""
        is_repeated = np.ones(len(words), bool)
        for level, totals in enumerate(level_totals):
            starts = self._candidates(words, level, is_repeated)
            hashes = words.window_hashes(self.lengths[level])[starts]
            is_repeated = np.zeros(len(words), bool)
            is_repeated[starts] = lookup_totals(hashes, totals) > 1
        return is_repeated

    def _candidates(
        self, words: Words, level: int, is_repeated: np.ndarray
    ) -> np.ndarray:
        """Return the starts of windows whose prefix and suffix were repeated at the previous level."""
        suffix_offset = self.lengths[level] - self.lengths[max(level - 1, 0)]
        starts = np.flatnonzero(is_repeated & (words.room() >= self.lengths[level]))
        return starts[is_repeated[starts + suffix_offset]]
