"""N-gram language model scoring with stupid backoff (Brants et al., 2007).

Documents are exploded into n-grams, which are counted in hash-partitioned tables and joined back
to those counts (see `tally`). Scores are then summed per document.

A word's score is count(context, word) / count(context) for the longest context it was seen with,
multiplied by `backoff` for each context word dropped. With no context, the score is
count(word) / total words. An out-of-vocabulary word backs off once more, to a count of 1. Contexts
never cross document boundaries, and shorter contexts at the start of a document are not penalized.
"""

import math
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, try_divide

from loadloom.llm.blocks import Block, BlockStore
from loadloom.llm.tally import COUNTS, ShardedCounter, get_distinct_totals
from loadloom.llm.texts import (
    Words,
    bounds_from_start_mask,
    mark_run_starts,
    item_indices,
)
from loadloom.sources import filesystem

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unknown long, log_score double"
)
# Each row of a stored count table holds an entire shard, so limit row groups to a few rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(2**25),
}


def score_leave_one_out(
    docs: DataFrame, *, order: int = 3, backoff: float = 0.4, key_bytes: int = 5
) -> DataFrame:
    """Score each document using counts from all others, so it cannot inflate its own score.

    Returns one row per input row: `doc_id`, `n_words`, `n_backed_off` (words not seen with their
    full context), `n_unknown`, `log_score` (natural log, summed over words) and `perplexity`.
    N-grams are identified by hash; see `ShardedCounter` for the `key_bytes` trade-off.

    Null or empty texts score 0 and have null perplexity. IDs are passed through, so they may be
    null or duplicated, and duplicate rows count as separate documents. Other columns are ignored.
    """
    blocks = BlockStore.store(docs)
    counter = ShardedCounter.sized_for(order * blocks.n_words, key_bytes)
    totals = counter.totals(_count_ngrams(blocks, order, counter))
    return _score_blocks(
        blocks, totals, _Scorer(order, backoff, blocks.n_words, leave_own_out=True)
    )


@dataclass(frozen=True)
class NgramModel:
    """Persisted n-gram counts of a corpus, used to score other documents."""

    order: int
    n_words: int
    tally: ShardedCounter
    counts: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, model_dir: str, *, order: int = 3, key_bytes: int = 5
    ) -> Self:
        """Count all n-grams up to `order` and save them to a directory with no existing model."""
        blocks = BlockStore.store(docs)
        counter = ShardedCounter.sized_for(order * blocks.n_words, key_bytes)
        counts = counter.merge(_count_ngrams(blocks, order, counter))
        counts.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            filesystem.join_path(model_dir, "counts")
        )
        settings = {"order": order, "n_words": blocks.n_words, "tally": asdict(counter)}
        spark = docs.sparkSession
        filesystem.write_json(
            spark, filesystem.join_path(model_dir, "model.json"), settings
        )
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        settings = filesystem.read_json(
            spark, filesystem.join_path(model_dir, "model.json")
        )
        counts = spark.read.schema(COUNTS).parquet(
            filesystem.join_path(model_dir, "counts")
        )
        return cls(
            settings["order"],
            settings["n_words"],
            ShardedCounter(**settings["tally"]),
            counts,
        )

    def score(self, docs: DataFrame, *, backoff: float = 0.4) -> DataFrame:
        """Score documents using the unadjusted model counts. Schema as in `score_leave_one_out`."""
        blocks = BlockStore.store(docs)
        ngrams = _count_ngrams(blocks, self.order, self.tally)
        totals = self.tally.look_up(ngrams, self.counts, self.order * blocks.n_words)
        scorer = _Scorer(self.order, backoff, self.n_words, leave_own_out=False)
        return _score_blocks(blocks, totals, scorer)


def _hash_ngrams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes and a mask of valid start positions for each n-gram length."""
    lengths = np.arange(1, order + 1)
    start_mask = words.room() >= lengths[:, None]
    return (
        np.concatenate([words.window_hashes(n)[start_mask[n - 1]] for n in lengths]),
        start_mask,
    )


def _count_block(order: int, tally: ShardedCounter, block: Block) -> pa.Table:
    return tally.count(block.number, _hash_ngrams(block.texts.words(), order)[0])


def _count_ngrams(blocks: BlockStore, order: int, tally: ShardedCounter) -> DataFrame:
    if order < 1:
        raise ValueError("order must be at least 1")
    return blocks.apply(partial(_count_block, order, tally), COUNTS)


@dataclass(frozen=True)
class _Scorer:
    order: int
    backoff: float
    n_words: int
    leave_own_out: bool

    def __call__(self, block: Block, totals: pa.Table) -> pa.Table:
        words = block.texts.words()
        doc_sizes = np.diff(words.bounds)
        doc_indices = item_indices(words.bounds)
        counts = self._joined_counts(words, doc_indices, totals)

        total_words = np.maximum(self.n_words - doc_sizes * self.leave_own_out, 1)
        relative_freq = np.maximum(counts[0], 1) / total_words[doc_indices]
        matched_order = (counts[0] > 0).astype(np.int64)
        for context_len in range(1, self.order):
            starts = np.flatnonzero(counts[context_len])
            ngram_counts = counts[context_len, starts]
            relative_freq[starts + context_len] = ngram_counts / np.maximum(
                counts[context_len - 1, starts], ngram_counts
            )
            matched_order[starts + context_len] = context_len + 1
        max_order = np.minimum(
            np.arange(len(words)) - words.bounds[doc_indices] + 1, self.order
        )
        log_scores = np.log(relative_freq) + (max_order - matched_order) * math.log(
            self.backoff
        )

        sum_by_doc = partial(np.bincount, minlength=len(doc_sizes))
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_words": doc_sizes,
                "n_backed_off": sum_by_doc(doc_indices[matched_order < max_order]),
                "n_unknown": sum_by_doc(doc_indices[matched_order == 0]),
                "log_score": sum_by_doc(doc_indices, log_scores).astype(np.float64),
            }
        )

    def _joined_counts(
        self, words: Words, doc_indices: np.ndarray, totals: pa.Table
    ) -> np.ndarray:
        """Return the model's counts by n-gram length (rows) and start position (columns)."""
        hashes, start_mask = _hash_ngrams(words, self.order)
        sort_indices = np.argsort(hashes, kind="stable")
        is_new_ngram = mark_run_starts(hashes[sort_indices])
        model_counts = np.repeat(
            get_distinct_totals(totals), np.diff(bounds_from_start_mask(is_new_ngram))
        )
        flat_indices = np.flatnonzero(start_mask)[sort_indices]
        if self.leave_own_out:
            is_new_doc = mark_run_starts(np.tile(doc_indices, self.order)[flat_indices])
            in_doc_counts = np.diff(bounds_from_start_mask(is_new_ngram | is_new_doc))
            model_counts -= np.repeat(in_doc_counts, in_doc_counts)
        counts = np.zeros(start_mask.size, np.int64)
        counts[flat_indices] = model_counts
        return counts.reshape(start_mask.shape)


def _score_blocks(blocks: BlockStore, totals: DataFrame, scorer: _Scorer) -> DataFrame:
    perplexity = exp(-try_divide("log_score", "n_words"))
    return blocks.apply(scorer, _SCORES_SCHEMA, totals).withColumn(
        "perplexity", perplexity
    )
