"""Tests for n-gram language model scoring with Stupid Backoff."""

import random

import pytest

from loadloom.llm import tally
from loadloom.llm.ngram_model import NgramModel, score_leave_one_out
from tests.llm import brute_force
from tests.llm.corpora import numbered, generate_text, normalize_rows


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_brute_force(odd_docs, odd_rows, order):
    counts = brute_force.ngram_counts([row.text for row in odd_rows], order)
    expected = normalize_rows(
        (
            doc_id,
            len(brute_force.words(text)),
            brute_force.backoff_score(
                text, counts, order, brute_force.ngram_counts([text], order)
            ),
        )
        for doc_id, text, _ in odd_rows
    )
    result = score_leave_one_out(odd_docs, order=order).collect()
    actual = normalize_rows((row.doc_id, row.n_words, row.log_score) for row in result)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-9
    )
    assert all((row.perplexity is None) == (row.n_words == 0) for row in result)


def test_saved_model_scores_corpus_larger_than_training_set(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tally, "_SHARD_KEYS", 2000)
    rng = random.Random(5)
    train_texts = [generate_text(rng, 300), "the " * 20_000, None]
    shuffled_text = " ".join(rng.sample(train_texts[0].split(), 300))
    texts = [
        train_texts[0],
        shuffled_text,
        "the the unheard-of the",
        "",
        generate_text(rng, 60_000),
    ]

    NgramModel.fit(numbered(spark, train_texts), str(tmp_path))
    model = NgramModel.load(spark, str(tmp_path))
    scores = model.score(numbered(spark, texts)).orderBy("doc_id").collect()

    counts = brute_force.ngram_counts(train_texts, 3)
    expected = [brute_force.backoff_score(text, counts, 3) for text in texts]
    assert [row.log_score for row in scores] == pytest.approx(expected, rel=1e-9)
    assert scores[0].perplexity < 2 < 100 < scores[1].perplexity
    assert (scores[2].n_backed_off, scores[2].n_unknown) == (2, 1)
