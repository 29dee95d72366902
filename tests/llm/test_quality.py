"""Tests for the additive model and the quality classifier built on it."""

import random

import numpy as np
import pytest

from loadloom.llm.additive_model import AdditiveModel, BoostingParams
from loadloom.llm.quality import QualityClassifier
from loadloom.session import create_small_dataframe
from tests.llm.corpora import numbered, generate_text, normalize_rows
from tests.support import get_executed_plan


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def graded(spark):
    """Return synthetic documents: clean prose at even IDs and corrupted prose at odd IDs."""
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(300)]
    texts[1::4] = [text.replace(" ", "### ") for text in texts[1::4]]
    texts[3::4] = [f"{text.split()[0]} " * 60 for text in texts[3::4]]
    return numbered(spark, texts)


def test_pairwise_terms_learn_xor_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[4000:]) >= 0.5) == labels[4000:])

    pairwise_model = AdditiveModel.fit(
        features[:4000], labels[:4000], BoostingParams(pairs=1)
    )
    main_effects_model = AdditiveModel.fit(
        features[:4000], labels[:4000], BoostingParams(pairs=0)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        compute_accuracy(pairwise_model) > 0.95
        and compute_accuracy(main_effects_model) < 0.6
    )


def test_model_fits_non_monotonic_effect():
    features = np.column_stack([np.linspace(-3, 3, 2000), np.ones(2000)])
    model = AdditiveModel.fit(features, (np.abs(features[:, 0]) < 1).astype(float))
    low, middle, high = model.probabilities(np.array([[-99.0, 0], [0, 1], [99, 2]]))
    assert max(low, high) < 0.05 and middle > 0.9


def test_saved_classifier_filters_unseen_documents_by_quality(spark, graded, tmp_path):
    labels = make_labels_df(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)])
    trained = QualityClassifier.fit(graded, labels)
    trained.save(spark, str(tmp_path / "quality.json"))
    loaded = QualityClassifier.load(spark, str(tmp_path / "quality.json"))
    filtered_df = loaded.keep_good(graded)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(0, 300, 2))
    assert normalize_rows(loaded.score(graded)) == normalize_rows(trained.score(graded))
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_fit_respects_max_training_rows(spark, graded):
    labels = make_labels_df(spark, [(doc_id, 1) for doc_id in range(-500, 300)] * 2)
    classifier = QualityClassifier.fit(
        graded.union(graded), labels, max_training_rows=18
    )
    assert classifier.score(graded).first().score == pytest.approx(19 / 20)


def test_invalid_labels_produce_neutral_scores(spark, graded):
    labels = make_labels_df(
        spark, [(1, None), (None, 1), (2, 7), (3, 0), (3, 1), (-1, 0)]
    )
    scored = QualityClassifier.fit(graded, labels).score(graded)
    assert {row.score for row in scored.collect()} == {0.5}


def test_edge_case_scores_depend_only_on_text(spark, odd_docs, odd_rows):
    labels = [(row.doc_id, int("." in (row.text or ""))) for row in odd_rows]
    scored = (
        QualityClassifier.fit(odd_docs, make_labels_df(spark, labels))
        .score(odd_docs)
        .collect()
    )
    assert normalize_rows(row[:3] for row in scored) == normalize_rows(odd_rows)
    assert all(0 <= row.score <= 1 for row in scored)
    text_score_pairs = {(row.text or "", row.score) for row in scored}
    assert len(text_score_pairs) == len({row.text or "" for row in odd_rows})
