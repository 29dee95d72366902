import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from loadloom.errors import ModelNotFoundError
from loadloom.models import averaging, scorecards
from loadloom.models.averaging import TrainingSchedule
from loadloom.models.classifiers import (
    CrossEntropy,
    LogisticTrainer,
    NetworkTrainer,
    TrainingSet,
)
from loadloom.models.layers import Dense
from loadloom.models.mllib import MllibTrainer
from loadloom.models.store import load_model
from loadloom.operators import splits
from loadloom.operators.behavior import BEHAVIORAL_FEATURES
from loadloom.operators.feature_table import filter_labelled_rows
from loadloom.plans import classification, features, inputs
from loadloom.session import create_small_dataframe
from loadloom.sources.tables import SAMPLE_FEATURES, SCHEMAS
from tests import brute_force, planted
from tests.odd_tables import SCORECARDS
from tests.support import assert_same_rows, read_report, to_pandas, write_tables


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    known_labels = [
        (customer, planted.residence_type(customer)) for customer in range(40)
    ]
    tables = {
        "training_samples": planted.samples(3000),
        "meter_readings": planted.make_home_readings(45),
        "known_residences": [*known_labels, (40, "rs"), (41, None), (99, "RS")],
    }
    return str(write_tables(tmp_path_factory.mktemp("planted"), **tables))


@pytest.fixture(scope="module")
def training_set(spark, data_dir) -> TrainingSet:
    samples = filter_labelled_rows(
        inputs.read_complete_samples(spark, data_dir), "residence_type"
    )
    return TrainingSet.of(
        splits.split_randomly(samples, "sample_id"),
        "sample_id",
        SAMPLE_FEATURES,
        "residence_type",
    )


@pytest.fixture(scope="module")
def home_values(spark, data_dir) -> np.ndarray:
    return to_pandas(features.behavioral_features(spark, data_dir))[
        list(BEHAVIORAL_FEATURES)
    ].to_numpy()


def accuracy_on_test(scores) -> float:
    return (scores.y_pred == scores.y_true)[scores.split == "test"].mean()


def test_logistic_regression_converges_to_optimum_on_train_split(
    spark, data_dir, training_set, tmp_path
):
    scores = to_pandas(
        classification.classify_logistic(spark, data_dir, output_dir=str(tmp_path))
    )
    samples = to_pandas(training_set.rows)
    time_order = samples.sort_values(["observed_at", "sample_id"]).index
    assert set(scores.index[scores.split == "train"]) == set(
        time_order[: len(time_order) * 4 // 5]
    )

    is_secondary = (scores.y_true == "RS").to_numpy()
    is_training = (scores.split == "train").to_numpy()
    expected = brute_force.logistic_probabilities(
        samples[list(SAMPLE_FEATURES)].to_numpy(), is_secondary, is_training
    )
    np.testing.assert_allclose(scores.prob_rs, expected, atol=1e-7)
    assert read_report(tmp_path, "test_scores")["accuracy"] == pytest.approx(
        accuracy_on_test(scores)
    )


def test_mllib_trainer_matches_logistic_trainer(
    spark, data_dir, training_set, tmp_path
):
    estimator = LogisticRegression(
        regParam=100 / training_set.size("train"), standardization=False, tol=1e-9
    )
    samples = inputs.samples(spark, data_dir)
    mllib_df = (
        MllibTrainer(estimator, str(tmp_path / "model"))
        .fit(training_set)
        .transform(samples)
    )
    logistic_df = LogisticTrainer(c=0.01).fit(training_set).transform(samples)
    assert_same_rows(logistic_df, mllib_df, tolerance=1e-5)
    assert logistic_df.where("isnan(feature_3)").first().y_pred is None


@pytest.mark.parametrize(
    ("job", "n_epochs", "parts"),
    [
        (classification.classify_mlp, 100, {"train", "test"}),
        (classification.classify_deep, 50, {"train", "validation", "test"}),
    ],
)
def test_network_converges_and_reloaded_model_gives_same_scores(
    spark, data_dir, training_set, tmp_path, job, n_epochs, parts
):
    result = job(spark, data_dir, output_dir=str(tmp_path))
    scores = to_pandas(result)
    assert set(scores.split) == parts
    bayes_accuracy = planted.bayes_correct_mask(3000)[
        scores.sample_id[scores.split == "test"]
    ].mean()
    assert accuracy_on_test(scores) > bayes_accuracy - 0.02

    losses = read_report(tmp_path, "neural_network_losses")
    assert [epoch["epoch"] for epoch in losses] == list(range(1, n_epochs + 1))
    assert losses[-1]["training"] < losses[0]["training"] / 3
    assert (losses[-1]["validation"] is not None) == ("validation" in parts)
    loaded_model = load_model(spark, str(tmp_path / "models" / "neural_network.json"))
    assert_same_rows(
        loaded_model.transform(training_set.rows).select("sample_id", "prob_rs"),
        result.select("sample_id", "prob_rs"),
    )


def test_final_validation_loss_matches_trained_network(spark, data_dir, tmp_path):
    params = {"epochs": 6, "batch_size": 16, "test_share": 0.3, "seed": 7}
    history = to_pandas(classification.network_loss_history(spark, data_dir, **params))
    scores = to_pandas(classification.classify_deep(spark, data_dir, **params))
    val_df = scores[scores.split == "validation"]
    loss = -np.log(
        np.where(val_df.y_true == "RS", val_df.prob_rs, 1 - val_df.prob_rs)
    ).mean()
    assert list(history.epoch) == [1, 2, 3, 4, 5, 6]
    assert set(history.n_train) == {(scores.split == "train").sum()}
    assert set(history.n_validation) == {len(val_df)}
    assert (scores.split == "test").mean() == pytest.approx(0.3, abs=0.001)
    assert history.val_loss.iloc[-1] == pytest.approx(loss)
    assert history.train_loss.iloc[-1] < history.train_loss.iloc[0] / 3

    empty_data_dir = str(write_tables(tmp_path, training_samples=[]))
    assert classification.network_loss_history(spark, empty_data_dir).isEmpty()


def test_training_respects_batch_size_on_large_table(spark):
    class StepCountingObjective:
        """Stub objective whose total loss equals the number of training steps."""

        def initial_weights(self, rng):
            return np.zeros(1)

        def loss_and_gradient(self, weights, rows, rng):
            return 1 / len(rows), np.ones(1)

    df = spark.range(60_000).selectExpr("id", "array(1D) AS row")
    _, history = averaging.train(
        df, "id", df.row, 60_000, StepCountingObjective(), TrainingSchedule(epochs=2)
    )
    for epoch in history:
        assert 60_000 / 32 <= round(epoch.training * 60_000) <= 60_000 / 32 + 16


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_vectorized_shard_training_matches_per_shard_training(dropout):
    batch_shapes = []

    class CrossEntropySpy(CrossEntropy):
        def loss_and_gradient(self, weights, rows, rng):
            batch_shapes.append(rows.shape[:-1])
            return super().loss_and_gradient(weights, rows, rng)

    rng = np.random.default_rng(0)
    objective = CrossEntropySpy(Dense([3, 6, 5, 2], dropout))
    weights = objective.initial_weights(rng)
    shards = [
        (
            shard_id,
            np.column_stack(
                [rng.normal(size=(n, 3)), np.arange(n) % 2, np.arange(n) < 10]
            ),
        )
        for shard_id, n in enumerate((74, 80, 120))
    ]
    vectorized = averaging.train_shards(
        objective, TrainingSchedule(), weights, 0, shards
    )
    assert batch_shapes == [(3, 32), (3, 32), (6,), (32,), (14,)]
    per_shard = [
        averaging.train_shards(objective, TrainingSchedule(), weights, 0, [shard])[0]
        for shard in shards
    ]
    np.testing.assert_allclose(vectorized, per_shard, rtol=1e-12)


def test_network_weights_are_independent_of_partitioning_and_test_rows(training_set):
    trainer = NetworkTrainer(schedule=TrainingSchedule(epochs=4))
    repartitioned = TrainingSet.of(
        training_set.part("train").repartition(5),
        "sample_id",
        SAMPLE_FEATURES,
        "residence_type",
    )
    np.testing.assert_allclose(
        trainer.fit(training_set).weights, trainer.fit(repartitioned).weights, atol=1e-6
    )


def test_gradient_with_dropout_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    objective = CrossEntropy(Dense([3, 6, 5, 4, 2], dropout=0.3))
    weights = objective.initial_weights(rng)
    rows = np.column_stack([rng.normal(size=(9, 3)), np.arange(9) % 2])

    def evaluate(weights):
        return objective.loss_and_gradient(weights, rows, np.random.default_rng(1))

    expected = brute_force.numerical_gradient(
        lambda weights: evaluate(weights)[0], weights
    )
    np.testing.assert_allclose(evaluate(weights)[1], expected, atol=1e-8)


def test_classifiers_are_evaluated_on_same_balanced_dataset(
    spark, data_dir, training_set
):
    logistic, network = classification.classifier_comparison(spark, data_dir).collect()
    n_balanced = 2 * training_set.rows.where("residence_type = 'RS'").count()
    for row in (logistic, network):
        assert (row.n_train, row.n_train + row.n_test) == (
            n_balanced * 4 // 5,
            n_balanced,
        )
        assert row.rp_as_rp + row.rp_as_rs + row.rs_as_rp + row.rs_as_rs == row.n_test
        assert row.accuracy == pytest.approx((row.rp_as_rp + row.rs_as_rs) / row.n_test)
        assert row.accuracy > planted.bayes_correct_mask(3000).mean() - 0.02
    assert logistic.rs_as_rp + logistic.rs_as_rs == network.rs_as_rp + network.rs_as_rs


def test_comparison_continues_after_trainer_failure(spark, data_dir, workspace):
    trainers = {"broken": LogisticTrainer(c=0.0), "logistic": LogisticTrainer()}
    classification.compare_classifiers(
        inputs.samples(spark, data_dir), workspace, trainers=trainers
    )
    report = read_report(workspace.root, "classifiers")
    assert "division by zero" in report["broken"]["error"]
    assert load_model(spark, report["logistic"]["path"]).scaler.features == list(
        SAMPLE_FEATURES
    )


def test_classifies_labelled_customers_from_power_readings(spark, data_dir):
    rows = classification.classify_customers(spark, data_dir).collect()
    assert sorted(
        (row.model_name, row.n_train, row.n_test, row.tp + row.tn) for row in rows
    ) == [
        ("logistic", 32, 8, 8),
        ("neural_network", 32, 8, 8),
    ]


def test_saved_classifier_also_scores_unlabelled_customers(
    spark, data_dir, home_values, tmp_path
):
    scores = to_pandas(
        classification.score_with_saved_classifier(
            spark, data_dir, output_dir=str(tmp_path)
        )
    )
    assert list(scores.predicted_type) == [
        planted.residence_type(customer) for customer in range(45)
    ]
    probs = brute_force.logistic_probabilities(
        home_values, np.arange(45) % 3 == 0, np.arange(45) < 40
    )
    np.testing.assert_allclose(
        scores.confidence, np.maximum(probs, 1 - probs), atol=1e-9
    )
    assert read_report(tmp_path, "predicted_types") == {"RP": 30, "RS": 15}


def test_classifier_trains_on_cluster_labels(spark, data_dir, home_values):
    scores = to_pandas(classification.label_then_classify(spark, data_dir))
    assert scores.split.value_counts().to_dict() == {
        "train": 24,
        "test": 6,
        "unused": 15,
    }
    assert set(scores.label[scores.split == "unused"]) == {"RP"}
    probs = brute_force.logistic_probabilities(
        home_values,
        (scores.label == "RS").to_numpy(),
        (scores.split == "train").to_numpy(),
    )
    np.testing.assert_allclose(scores.prob_rs, probs, atol=1e-9)


def test_single_class_input_returns_empty_result(spark, tmp_path):
    tables = {
        "training_samples": [row for row in planted.samples(60) if row[-1] == "RP"],
        "meter_readings": planted.make_home_readings(3, n_days=1),
        "known_residences": [(1, "RP"), (2, "RP")],
    }
    single_class_dir = str(write_tables(tmp_path, **tables))
    for name in (
        "classify_deep",
        "classifier_comparison",
        "classify_customers",
        "score_with_saved_classifier",
    ):
        assert getattr(classification, name)(spark, single_class_dir).isEmpty()


def test_scorecard_predictions_match_with_and_without_broadcast(
    spark, data_dir, monkeypatch
):
    scorecards_df = scorecards.filter_valid_scorecards(
        create_small_dataframe(spark, SCORECARDS, SCHEMAS["scorecards"]), 10
    )
    args = (
        inputs.samples(spark, data_dir),
        scorecards_df,
        "sample_id",
        SAMPLE_FEATURES,
    )
    broadcast_result = scorecards.score(*args)
    monkeypatch.setattr(scorecards, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(scorecards.score(*args), broadcast_result)


def test_missing_model_raises_model_not_found_error(spark, tmp_path):
    with pytest.raises(ModelNotFoundError, match="no saved model"):
        load_model(spark, str(tmp_path / "absent.json"))
    with pytest.raises(ModelNotFoundError, match="no scorecard"):
        scorecards.filter_valid_scorecards(
            create_small_dataframe(spark, SCORECARDS[-4:], SCHEMAS["scorecards"]), 10
        )
