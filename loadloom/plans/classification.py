"""Train, compare, save and apply residence type classifiers."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadloom.domain import (
    BATCH_SIZE,
    EPOCHS,
    SEED,
    TEST,
    TEST_SHARE,
    TRAIN,
    VALIDATION,
)
from loadloom.errors import NotEnoughDataError
from loadloom.models import scorecards
from loadloom.models.classifiers import (
    DEEP_NETWORK,
    SMALL_NETWORK,
    VALIDATION_SHARE,
    Classifier,
    LogisticTrainer,
    NetworkClassifier,
    Trainer,
    TrainingSet,
)
from loadloom.models.store import load_model, save_model
from loadloom.operators import class_metrics, splits
from loadloom.operators.behavior import BEHAVIORAL_FEATURES
from loadloom.operators.comparison import stack
from loadloom.operators.feature_table import filter_complete_rows, filter_labelled_rows
from loadloom.operators.power import CONSUMPTION_FEATURES
from loadloom.plans import features, inputs
from loadloom.plans.samples import ID, LABEL, TIME, count_by
from loadloom.plans.segmentation import label_customers
from loadloom.session import map_concurrently, materialize, create_small_dataframe
from loadloom.sources.tables import SAMPLE_FEATURES, read_table
from loadloom.sources.workspace import Workspace

log = logging.getLogger("loadloom")

STANDARD_TRAINERS = {"logistic": LogisticTrainer(), "neural_network": DEEP_NETWORK}

_SCORES_SCHEMA = (
    "sample_id bigint, split string, y_true string, y_pred string, prob_rs double"
)
_LOSSES_SCHEMA = (
    "epoch int, n_train bigint, n_validation bigint, train_loss double, val_loss double"
)
_VERDICTS_SCHEMA = "customer_id bigint, predicted_type string, confidence double"
_COMPARISON_SCHEMA = (
    "model_name string, n_train bigint, n_test bigint,"
    " rp_as_rp bigint, rp_as_rs bigint, rs_as_rp bigint, rs_as_rs bigint,"
    " accuracy double, precision double, recall double, f1 double"
)


def _train(
    trainer: Trainer, model_name: str, data: TrainingSet, workspace: Workspace
) -> Classifier:
    classifier = trainer.fit(data)
    save_model(workspace.spark, classifier, workspace.model_path(model_name))
    if isinstance(classifier, NetworkClassifier):
        workspace.report(
            f"{model_name}_losses", [asdict(epoch) for epoch in classifier.history]
        )
    return classifier


def _predict(classifier: Classifier, data: TrainingSet, *split_names: str) -> DataFrame:
    return classifier.transform(data.part(*split_names)).withColumnRenamed(
        data.label_col, "y_true"
    )


def _evaluate_on_test_set(classifier: Classifier, data: TrainingSet) -> dict[str, Any]:
    return (
        class_metrics.residence_metrics(_predict(classifier, data, TEST))
        .first()
        .asDict()
    )


def _build_chronological_training_set(
    spark: SparkSession, data_dir: str, test_share: float, validation_share: float = 0.0
) -> TrainingSet:
    samples_df = filter_labelled_rows(
        inputs.read_complete_samples(spark, data_dir), LABEL
    )
    split_df = splits.split_by_time(
        samples_df, TIME, ID, test_share=test_share, validation_share=validation_share
    )
    return TrainingSet.of(split_df, ID, SAMPLE_FEATURES, LABEL)


def _train_and_predict(
    trainer: Trainer, model_name: str, data: TrainingSet, workspace: Workspace
) -> DataFrame:
    empty_df = create_small_dataframe(workspace.spark, [], _SCORES_SCHEMA)
    try:
        classifier = _train(trainer, model_name, data, workspace)
    except NotEnoughDataError as error:
        log.warning("%s was not trained: %s", model_name, error)
        return empty_df
    workspace.report("test_scores", _evaluate_on_test_set(classifier, data))
    return _predict(classifier, data, TRAIN, VALIDATION, TEST).select(*empty_df.columns)


def classify_logistic(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Train the logistic baseline on the earliest samples (80% by default) and score all splits."""
    data = _build_chronological_training_set(spark, data_dir, test_share)
    return _train_and_predict(
        LogisticTrainer(), "logistic", data, Workspace.open(spark, output_dir)
    )


def classify_mlp(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    epochs: int = SMALL_NETWORK.schedule.epochs,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Train an MLP with two hidden layers on the earliest samples and score all splits."""
    data = _build_chronological_training_set(spark, data_dir, test_share)
    network = SMALL_NETWORK.scheduled(epochs=epochs, batch_size=batch_size, seed=seed)
    return _train_and_predict(
        network, "neural_network", data, Workspace.open(spark, output_dir)
    )


def classify_deep(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Train a network with three hidden layers and dropout, and score all splits.

    Validation loss is reported to help detect overfitting.
    """
    data = _build_chronological_training_set(
        spark, data_dir, test_share, VALIDATION_SHARE
    )
    network = DEEP_NETWORK.scheduled(epochs=epochs, batch_size=batch_size, seed=seed)
    return _train_and_predict(
        network, "neural_network", data, Workspace.open(spark, output_dir)
    )


def network_loss_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Train the deep network and return its training and validation loss per epoch."""
    data = _build_chronological_training_set(
        spark, data_dir, test_share, VALIDATION_SHARE
    )
    network = DEEP_NETWORK.scheduled(epochs=epochs, batch_size=batch_size, seed=seed)
    try:
        history = _train(
            network, "neural_network", data, Workspace.open(spark, output_dir)
        ).history
    except NotEnoughDataError as error:
        log.warning("the network was not trained: %s", error)
        history = []
    split_sizes = data.size(TRAIN), data.size(VALIDATION)
    rows = [
        (losses.epoch, *split_sizes, losses.training, losses.validation)
        for losses in history
    ]
    return create_small_dataframe(spark, rows, _LOSSES_SCHEMA)


def compare_classifiers(
    rows: DataFrame,
    workspace: Workspace,
    *,
    id_col: str = ID,
    label_col: str = LABEL,
    names: Sequence[str] = SAMPLE_FEATURES,
    trainers: Mapping[str, Trainer] = STANDARD_TRAINERS,
) -> dict[str, dict[str, Any]]:
    """Balance, split and scale the data once, then train, save and evaluate each model.

    Returns each model's test metrics and saved path, or an `error` message if it failed.
    """
    valid_df = filter_labelled_rows(
        filter_complete_rows(rows, names), label_col
    ).select(id_col, label_col, *names)
    balanced_df = materialize(splits.balance_classes(valid_df, label_col, id_col))
    split_df = splits.split_randomly(
        balanced_df, id_col, validation_share=VALIDATION_SHARE
    )
    data = TrainingSet.of(split_df, id_col, names, label_col)
    split_sizes = {"n_train": data.size(TRAIN, VALIDATION), "n_test": data.size(TEST)}

    def train_and_evaluate(model_name: str) -> dict[str, Any]:
        try:
            metrics = _evaluate_on_test_set(
                _train(trainers[model_name], model_name, data, workspace), data
            )
        except Exception as error:
            log.warning("%s was not trained: %s", model_name, error)
            return {"trained": False, "error": str(error)}
        return {
            "trained": True,
            "path": workspace.model_path(model_name),
            **split_sizes,
            **metrics,
        }

    results = map_concurrently(workspace.spark, trainers, train_and_evaluate)
    workspace.report("classifiers", results)
    return results


def classifier_comparison(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compare the deep network with the logistic baseline on the same train/test split."""
    workspace = Workspace.open(spark, output_dir)
    results = compare_classifiers(inputs.samples(spark, data_dir), workspace)
    rows = [
        {"model_name": name, **result}
        for name, result in results.items()
        if result["trained"]
    ]
    return create_small_dataframe(spark, rows, _COMPARISON_SCHEMA)


def classify_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    epochs: int = SMALL_NETWORK.schedule.epochs,
    seed: int = SEED,
) -> DataFrame:
    """Train logistic and MLP classifiers on consumption features and return their test metrics.

    The label is the customer's declared residence type.
    """
    workspace = Workspace.open(spark, output_dir)
    declared_types_df = inputs.read_declared_types(spark, data_dir)
    customers_df = features.consumption_features(spark, data_dir).join(
        declared_types_df, "customer_id"
    )
    split_df = splits.split_randomly(
        materialize(customers_df), "customer_id", test_share=test_share, seed=seed
    )
    data = TrainingSet.of(split_df, "customer_id", CONSUMPTION_FEATURES, LABEL)
    network = SMALL_NETWORK.scheduled(epochs=epochs, seed=seed)
    trainers = {"logistic": LogisticTrainer(), "neural_network": network}

    def train_and_score_test_set(model_name: str) -> DataFrame:
        return _predict(
            _train(trainers[model_name], model_name, data, workspace), data, TEST
        )

    try:
        predictions_df = stack(
            map_concurrently(spark, trainers, train_and_score_test_set), "model_name"
        )
    except NotEnoughDataError as error:
        log.warning("no classifier was trained: %s", error)
        predictions_df = create_small_dataframe(
            spark, [], "model_name string, y_true string, y_pred string"
        )
    metrics_df = class_metrics.binary_metrics(predictions_df)
    size_cols = (
        lit(data.size(split)).cast("long").alias(f"n_{split}")
        for split in (TRAIN, TEST)
    )
    return metrics_df.select("model_name", *size_cols, *metrics_df.columns[1:])


def score_with_saved_classifier(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train on declared residence types and return each customer's predicted type and confidence.

    The model is reloaded before scoring to verify that the saved artifact is complete.
    """
    workspace = Workspace.open(spark, output_dir)
    customers_df = workspace.write_table(
        "features", features.behavioral_features(spark, data_dir)
    )
    labelled_df = customers_df.join(
        inputs.read_declared_types(spark, data_dir), "customer_id"
    )
    train_df = labelled_df.withColumn("split", lit(TRAIN))
    data = TrainingSet.of(train_df, "customer_id", BEHAVIORAL_FEATURES, LABEL)
    try:
        _train(LogisticTrainer(), "logistic", data, workspace)
    except NotEnoughDataError as error:
        log.warning("no classifier was trained: %s", error)
        return create_small_dataframe(spark, [], _VERDICTS_SCHEMA)
    model_path = workspace.model_path("logistic")
    return apply_saved_classifier(customers_df, "customer_id", model_path, workspace)


def apply_saved_classifier(
    homes: DataFrame, id_col: str, model_path: str, workspace: Workspace
) -> DataFrame:
    """Load a saved classifier and return each row's predicted residence type and confidence."""
    scored_df = load_model(workspace.spark, model_path).transform(homes)
    predictions_df = scored_df.select(
        id_col, col("y_pred").alias("predicted_type"), "confidence"
    )
    classified_df = predictions_df.dropna(subset="predicted_type")
    workspace.report("predicted_types", count_by(classified_df, "predicted_type"))
    return predictions_df


def label_then_classify(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train and apply a classifier using cluster labels, for data without declared types."""
    workspace = Workspace.open(spark, output_dir)
    labelled_df = label_customers(
        features.behavioral_features(spark, data_dir), workspace
    )
    labelled_df = workspace.write_table("labelled_customers", labelled_df)
    balanced_df = materialize(
        splits.balance_classes(labelled_df, "label", "customer_id")
    )
    split_df = splits.split_randomly(balanced_df, "customer_id")
    data = TrainingSet.of(split_df, "customer_id", BEHAVIORAL_FEATURES, "label")
    classifier = _train(LogisticTrainer(), "logistic", data, workspace)
    workspace.report("test_scores", _evaluate_on_test_set(classifier, data))
    customers_df = labelled_df.join(
        split_df.select("customer_id", "split"), "customer_id", "left"
    )
    scored_df = classifier.transform(customers_df.fillna({"split": "unused"}))
    return scored_df.select("customer_id", "label", "split", "y_pred", "prob_rs")


def score_residences(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score each complete sample with every valid predefined scorecard. No model is trained."""
    scorecards_df = read_table(spark, data_dir, "scorecards")
    valid_scorecards_df = scorecards.filter_valid_scorecards(
        scorecards_df, len(SAMPLE_FEATURES)
    )
    predictions_df = scorecards.score(
        inputs.samples(spark, data_dir), valid_scorecards_df, ID, SAMPLE_FEATURES
    )
    counts_df = predictions_df.groupBy("model_name", "predicted_type").count()
    Workspace.open(spark, output_dir).report_table("predicted_types", counts_df)
    return predictions_df
