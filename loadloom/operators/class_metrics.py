"""Classification metrics computed from `y_true`, `y_pred` and, for ROC, `prob_rs` columns.

Every function evaluates all `by` groups in one pass. Labels are compared exactly, and a prediction
outside the known classes counts as incorrect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from loadloom.domain import PRIMARY, RESIDENCE_TYPES, SECONDARY
from loadloom.errors import require_columns
from loadloom.functions.numbers import is_finite, ratio_or_zero
from loadloom.operators.ordering import OrderedRows
from loadloom.session import materialize

BY_MODEL = ("model_name",)
SCORES = ("precision", "recall", "f1")
CLASSIFICATION_METRICS = ("accuracy", *SCORES)
CONFUSION_CELLS = {
    f"{true_label}_as_{pred_label}".lower(): (true_label, pred_label)
    for true_label in RESIDENCE_TYPES
    for pred_label in RESIDENCE_TYPES
}


def _drop_null_labels(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    require_columns(predictions, *by, "y_true", "y_pred")
    return predictions.filter(col("y_true").isNotNull() & col("y_pred").isNotNull())


def _outcomes(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    grouped = _drop_null_labels(predictions, by).groupBy(*by, "y_true", "y_pred")
    return grouped.agg(count("*").alias("n_rows"))


def _explode_labels(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn(
        "label", explode(array_distinct(array("y_true", "y_pred")))
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Count rows for every (actual, predicted) pair of a group's labels, including zero counts."""
    counts_df = _outcomes(predictions, by)
    labels_df = (
        _explode_labels(counts_df)
        .groupBy(*by)
        .agg(collect_set("label").alias("labels"))
    )
    zero_counts_df = labels_df.withColumn("y_true", explode("labels")).select(
        *by, "y_true", explode("labels").alias("y_pred"), lit(0).alias("n_rows")
    )
    grouped = counts_df.unionByName(zero_counts_df).groupBy(*by, "y_true", "y_pred")
    return grouped.agg(F.sum("n_rows").alias("n_rows"))


def _score_columns(
    n_correct: Column, n_predicted: Column, n_actual: Column
) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(n_correct, n_predicted),
        "recall": ratio_or_zero(n_correct, n_actual),
        "f1": ratio_or_zero(2 * n_correct, n_predicted + n_actual),
    }


def class_scores(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute precision, recall, F1 and support for every label in `y_true` or `y_pred`."""
    is_actual = col("y_true") == col("label")
    is_predicted = col("y_pred") == col("label")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")).otherwise(0))

    counts_df = (
        _explode_labels(_outcomes(predictions, by))
        .groupBy(*by, "label")
        .agg(
            count_rows_where(is_actual & is_predicted).alias("correct"),
            count_rows_where(is_predicted).alias("predicted"),
            count_rows_where(is_actual).alias("support"),
        )
    )
    return counts_df.withColumns(
        _score_columns(col("correct"), col("predicted"), col("support"))
    )


def _accuracy() -> Column:
    return try_divide(F.sum("correct"), F.sum("support"))


def _weighted_average(score: str) -> Column:
    return try_divide(F.sum(col(score) * col("support")), F.sum("support"))


def weighted_metrics(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1."""
    return (
        class_scores(predictions, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n_rows"),
            _accuracy().alias("accuracy"),
            *(_weighted_average(score).alias(score) for score in SCORES),
        )
    )


def classification_report(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return one row per class and three summary rows: 'accuracy', 'macro' and 'weighted'."""
    scores_df = class_scores(predictions, by)
    average_fns = {
        "accuracy": lambda _: _accuracy(),
        "macro": avg,
        "weighted": _weighted_average,
    }
    summary_rows = [
        struct(
            lit(row_kind).alias("row_kind"),
            lit("all").alias("label"),
            *(average_fn(score).alias(score) for score in SCORES),
            F.sum("support").alias("support"),
        )
        for row_kind, average_fn in average_fns.items()
    ]
    summary_df = scores_df.groupBy(*by).agg(array(*summary_rows).alias("rows"))
    class_df = scores_df.select(
        *by, lit("class").alias("row_kind"), "label", *SCORES, "support"
    )
    return class_df.unionByName(summary_df.select(*by, inline("rows")))


def binary_metrics(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL, *, positive: str = PRIMARY
) -> DataFrame:
    """Compute one-vs-rest confusion counts and scores for `positive`, plus overall accuracy."""
    is_actual = col("y_true") == positive
    is_predicted = col("y_pred") == positive
    counts_df = (
        _drop_null_labels(predictions, by)
        .groupBy(*by)
        .agg(
            count_if(is_actual & is_predicted).alias("tp"),
            count_if(~is_actual & is_predicted).alias("fp"),
            count_if(is_actual & ~is_predicted).alias("fn"),
            count_if(~is_actual & ~is_predicted).alias("tn"),
            _row_accuracy().alias("accuracy"),
        )
    )
    tp = col("tp")
    return counts_df.withColumns(_score_columns(tp, tp + col("fp"), tp + col("fn")))


def residence_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `weighted_metrics` scores and confusion counts in one row per group.

    Only supports the two residence types.
    """
    actual = col("y_true")
    predicted = col("y_pred")
    confusion_aggs = (
        count_if((actual == true_label) & (predicted == pred_label)).alias(name)
        for name, (true_label, pred_label) in CONFUSION_CELLS.items()
    )

    def build_weighted_scores(label: str) -> dict[str, Column]:
        support = count_if(actual == label)
        n_correct = count_if((actual == label) & (predicted == label))
        scores = _score_columns(n_correct, count_if(predicted == label), support)
        return {
            name: score * try_divide(support, count("*"))
            for name, score in scores.items()
        }

    primary_scores = build_weighted_scores(PRIMARY)
    secondary_scores = build_weighted_scores(SECONDARY)
    score_aggs = (
        (primary_scores[name] + secondary_scores[name]).alias(name) for name in SCORES
    )
    grouped = _drop_null_labels(predictions, by).groupBy(*by)
    return grouped.agg(*confusion_aggs, _row_accuracy().alias("accuracy"), *score_aggs)


def _row_accuracy() -> Column:
    return avg((col("y_true") == col("y_pred")).cast("double"))


def _count_by_threshold(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count secondary (`positives`) and primary (`negatives`) homes per score threshold.

    Invalid rows are grouped under a null threshold and not counted.
    """
    require_columns(predictions, *by, "y_true", "prob_rs")
    actual = col("y_true")
    is_valid = actual.isin(*RESIDENCE_TYPES) & is_finite("prob_rs")
    counts_df = predictions.groupBy(
        *by, when(is_valid, col("prob_rs")).alias("threshold")
    ).agg(
        count_if(is_valid & (actual == SECONDARY)).alias("positives"),
        count_if(is_valid & (actual == PRIMARY)).alias("negatives"),
    )
    return materialize(counts_df).withColumn("descending", -col("threshold"))


def roc_curve(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return all ROC curve points, starting at the origin, with secondary homes as positives."""
    counts_df = _count_by_threshold(predictions, by).filter(
        col("threshold").isNotNull()
    )
    points_df = (
        OrderedRows.of(counts_df, by, ["descending"])
        .position("seq")
        .running_sum(col("positives"), "tp", total="n_positive")
        .running_sum(col("negatives"), "fp", total="n_negative")
        .rows.filter((col("n_positive") > 0) & (col("n_negative") > 0))
    )
    seq = col("seq")
    is_after_origin = col("point_no") > 0
    point_numbers = sequence(when(seq == 1, 0).otherwise(seq), seq)
    return points_df.withColumn("point_no", explode(point_numbers)).select(
        *by,
        "point_no",
        when(is_after_origin, col("threshold")).alias("threshold"),
        when(is_after_origin, col("fp") / col("n_negative"))
        .otherwise(0.0)
        .alias("fpr"),
        when(is_after_origin, col("tp") / col("n_positive"))
        .otherwise(0.0)
        .alias("tpr"),
    )


def roc_auc(predictions: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute the exact area under the ROC curve, or null for a group missing either class."""
    ordered_counts = OrderedRows.of(
        _count_by_threshold(predictions, by), by, ["descending"]
    )
    positives = col("positives")
    negatives = col("negatives")
    u_statistic = F.sum(negatives * (col("tp") - positives / 2))
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    grouped = ordered_counts.running_sum(positives, "tp").rows.groupBy(*by)
    return grouped.agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        try_divide(u_statistic, n_pairs).alias("auc"),
    )
