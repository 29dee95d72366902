"""Evaluate predictions from external classifiers and forecasting models."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.errors import NotEnoughDataError
from loadloom.operators import class_metrics, comparison, forecast_errors, profiling
from loadloom.operators.forecast_errors import FORECAST_METRICS
from loadloom.plans import inputs
from loadloom.session import materialize
from loadloom.sources.batch_tables import KeyedTable
from loadloom.sources.tables import read_table
from loadloom.sources.workspace import Workspace

RESIDUAL_BINS = 30
_COMPARISON_SCHEMA = (
    "family string, model_name string, n_scored bigint, accuracy double, precision double,"
    " recall double, f1 double, mae double, rmse double, r2 double"
)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_predictions")


def _read_forecasts_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts_df = read_table(spark, data_dir, "issued_forecasts")
    return forecast_errors.join_actuals_from_readings(
        forecasts_df, inputs.readings(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each classifier."""
    return class_metrics.confusion_matrix(_read_predictions(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of support-weighted metrics per classifier."""
    return class_metrics.weighted_metrics(_read_predictions(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binary metrics per classifier, with primary residences as the positive class."""
    return class_metrics.binary_metrics(_read_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics to identify poorly predicted classes that averages can hide."""
    return class_metrics.classification_report(_read_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve per classifier, with secondary residences as the positive class."""
    return class_metrics.roc_curve(_read_predictions(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC AUC per classifier, with secondary residences as the positive class."""
    return class_metrics.roc_auc(_read_predictions(spark, data_dir))


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual of each issued forecast with an actual value for its target hour."""
    return _read_forecasts_with_actuals(spark, data_dir).select(
        "forecast_id",
        "customer_id",
        "model_name",
        "target_at",
        "y_true",
        "y_pred",
        "residual",
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MAE, RMSE, MAPE and R2 per customer and external model over all issued forecasts."""
    return forecast_errors.compute_error_metrics(
        _read_forecasts_with_actuals(spark, data_dir), ["customer_id", "model_name"]
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a residual histogram per external model to help detect bias and heavy tails."""
    residuals_df = materialize(
        _read_forecasts_with_actuals(spark, data_dir).select("model_name", "residual")
    )
    histogram_df = profiling.compute_per_group_histogram(
        residuals_df, "model_name", "residual", RESIDUAL_BINS
    )
    return histogram_df.withColumnRenamed("n_values", "n_pairs")


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics per external model over all customers, in long format for dashboards."""
    metrics_df = forecast_errors.compute_error_metrics(
        _read_forecasts_with_actuals(spark, data_dir), ["model_name"]
    )
    return forecast_errors.unpivot_metrics(metrics_df, ["model_name"])


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best external model for each customer and error metric."""
    metrics_df = forecast_metrics(spark, data_dir)
    return comparison.select_best_models(metrics_df, ["customer_id"], FORECAST_METRICS)


def model_comparison(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert metrics for all models into the comparison table and return the table.

    New metrics overwrite a model's previous ones. Only the most recently issued forecasts
    for each customer and model are evaluated.
    """
    predictions_df = _read_predictions(spark, data_dir)
    forecasts_df = read_table(spark, data_dir, "issued_forecasts")
    latest_forecasts_df = forecast_errors.get_latest_forecasts(forecasts_df)
    forecasts_with_actuals_df = forecast_errors.join_hourly_actuals(
        latest_forecasts_df,
        forecast_errors.compute_hourly_actuals(
            forecasts_df, inputs.readings(spark, data_dir)
        ),
    )
    class_metrics_df = class_metrics.weighted_metrics(predictions_df).withColumnRenamed(
        "n_rows", "n_scored"
    )
    error_metrics_df = forecast_errors.compute_error_metrics(
        forecasts_with_actuals_df, ["model_name"]
    )
    metrics_by_family = {
        "classification": _include_unscored_models(predictions_df, class_metrics_df),
        "forecasting": _include_unscored_models(
            forecasts_df, error_metrics_df.withColumnRenamed("n_pairs", "n_scored")
        ),
    }
    return upsert_results(
        comparison.stack(metrics_by_family, "family"), Workspace.open(spark, output_dir)
    )


def _include_unscored_models(
    predictions_df: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    """Return a row for every model in `predictions_df`, with `n_scored` = 0 for unscored models."""
    all_models_df = (
        predictions_df.select("model_name")
        .distinct()
        .join(metrics_df, "model_name", "left")
    )
    return all_models_df.fillna({"n_scored": 0})


def upsert_results(results_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert results by family and model name, and return the full comparison table."""
    key_cols = ["family", "model_name"]
    table = KeyedTable(
        workspace.spark, workspace.path("comparison"), _COMPARISON_SCHEMA, key_cols
    )
    table.upsert(results_df, (table.last_batch() or 0) + 1)
    comparison_df = table.read()
    if comparison_df.isEmpty():
        raise NotEnoughDataError("there are no results to compare")
    return comparison_df
