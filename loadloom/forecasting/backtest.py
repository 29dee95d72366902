"""Fixed-origin backtesting: hold out the end of each series and score forecasts against it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from loadloom.domain import TEST_SHARE
from loadloom.forecasting import fleet
from loadloom.forecasting.fleet import Forecaster
from loadloom.operators.forecast_errors import FORECAST_METRICS, compute_error_metrics
from loadloom.operators.splits import compute_train_size

HOLDOUT_COLUMNS = ("future", "actual")


def split_holdout(
    series_df: DataFrame, key: str, test_share: float = TEST_SHARE
) -> DataFrame:
    """Split packed series into training (`times`, `values`) and holdout (`future`, `actual`)."""
    size = F.size("values")
    n_train = compute_train_size(size, test_share).cast("int")
    return series_df.select(
        key,
        F.slice("times", 1, n_train).alias("times"),
        F.slice("values", 1, n_train).alias("values"),
        F.slice("times", n_train + 1, size).alias("future"),
        F.slice("values", n_train + 1, size).alias("actual"),
    )


def fit(split_df: DataFrame, key: str, forecaster: Forecaster) -> DataFrame:
    """Fit models on the training split, passing the holdout columns through to avoid a join."""
    return fleet.fit_models(split_df, key, forecaster, *HOLDOUT_COLUMNS)


def predict_holdout(models: DataFrame, key: str, forecaster: Forecaster) -> DataFrame:
    """Return the actual and predicted value for each holdout observation."""
    return fleet.forecast_at(models, forecaster).select(
        key,
        "step",
        "forecast_at",
        col("actual").alias("y_true"),
        col("forecast").alias("y_pred"),
    )


def score(models: DataFrame, key: str, pairs: DataFrame) -> DataFrame:
    """Return split sizes, status and error metrics per series. Unfitted models get null metrics."""
    status = when(fleet.is_fitted(), fleet.OK).otherwise(col("status"))
    metrics_df = compute_error_metrics(pairs, [key]).drop("n_pairs")
    return _outcomes(models, key, status).join(metrics_df, key, "left")


def failed(split_df: DataFrame, key: str, forecaster: Forecaster) -> DataFrame:
    """Return `score` rows with null metrics for a forecaster whose entire job failed."""
    models = split_df.withColumns(
        {"model_name": lit(forecaster.name), "n_values": F.size("values")}
    )
    null_metrics = dict.fromkeys(FORECAST_METRICS, lit(None).cast("double"))
    return _outcomes(models, key, lit(fleet.FAILED)).withColumns(null_metrics)


def _outcomes(models: DataFrame, key: str, status: Column) -> DataFrame:
    return models.select(
        key,
        "model_name",
        col("n_values").cast("long").alias("n_train"),
        F.size("actual").cast("long").alias("n_test"),
        status.alias("status"),
    )
