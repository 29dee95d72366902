"""Join forecasts to actuals and compute error metrics."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from loadloom.domain import TOLERANCE
from loadloom.errors import require_columns
from loadloom.functions.numbers import finite_or_null, is_finite
from loadloom.functions.times import epoch_hours, hour_start, timestamp_literal
from loadloom.operators.series import compute_hourly_means

FORECAST_METRICS = ("mae", "rmse", "mape", "r2")
_METRIC_TITLES = {"mae": "MAE", "rmse": "RMSE", "mape": "MAPE (%)", "r2": "R2"}


def filter_scorable_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Keep forecasts with a finite `y_pred` and add the target's epoch hour as `hour`."""
    require_columns(forecasts_df, "customer_id", "target_at", "y_pred")
    return forecasts_df.filter(is_finite("y_pred")).withColumn(
        "hour", epoch_hours("target_at")
    )


def join_hourly_actuals(
    forecasts_df: DataFrame, hourly_means_df: DataFrame
) -> DataFrame:
    """Join hourly means to add `y_true` and `residual`, dropping unmatched forecasts."""
    actuals_df = hourly_means_df.select(
        "customer_id", "hour", col("value").alias("y_true")
    )
    pairs_df = (
        filter_scorable_forecasts(forecasts_df)
        .join(actuals_df, ["customer_id", "hour"])
        .drop("hour")
    )
    return pairs_df.withColumn("residual", col("y_true") - col("y_pred"))


def filter_to_forecast_period(
    forecasts_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Keep readings within the forecast period. Supports streaming readings."""
    hour = epoch_hours("target_at")
    bounds = (
        hour_start(bound).cast("string") for bound in (F.min(hour), F.max(hour) + 1)
    )
    start, end = map(timestamp_literal, forecasts_df.agg(*bounds).first())
    return readings_df.filter((col("read_at") >= start) & (col("read_at") < end))


def compute_hourly_actuals(
    forecasts_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Compute hourly means of the readings within the forecast period."""
    return compute_hourly_means(filter_to_forecast_period(forecasts_df, readings_df))


def join_actuals_from_readings(
    forecasts_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Join each forecast to the customer's mean power in the target hour."""
    return join_hourly_actuals(
        forecasts_df, compute_hourly_actuals(forecasts_df, readings_df)
    )


def get_latest_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return the most recently issued forecasts for each customer and model."""
    group_cols = ["customer_id", "model_name"]
    latest_df = forecasts_df.groupBy(*group_cols).agg(
        F.max("issued_at").alias("issued_at")
    )
    return forecasts_df.join(latest_df, [*group_cols, "issued_at"], "left_semi")


def build_error_metric_aggs() -> list[Column]:
    """Build the `FORECAST_METRICS` aggregates over `y_true` and `y_pred`; overflow yields null.

    A zero actual makes MAPE very large rather than undefined. For constant actuals, R-squared is
    1 for a perfect forecast and 0 otherwise.
    """
    actual = col("y_true")
    abs_error = F.abs(actual - col("y_pred"))
    mae = avg(abs_error)
    mse = avg(abs_error * abs_error)
    r2 = (
        when(count(abs_error) < 2, None)
        .when(
            F.max(actual) - F.min(actual) < TOLERANCE, (mae < TOLERANCE).cast("double")
        )
        .otherwise(1.0 - try_divide(mse, var_pop(actual)))
    )
    mape = 100.0 * avg(abs_error / (F.abs(actual) + sys.float_info.epsilon))
    metrics = zip(FORECAST_METRICS, (mae, sqrt(mse), mape, r2), strict=True)
    return [finite_or_null(metric).alias(name) for name, metric in metrics]


def compute_error_metrics(pairs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `n_pairs` and the four error metrics for each group."""
    require_columns(pairs_df, *group_cols, "y_true", "y_pred")
    return pairs_df.groupBy(*group_cols).agg(
        count("*").alias("n_pairs"), *build_error_metric_aggs()
    )


def unpivot_metrics(metrics_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot error metrics into `metric` and `value` columns, using their display names."""
    renamed_df = metrics_df.withColumnsRenamed(_METRIC_TITLES)
    return renamed_df.unpivot(
        list(group_cols), list(_METRIC_TITLES.values()), "metric", "value"
    )
