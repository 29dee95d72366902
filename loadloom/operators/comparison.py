"""Comparison of evaluation metrics across models."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from loadloom.domain import TOLERANCE
from loadloom.errors import NotEnoughDataError

# Lower is better for these metrics; higher is better for all others.
_ERROR_METRICS = ("mae", "rmse", "mape")


def stack(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union the tables, recording each table's name in `name_col`. Missing columns become null."""
    if not tables:
        raise NotEnoughDataError("there are no results to compare")
    tagged_dfs = (
        df.select(lit(name).alias(name_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def select_best_models(
    scores: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the best `model_name` per group and metric, given one row per group and model.

    Values within a relative tolerance of the best count as ties, broken by ascending model name.
    """
    metrics_df = scores.unpivot([*by, "model_name"], list(metrics), "metric", "value")
    metrics_df = metrics_df.dropna(subset="value")
    value, best = col("value"), col("best")
    window = Window.partitionBy(*by, "metric")
    is_error_metric = col("metric").isin(*_ERROR_METRICS)
    metrics_df = metrics_df.withColumn(
        "best",
        when(is_error_metric, F.min(value).over(window)).otherwise(
            F.max(value).over(window)
        ),
    )
    is_tied = F.abs(value - best) <= TOLERANCE * F.abs(best)
    best_models_df = metrics_df.groupBy(*by, "metric").agg(
        F.min(when(is_tied, struct("model_name", "value"))).alias("winner"),
        count("*").cast("int").alias("n_models"),
    )
    return best_models_df.select(
        *by, "metric", "winner.model_name", "winner.value", "n_models"
    )
