"""Outlier filters. Statistics ignore missing values, and rows with missing values never pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from loadloom.domain import TOLERANCE
from loadloom.errors import require_columns
from loadloom.functions.numbers import all_of
from loadloom.operators import quantiles
from loadloom.operators.hot_keys import HotKeySplit, join_lookup
from loadloom.operators.scaling import Scaler
from loadloom.session import materialize

IQR_MULTIPLIER = 1.5
ZSCORE_THRESHOLD = 3.0


def _compute_iqr_bounds[Number: (float, Column)](
    q1: Number, q3: Number
) -> tuple[Number, Number]:
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def is_within_iqr_bounds(df: DataFrame, features: Sequence[str]) -> Column:
    """Return a predicate that every feature is within its IQR bounds, inclusive."""
    require_columns(df, *features)
    quartiles = quantiles.compute_column_quantiles(df, features, [0.25, 0.75])
    if len(quartiles) < len(features):
        return lit(False)
    bounds = {name: _compute_iqr_bounds(*quartiles[name]) for name in features}
    return all_of(
        col(name).between(lower - TOLERANCE, upper + TOLERANCE)
        for name, (lower, upper) in bounds.items()
    )


def is_within_zscore_threshold(
    df: DataFrame, features: Sequence[str], threshold: float = ZSCORE_THRESHOLD
) -> Column:
    """Return a predicate that every feature's absolute z-score is below `threshold`."""
    return all_of(
        F.abs(zscore) < threshold for zscore in Scaler.fit(df, features).columns()
    )


def summarize_outliers_by_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute each key's IQR bounds, outlier counts and inlier mean. Expects finite values."""
    lower, upper = _compute_iqr_bounds(
        quantiles.build_quantile_agg(value_col, 0.25),
        quantiles.build_quantile_agg(value_col, 0.75),
    )
    cumulative_df = quantiles.compute_skew_aware_cumulative_counts(
        HotKeySplit.of(df, key), value_col
    )
    bounds_df = cumulative_df.groupBy(key).agg(
        lower.alias("lower_fence"), upper.alias("upper_fence")
    )
    is_below = col(value_col) < col("lower_fence") - TOLERANCE
    is_above = col(value_col) > col("upper_fence") + TOLERANCE
    return (
        join_lookup(df, materialize(bounds_df), [key])
        .groupBy(key, "lower_fence", "upper_fence")
        .agg(
            count("*").alias("n_values"),
            count_if(is_below).alias("n_below"),
            count_if(is_above).alias("n_above"),
            avg(when(~is_below & ~is_above, col(value_col))).alias("mean_kept"),
        )
    )
