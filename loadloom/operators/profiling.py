"""Summaries of readings: totals, load curves, distributions and histograms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from loadloom.domain import TOLERANCE
from loadloom.functions.numbers import finite_or_null
from loadloom.functions.times import day_of
from loadloom.operators import quantiles
from loadloom.operators.hot_keys import coalesce_partitions, join_lookup
from loadloom.operators.readings import has_customer_and_timestamp, is_valid_reading
from loadloom.session import materialize

_DAILY_QUANTILES = {"q10": 0.1, **quantiles.QUARTILES}
# Limits the relative rank error to 1 / 1000.
_SKETCH_ACCURACY = 1000
# 2**14 HyperLogLog registers estimate a distinct count with a standard error under 1%.
_SKETCH_REGISTER_BITS = 14


def compute_overview(raw_df: DataFrame) -> DataFrame:
    """Return a single-row summary of raw readings, including invalid rows."""
    totals_df = raw_df.agg(
        count("*").alias("n_rows"),
        count_if(is_valid_reading()).alias("n_usable"),
        count_distinct("customer_id").alias("n_customers"),
        avg(finite_or_null("power_kw")).alias("mean_power"),
        F.min("read_at").alias("first_at"),
        F.max("read_at").alias("last_at"),
    )
    n_days = datediff(day_of("last_at"), day_of("first_at")) + 1
    return totals_df.withColumn("n_days", coalesce(n_days, lit(0)))


def union_sources(real_df: DataFrame, trials_df: DataFrame) -> DataFrame:
    """Union real readings and synthetic trial sets, tagging each row with its `source`."""
    trial_source = concat(lit("trial:"), "set_name")
    return real_df.select(
        lit("real").alias("source"), "read_at", "power_kw"
    ).unionByName(trials_df.select(trial_source.alias("source"), "read_at", "power_kw"))


def compute_load_curve(readings_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the mean and sample standard deviation of power per group and hour of day."""
    return readings_df.groupBy(group_col, hour("read_at").alias("hour_of_day")).agg(
        count("*").alias("n_values"),
        avg("power_kw").alias("mean_power"),
        stddev_samp("power_kw").alias("std_power"),
    )


def summarize_distribution(readings_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the mean, sample stddev, range and exact quartiles of power per group in one scan."""
    cumulative_df = quantiles.add_cumulative_counts_and_sums(
        quantiles.tally(readings_df, [group_col], "power_kw"), [group_col], "power_kw"
    )
    quartiles = quantiles.build_quantile_aggs("power_kw", quantiles.QUARTILES)
    n = col("n_values")
    return quantiles.describe(
        cumulative_df, [group_col], "power_kw", *quartiles
    ).select(
        group_col,
        n,
        col("mean").alias("mean_power"),
        sqrt(col("variance") * try_divide(n, n - 1)).alias("std_power"),
        col("min").alias("min_power"),
        *quantiles.QUARTILES,
        col("max").alias("max_power"),
    )


def compute_shared_bin_histogram(
    df: DataFrame, group_col: str, value_col: str, n_bins: int
) -> DataFrame:
    """Count finite values per group in equal-width bins spanning the global range."""
    low, high = df.agg(F.min(value_col), F.max(value_col)).first()
    bounds = {"_low": lit(low).cast("double"), "_high": lit(high).cast("double")}
    return _compute_histogram(
        df.withColumns(bounds),
        group_col,
        value_col,
        n_bins,
        col("_high") == col("_low"),
    )


def compute_per_group_histogram(
    df: DataFrame, group_col: str, value_col: str, n_bins: int
) -> DataFrame:
    """Count finite values per group in equal-width bins spanning that group's range."""
    bounds_df = df.groupBy(group_col).agg(
        F.min(value_col).alias("_low"), F.max(value_col).alias("_high")
    )
    is_constant = col("_high") - col("_low") < TOLERANCE
    return _compute_histogram(
        join_lookup(df, materialize(bounds_df), [group_col]),
        group_col,
        value_col,
        n_bins,
        is_constant,
    )


def _compute_histogram(
    df: DataFrame, group_col: str, value_col: str, n_bins: int, is_constant: Column
) -> DataFrame:
    """Count values per bin, including empty bins. Values on an inner edge go in the upper bin."""
    low = col("_low")
    span = col("_high") - col("_low")
    bin_index = col("bin")
    raw_bin = floor(n_bins * (col(value_col) - low) / span + TOLERANCE)
    clamped_bin = (
        when(is_constant, 0).otherwise(least(raw_bin, lit(n_bins - 1))).cast("int")
    )
    counts_df = df.groupBy(group_col, "_low", "_high", clamped_bin.alias("bin")).count()
    histograms_df = counts_df.groupBy(group_col, "_low", "_high").agg(
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts")
    )
    return histograms_df.withColumn(
        "bin", explode(sequence(lit(0), lit(n_bins - 1)))
    ).select(
        group_col,
        bin_index,
        (low + bin_index * span / n_bins).alias("bin_low"),
        (low + (bin_index + 1) * span / n_bins).alias("bin_high"),
        coalesce(col("counts")[bin_index], lit(0)).alias("n_values"),
    )


def estimate_daily_quantiles(readings_df: DataFrame) -> DataFrame:
    """Estimate daily base load and quartiles across customers with bounded, mergeable sketches."""
    estimates = percentile_approx(
        "power_kw", list(_DAILY_QUANTILES.values()), _SKETCH_ACCURACY
    )
    return (
        coalesce_partitions(readings_df)
        .groupBy(day_of("read_at").alias("day"))
        .agg(
            count("*").alias("n_values"),
            F.min("power_kw").alias("min_power"),
            *(estimates[i].alias(name) for i, name in enumerate(_DAILY_QUANTILES)),
            F.max("power_kw").alias("max_power"),
        )
    )


def estimate_daily_customers(raw_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct customers from one HyperLogLog sketch per day."""
    daily_df = (
        raw_df.filter(has_customer_and_timestamp())
        .groupBy(day_of("read_at").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("customer_id", _SKETCH_REGISTER_BITS).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily_df.select(
        "day",
        "n_rows",
        hll_sketch_estimate("sketch").alias("customers_today"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "customers_so_far"
        ),
    )
