"""Household consumption features and load profiles. Inputs must be valid canonical readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    size,
    stddev_pop,
    struct,
    transform,
    when,
)

from loadloom.domain import HOURS_PER_DAY
from loadloom.errors import require_columns
from loadloom.functions.numbers import mean_where
from loadloom.operators import quantiles
from loadloom.operators.hot_keys import HotKeySplit
from loadloom.operators.spectrum import N_PEAKS, compute_top_magnitudes
from loadloom.session import run_concurrently, materialize

CONSUMPTION_FEATURES = (
    "mean_power",
    "std_power",
    "min_power",
    "max_power",
    "active_share",
    "morning_peak",
    "evening_peak",
    *(f"fourier_{i}" for i in range(N_PEAKS)),
)

MIN_READINGS = 24
MIN_PROFILE_HOURS = 12
# Inclusive UTC hour range of each peak period.
_MORNING_HOURS = (6, 8)
_EVENING_HOURS = (18, 20)
# A household is active when its power exceeds this quantile of its own readings.
_IDLE_SHARE = 0.25


def compute_power_statistics(readings_df: DataFrame) -> DataFrame:
    """Compute power summary statistics and peak-hour means per customer."""
    require_columns(readings_df, "customer_id", "read_at", "power_kw")
    power, hour = col("power_kw"), F.hour("read_at")
    return readings_df.groupBy("customer_id").agg(
        count("*").alias("n_readings"),
        avg(power).alias("mean_power"),
        stddev_pop(power).alias("std_power"),
        F.min(power).alias("min_power"),
        F.max(power).alias("max_power"),
        mean_where(hour.between(*_MORNING_HOURS), power).alias("morning_peak"),
        mean_where(hour.between(*_EVENING_HOURS), power).alias("evening_peak"),
    )


def active_share(key_split: HotKeySplit) -> DataFrame:
    """Compute the fraction of each customer's readings strictly above their lower quartile."""
    cumulative_df = quantiles.compute_skew_aware_cumulative_counts(
        key_split, "power_kw"
    )
    n_idle = F.min(when(quantiles.reaches_quantile(_IDLE_SHARE), col("n_upto")))
    n_total = F.max("n_total")
    return cumulative_df.groupBy("customer_id").agg(
        ((n_total - n_idle) / n_total).alias("active_share")
    )


def _compute_stats_and_split_hot_keys(
    readings_df: DataFrame, min_readings: int
) -> tuple[DataFrame, HotKeySplit]:
    """Return statistics for customers with enough readings and a hot-key split of all readings."""
    stats_df = materialize(compute_power_statistics(readings_df))
    key_split = HotKeySplit.of(
        readings_df, "customer_id", stats_df.select("customer_id", "n_readings")
    )
    return stats_df.filter(col("n_readings") >= min_readings), key_split


def compute_power_spectrum(
    readings_df: DataFrame, *, n_peaks: int = N_PEAKS, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Compute the top spectral `magnitudes` of power for each customer with enough readings."""
    stats_df, key_split = _compute_stats_and_split_hot_keys(readings_df, min_readings)
    peaks_df = compute_top_magnitudes(key_split, "read_at", "power_kw", n_peaks)
    return peaks_df.join(stats_df.select("customer_id"), "customer_id")


def compute_consumption_features(
    readings_df: DataFrame, *, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Compute the twelve `CONSUMPTION_FEATURES` for each customer with enough readings."""
    stats_df, key_split = _compute_stats_and_split_hot_keys(readings_df, min_readings)
    active_share_df, peaks_df = run_concurrently(
        readings_df.sparkSession,
        lambda: active_share(key_split),
        lambda: compute_top_magnitudes(key_split, "read_at", "power_kw"),
    )
    fourier_exprs = {f"fourier_{i}": col("magnitudes")[i] for i in range(N_PEAKS)}
    joined_df = stats_df.join(active_share_df, "customer_id").join(
        peaks_df, "customer_id"
    )
    return joined_df.withColumns(fourier_exprs).select(
        "customer_id", *CONSUMPTION_FEATURES
    )


def compute_day_profiles(
    readings_df: DataFrame, min_hours: int = MIN_PROFILE_HOURS
) -> DataFrame:
    """Compute each customer's daily load profile as `power_kw` and `n_readings` arrays by hour.

    Power for hours with no readings is imputed with the mean of the observed hourly means.
    """
    hourly_df = readings_df.groupBy("customer_id", F.hour("read_at").alias("hour")).agg(
        struct(count("*").alias("n"), avg("power_kw").alias("power")).alias("observed")
    )
    profiles_df = hourly_df.groupBy("customer_id").agg(
        map_from_entries(collect_list(struct("hour", "observed"))).alias("by_hour"),
        avg("observed.power").alias("usual"),
    )
    hours = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    by_hour = col("by_hour")
    return profiles_df.filter(size(by_hour) >= min_hours).select(
        "customer_id",
        transform(hours, lambda hour: coalesce(by_hour[hour].n, lit(0))).alias(
            "n_readings"
        ),
        transform(hours, lambda hour: coalesce(by_hour[hour].power, "usual")).alias(
            "power_kw"
        ),
    )
