"""Household behavioural features: occupancy, weekend usage, and daily and weekly seasonality.

The functions expect valid canonical readings. Days are UTC dates, and a day without readings is
not counted as unoccupied.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    floor,
    greatest,
    hypot,
    least,
    lit,
    rint,
    sin,
    stddev_samp,
    try_divide,
    when,
)

from loadloom.domain import HOURS_PER_DAY, INTERVAL_HOURS, RESIDENCE_TYPES
from loadloom.errors import require_columns
from loadloom.functions.numbers import mean_where
from loadloom.functions.times import day_of, is_weekend
from loadloom.operators.ordering import OrderedRows

BEHAVIORAL_FEATURES = (
    "total_days",
    "mean_daily_kwh",
    "std_daily_kwh",
    "low_consumption_day_ratio",
    "occupancy_rate",
    "weekday_mean_kwh",
    "weekend_mean_kwh",
    "weekend_weekday_ratio",
    "fft_daily_amp",
    "fft_weekly_amp",
)

# A home is considered unoccupied on days with consumption at or below this threshold.
LOW_DAY_KWH = 0.5
# Keeps the weekend ratio finite for a home that is only used at weekends.
_RATIO_EPSILON = 1e-9
_MIN_FFT_READINGS = 4
_FFT_PERIOD_DAYS = {"fft_daily_amp": 1, "fft_weekly_amp": 7}


def daily_energy(
    readings: DataFrame, *extra_aggs: Column, low_day_kwh: float = LOW_DAY_KWH
) -> DataFrame:
    """Sum energy per customer and day, and flag weekends and low-consumption days.

    Supports streaming input.
    """
    daily_df = readings.groupBy("customer_id", day_of("read_at").alias("day")).agg(
        count("*").alias("n_readings"),
        F.sum("energy_kwh").alias("daily_energy_kwh"),
        *extra_aggs,
    )
    return _with_day_flags(daily_df, low_day_kwh)


def merge_daily_aggregates(
    partial_df: DataFrame, *, low_day_kwh: float = LOW_DAY_KWH
) -> DataFrame:
    """Merge partial daily aggregates into one row per customer and day, and recompute the flags."""
    sums = (F.sum(name).alias(name) for name in ("n_readings", "daily_energy_kwh"))
    return _with_day_flags(
        partial_df.groupBy("customer_id", "day").agg(*sums), low_day_kwh
    )


def _with_day_flags(daily_df: DataFrame, low_day_kwh: float) -> DataFrame:
    # Round to six decimals so summation order cannot flip the flag for a day at the threshold.
    is_low_day = F.round("daily_energy_kwh", 6) <= low_day_kwh
    return daily_df.withColumns(
        {"is_weekend": is_weekend("day"), "is_low_day": is_low_day}
    )


def occupancy(daily_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute occupancy and weekday/weekend consumption per customer from daily aggregates."""
    energy = col("daily_energy_kwh")
    weekend = col("is_weekend")
    customers = daily_df.groupBy("customer_id").agg(
        count("*").alias("total_days"),
        count_if("is_low_day").alias("low_days"),
        avg(energy).alias("mean_daily_kwh"),
        coalesce(stddev_samp(energy), lit(0.0)).alias("std_daily_kwh"),
        mean_where(~weekend, energy).alias("weekday_mean_kwh"),
        mean_where(weekend, energy).alias("weekend_mean_kwh"),
        *extra_aggs,
    )
    low_day_ratio = col("low_days") / col("total_days")
    weekend_ratio = try_divide(
        "weekend_mean_kwh", col("weekday_mean_kwh") + _RATIO_EPSILON
    )
    return customers.withColumns(
        {
            "low_consumption_day_ratio": low_day_ratio,
            "occupancy_rate": 1.0 - low_day_ratio,
            "weekend_weekday_ratio": coalesce(weekend_ratio, lit(0.0)),
        }
    )


def behavioral_features(
    readings: DataFrame,
    *,
    tie_break: Sequence[str] = (),
    low_day_kwh: float = LOW_DAY_KWH,
    interval_hours: float = INTERVAL_HOURS,
) -> DataFrame:
    """Compute `n_readings` and the ten `BEHAVIORAL_FEATURES` for each customer.

    Each seasonal amplitude is one bin of the Fourier transform of the readings, ordered by time and
    `tie_break`. A single bin is a sum of sines and cosines, so it is aggregated with the energy, by
    day and then by customer. The readings are therefore shuffled once and never leave the JVM.
    """
    order_cols = ["read_at", *tie_break]
    require_columns(readings, "customer_id", *order_cols, "energy_kwh")
    pruned_df = readings.select("customer_id", *order_cols, "energy_kwh")
    indexed_df = (
        OrderedRows.of(pruned_df, ["customer_id"], order_cols)
        .position("seq", size="n")
        .rows
    )

    readings_per_day = round(HOURS_PER_DAY / interval_hours)
    fourier_aggs, amplitudes = [], []
    for name, period_days in _FFT_PERIOD_DAYS.items():
        period = period_days * readings_per_day
        indexed_df = indexed_df.withColumn(name, _phase(max(period, 1)))
        fourier_aggs += [
            F.sum(col("energy_kwh") * cos(name)).alias(f"{name}_cos"),
            F.sum(col("energy_kwh") * sin(name)).alias(f"{name}_sin"),
        ]
        amplitudes.append((_amplitude(name) if period else lit(0.0)).alias(name))

    daily_df = daily_energy(indexed_df, *fourier_aggs, low_day_kwh=low_day_kwh)
    customers = occupancy(
        daily_df, F.sum("n_readings").alias("n_readings"), *amplitudes
    )
    return customers.select("customer_id", "n_readings", *BEHAVIORAL_FEATURES)


def _phase(period: int) -> Column:
    """Return each reading's phase angle in the frequency bin nearest to `period` (in readings).

    A bin spans whole cycles, so the series needs no mean-centring. Multiplying the bin index by the
    row index can overflow for a hot key, so the angle is computed as the phase of the exact period
    plus the bin's small drift.
    """
    n, row_index = col("n"), col("seq") - 1
    bin_index = greatest(lit(1.0), least(rint(n / period), floor(n / 2)))
    drift = (bin_index * period - n) * row_index / n
    return (row_index % period + drift) * (math.tau / period)


def _amplitude(name: str) -> Column:
    n = F.sum("n_readings")
    magnitude = hypot(F.sum(f"{name}_cos"), F.sum(f"{name}_sin"))
    return when(n >= _MIN_FFT_READINGS, 2.0 * magnitude / n).otherwise(0.0)


def summarize_segments(customers: DataFrame, segment_col: str) -> DataFrame:
    """Return the customer count, mean occupancy and mean daily kWh per label, cluster or class."""
    return customers.groupBy(segment_col).agg(
        count("*").alias("n_customers"),
        avg("occupancy_rate").alias("mean_occupancy"),
        avg("mean_daily_kwh").alias("mean_daily_kwh"),
    )


def with_declared_segment(customers: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add `segment`: the declared residence type, or 'unknown' if it is missing or invalid."""
    declared_type = col("residence_type")
    segment = when(declared_type.isin(*RESIDENCE_TYPES), declared_type).otherwise(
        "unknown"
    )
    return customers.join(lookup_df, "customer_id", "left").withColumn(
        "segment", segment
    )
