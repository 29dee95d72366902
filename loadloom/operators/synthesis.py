"""Generate synthetic days of hourly readings from preset parameters or ones learned from real data.

Each day is the sum of a base load that drops at night, morning and evening peaks, and noise. Random
draws are keyed by customer and hour, so any number of homes can be generated without a shuffle.
"""

from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from loadloom.domain import HOURS_PER_DAY, PRIMARY, RESIDENCE_TYPES, SECONDARY, SEED
from loadloom.functions import draws
from loadloom.functions.arrays import array_sum
from loadloom.functions.times import add_hours, timestamp_literal
from loadloom.operators import quantiles
from loadloom.operators.feature_table import filter_labelled_rows
from loadloom.operators.hot_keys import join_lookup
from loadloom.operators.power import MIN_PROFILE_HOURS
from loadloom.session import materialize

FLEET_CLASS = "all"
FIRST_DAY = "2024-01-01"


@dataclass(frozen=True)
class DayShape:
    """Daily load shape. Widths are FWHM in hours, `night_*` scale the base load, the rest are kW."""

    base_mean: float
    base_std: float
    morning_intensity: float
    morning_width: float
    evening_intensity: float
    evening_width: float
    night_min: float
    night_max: float
    noise_std: float


# Default daily load shape for each residence type.
PRESETS = {
    SECONDARY: DayShape(0.25, 0.05, 1.0, 2.0, 0.9, 3.0, 0.3, 0.4, 0.10),
    PRIMARY: DayShape(0.50, 0.10, 1.8, 2.5, 1.5, 3.5, 0.3, 0.4, 0.12),
}
SHAPE_COLUMNS = tuple(field.name for field in fields(DayShape))

# Peak and night-time hours of a generated day.
_PEAK_HOURS = {"morning": 7.5, "evening": 19.5}
_NIGHT_BEGINS, _NIGHT_ENDS = 22, 6
_FWHM_PER_SIGMA = 2.355

# Settings for fitting a shape to real data: the inclusive hour range of each peak, the base load
# quantile, and the fractions of the standard deviation assigned to the base load and to noise.
_LEARNED_PEAK_HOURS = {"morning": (6, 9), "evening": (18, 21)}
_BASE_LOAD_QUANTILE = 0.1
_BASE_SPREAD, _NOISE_SPREAD = 0.3, 0.15

# Calibration targets when no profile was learned, and an epsilon for days with zero variance.
_DEFAULT_MEAN_POWER, _DEFAULT_STD_POWER = 1.0, 0.3
_STDDEV_EPSILON = 1e-6


def learn_profiles(readings: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Fit the load shape and power statistics of the fleet and, given `labels`, each residence type.

    If no customer in a class covers enough hours of the day, the class falls back to its preset
    and `learned` is false.
    """
    readings = readings.select(
        "customer_id", F.hour("read_at").alias("hour"), "power_kw"
    )
    if labels is None:
        class_names = [FLEET_CLASS]
        labelled_df = readings.withColumn("residence_type", lit(None).cast("string"))
    else:
        class_names = [FLEET_CLASS, *RESIDENCE_TYPES]
        lookup_df = filter_labelled_rows(labels, "residence_type").select(
            "customer_id", "residence_type"
        )
        labelled_df = join_lookup(readings, lookup_df, ["customer_id"], "left")

    classes_df = readings.sparkSession.range(1).select(
        explode(lit(class_names)).alias("profile_class")
    )
    stats_df = _compute_class_power_statistics(labelled_df).join(
        _get_classes_with_coverage(labelled_df), "profile_class"
    )
    is_learned = col("n_values").isNotNull()
    mean, stddev = col("mean"), sqrt("variance")
    shape = {name: lit(value) for name, value in asdict(PRESETS[SECONDARY]).items()}
    shape |= {
        "base_mean": col("base_load"),
        "base_std": _BASE_SPREAD * stddev,
        "noise_std": _NOISE_SPREAD * stddev,
    }
    for peak in _LEARNED_PEAK_HOURS:
        name = f"{peak}_intensity"
        shape[name] = when(mean > 0, coalesce(peak, mean) / mean).otherwise(shape[name])
    preset = _build_preset_columns("profile_class")
    shape_exprs = (
        when(is_learned, shape[name]).otherwise(preset[name]).alias(name)
        for name in shape
    )
    return classes_df.join(stats_df, "profile_class", "left").select(
        "profile_class",
        is_learned.alias("learned"),
        *shape_exprs,
        mean.alias("mean_power"),
        stddev.alias("std_power"),
        col("min").alias("min_power"),
        col("max").alias("max_power"),
    )


def _explode_profile_classes(df: DataFrame) -> DataFrame:
    class_names = array_compact(array(lit(FLEET_CLASS), "residence_type"))
    return df.withColumn("profile_class", explode(class_names))


def _compute_class_power_statistics(labelled_df: DataFrame) -> DataFrame:
    counts_df = labelled_df.groupBy("residence_type", "power_kw").agg(
        count("*").alias("n"),
        *(
            count_if(col("hour").between(*hour_range)).alias(peak)
            for peak, hour_range in _LEARNED_PEAK_HOURS.items()
        ),
    )
    peak_means = (
        try_divide(F.sum(col(peak) * col("power_kw")), F.sum(peak)).alias(peak)
        for peak in _LEARNED_PEAK_HOURS
    )
    base_load = quantiles.build_quantile_agg("power_kw", _BASE_LOAD_QUANTILE).alias(
        "base_load"
    )
    class_counts_df = _explode_profile_classes(materialize(counts_df))
    cumulative_df = quantiles.add_cumulative_counts_and_sums(
        class_counts_df, ["profile_class"], "power_kw"
    )
    return quantiles.describe(
        cumulative_df, ["profile_class"], "power_kw", base_load, *peak_means
    )


def _get_classes_with_coverage(labelled_df: DataFrame) -> DataFrame:
    n_hours = bit_count(bit_or(expr("shiftleft(1, hour)")))
    coverage_df = labelled_df.groupBy("customer_id", "residence_type").agg(
        n_hours.alias("n_hours")
    )
    eligible_df = coverage_df.filter(col("n_hours") >= MIN_PROFILE_HOURS)
    return _explode_profile_classes(eligible_df).select("profile_class").distinct()


def _build_preset_columns(type_col: str) -> dict[str, Column]:
    secondary = asdict(PRESETS[SECONDARY])
    primary = asdict(PRESETS[PRIMARY])
    is_secondary = col(type_col) == SECONDARY
    return {
        name: when(is_secondary, secondary[name]).otherwise(primary[name])
        for name in primary
    }


def generate_homes(
    spark: SparkSession,
    n_homes: int,
    *,
    secondary_share: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate customers 1 to `n_homes`, with a random `residence_type` if `secondary_share` is set."""
    homes = spark.range(1, n_homes + 1).toDF("customer_id")
    if secondary_share is None:
        return homes
    is_secondary = (
        draws.uniform(seed, "residence_type", "customer_id") < secondary_share
    )
    return homes.withColumn(
        "residence_type", when(is_secondary, SECONDARY).otherwise(PRIMARY)
    )


def generate_preset_days(
    homes: DataFrame, *, seed: int = SEED, day: str = FIRST_DAY
) -> DataFrame:
    """Generate one day of readings per home from the preset for its `residence_type`."""
    shapes_df = filter_labelled_rows(homes, "residence_type").withColumns(
        _build_preset_columns("residence_type")
    )
    readings = explode_to_readings(_with_hourly_powers(shapes_df, seed), day)
    return readings.select("customer_id", "read_at", "residence_type", "power_kw")


def generate_calibrated_days(
    homes: DataFrame,
    profile: dict[str, float | None],
    *,
    seed: int = SEED,
    day: str = FIRST_DAY,
) -> DataFrame:
    """Generate one day per home from a `learn_profiles` row, rescaled to its mean and stddev."""
    shapes_df = homes.withColumns({name: lit(profile[name]) for name in SHAPE_COLUMNS})
    daily_df = _with_hourly_powers(shapes_df, seed).withColumn(
        "level", array_sum("powers") / HOURS_PER_DAY
    )
    squared_deviations = transform("powers", lambda power: (power - col("level")) ** 2)
    daily_df = daily_df.withColumn(
        "spread", sqrt(array_sum(squared_deviations) / HOURS_PER_DAY)
    )

    mean = profile["mean_power"]
    stddev = profile["std_power"]
    if not profile["learned"]:
        mean = _DEFAULT_MEAN_POWER
        stddev = _DEFAULT_STD_POWER
    z_score = (col("power_kw") - col("level")) / (col("spread") + _STDDEV_EPSILON)
    power = greatest(z_score * stddev + mean, lit(0.0))
    return explode_to_readings(daily_df, day).select(
        "customer_id", "read_at", power.alias("power_kw")
    )


def _with_hourly_powers(homes: DataFrame, seed: int) -> DataFrame:
    """Add `powers`, an array of 24 hourly values sampled using each home's shape columns."""
    base_load = col("base_mean") + col("base_std") * draws.normal(
        seed, "base", "customer_id"
    )

    def sample_power(hour: Column) -> Column:
        uniform_draw = draws.uniform(seed, "night", "customer_id", hour)
        night_factor = (
            col("night_min") + (col("night_max") - col("night_min")) * uniform_draw
        )
        is_night = (hour >= _NIGHT_BEGINS) | (hour < _NIGHT_ENDS)
        power = base_load * when(is_night, night_factor).otherwise(1.0)
        for peak, centre in _PEAK_HOURS.items():
            distance = (hour - centre) / (col(f"{peak}_width") / _FWHM_PER_SIGMA)
            power += col(f"{peak}_intensity") * exp(-0.5 * distance**2)
        noise = col("noise_std") * draws.normal(seed, "noise", "customer_id", hour)
        return greatest(power + noise, lit(0.0))

    hours = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    return homes.withColumn("powers", transform(hours, sample_power))


def explode_to_readings(daily_df: DataFrame, day: str = FIRST_DAY) -> DataFrame:
    """Explode hourly `powers` arrays into `read_at` and `power_kw` rows on the given date."""
    hourly_df = daily_df.select(
        "*", posexplode_outer("powers").alias("hour", "power_kw")
    )
    read_at = add_hours(timestamp_literal(day), "hour")
    return hourly_df.withColumn("read_at", read_at).drop("powers", "hour")
