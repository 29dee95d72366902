"""Time series preparation for forecasting. Each key is processed independently.

A *series table* has a key column, a timestamp `at` and a finite `value`, with one row per key and
timestamp. Duplicate timestamps are aggregated before the shuffle, so the length of a series is
bounded by its time range regardless of key skew. Operators on raw rows use `OrderedRows` instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from loadloom.domain import HORIZON, TEST_SHARE
from loadloom.errors import require_columns
from loadloom.functions.numbers import all_of, finite_or_null, is_finite, sum_of
from loadloom.functions.times import epoch_hours, hour_start
from loadloom.operators.ordering import OrderedRows
from loadloom.operators.splits import assign_split_by_position
from loadloom.session import get_parallelism

LAGS = (1, 7, 24)
FILL_METHODS = ("interpolate", "forward", "backward")
# Gaps are exploded in chunks of this many hours, so even very long gaps need no large array.
_CHUNK_HOURS = 4096


def compute_mean_per_timestamp(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Return a series table with the mean of the finite values per key and timestamp."""
    require_columns(df, key, time_col, value_col)
    valid_df = df.filter(
        col(key).isNotNull() & col(time_col).isNotNull() & is_finite(value_col)
    )
    return valid_df.groupBy(key, col(time_col).alias("at")).agg(
        avg(value_col).alias("value")
    )


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Aggregate valid readings to mean power (`value`) and `n_readings` per customer and epoch hour."""
    return readings.groupBy("customer_id", epoch_hours("read_at").alias("hour")).agg(
        avg("power_kw").alias("value"), count("*").alias("n_readings")
    )


def build_hourly_series(readings: DataFrame) -> DataFrame:
    """Return a series table of hourly mean power per customer, omitting hours without readings."""
    return compute_hourly_means(readings).select(
        "customer_id", hour_start("hour").alias("at"), "value"
    )


def pack_series(series: DataFrame, key: str) -> DataFrame:
    """Collect each series into one row, with `times` and `values` arrays sorted by time.

    Downstream processing is CPU-heavy but the data is small, so the partition count is fixed to
    stop adaptive query execution from coalescing the work into a few tasks.
    """
    points = sort_array(collect_list(struct("at", "value")))
    repartitioned_df = series.repartition(get_parallelism(series.sparkSession), key)
    packed_df = repartitioned_df.groupBy(key).agg(points.alias("points"))
    return packed_df.select(key, "points.at", "points.value").toDF(
        key, "times", "values"
    )


def resample_hourly(
    readings: DataFrame, *, test_share: float = TEST_SHARE
) -> DataFrame:
    """Resample each customer hourly from first to last reading and assign a train/test split.

    Hours without readings are linearly interpolated between the nearest observed hours.
    """
    time_window = Window.partitionBy("customer_id").orderBy("hour")
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hour = col("hour")
    value = col("value")
    gap = col("gap")
    step = col("step")
    observed_df = compute_hourly_means(readings).withColumns(
        {
            "gap": coalesce(lead(hour).over(time_window) - hour, lit(1)),
            "rise": coalesce(lead(value).over(time_window) - value, lit(0.0)),
            "first": F.min(hour).over(full_window),
            "last": F.max(hour).over(full_window),
        }
    )
    position = hour + step - col("first") + 1
    size = col("last") - col("first") + 1
    chunks_df = observed_df.withColumn(
        "run", explode(sequence(lit(0), gap - 1, lit(_CHUNK_HOURS)))
    )
    offsets = sequence("run", least(col("run") + _CHUNK_HOURS, gap) - 1)
    return chunks_df.withColumn("step", explode(offsets)).select(
        "customer_id",
        hour_start(hour + step).alias("hour_at"),
        when(step == 0, col("n_readings")).otherwise(0).alias("n_readings"),
        (value + col("rise") * step / gap).alias("power_kw"),
        assign_split_by_position(position, size, test_share).alias("split"),
    )


def build_training_windows(series: DataFrame, key: str, length: int = 24) -> DataFrame:
    """Build sliding windows of `length` values (`history`), each with the next value as `target`."""
    targets = posexplode(F.slice("times", length + 1, F.size("times")))
    windows_df = pack_series(series, key).select(
        key, "values", targets.alias("start", "target_at")
    )
    return windows_df.select(
        key,
        "target_at",
        F.slice("values", col("start") + 1, length).alias("history"),
        get("values", col("start") + length).alias("target"),
    )


def mean_abs_step(series: DataFrame, key: str, horizon: int = HORIZON) -> DataFrame:
    """Compute the mean absolute first difference of each series over its first `horizon` steps."""
    time_window = Window.partitionBy(key).orderBy("at")
    head_df = series.withColumn("seq", row_number().over(time_window)).filter(
        col("seq") <= horizon + 1
    )
    diffs_df = head_df.withColumn(
        "step", F.abs(col("value") - F.lag("value").over(time_window))
    )
    step_stats_df = diffs_df.groupBy(key).agg(
        count("step").cast("int").alias("n_steps"), avg("step").alias("mean_abs_step")
    )
    return (
        series.groupBy(key)
        .agg(count("value").alias("n_values"))
        .join(step_stats_df, key)
    )


def tail(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], length: int
) -> DataFrame:
    """Return the last `length` rows per key, ranked by `recency` (1 is the last row).

    Spark also applies the rank limit before the shuffle, so a hot key shuffles few rows.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    ranked_df = df.withColumn("recency", row_number().over(recency_window))
    return ranked_df.filter(col("recency") <= length)


def _add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *value_cols: str
) -> OrderedRows:
    require_columns(df, *keys, *order_cols, *value_cols)
    cleaned_df = df.withColumns({name: finite_or_null(name) for name in value_cols})
    return OrderedRows.of(cleaned_df, keys, order_cols).position("seq")


def add_lag_features(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Add `seq` and row-based `lag_<k>` columns, dropping rows missing the value or any lag."""
    lag_offsets = {f"lag_{lag}": lag for lag in lags}
    lagged_df = (
        _add_row_numbers(df, keys, order_cols, value_col)
        .lags(value_col, lag_offsets)
        .rows
    )
    return lagged_df.filter(
        all_of(col(name).isNotNull() for name in (value_col, *lag_offsets))
    )


def fill_missing(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: str | Sequence[str],
    method: str = "interpolate",
) -> DataFrame:
    """Fill null, NaN and infinite values in each given column from neighbouring rows.

    Interpolation is by row position, not by time. At the start and end of a key, every method uses
    the nearest valid value. Adds `seq`, a per-row `n_missing` count and a `was_missing` flag.
    """
    if method not in FILL_METHODS:
        raise ValueError(f"method must be one of {FILL_METHODS}, not {method!r}")
    value_cols = [value_cols] if isinstance(value_cols, str) else list(value_cols)
    lookup_exprs, fill_exprs = {}, {}
    for index, value_col in enumerate(value_cols):
        neighbour_cols = (f"_before_{index}", f"_after_{index}")
        current, before, after = map(col, (value_col, *neighbour_cols))
        if method == "interpolate":
            lookup_exprs[neighbour_cols] = when(
                current.isNotNull(), struct("seq", current.alias("value"))
            )
            fallbacks = (_interpolate(before, after), before.value, after.value)
        else:
            lookup_exprs[neighbour_cols] = current
            fallbacks = (before, after) if method == "forward" else (after, before)
        fill_exprs[value_col] = coalesce(current, *fallbacks)
    n_missing = sum_of(col(name).isNull().cast("int") for name in value_cols).cast(
        "int"
    )
    neighbours_df = (
        _add_row_numbers(df, keys, order_cols, *value_cols)
        .nearest_each(lookup_exprs)
        .rows
    )
    filled_df = neighbours_df.withColumns(
        {"was_missing": n_missing > 0, "n_missing": n_missing, **fill_exprs}
    )
    return filled_df.drop(
        *(name for neighbour_cols in lookup_exprs for name in neighbour_cols)
    )


def _interpolate(before: Column, after: Column) -> Column:
    fraction = (col("seq") - before.seq) / (after.seq - before.seq)
    return before.value + (after.value - before.value) * fraction
