"""Fit a forecaster to each packed series and forecast from the resulting model table."""

import dataclasses
import json
from abc import ABC, abstractmethod
from datetime import timedelta
from statistics import NormalDist
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sqrt,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loadloom.domain import HORIZON, TOLERANCE
from loadloom.operators.ordering import OrderedRows
from loadloom.session import materialize, get_parallelism

OK = "ok"
CONSTANT = "constant"
TOO_SHORT = "too_short"
FAILED = "failed"

BOUNDS = ("lower_bound", "upper_bound")
HOURLY = timedelta(hours=1)
_MICROS_PER_HOUR = HOURLY // timedelta(microseconds=1)
_WAVES_OF_SLOW_FITS = 16

Parameters = dict[str, Any]


class Forecaster(ABC):
    """Base class for forecasters. Subclasses are frozen dataclasses with settings as fields."""

    name: ClassVar[str]
    # DDL schema of the fitted parameter columns in the model table.
    parameters: ClassVar[str]
    # Whether a single fit takes seconds, in which case each task should get only a few series.
    is_slow: ClassVar[bool] = False
    min_values: int

    @abstractmethod
    def fit(self, hours: np.ndarray | None, values: np.ndarray) -> Parameters:
        """Fit one non-constant series. `hours` holds epoch hours, or None without timestamps."""

    @abstractmethod
    def flat(self, level: float) -> Parameters:
        """Return parameters that produce a constant forecast of `level`."""

    @abstractmethod
    def predict(self, models: DataFrame) -> DataFrame:
        """Expand `future` timestamps with `explode_forecasts`, adding `forecast` and any bounds."""


def fit_models(
    series_df: DataFrame, key: str, forecaster: Forecaster, *kept: str
) -> DataFrame:
    """Return the model table: one row per series with its `status`, settings and parameters.

    If a series is too short or its fit raises, the error is recorded in its row without failing
    the job. The `kept` columns are passed through unchanged.
    """
    schema = StructType.fromDDL(f"status string, error string, {forecaster.parameters}")
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def fit(times: pa.Array, values: pa.Array) -> pa.Array:
        batch = zip(times, values, strict=True)
        return pa.array(
            [_fit_series(forecaster, *series) for series in batch], arrow_type
        )

    if forecaster.is_slow:
        series_df = _repartition_by_length(series_df, forecaster.min_values)
    if "times" not in series_df.columns:
        series_df = series_df.withColumn(
            "times", lit(None).cast("array<timestamp_ntz>")
        )
    # Wrap the UDF in `inline` so a downstream filter on status cannot make Spark evaluate it twice.
    return series_df.select(
        key,
        lit(forecaster.name).alias("model_name"),
        lit(json.dumps(dataclasses.asdict(forecaster))).alias("settings"),
        size("values").cast("long").alias("n_values"),
        try_element_at("times", lit(-1)).alias("last_at"),
        try_element_at("values", lit(-1)).alias("last_value"),
        inline(array(fit("times", "values"))),
        *kept,
    )


def _repartition_by_length(series_df: DataFrame, min_values: int) -> DataFrame:
    """Repartition the series, longest first, to balance the number of values fitted per task.

    A very long series gets its own partition, so the other cores can process the rest in parallel.
    Only the lengths are sorted, not the series data.
    """
    spark = series_df.sparkSession
    length = size("values")
    n_partitions = max(
        _WAVES_OF_SLOW_FITS * spark.sparkContext.defaultParallelism,
        get_parallelism(spark),
    )
    indexed_df = materialize(
        series_df.withColumn("_series", monotonically_increasing_id())
    )
    fit_cost = when(length >= min_values, length).otherwise(1)
    costs_df = indexed_df.select(
        "_series", fit_cost.alias("work"), (-fit_cost).alias("turn")
    )
    ordered_costs = OrderedRows.of(costs_df, [], ["turn", "_series"])
    cumulative_df = ordered_costs.running_sum(col("work"), "done", total="total").rows
    partition_id = floor((col("done") - col("work")) * n_partitions / col("total"))
    assignments_df = cumulative_df.select(
        "_series", partition_id.cast("int").alias("_task")
    )
    repartitioned_df = indexed_df.join(assignments_df, "_series").repartitionById(
        n_partitions, "_task"
    )
    return repartitioned_df.drop("_series", "_task")


def _fit_series(
    forecaster: Forecaster, times: pa.ListScalar, values: pa.ListScalar
) -> Parameters:
    if len(values) < forecaster.min_values:
        return {"status": TOO_SHORT, "error": f"needs {forecaster.min_values} values"}
    observations = values.values.to_numpy()
    if np.ptp(observations) < TOLERANCE:
        return {"status": CONSTANT, **forecaster.flat(observations[-1])}
    hours = (
        times.values.cast(pa.int64()).to_numpy() / _MICROS_PER_HOUR
        if times.is_valid
        else None
    )
    try:
        return {"status": OK, **forecaster.fit(hours, observations)}
    except Exception as error:
        return {"status": FAILED, "error": f"{type(error).__name__}: {error}"}


def is_fitted() -> Column:
    return col("status").isin(OK, CONSTANT)


def forecast(
    models: DataFrame,
    forecaster: Forecaster,
    steps: int = HORIZON,
    every: timedelta = HOURLY,
) -> DataFrame:
    """Forecast `steps` periods ahead for each fitted model, from its series' last timestamp.

    The result has the model columns plus `step`, `forecast_at`, `forecast` and the interval bounds.
    """
    if steps < 1:
        raise ValueError(f"cannot forecast {steps} steps")
    step_numbers = sequence(lit(1), lit(steps))
    future = transform(step_numbers, lambda step: col("last_at") + lit(every) * step)
    return forecast_at(models.withColumn("future", future), forecaster)


def forecast_at(models: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Like `forecast`, but use the timestamps in each model's `future` column."""
    null_bounds = dict.fromkeys(BOUNDS, lit(None).cast("double"))
    return forecaster.predict(models.where(is_fitted()).withColumns(null_bounds)).drop(
        "future"
    )


def explode_forecasts(models: DataFrame, **array_cols: Column) -> DataFrame:
    """Explode the model table to one row per model and `future` timestamp.

    Adds `step`, `forecast_at` and the matching element of each array in `array_cols`. If the table
    has an `actual` column, it is exploded in the same way.
    """
    if "actual" in models.columns:
        array_cols["actual"] = col("actual")
    aliased_cols = (
        column.alias(name)
        for name, column in {"forecast_at": col("future"), **array_cols}.items()
    )
    exploded_df = models.select(
        "*", posexplode(arrays_zip(*aliased_cols)).alias("_place", "_entry")
    )
    fields = {name: col("_entry")[name] for name in ("forecast_at", *array_cols)}
    return exploded_df.withColumns({"step": col("_place") + 1, **fields}).drop(
        "_place", "_entry"
    )


def with_prediction_interval(
    rows: DataFrame, variance: Column, interval_width: float
) -> DataFrame:
    """Add a symmetric prediction interval around `forecast`, assuming Gaussian errors."""
    margin = NormalDist().inv_cdf(0.5 + interval_width / 2) * sqrt(variance)
    mean = col("forecast")
    return rows.withColumns(
        {"lower_bound": mean - margin, "upper_bound": mean + margin}
    )
