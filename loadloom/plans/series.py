"""Time series preprocessing for forecasting: lags, windows, imputation and recent history."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import series
from loadloom.plans import inputs

TAIL_READINGS = 48
_PER_CUSTOMER = (["customer_id"], inputs.READING_ORDER)
_READING = ("reading_id", "read_at", "power_kw")


def _read_power_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = inputs.read_keyed_readings(spark, data_dir)
    return readings.select("customer_id", *inputs.READING_ORDER, "power_kw")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with three lagged power values from the same home as regression features."""
    readings = _read_power_readings(spark, data_dir)
    lagged = series.add_lag_features(readings, *_PER_CUSTOMER, "power_kw")
    return lagged.select(
        "customer_id", "seq", *_READING, *(f"lag_{lag}" for lag in series.LAGS)
    )


def _fill_missing_power(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    readings = _read_power_readings(spark, data_dir)
    filled = series.fill_missing(readings, *_PER_CUSTOMER, "power_kw", method)
    return filled.select("customer_id", "seq", *_READING, "was_missing")


def fill_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each home's missing power values by linear interpolation over row position."""
    return _fill_missing_power(spark, data_dir, "interpolate")


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each home's missing power values."""
    return _fill_missing_power(spark, data_dir, "forward")


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill each home's missing power values."""
    return _fill_missing_power(spark, data_dir, "backward")


def series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's latest `TAIL_READINGS` readings (one day's worth), ranked newest first."""
    latest = series.tail(
        inputs.readings(spark, data_dir), *_PER_CUSTOMER, TAIL_READINGS
    )
    return latest.select("customer_id", "recency", *_READING)


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows for external forecasters: 24 hourly inputs and a next-hour target."""
    return series.build_training_windows(
        inputs.read_meter_series(spark, data_dir), "customer_id"
    )


def prepare_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each home's readings to an hourly grid, for models that require gap-free input.

    The last 20% of each home's hours are marked as its test set.
    """
    return series.resample_hourly(inputs.readings(spark, data_dir))


def mean_abs_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute first difference per series, i.e. the MAE of a naive forecast."""
    return series.mean_abs_step(inputs.load_series(spark, data_dir), "series_id")
