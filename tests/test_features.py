from datetime import timedelta

import numpy as np
import pytest

from loadloom.errors import MissingColumnsError
from loadloom.operators import behavior, power, series
from loadloom.operators.hot_keys import HOT_KEY_ROWS_SETTING
from loadloom.operators.readings import normalize_readings
from loadloom.plans import features
from loadloom.session import create_small_dataframe
from tests.planted import MONDAY
from tests.support import get_executed_plan

SCHEMA = "customer_id int, read_at timestamp_ntz, power_kw double"
DAILY_SINE = 1 + 0.5 * np.sin(2 * np.pi * np.arange(672) / 48)


def table(spark, *customer_series, step=timedelta(minutes=30)):
    rows = [
        (customer, MONDAY + i * step, value)
        for customer, values in enumerate(customer_series)
        for i, value in enumerate(values)
    ]
    return create_small_dataframe(spark, rows[::-1], SCHEMA)


def test_day_at_threshold_counts_as_unoccupied(spark):
    readings = normalize_readings(table(spark, [1.0, 3.0, 8.0], step=timedelta(days=1)))
    row = behavior.behavioral_features(readings).first()
    assert (row.mean_daily_kwh, row.std_daily_kwh, row.occupancy_rate) == pytest.approx(
        (2.0, 1.802776, 2 / 3)
    )


def test_daily_sine_has_expected_daily_and_zero_weekly_amplitude(spark):
    row = behavior.behavioral_features(
        normalize_readings(table(spark, 2 * DAILY_SINE + 1000))
    ).first()
    assert (row.fft_daily_amp, row.fft_weekly_amp) == pytest.approx(
        (0.5, 0.0), abs=1e-10
    )


def test_fft_amplitude_respects_sampling_interval(spark):
    readings = normalize_readings(
        table(spark, DAILY_SINE[::2], step=timedelta(hours=1)), interval_hours=1.0
    )
    assert behavior.behavioral_features(
        readings, interval_hours=1.0
    ).first().fft_daily_amp == pytest.approx(0.5)


def test_missing_columns_error_lists_column_names(spark, tmp_path):
    ids_df = spark.range(1).toDF("customer_id")
    with pytest.raises(MissingColumnsError, match="'read_at', 'power_kw'"):
        normalize_readings(ids_df)
    ids_df.write.parquet(str(tmp_path / "meter_readings.parquet"))
    with pytest.raises(MissingColumnsError, match="'read_at', 'power_kw'"):
        features.behavioral_features(spark, str(tmp_path))


def test_behavioral_features_use_one_shuffle_and_no_python_udfs(spark, data_root):
    plan = get_executed_plan(
        features.behavioral_features(spark, str(data_root / "sf0.001"))
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
    assert "received_at" not in plan


def test_sine_spectrum_has_single_peak(spark):
    (row,) = power.compute_power_spectrum(table(spark, DAILY_SINE)).collect()
    assert row.magnitudes == pytest.approx([168, 0, 0, 0, 0], abs=1e-9)


def test_distributed_fft_matches_numpy_for_arbitrary_lengths(spark, hot_keys):
    spark.conf.set(HOT_KEY_ROWS_SETTING, "2")
    rng = np.random.default_rng(0)
    customer_series = [rng.random(n) + 5 for n in (24, 26, 32, 50, 97, 1009)]
    spectra = power.compute_power_spectrum(table(spark, *customer_series), n_peaks=20)
    assert "FlatMapGroupsInPandas" in get_executed_plan(spectra)
    actual = dict(spectra.collect())
    for customer, values in enumerate(customer_series):
        magnitudes = np.append(abs(np.fft.rfft(values - values.mean())), np.zeros(20))
        np.testing.assert_allclose(
            actual[customer], np.sort(magnitudes)[:-21:-1], atol=1e-10
        )


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("interpolate", [1, 1, 2, 3, 4, 4]),
        ("forward", [1, 1, 1, 1, 4, 4]),
        ("backward", [1, 1, 4, 4, 4, 4]),
    ],
)
def test_fills_missing_values_within_each_series(spark, method, expected):
    df = table(spark, [None, 1.0, float("nan"), None, 4.0, None], [None, None])
    filled_df = series.fill_missing(
        df, ["customer_id"], ["read_at"], "power_kw", method
    )
    assert [
        row.power_kw for row in filled_df.orderBy("customer_id", "seq").collect()
    ] == [*expected, None, None]
