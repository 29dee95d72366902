import re
import tracemalloc
from itertools import combinations_with_replacement

import numpy as np
import pytest

from loadloom.errors import ModelNotFoundError
from loadloom.forecasting import backtest, fleet
from loadloom.forecasting.arima import Arima
from loadloom.models.regression import PooledRegression
from loadloom.operators.series import compute_mean_per_timestamp, pack_series
from loadloom.plans import forecasting, inputs, series
from loadloom.session import create_small_dataframe
from loadloom.sources.tables import SCHEMAS
from tests import brute_force, planted
from tests.planted import HOUR, MONDAY
from tests.support import (
    assert_same_rows,
    read_csv_headers,
    get_executed_plan,
    read_report,
    to_pandas,
    write_tables,
)

WAVE, WALK, FLAT, BRIEF, TINY = range(5)
SERIES = {
    WAVE: planted.daily_sine_series(400, seed=0),
    WALK: planted.arima_series(250, 0.6, 0.3, seed=1),
    FLAT: np.full(210, 0.1),
    BRIEF: 1000 + planted.daily_sine_series(30, seed=2) / 1000,
    TINY: np.array([1.0]),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    tables = {
        "meter_readings": planted.as_meter_readings(SERIES),
        "load_series": planted.as_load_series(SERIES),
    }
    return str(write_tables(tmp_path_factory.mktemp("planted"), **tables))


def make_packed_series_df(spark, series_by_id: dict[int, np.ndarray]):
    df = create_small_dataframe(
        spark, planted.as_load_series(series_by_id), SCHEMAS["load_series"]
    )
    return pack_series(
        compute_mean_per_timestamp(df, "series_id", "ds", "y"), "series_id"
    )


def group_by_series(df, order_col: str = "step") -> dict:
    return dict(list(to_pandas(df).sort_values(order_col).groupby(df.columns[0])))


def forecasts(spark, forecaster, series_by_id, **options) -> dict:
    models = fleet.fit_models(
        make_packed_series_df(spark, series_by_id), "series_id", forecaster
    )
    return group_by_series(fleet.forecast(models, forecaster, **options))


def least_squares_forecast(
    values: np.ndarray, lookback: int, degree: int = 1, steps: int = 24
):
    def expand(window):
        degrees = range(1, degree + 1)
        return [
            np.prod(term)
            for term_degree in degrees
            for term in combinations_with_replacement(window[::-1], term_degree)
        ]

    design = np.array(
        [expand(values[t - lookback : t]) for t in range(lookback, len(values))]
    )
    targets, history = values[lookback:], list(values)
    weights = np.linalg.pinv(design - design.mean(axis=0), rcond=1e-9) @ (
        targets - targets.mean()
    )
    intercept = targets.mean() - design.mean(axis=0) @ weights
    for _ in range(steps):
        history.append(intercept + weights @ expand(history[-lookback:]))
    return np.append(intercept, weights), np.array(history[len(values) :])


def test_linear_weights_match_minimum_norm_least_squares(spark, data_dir, tmp_path):
    fits = group_by_series(
        forecasting.linear_fit(spark, data_dir, output_dir=str(tmp_path)), "lag"
    )
    for key in (WAVE, WALK, BRIEF):
        np.testing.assert_allclose(
            fits[key].weight, least_squares_forecast(SERIES[key], 24)[0], atol=1e-6
        )
    assert list(fits[FLAT].weight) == [0.1] + [0.0] * 24
    (skipped,) = read_report(tmp_path, "skipped_by_linear")
    assert (skipped["customer_id"], skipped["status"]) == (TINY, "too_short")


def test_linear_forecast_is_recursive_and_uses_no_python_udf(spark, data_dir):
    result_df = forecasting.forecast_linear(spark, data_dir)
    assert "Python" not in get_executed_plan(result_df)
    by_series = group_by_series(result_df)
    for key in (WAVE, WALK, BRIEF):
        np.testing.assert_allclose(
            by_series[key].forecast,
            least_squares_forecast(SERIES[key], 24)[1],
            atol=1e-6,
        )
    assert set(by_series[FLAT].forecast) == {0.1}
    assert list(by_series[BRIEF].forecast_at) == [
        MONDAY + hour * HOUR for hour in range(30, 54)
    ]


def test_quadratic_forecast_requires_long_series(spark, data_dir):
    by_series = group_by_series(forecasting.forecast_polynomial(spark, data_dir))
    assert by_series.keys() == {WAVE, WALK, FLAT}
    np.testing.assert_allclose(
        by_series[WAVE].forecast,
        least_squares_forecast(SERIES[WAVE], 12, degree=2)[1],
        rtol=1e-6,
    )


def test_pooled_regression_matches_least_squares(spark, data_dir, tmp_path):
    lags_pdf = to_pandas(series.lag_features(spark, data_dir))
    design = np.column_stack(
        [np.ones(len(lags_pdf)), lags_pdf[["lag_1", "lag_7", "lag_24"]]]
    )
    weights, (sse,), *_ = np.linalg.lstsq(design, lags_pdf.power_kw)
    mse = sse / len(lags_pdf)
    expected = (
        len(lags_pdf),
        *weights,
        mse**0.5,
        1 - mse / lags_pdf.power_kw.var(ddof=0),
    )
    assert forecasting.pooled_lag_regression(spark, data_dir).first() == pytest.approx(
        expected, rel=1e-8
    )
    empty_fit_df = forecasting.pooled_lag_regression(
        spark, str(write_tables(tmp_path, meter_readings=[]))
    )
    assert empty_fit_df.first() == (0, *[None] * 6)


def test_pooled_polynomial_splits_weight_across_identical_features(spark):
    df = spark.range(20).selectExpr(
        "id AS a", "id AS b", "1 + 4 * id + 3 * id * id AS y"
    )
    model = PooledRegression.fit(df, ["a", "b"], "y", degree=2)
    assert [model.intercept, *model.weights] == pytest.approx([1, 2, 2, 1, 1, 1])
    assert model.transform(df).where("abs(y - y_pred) > 1e-6").isEmpty()


def test_arima_reports_exact_likelihood_at_local_maximum(spark, data_dir):
    fits = {
        row.customer_id: row for row in forecasting.arima_fit(spark, data_dir).collect()
    }
    assert [fits[key].status for key in SERIES] == [
        "ok",
        "ok",
        "constant",
        "too_short",
        "too_short",
    ]
    assert fits[FLAT][3:] == fits[BRIEF][3:] == (None,) * 6
    true_params_loglik = brute_force.arma_log_likelihood(
        np.diff(SERIES[WALK]), [0.6], [0.3], 1.0
    )
    assert fits[WALK].log_likelihood > true_params_loglik
    for fit in (fits[WAVE], fits[WALK]):
        diffs = np.diff(SERIES[fit.customer_id])
        assert fit.log_likelihood == pytest.approx(
            brute_force.arma_log_likelihood(diffs, [fit.ar], [fit.ma], fit.sigma2)
        )
        assert (fit.aic, fit.bic) == pytest.approx(
            np.array([6, 3 * np.log(len(diffs))]) - 2 * fit.log_likelihood
        )
        for ar, ma, factor in [fit.ar, fit.ma, 1] + 0.01 * np.vstack(
            [np.eye(3), -np.eye(3)]
        ):
            assert (
                brute_force.arma_log_likelihood(diffs, [ar], [ma], factor * fit.sigma2)
                < fit.log_likelihood + 0.01
            )


def test_arima_recovers_true_parameters_from_long_series():
    fit = Arima().fit(None, planted.arima_series(100_000, 0.6, 0.3, seed=1))
    assert (*fit["ar"], *fit["ma"], fit["sigma2"]) == pytest.approx(
        (0.6, 0.3, 1.0), abs=0.015
    )


def test_arima_forecasts_are_conditional_expectations_with_widening_bounds(
    spark, data_dir, tmp_path
):
    result_df = forecasting.forecast_arima(spark, data_dir, output_dir=str(tmp_path))
    by_series = group_by_series(result_df)
    walk_pdf, (ar, ma, sigma2) = (
        by_series[WALK],
        by_series[WALK][["ar", "ma", "sigma2"]].iloc[0],
    )
    expected_diffs = brute_force.arma_expectation(np.diff(SERIES[WALK]), [ar], [ma], 24)
    np.testing.assert_allclose(
        walk_pdf.forecast, SERIES[WALK][-1] + np.cumsum(expected_diffs)
    )
    psi = np.cumsum([1.0, *(ar + ma) * ar ** np.arange(23)])
    np.testing.assert_allclose(
        walk_pdf.upper_bound - walk_pdf.forecast,
        1.959964 * np.sqrt(sigma2 * np.cumsum(psi**2)),
    )
    assert set(by_series[FLAT][["forecast", "lower_bound", "upper_bound"]].stack()) == {
        0.1
    }
    assert read_csv_headers(tmp_path, "forecasts") == {",".join(result_df.columns)}


@pytest.mark.parametrize(
    "order", [(0, 1, 0), (0, 1, 1), (2, 0, 0), (2, 1, 2), (1, 2, 3)]
)
def test_arima_matches_brute_force_for_each_order(spark, order):
    values = np.random.default_rng(4).normal(5, 1, 80)
    d = order[1]
    (forecast_pdf,) = forecasts(spark, Arima(order), {0: values}, steps=5).values()
    fit = forecast_pdf.iloc[0]
    mean = values.mean() if d == 0 else 0.0
    diffs = np.diff(values, d) - mean
    assert fit.log_likelihood == pytest.approx(
        brute_force.arma_log_likelihood(diffs, fit.ar, fit.ma, fit.sigma2)
    )
    expected = mean + brute_force.arma_expectation(diffs, fit.ar, fit.ma, 5)
    np.testing.assert_allclose(
        np.diff(np.append(values, forecast_pdf.forecast), d)[-5:], expected, atol=1e-6
    )


def test_order_selection_recovers_true_order(spark, tmp_path):
    series_by_id = {
        0: planted.arima_series(900, 0.7, 0.0, seed=5),
        1: planted.arima_series(900, 0.0, 0.7, seed=6),
        2: np.ones(9),
    }
    data_dir = write_tables(tmp_path, load_series=planted.as_load_series(series_by_id))
    fits = to_pandas(forecasting.arima_order_selection(spark, str(data_dir)))
    assert len(fits) == 27
    assert fits[fits.best_by_bic][["series_id", "p", "q"]].to_numpy().tolist() == [
        [0, 1, 0],
        [1, 0, 1],
    ]
    assert list(fits.aic[fits.best_by_aic]) == list(
        fits.groupby("series_id").aic.min().dropna()
    )


def test_seasonal_jobs_forecast_constant_series_and_skip_short_series(spark, data_dir):
    additive = group_by_series(forecasting.forecast_seasonal(spark, data_dir))
    multiplicative = group_by_series(
        forecasting.forecast_seasonal_multiplicative(spark, data_dir)
    )
    assert additive.keys() == multiplicative.keys() == {WAVE, WALK, FLAT}
    assert (
        set(additive[FLAT].forecast) == set(multiplicative[FLAT].upper_bound) == {0.1}
    )
    wave_pdf = multiplicative[WAVE]
    np.testing.assert_allclose(
        wave_pdf.forecast, wave_pdf.trend * (1 + wave_pdf.season)
    )


def test_lstm_forecasts_sine_wave_deterministically(spark, tmp_path):
    history = SERIES[WAVE][:130]
    actual = SERIES[WAVE][130:154]
    load_rows = planted.as_load_series(
        {0: history, 1: history, 2: SERIES[FLAT], 3: history[:99]}
    )
    by_series = group_by_series(
        forecasting.forecast_lstm(
            spark, str(write_tables(tmp_path, load_series=load_rows))
        )
    )
    assert by_series.keys() == {0, 1, 2}
    assert np.mean((by_series[0].forecast - actual) ** 2) < actual.var() / 10
    assert list(by_series[0].forecast) == list(by_series[1].forecast)
    assert set(by_series[2].forecast) == {0.1}


def test_upload_forecast_uses_inferred_value_column(spark, data_dir, tmp_path):
    cells = ["oops", *(f'" {value} "' for value in SERIES[WALK])]
    csv_texts = [
        "\n".join(["a,b,Net Consumption", *(f"1,2,{cell}" for cell in cells)]),
        "\n".join(["y", *cells]),
        None,
    ]
    files = [
        (file_id, "series.csv", MONDAY, text) for file_id, text in enumerate(csv_texts)
    ]
    uploads_dir = str(write_tables(tmp_path, upload_files=files))
    by_file = group_by_series(
        forecasting.forecast_uploaded_files(spark, uploads_dir, output_dir=uploads_dir)
    )
    (expected,) = forecasts(spark, Arima(), {0: SERIES[WALK]}).values()
    assert (
        list(by_file[0].forecast)
        == list(by_file[1].forecast)
        == list(expected.forecast)
    )
    assert [row["file_id"] for row in read_report(tmp_path, "skipped_by_arima")] == [2]


def test_saved_models_forecast_one_week_without_refitting(
    spark, data_dir, tmp_path, workspace, monkeypatch
):
    week_df = forecasting.forecast_saved_models(
        spark, data_dir, output_dir=str(tmp_path)
    )
    by_model = dict(list(group_by_series(week_df)[WAVE].groupby("model_name")))
    weights = least_squares_forecast(SERIES[WAVE][:320], 24)[0]
    values = list(SERIES[WAVE])
    for _ in range(168):
        values.append(weights @ [1.0, *values[:-25:-1]])
    np.testing.assert_allclose(by_model["linear"].forecast, values[400:], atol=1e-6)
    origins = {
        name: (pdf.forecast_at.iloc[0] - MONDAY) / HOUR
        for name, pdf in by_model.items()
    }
    assert origins == {"linear": 400, "arima": 320, "seasonal": 320}
    non_null_cols = {
        name: list(pdf.dropna(axis=1).columns[5:]) for name, pdf in by_model.items()
    }
    assert non_null_cols == {
        "linear": [],
        "arima": ["ar", "ma"],
        "seasonal": list(fleet.BOUNDS),
    }
    assert len(read_report(tmp_path, "not_forecast")) == 3 * len([BRIEF, TINY])

    store_dir = tmp_path / "training" / "models" / "forecasters"
    mtimes = {file: file.stat().st_mtime_ns for file in store_dir.rglob("*")}
    monkeypatch.delattr(fleet, "fit_models")
    day_df = forecasting.forecast_saved_models(
        spark, data_dir, store_dir=str(store_dir), horizon=24
    )
    assert_same_rows(day_df, week_df.where("step <= 24"), tolerance=0)
    assert {file: file.stat().st_mtime_ns for file in store_dir.rglob("*")} == mtimes

    history_df = make_packed_series_df(spark, SERIES)
    with pytest.raises(ModelNotFoundError, match="'arima', 'linear', 'seasonal'"):
        forecasting.forecast_stored(
            str(store_dir), history_df, workspace, names=["lstm"]
        )
    with pytest.raises(ModelNotFoundError, match="no store"):
        forecasting.forecast_stored(str(tmp_path / "nowhere"), history_df, workspace)


def test_backtest_scores_20_percent_holdout_from_single_origin(
    spark, data_dir, tmp_path
):
    result_df = forecasting.forecast_backtest(spark, data_dir, output_dir=str(tmp_path))
    scores = {(row.customer_id, row.model_name): row for row in result_df.collect()}
    assert len(scores) == 3 * len(SERIES)
    errors = (
        SERIES[WAVE][320:] - least_squares_forecast(SERIES[WAVE][:320], 24, steps=80)[1]
    )
    assert scores[WAVE, "linear"][2:7] == (
        320,
        80,
        "ok",
        pytest.approx(abs(errors).mean()),
        pytest.approx(np.sqrt(np.mean(errors**2))),
    )
    assert scores[WAVE, "seasonal"].rmse < 1.3 < scores[WAVE, "arima"].rmse
    assert scores[FLAT, "arima"][4:] == ("ok", 0.0, 0.0, 0.0, 1.0)
    assert scores[BRIEF, "linear"][2:] == (24, 6, "too_short", None, None, None, None)
    assert scores[TINY, "seasonal"][2:5] == (0, 1, "too_short")
    assert spark.read.parquet(str(tmp_path / "held_out_forecasts")).count() == 3 * (
        80 + 50 + 42
    )


def test_backtest_selects_best_model_per_series(spark, data_dir):
    best_models_df = forecasting.backtest_best_model(spark, data_dir).where(
        "metric = 'rmse'"
    )
    by_customer = {row.customer_id: row.model_name for row in best_models_df.collect()}
    assert by_customer.keys() == {WAVE, WALK, FLAT}
    assert (by_customer[WAVE], by_customer[FLAT]) in {
        ("linear", "arima"),
        ("seasonal", "arima"),
    }


def test_backtest_beats_training_mean_baseline_on_realistic_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    key = "customer_id"
    holdouts = backtest.split_holdout(
        pack_series(inputs.read_meter_series(spark, data_dir), key), key
    ).collect()
    baseline_rmse = {
        row[key]: np.sqrt(
            np.mean((np.array(row.actual) - np.mean(row["values"] or 0)) ** 2)
        )
        for row in holdouts
    }
    scores = forecasting.forecast_backtest(spark, data_dir).where("status = 'ok'")
    scores = to_pandas(scores).assign(
        wins=lambda pdf: pdf.rmse < pdf[key].map(baseline_rmse)
    )
    win_rates = scores.groupby("model_name").wins.mean()
    assert min(win_rates["linear"], win_rates["seasonal"]) > 0.5
