"""Per-series forecasting jobs. Each job persists its model table and reports skipped series."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_prepend, col, explode, get, lit, posexplode

from loadloom.domain import EPOCHS, HORIZON, HOURS_PER_WEEK, SEED, TEST_SHARE
from loadloom.errors import ModelNotFoundError, NotEnoughDataError
from loadloom.forecasting import backtest, fleet
from loadloom.forecasting.arima import Arima, select_orders
from loadloom.forecasting.fleet import BOUNDS, Forecaster
from loadloom.forecasting.linear import Linear
from loadloom.forecasting.lstm import Lstm
from loadloom.forecasting.seasonal import Seasonal
from loadloom.forecasting.store import STANDARD_FORECASTERS, ForecasterStore
from loadloom.functions.numbers import finite_or_null
from loadloom.models.regression import PooledRegression
from loadloom.operators import uploads
from loadloom.operators.comparison import select_best_models
from loadloom.operators.forecast_errors import FORECAST_METRICS
from loadloom.operators.series import LAGS, pack_series
from loadloom.plans import inputs
from loadloom.plans.series import lag_features
from loadloom.session import (
    map_concurrently,
    materialize,
    get_parallelism,
    create_small_dataframe,
)
from loadloom.sources.tables import read_table
from loadloom.sources.workspace import Workspace

log = logging.getLogger("loadloom")

# Fitting 90 terms takes about twice as many windows, so a series needs at least 200 values.
QUADRATIC = Linear(lookback=12, degree=2, min_windows=188, limit=1e6)
CANDIDATE_ORDERS = tuple((p, 1, q) for p, q in product(range(3), repeat=2))

_FORECAST = ("step", "forecast_at", "forecast")


def get_forecaster_store(workspace: Workspace) -> ForecasterStore:
    return ForecasterStore(workspace.spark, workspace.path("models", "forecasters"))


def _fit(
    packed: DataFrame, key: str, forecaster: Forecaster, workspace: Workspace
) -> DataFrame:
    models = get_forecaster_store(workspace).fit(packed, key, forecaster)
    skipped = models.filter(~fleet.is_fitted()).select(
        key, "n_values", "status", "error"
    )
    workspace.report_table(f"skipped_by_{forecaster.name}", skipped)
    return models


def _fit_meters(
    workspace: Workspace, data_dir: str, forecaster: Forecaster
) -> DataFrame:
    packed = pack_series(
        inputs.read_meter_series(workspace.spark, data_dir), "customer_id"
    )
    return _fit(packed, "customer_id", forecaster, workspace)


def _forecast_meters(
    workspace: Workspace, data_dir: str, forecaster: Forecaster, horizon: int
) -> DataFrame:
    return fleet.forecast(
        _fit_meters(workspace, data_dir, forecaster), forecaster, horizon
    )


def _forecast_loads(
    workspace: Workspace, data_dir: str, forecaster: Forecaster, horizon: int
) -> DataFrame:
    packed = pack_series(inputs.load_series(workspace.spark, data_dir), "series_id")
    return fleet.forecast(
        _fit(packed, "series_id", forecaster, workspace), forecaster, horizon
    )


def _with_scalar_coefficients(models: DataFrame) -> DataFrame:
    return models.withColumns({name: get(name, 0) for name in ("ar", "ma")})


def linear_fit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit an hourly AR(24) model per customer and return its weights; lag 0 is the intercept."""
    forecaster = Linear()
    workspace = Workspace.open(spark, output_dir)
    models = _fit_meters(workspace, data_dir, forecaster).filter(fleet.is_fitted())
    weights = posexplode(array_prepend("weights", col("intercept"))).alias(
        "lag", "weight"
    )
    n_windows = (col("n_values") - forecaster.lookback).alias("n_windows")
    return models.select("*", weights).select("customer_id", "lag", n_windows, "weight")


def forecast_linear(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """A day ahead for each home, from its own autoregression: the cheapest forecaster."""
    predictions = _forecast_meters(
        Workspace.open(spark, output_dir), data_dir, Linear(), horizon
    )
    return predictions.select("customer_id", *_FORECAST)


def forecast_polynomial(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast long series using autoregression with squared and interaction terms.

    The model can diverge, in which case its forecast is null from that step onward.
    """
    predictions = _forecast_loads(
        Workspace.open(spark, output_dir), data_dir, QUADRATIC, horizon
    )
    return predictions.select("series_id", *_FORECAST)


def pooled_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression across all customers to measure how well lag features predict power."""
    weight_fields = ", ".join(f"weight_{lag} double" for lag in LAGS)
    schema = f"n_rows bigint, intercept double, {weight_fields}, rmse double, r2 double"
    lagged = lag_features(spark, data_dir)
    try:
        model = PooledRegression.fit(lagged, [f"lag_{lag}" for lag in LAGS], "power_kw")
    except NotEnoughDataError:
        return create_small_dataframe(spark, [{"n_rows": 0}], schema)
    summary_row = (model.n_rows, model.intercept, *model.weights, model.rmse, model.r2)
    return create_small_dataframe(spark, [summary_row], schema)


def arima_fit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit ARIMA(1,1,1) per customer and return the coefficients, log-likelihood, AIC and BIC."""
    models = _with_scalar_coefficients(
        _fit_meters(Workspace.open(spark, output_dir), data_dir, Arima())
    )
    return models.select(
        "customer_id",
        "n_values",
        "status",
        "ar",
        "ma",
        "sigma2",
        "log_likelihood",
        "aic",
        "bic",
    )


def forecast_arima(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """A day ahead for each home by ARIMA(1,1,1), with a 95% band that widens with the horizon."""
    workspace = Workspace.open(spark, output_dir)
    predictions = _with_scalar_coefficients(
        _forecast_meters(workspace, data_dir, Arima(), horizon)
    )
    forecasts = predictions.select(
        "customer_id", *_FORECAST, *BOUNDS, "ar", "ma", "sigma2"
    )
    workspace.write_csv("forecasts", forecasts)
    return forecasts


def arima_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search nine ARIMA orders per series and flag the best by AIC and by BIC."""
    packed = pack_series(inputs.load_series(spark, data_dir), "series_id")
    return select_orders(packed, "series_id", CANDIDATE_ORDERS)


def forecast_seasonal(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """A day ahead for each home from its trend and its habits by hour and by weekday."""
    predictions = _forecast_meters(
        Workspace.open(spark, output_dir), data_dir, Seasonal(), horizon
    )
    return predictions.select("customer_id", *_FORECAST, *BOUNDS)


def forecast_seasonal_multiplicative(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast with multiplicative seasonality, including the trend and seasonal components."""
    predictions = _forecast_loads(
        Workspace.open(spark, output_dir),
        data_dir,
        Seasonal(mode="multiplicative"),
        horizon,
    )
    return predictions.select("series_id", *_FORECAST, *BOUNDS, "trend", "season")


def forecast_lstm(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = HORIZON,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Forecast with one LSTM per series. This is by far the most expensive forecaster."""
    workspace = Workspace.open(spark, output_dir)
    predictions = _forecast_loads(
        workspace, data_dir, Lstm(epochs=epochs, seed=seed), horizon
    )
    return workspace.publish("forecasts", predictions.select("series_id", *_FORECAST))


def forecast_uploaded_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each upload with ARIMA (24 steps by default), inferring the value column."""
    files = read_table(spark, data_dir, "upload_files")
    predictions = forecast_uploads(
        files, Workspace.open(spark, output_dir), Arima(), horizon
    )
    return _with_scalar_coefficients(predictions).select(
        "file_id", "step", "n_values", "last_value", "ar", "ma", "forecast"
    )


def forecast_uploads_lstm(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = HOURS_PER_WEEK,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Train one LSTM per uploaded file and forecast up to a week of hourly steps."""
    if not 1 <= horizon <= HOURS_PER_WEEK:
        raise ValueError(
            f"the horizon must be 1 to {HOURS_PER_WEEK} steps, not {horizon}"
        )
    files = read_table(spark, data_dir, "upload_files")
    forecaster = Lstm(epochs=epochs, seed=seed)
    predictions = forecast_uploads(
        files, Workspace.open(spark, output_dir), forecaster, horizon
    )
    return predictions.select("file_id", "step", "n_values", "last_value", "forecast")


def forecast_uploads(
    files: DataFrame, workspace: Workspace, forecaster: Forecaster, steps: int = HORIZON
) -> DataFrame:
    """Forecast each CSV file in record order, ignoring timestamps, and export the result."""
    repartitioned = files.repartition(get_parallelism(workspace.spark), "file_id")
    models = _fit(uploads.value_series(repartitioned), "file_id", forecaster, workspace)
    predictions = fleet.forecast(models, forecaster, steps)
    if forecaster.is_slow:
        predictions = workspace.write_table("forecasts", predictions)
    workspace.write_csv("forecasts", predictions.select("file_id", "step", "forecast"))
    return predictions


def forecast_from_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    horizon: int = HORIZON,
) -> DataFrame:
    """Fit and store three forecasters per customer, then forecast from each stored model."""
    workspace = Workspace.open(spark, output_dir)
    packed = materialize(
        pack_series(inputs.read_meter_series(spark, data_dir), "customer_id")
    )
    store = fit_and_store_forecasters(packed, "customer_id", workspace)
    return forecast_stored(store.root, packed, workspace, horizon=horizon).drop(
        "ar", "ma"
    )


def forecast_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store_dir: str | None = None,
    horizon: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Forecast each customer's load from an existing model store without modifying the store.

    If `store_dir` is omitted, models are first trained on the earliest 80% of each series.
    """
    workspace = Workspace.open(spark, output_dir)
    key = "customer_id"
    packed = materialize(pack_series(inputs.read_meter_series(spark, data_dir), key))
    if store_dir is None:
        train_workspace = Workspace.open(spark, workspace.path("training"))
        store_dir = fit_and_store_forecasters(
            backtest.split_holdout(packed, key), key, train_workspace
        ).root
    return forecast_stored(store_dir, packed, workspace, horizon=horizon)


def fit_and_store_forecasters(
    packed: DataFrame,
    key: str,
    workspace: Workspace,
    forecasters: Sequence[Forecaster] = STANDARD_FORECASTERS,
) -> ForecasterStore:
    """Fit each forecaster to every packed series and save the models to the workspace's store."""
    map_concurrently(
        workspace.spark, forecasters, partial(_fit, packed, key, workspace=workspace)
    )
    return get_forecaster_store(workspace)


def forecast_stored(
    store_dir: str,
    history: DataFrame,
    workspace: Workspace,
    *,
    names: Sequence[str] = (),
    horizon: int = HORIZON,
) -> DataFrame:
    """Publish forecasts from the named stored models (all by default) without refitting.

    For each model, report the series in the packed `history` that have no forecast.
    """
    store = ForecasterStore(workspace.spark, store_dir)
    key = history.columns[0]
    names = list(dict.fromkeys(names)) or store.names()
    if not names:
        raise ModelNotFoundError(f"no store of forecasters at {store_dir}")

    def forecast_with_model(name: str) -> DataFrame:
        """Forecast with one model. Only Seasonal populates bounds, and only ARIMA coefficients."""
        detail_cols = dict.fromkeys([*BOUNDS, "ar", "ma"], lit(None).cast("double"))
        if name == Seasonal.name:
            detail_cols |= {bound: col(bound) for bound in BOUNDS}
        elif name == Arima.name:
            detail_cols |= {term: get(term, 0) for term in ("ar", "ma")}
        output_cols = {"forecast": finite_or_null("forecast"), **detail_cols}
        predictions = store.forecast(name, horizon, history).withColumns(output_cols)
        return predictions.select(key, "model_name", *_FORECAST, *detail_cols)

    forecasts = workspace.publish(
        "forecasts", reduce(DataFrame.union, map(forecast_with_model, names))
    )
    expected = history.select(key, explode(lit(names)).alias("model_name"))
    first_steps = forecasts.filter(col("step") == 1)
    workspace.report_table(
        "not_forecast", expected.join(first_steps, expected.columns, "left_anti")
    )
    return forecasts


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Backtest each forecaster per customer, holding out the last 20% of the series by default."""
    series = inputs.read_meter_series(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    return run_backtest(series, "customer_id", workspace, test_share=test_share)[0]


def backtest_best_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Select the best forecaster for each customer and backtest metric."""
    scores = forecast_backtest(spark, data_dir, output_dir=output_dir)
    return select_best_models(scores, ["customer_id"], FORECAST_METRICS)


def run_backtest(
    series: DataFrame,
    key: str,
    workspace: Workspace,
    forecasters: Sequence[Forecaster] = STANDARD_FORECASTERS,
    *,
    test_share: float = TEST_SHARE,
) -> tuple[DataFrame, dict[str, str]]:
    """Fit each forecaster on the training split and save its models and holdout predictions.

    Returns the scores and an error message per failed forecaster. Failures do not stop the others.
    """
    split_series = materialize(
        backtest.split_holdout(pack_series(series, key), key, test_share)
    )
    errors = {}

    def evaluate_forecaster(forecaster: Forecaster) -> DataFrame:
        try:
            fitted = materialize(backtest.fit(split_series, key, forecaster))
            get_forecaster_store(workspace).save(
                fitted.drop(*backtest.HOLDOUT_COLUMNS), forecaster
            )
            predictions = backtest.predict_holdout(fitted, key, forecaster)
            predictions = workspace.write_table(
                f"held_out_forecasts/model_name={forecaster.name}", predictions
            )
        except Exception as error:
            log.warning("%s was not backtested: %s", forecaster.name, error)
            errors[forecaster.name] = str(error)
            return backtest.failed(split_series, key, forecaster)
        return backtest.score(fitted, key, predictions)

    scores = map_concurrently(workspace.spark, forecasters, evaluate_forecaster)
    workspace.report("failed_forecasters", errors)
    return reduce(DataFrame.unionByName, scores.values()), errors
