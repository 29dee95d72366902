"""Pipeline that trains, evaluates and saves all models and writes the training report."""

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loadloom.forecasting.fleet import OK
from loadloom.forecasting.store import STANDARD_FORECASTERS
from loadloom.operators import quantiles
from loadloom.operators.feature_table import feature_names
from loadloom.operators.forecast_errors import FORECAST_METRICS
from loadloom.plans.classification import compare_classifiers
from loadloom.plans.forecasting import get_forecaster_store, run_backtest
from loadloom.plans.samples import ID, LABEL
from loadloom.session import run_concurrently, create_small_dataframe
from loadloom.sources.workspace import Workspace

_SUMMARY_SCHEMA = (
    "family string, model_name string, trained boolean, n_test bigint,"
    " accuracy double, precision double, recall double, f1 double,"
    " mae double, rmse double, mape double, r2 double, error string"
)


def train_models(
    samples: DataFrame,
    series: DataFrame,
    workspace: Workspace,
    *,
    id_col: str = ID,
    label_col: str = LABEL,
    series_key: str = "series_id",
) -> DataFrame:
    """Train both classifiers on labelled samples and all three forecasters on a series table.

    Returns one row per model. Training failures are recorded in `error` and do not stop the rest.
    """
    classifier_results, forecaster_results = run_concurrently(
        workspace.spark,
        lambda: _compare_classifiers(samples, id_col, label_col, workspace),
        lambda: _compare_forecasters(series, series_key, workspace),
    )
    results_by_family = {
        "classification": classifier_results,
        "forecasting": forecaster_results,
    }
    n_trained = {
        family: sum(result["trained"] for result in results.values())
        for family, results in results_by_family.items()
    }
    run_date = datetime.now(UTC).isoformat()
    workspace.report(
        "training", {"run_date": run_date, **results_by_family, "n_trained": n_trained}
    )
    rows = [
        {"family": family, "model_name": name, "n_test": 0, **result}
        for family, results in results_by_family.items()
        for name, result in results.items()
    ]
    return create_small_dataframe(workspace.spark, rows, _SUMMARY_SCHEMA)


def _compare_classifiers(
    samples: DataFrame, id_col: str, label_col: str, workspace: Workspace
) -> dict[str, dict[str, Any]]:
    feature_cols = feature_names(samples, id_col=id_col, label_col=label_col)
    samples = workspace.write_table(
        "samples", samples.select(id_col, label_col, *feature_cols)
    )
    workspace.report_table("classes", samples.groupBy(label_col).count())
    return compare_classifiers(
        samples, workspace, id_col=id_col, label_col=label_col, names=feature_cols
    )


def _compare_forecasters(
    series: DataFrame, series_key: str, workspace: Workspace
) -> dict[str, dict[str, Any]]:
    """Backtest each forecaster and return its median metrics over successfully fitted series."""
    scores, errors = run_backtest(series, series_key, workspace)
    fitted_scores = workspace.write_table("backtest_scores", scores).filter(
        col("status") == OK
    )
    results = {
        forecaster.name: {
            "trained": False,
            "error": errors.get(forecaster.name)
            or f"no series was fitted; one needs {forecaster.min_values} training values",
        }
        for forecaster in STANDARD_FORECASTERS
    }
    counts_by_model = fitted_scores.groupBy("model_name").agg(
        count("*"), F.sum("n_test")
    )
    for name, n_series, n_test in counts_by_model.collect():
        path = get_forecaster_store(workspace).path(name)
        results[name] = {
            "trained": True,
            "path": path,
            "n_series": n_series,
            "n_test": n_test,
        }

    group_cols = ["model_name", "metric"]
    metric_values = fitted_scores.unpivot(
        "model_name", list(FORECAST_METRICS), "metric", "value"
    ).dropna()
    ranked = quantiles.add_cumulative_counts(
        quantiles.tally(metric_values, group_cols, "value"), group_cols, "value"
    ).rows
    medians = ranked.groupBy(*group_cols).agg(
        quantiles.build_quantile_agg("value", 0.5)
    )
    for name, metric, median in medians.collect():
        results[name][metric] = median
    return results
