"""Test metrics against worked examples and approximate summaries against their error bounds."""

import pytest
from pyspark.sql import functions as F

from loadloom.errors import NotEnoughDataError
from loadloom.operators import class_metrics, similarity
from loadloom.plans import evaluation, inputs, profiling
from loadloom.session import create_small_dataframe
from tests.odd_tables import write_edge_case_tables
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module", params=["realistic", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    is_edge_case = request.param == "odd"
    return str(
        write_edge_case_tables(tmp_path_factory.mktemp("odd"))
        if is_edge_case
        else data_root / "sf0.01"
    )


@pytest.mark.parametrize(
    "score", [class_metrics.weighted_metrics, class_metrics.residence_metrics]
)
def test_metrics_when_classifier_always_predicts_primary_residence(spark, score):
    predictions_df = create_small_dataframe(
        spark, [("RP", "RP")] * 27 + [("RS", "RP")] * 32, "y_true string, y_pred string"
    )
    scores = (
        score(predictions_df, by=[])
        .select(*class_metrics.CLASSIFICATION_METRICS)
        .first()
    )
    assert scores == pytest.approx((0.457627, 0.209423, 0.457627, 0.287347), abs=1e-6)


def test_roc_auc_matches_worked_example(spark):
    rows = [("RP", 0.1), ("RP", 0.4), ("RS", 0.35), ("RS", 0.8)]
    assert (
        class_metrics.roc_auc(
            create_small_dataframe(spark, rows, "y_true string, prob_rs double"), by=[]
        )
        .first()
        .auc
        == 0.75
    )


def test_distances_for_shifted_and_identical_distributions(spark):
    real_df = create_small_dataframe(spark, [(0.0,), (1.0,), (3.0,)], "power_kw double")
    values_by_set = {"equal": [0.0, 1.0, 3.0] * 7, "shifted": [5.0, 6.0, 8.0]}
    rows = [(name, value) for name, values in values_by_set.items() for value in values]
    equal, shifted = collect_sorted_rows(
        similarity.compute_distances(
            real_df,
            create_small_dataframe(spark, rows, "set_name string, power_kw double"),
        )
    )
    assert equal[1:] == pytest.approx((3, 21, 0.0, 0.0))
    assert shifted[1:] == pytest.approx((3, 3, 1.0, 5.0))


def test_approximate_distances_match_exact_within_tolerance(spark, data_dir):
    real_df = inputs.readings(spark, data_dir)
    trials_df = inputs.read_trial_readings(spark, data_dir)
    real_min, real_max = real_df.agg(F.min("power_kw"), F.max("power_kw")).first()
    ranges = collect_sorted_rows(
        trials_df.groupBy("set_name").agg(F.min("power_kw"), F.max("power_kw")),
        "set_name",
    )
    exact_rows = collect_sorted_rows(similarity.compute_distances(real_df, trials_df))
    approx_rows = collect_sorted_rows(profiling.similarity_approx(spark, data_dir))
    for exact, approx, (_, set_min, set_max) in zip(
        exact_rows, approx_rows, ranges, strict=True
    ):
        assert approx[:3] == exact[:3]
        assert approx[3] == pytest.approx(exact[3], abs=0.001)
        assert approx[4] == pytest.approx(
            exact[4], abs=0.001 * (max(real_max, set_max) - min(real_min, set_min))
        )


def test_daily_quantiles_have_bounded_rank_error(spark, data_dir):
    readings_pdf = inputs.readings(spark, data_dir).toArrow().to_pandas()
    power_by_day = dict(
        list(readings_pdf.groupby(readings_pdf.read_at.dt.date).power_kw)
    )
    daily_rows = profiling.daily_quantiles_approx(spark, data_dir).collect()
    assert {row.day for row in daily_rows} == power_by_day.keys()
    for row in daily_rows:
        values = power_by_day[row.day]
        assert (row.n_values, row.min_power, row.max_power) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in zip((0.1, 0.25, 0.5, 0.75), row[3:7], strict=True):
            assert (values < estimate).sum() <= (probability + 0.002) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.002) * len(values) - 1


def test_daily_distinct_customer_counts_are_within_tolerance(spark, data_dir):
    readings_pdf = inputs.read_keyed_readings(spark, data_dir).toArrow().to_pandas()
    dates = readings_pdf.read_at.dt.date
    daily_rows = profiling.daily_customers_approx(spark, data_dir).collect()
    assert sum(row.n_rows for row in daily_rows) == len(readings_pdf)
    for row in daily_rows:
        assert row.customers_today == pytest.approx(
            readings_pdf.customer_id[dates == row.day].nunique(), rel=0.02
        )
        assert row.customers_so_far == pytest.approx(
            readings_pdf.customer_id[dates <= row.day].nunique(), rel=0.02
        )


def run_model_comparison(spark, tmp_path, predictions):
    data_dir = write_tables(
        tmp_path / "data",
        class_predictions=predictions,
        issued_forecasts=[],
        meter_readings=[],
    )
    return evaluation.model_comparison(spark, str(data_dir), output_dir=str(tmp_path))


def test_model_comparison_upserts_results_by_model_name(spark, tmp_path):
    run_model_comparison(
        spark,
        tmp_path,
        [(1, "kept", "RS", "RS", 0.9), (2, "retrained", "RS", "RP", 0.1)],
    )
    comparison_df = run_model_comparison(
        spark,
        tmp_path,
        [(3, "retrained", "RS", "RS", 0.8), (4, "new", "RP", "RS", 0.6)],
    )
    assert collect_sorted_rows(comparison_df.select("model_name", "accuracy")) == [
        ("kept", 1.0),
        ("new", 0.0),
        ("retrained", 1.0),
    ]


def test_model_comparison_raises_without_results(spark, tmp_path):
    with pytest.raises(NotEnoughDataError, match="no results"):
        run_model_comparison(spark, tmp_path, [])
