import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from loadloom.errors import InvalidDataError, MissingColumnsError
from loadloom.models.store import load_model
from loadloom.operators import feature_table, outliers, series, splits
from loadloom.plans import inputs, samples
from loadloom.session import create_small_dataframe
from loadloom.sources.tables import SAMPLE_FEATURES
from tests import brute_force
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, read_report

FEATURES = list(SAMPLE_FEATURES)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    return str(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


def shares_by_decile(df, n_rows: int) -> np.ndarray:
    return np.bincount(df.toArrow()["id"].to_numpy() * 10 // n_rows) / (n_rows / 10)


def test_random_split_is_exact_uniform_and_independent_of_partitioning(spark, hot_keys):
    df = spark.range(10_001)
    split_df = splits.split_randomly(df, "id")
    test_df = split_df.where("split = 'test'")
    assert test_df.count() == 2001
    np.testing.assert_allclose(shares_by_decile(test_df, 10_001), 0.2, atol=0.05)
    assert_same_rows(
        split_df,
        splits.split_randomly(df.repartition(3).sortWithinPartitions(desc("id")), "id"),
    )
    assert test_df.intersect(splits.split_randomly(df, "id", seed=1)).count() < 500


def test_balancing_keeps_minority_class_and_undersamples_others_uniformly(
    spark, hot_keys
):
    label = when(col("id") % 5 == 0, "rare").when(col("id") % 5 < 4, "common")
    df = spark.range(10_000).withColumn("label", label)
    balanced_df = splits.balance_classes(df, "label", "id")
    assert samples.count_by(balanced_df.distinct(), "label") == {
        "common": 2000,
        "rare": 2000,
    }
    np.testing.assert_allclose(
        shares_by_decile(balanced_df.where("label = 'common'"), 10_000), 0.2, atol=0.05
    )
    assert_same_rows(
        balanced_df, splits.balance_classes(df.repartition(3), "label", "id")
    )


def test_split_point_is_computed_in_floating_point(spark):
    df = spark.range(180).withColumns({"meter": col("id") % 2, "time": -col("id")})
    per_meter_df = splits.add_chronological_seq_and_split(
        df, "time", "id", keys=["meter"], test_share=0.3
    )
    assert samples.count_by(per_meter_df, "split") == {"test": 2 * 28, "train": 2 * 62}
    global_split_df = splits.split_by_time(
        df.where("meter = 0"), "time", "id", test_share=0.3, validation_share=0.2
    )
    assert samples.count_by(global_split_df, "split") == {
        "test": 28,
        "train": 49,
        "validation": 13,
    }


@pytest.mark.parametrize(("largest", "n_kept"), [(7.0, 5), (8.0, 4)])
def test_iqr_bounds_are_inclusive(spark, largest, n_kept):
    df = create_small_dataframe(
        spark, [(value,) for value in (1.0, 2.0, 3.0, 4.0, largest)], "x double"
    )
    assert df.where(outliers.is_within_iqr_bounds(df, ["x"])).count() == n_kept


def test_balancing_reports_class_counts(spark, odd_dir, tmp_path):
    balanced_df = samples.balance_classes(spark, odd_dir, output_dir=str(tmp_path))
    report = read_report(tmp_path, "classes")
    assert report["before"]["RP"] > report["before"]["RS"]
    assert report["after"] == dict.fromkeys(["RP", "RS"], report["before"]["RS"])
    assert balanced_df.exceptAll(
        inputs.samples(spark, odd_dir).select(*balanced_df.columns)
    ).isEmpty()


def test_training_set_is_filtered_balanced_split_and_scaled(spark, odd_dir, tmp_path):
    prepared_df = samples.prepare_training_set(spark, odd_dir, output_dir=str(tmp_path))
    inliers_df = feature_table.filter_labelled_rows(
        samples.outliers_iqr(spark, odd_dir), "residence_type"
    )
    n_minority = min(samples.count_by(inliers_df, "residence_type").values())
    assert samples.count_by(prepared_df, "residence_type") == {
        "RP": n_minority,
        "RS": n_minority,
    }
    assert prepared_df.join(inliers_df, "sample_id", "left_anti").isEmpty()

    selected_df = inputs.samples(spark, odd_dir).join(
        prepared_df, "sample_id", "left_semi"
    )
    raw_pdf = (
        selected_df.toArrow().to_pandas().sort_values(["observed_at", "sample_id"])
    )
    scaled_pdf = (
        prepared_df.toArrow().to_pandas().set_index("sample_id").loc[raw_pdf.sample_id]
    )
    n_train = len(raw_pdf) * 4 // 5
    values = raw_pdf[FEATURES].to_numpy()
    assert list(scaled_pdf.split) == ["train"] * n_train + ["test"] * (
        len(raw_pdf) - n_train
    )
    np.testing.assert_allclose(
        scaled_pdf[FEATURES],
        brute_force.standardize(values, values[:n_train]),
        atol=1e-9,
    )

    scaler = load_model(spark, str(tmp_path / "models" / "scaler.json"))
    assert_same_rows(
        scaler.transform(selected_df).select("sample_id", *FEATURES),
        prepared_df.select("sample_id", *FEATURES),
    )
    assert {
        "stage": "balanced",
        "residence_type": "RS",
        "count": n_minority,
    } in read_report(tmp_path, "stages")


def test_feature_names_exclude_label_leakage_columns(spark):
    schema = "id int, size int, note string, use double, cluster int, pca_1 double, label int"
    assert feature_table.feature_names(
        create_small_dataframe(spark, [], schema), id_col="id", label_col="label"
    ) == ["size", "use"]


@pytest.mark.parametrize(
    ("features", "n_components", "error", "message"),
    [
        (["a", "x", "y"], 2, MissingColumnsError, "'x', 'y'"),
        (["a", "note"], 2, InvalidDataError, "'note'.* not numeric"),
        (["a", "b"], 3, ValueError, "3 components of 2"),
        (["a", "b"], 2, InvalidDataError, "'b'.* missing"),
    ],
)
def test_invalid_feature_table_is_rejected(
    spark, features, n_components, error, message
):
    df = create_small_dataframe(
        spark, [(1, 1.0, "x"), (2, None, "y")], "a int, b double, note string"
    )
    with pytest.raises(error, match=message):
        feature_table.validate_and_fit_scaler(
            df, features, n_components=n_components, n_clusters=2
        )


def test_random_split_has_exact_sizes_and_is_deterministic_per_seed(spark, odd_dir):
    def get_test_ids(**options):
        rows = samples.split_random(spark, odd_dir, **options).collect()
        assert len({row.sample_id for row in rows}) == len(rows) == n_samples
        return {row.sample_id for row in rows if row.split == "test"}

    n_samples = inputs.samples(spark, odd_dir).count()
    default_test_ids = get_test_ids()
    assert len(default_test_ids) == np.ceil(0.2 * n_samples)
    assert len(get_test_ids(test_share=0.5)) == np.ceil(0.5 * n_samples)
    assert get_test_ids() == default_test_ids != get_test_ids(seed=1)


@pytest.mark.parametrize(
    ("method", "first"),
    [
        ("interpolate", [1, 1, 2, 3, 4, 4]),
        ("forward", [1, 1, 1, 1, 4, 4]),
        ("backward", [1, 1, 4, 4, 4, 4]),
    ],
)
def test_fill_missing_imputes_columns_independently(spark, method, first):
    columns = (
        range(6),
        [None, 1.0, np.nan, np.inf, 4.0, None],
        [7.0, *[None] * 5],
        [None] * 6,
    )
    df = create_small_dataframe(
        spark, zip(*columns), "id int, a double, b double, c double"
    )
    filled_df = series.fill_missing(df, [], ["id"], ["a", "b", "c"], method).orderBy(
        "id"
    )
    assert filled_df.select("a", "b", "c", "n_missing").toArrow().to_pydict() == {
        "a": first,
        "b": [7] * 6,
        "c": [None] * 6,
        "n_missing": [2, 2, 3, 3, 2, 3],
    }
    with pytest.raises(ValueError, match="method must be one of"):
        series.fill_missing(df, [], ["id"], ["a"], "guess")
