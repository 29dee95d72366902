import numpy as np
import pytest

from loadloom.errors import MissingColumnsError, ModelNotFoundError, NotEnoughDataError
from loadloom.models import kmeans, shards
from loadloom.models.segmentation import (
    RESIDENCE_FEATURES,
    ResidenceLabeller,
    Segmenter,
    sweep_cluster_counts,
)
from loadloom.models.store import load_model
from loadloom.operators.power import CONSUMPTION_FEATURES
from loadloom.plans import features, inputs, segmentation
from loadloom.session import create_small_dataframe
from loadloom.sources.tables import SAMPLE_FEATURES
from tests import brute_force, planted
from tests.support import (
    assert_same_rows,
    read_csv_headers,
    read_report,
    to_pandas,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    readings = planted.make_home_readings(30)
    tables = {
        "training_samples": planted.samples(5000),
        "meter_readings": readings,
        "meter_export": planted.as_meter_export(readings),
        "known_residences": [(0, "RS"), (1, "RP"), (2, "RS"), (3, "rs")],
    }
    return str(write_tables(tmp_path_factory.mktemp("planted"), **tables))


@pytest.fixture(scope="module")
def sample_values(spark, data_dir) -> np.ndarray:
    return to_pandas(inputs.read_complete_samples(spark, data_dir))[
        list(SAMPLE_FEATURES)
    ].to_numpy()


def test_pca_projection_matches_svd(spark, data_dir, sample_values, tmp_path):
    scores = to_pandas(
        segmentation.pca_projection(spark, data_dir, output_dir=str(tmp_path))
    )
    expected = brute_force.pca_scores(sample_values, 2)
    np.testing.assert_allclose(scores[["pca_1", "pca_2"]], expected, atol=1e-7)
    projection = load_model(spark, str(tmp_path / "models" / "projection.json"))
    np.testing.assert_allclose(projection.variance_shares, expected.var(axis=0) / 9)


def test_kmeans_inertia_matches_best_of_ten_reference_runs(
    spark, data_dir, sample_values, tmp_path
):
    result = segmentation.kmeans_segments(spark, data_dir, output_dir=str(tmp_path))
    segments = to_pandas(result)
    points = brute_force.standardize(sample_values)
    clusters = segments.cluster.to_numpy()
    distances = brute_force.distances_to_centroids(points, clusters)
    np.testing.assert_allclose(
        segments.distance, distances[np.arange(len(points)), clusters], atol=1e-6
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert brute_force.inertia(points, clusters) <= 1.001 * brute_force.min_inertia(
        points, 3
    )
    assert list(read_report(tmp_path, "cluster_sizes").values()) == list(
        np.bincount(clusters)
    )

    saved_model = load_model(spark, str(tmp_path / "models" / "segmenter.json"))
    assert_same_rows(
        saved_model.transform(inputs.read_complete_samples(spark, data_dir)).select(
            *result.columns
        ),
        result,
    )


def test_sweep_inertia_matches_reference_across_cluster_counts(
    spark, data_dir, sample_values
):
    sweep = segmentation.kmeans_sweep(spark, data_dir).collect()
    points = brute_force.standardize(sample_values)
    assert [row.k for row in sweep] == list(range(2, 11))
    for row in sweep[::4]:
        assert row.inertia == pytest.approx(
            brute_force.min_inertia(points, row.k, n_starts=5), rel=0.02
        )
        assert 0 < row.smallest_cluster <= len(points) / row.k <= row.largest_cluster


def test_sweep_stops_at_distinct_row_count(spark):
    df = spark.range(30_000).selectExpr(
        "id", "double(if(id = 5, 1, 2 * (id % 2))) AS x"
    )
    sweep = sweep_cluster_counts(df, "id", ["x"]).collect()
    assert [(row.k, row.smallest_cluster) for row in sweep][1:] == [(3, 1)]
    assert sweep_cluster_counts(df.limit(0), "id", ["x"]).isEmpty()


def test_single_outlier_gets_own_cluster_regardless_of_partitioning(spark):
    df = spark.range(20 * kmeans.CORESET_SIZE).selectExpr(
        "id", "if(id = 77, 1e9, sin(id)) AS x", "cos(id * id) AS y"
    )
    model, repartitioned_model = (
        Segmenter.fit(input_df, "id", ["x", "y"], n_clusters=2)
        for input_df in (df, df.repartition(3))
    )
    assert min(model.clusters.sizes) == 1
    np.testing.assert_allclose(
        model.clusters.centres, repartitioned_model.clusters.centres, atol=1e-9
    )


def test_slowly_converging_initialization_can_be_selected(spark):
    """One start converges slowly on uniform data; the other gets stuck on two outliers at once."""
    values = np.append(np.linspace(0, 100, 2000), [150.0, 151.0])
    local_optimum_init = np.append(np.arange(5) * 20 + 10, 150.5)
    slow_init = np.arange(6.0)
    initial_centroids = (
        np.stack([local_optimum_init, slow_init])[:, :, np.newaxis] - values.mean()
    )
    values -= values.mean()
    df = create_small_dataframe(
        spark, enumerate(values[:, np.newaxis]), "id long, point array<double>"
    )
    with shards.sharded(df, "id", df.point, len(values)) as cached:
        local_optimum, best_fit = (
            kmeans.run_lloyd(cached, {6: centroids}, len(values), values @ values)[6]
            for centroids in (initial_centroids[:1], initial_centroids)
        )
    assert min(local_optimum.sizes) == 2 < min(best_fit.sizes)
    assert best_fit.inertia < local_optimum.inertia


@pytest.mark.parametrize("spread", [2, 10**6])
def test_batched_reassignment_matches_individual_starts_including_ties(spread):
    rng = np.random.default_rng(0)
    points = rng.integers(-spread, spread, (9000, 3)).astype(float)
    old_centroids, new_centroids = rng.integers(-spread, spread, (2, 5, 4, 3)).astype(
        float
    )
    for start, actual in enumerate(
        kmeans.reassign_points(points, old_centroids, new_centroids)
    ):
        old_labels, new_labels = (
            ((points[:, np.newaxis] - centroids[start]) ** 2).sum(axis=2).argmin(axis=1)
            for centroids in (old_centroids, new_centroids)
        )
        sums = [
            [*points[new_labels == n].sum(axis=0), (new_labels == n).sum()]
            for n in range(4)
        ]
        assert list(actual) == [*np.ravel(sums), (old_labels != new_labels).sum()]


def test_aggregation_uses_fewest_tasks_within_shard_limit(spark):
    df = spark.range(5000).selectExpr("id", "array(1D) AS row")
    cores = 2
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        for waves in (1, 8):
            n_rows = waves * cores * shards.MAX_TASK_SHARDS * shards.MAX_SHARD_ROWS
            with shards.sharded(df, "id", df.row, n_rows) as cached:
                assert cached.n_tasks == waves * cores
                assert list(cached.total(lambda _, matrix: matrix.sum(axis=0))) == [
                    5000
                ]


def test_shard_totals_are_bitwise_identical_across_core_counts(spark):
    df = spark.range(20_000).selectExpr("id", "array(sin(id), tan(id)) AS row")
    totals = set()
    for cores in (1, 3, 16):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
            with shards.sharded(df, "id", df.row, 20_000) as cached:
                totals.add(cached.total(lambda _, matrix: matrix.sum(axis=0)).tobytes())
    assert len(totals) == 1


def test_metered_homes_are_assigned_to_saved_segments(spark, data_dir, tmp_path):
    result = segmentation.assign_segments(spark, data_dir, output_dir=str(tmp_path))
    export_df, metered_df = (
        result.where(result.source == source).selectExpr(
            "int(customer_id)", *result.columns[2:]
        )
        for source in ("export", "metered")
    )
    assert_same_rows(metered_df, export_df, tolerance=1e-6)
    assert read_csv_headers(tmp_path, "assignments") == {
        "source,customer_id,cluster,pca_1,pca_2"
    }
    assert sum(row["count"] for row in read_report(tmp_path, "customers")) == 60

    features_df = features.consumption_features(spark, data_dir)
    model_path = str(tmp_path / "training" / "models" / "segmenter.json")
    with pytest.raises(MissingColumnsError, match="mean_power"):
        segmentation.apply_saved_segments(features_df.drop("mean_power"), model_path)
    with pytest.raises(ModelNotFoundError):
        segmentation.apply_saved_segments(features_df, f"{model_path}.old")


def test_constant_training_feature_does_not_affect_predictions(spark):
    df = spark.range(9).selectExpr("id", "double(id) AS x", "5D AS y")
    segmenter = Segmenter.fit(df, "id", ["x", "y"], n_components=2)
    perturbed_df = segmenter.transform(df.withColumn("y", df.x * 100))
    assert_same_rows(perturbed_df.drop("y"), segmenter.transform(df).drop("y"))


def test_partial_sums_above_fetch_limit_are_reduced_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_FETCHED_SUMS", 2)
    df = spark.range(9000).selectExpr("id", "array(double(id), 1D) AS vector")
    with shards.sharded(df, "id", df.vector, 9000) as cached:
        assert list(cached.total(lambda _, matrix: matrix.sum(axis=0))) == [
            sum(range(9000)),
            9000,
        ]


def test_recomputed_shards_preserve_row_order(spark):
    def checksum(shard, matrix):
        return (shard + 1) * np.arange(len(matrix)) @ matrix

    df = (
        spark.range(9000).selectExpr("id", "array(double(id)) AS vector").repartition(5)
    )
    with shards.sharded(df, "id", df.vector, 9000) as cached:
        expected = cached.total(checksum)
        cached.matrices.unpersist(blocking=True)
        assert cached.total(checksum) == expected


def test_detects_secondary_residences_in_raw_export(spark, data_dir, workspace):
    result = segmentation.label_export(
        inputs.read_export_lines(spark, data_dir), workspace
    )
    homes = to_pandas(result)
    assert list(homes.label) == [
        planted.residence_type(customer) for customer in range(30)
    ]
    expected = brute_force.pca_scores(homes[list(RESIDENCE_FEATURES)].to_numpy(), 2)
    np.testing.assert_allclose(homes[["pca_1", "pca_2"]], expected, atol=1e-9)
    assert read_csv_headers(workspace.root, "labelled_customers") == {
        ",".join(result.columns)
    }
    assert {
        row["label"]: row["n_customers"]
        for row in read_report(workspace.root, "labels")
    } == {"RS": 10, "RP": 20}


def test_labels_ignore_declared_type(spark, data_dir):
    homes = to_pandas(segmentation.residence_labels_3d(spark, data_dir))
    assert list(homes.label) == [
        planted.residence_type(customer) for customer in range(30)
    ]
    assert list(homes.declared_type[:5]) == ["RS", "RP", "RS", "rs", None]


def test_agreement_counts_only_valid_declarations(spark, data_dir):
    accuracy_row = (
        segmentation.label_agreement(spark, data_dir)
        .where("row_kind = 'accuracy'")
        .first()
    )
    assert (accuracy_row.f1, accuracy_row.support) == (pytest.approx(2 / 3), 3)


def test_power_segments_separate_residence_types(spark, data_dir):
    homes = to_pandas(segmentation.segment_customers(spark, data_dir))
    scores = brute_force.pca_scores(homes[list(CONSUMPTION_FEATURES)].to_numpy(), 10)
    np.testing.assert_allclose(homes[["pca_1", "pca_2"]], scores[:, :2], atol=1e-9)
    assert brute_force.inertia(
        scores, homes.cluster.to_numpy()
    ) <= 1.02 * brute_force.min_inertia(scores, 3)
    assert set(homes.cluster[::3]).isdisjoint(homes.cluster[1::3])


def test_rejects_insufficient_data_and_invalid_parameters(spark, tmp_path):
    single_row_df = create_small_dataframe(
        spark, [(1, 1.0)], "customer_id int, occupancy_rate double"
    )
    with pytest.raises(NotEnoughDataError):
        Segmenter.fit(single_row_df, "customer_id", ["occupancy_rate"], n_clusters=2)
    with pytest.raises(ValueError, match="2 or 3 components"):
        ResidenceLabeller.fit(single_row_df, n_components=4)
    tables = {
        "meter_export": [(1, "a.csv", "7", "never", "1")],
        "training_samples": planted.samples(2),
    }
    sparse_dir = str(write_tables(tmp_path, **tables))
    with pytest.raises(NotEnoughDataError, match="none of the export's 1 lines"):
        segmentation.segment_customers(spark, sparse_dir)
    assert segmentation.pca_projection(spark, sparse_dir).isEmpty()
