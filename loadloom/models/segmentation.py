"""Unsupervised segmentation of homes, and cluster-based primary/secondary residence labelling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    sqrt,
    when,
)

from loadloom.domain import PRIMARY, SECONDARY, SEED
from loadloom.errors import require_columns
from loadloom.functions.numbers import double_sql, weighted_sum
from loadloom.models.kmeans import Clusters, fit_kmeans
from loadloom.models.pca import Projection
from loadloom.operators.feature_table import validate_and_fit_scaler
from loadloom.operators.scaling import Scaler
from loadloom.session import create_small_dataframe

RESIDENCE_FEATURES = (
    "occupancy_rate",
    "weekend_weekday_ratio",
    "fft_daily_amp",
    "fft_weekly_amp",
)
_RESIDENCE_STARTS = 20


@dataclass(frozen=True)
class Segmenter:
    """Fitted scaler, PCA components and centroids used to assign new homes to clusters."""

    projection: Projection
    clusters: Clusters

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        id_col: str,
        features: Sequence[str],
        *,
        n_clusters: int = 3,
        n_components: int | None = None,
        n_starts: int = 10,
        seed: int = SEED,
    ) -> Self:
        """Fit k-means on the standardised features, applying PCA first if `n_components` is set."""
        scaler = validate_and_fit_scaler(
            df, features, n_components=n_components or 1, n_clusters=n_clusters
        )
        if n_components is None:
            projection = Projection(scaler, components=[], variance_shares=[])
        else:
            projection = Projection.fit_scaled(df, scaler, n_components)
        points_df, coord_cols = _with_coordinates(df, projection)
        models = fit_kmeans(
            points_df, id_col, coord_cols, [n_clusters], n_starts=n_starts, seed=seed
        )
        return cls(projection, models[n_clusters])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add any component scores, `cluster`, and the `distance` to that cluster's mean."""
        points_df, coord_cols = _with_coordinates(df, self.projection)

        def score_centroid(centroid: list[float]) -> Column:
            return weighted_sum(
                coord_cols, centroid, -0.5 * sum(value**2 for value in centroid)
            )

        scores = array(*map(score_centroid, self.clusters.centres))
        cluster = (array_position(scores, array_max(scores)) - 1).cast("int")
        squared_diffs = (
            f"pow({name} - array({', '.join(map(double_sql, means))})[cluster], 2)"
            for name, *means in zip(coord_cols, *self.clusters.means, strict=True)
        )
        distance = sqrt(expr(" + ".join(squared_diffs))).alias("distance")
        output_cols = [*self.projection.score_names, "cluster"]
        input_cols = df.drop(*output_cols, "distance").columns
        return points_df.withColumn("cluster", cluster).select(
            *input_cols, *output_cols, distance
        )


def _with_coordinates(
    df: DataFrame, projection: Projection
) -> tuple[DataFrame, list[str]]:
    """Return `df` with the clustering columns (PCA scores or scaled features), and their names."""
    if projection.components:
        return projection.transform(df), projection.score_names
    scaled_cols = projection.scaler.scratch_columns()
    return df.withColumns(scaled_cols), list(scaled_cols)


@dataclass(frozen=True)
class ResidenceLabeller:
    """Two-cluster model that labels the lower-occupancy cluster as secondary residences."""

    segmenter: Segmenter
    secondary_cluster: int

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        *,
        features: Sequence[str] = RESIDENCE_FEATURES,
        n_components: int = 2,
        seed: int = SEED,
    ) -> Self:
        if n_components not in (2, 3):
            raise ValueError(
                f"residences are mapped on 2 or 3 components, not {n_components}"
            )
        require_columns(customers, "customer_id", "occupancy_rate", *features)
        segmenter = Segmenter.fit(
            customers,
            "customer_id",
            features,
            n_clusters=2,
            n_components=n_components,
            n_starts=_RESIDENCE_STARTS,
            seed=seed,
        )
        occupancy_df = (
            segmenter.transform(customers).groupBy("cluster").avg("occupancy_rate")
        )
        _, secondary_cluster = min(
            (rate, cluster) for cluster, rate in occupancy_df.collect()
        )
        return cls(segmenter, secondary_cluster)

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add `cluster`, the component scores and `label`."""
        label = when(col("cluster") == self.secondary_cluster, SECONDARY).otherwise(
            PRIMARY
        )
        return self.segmenter.transform(customers).select(
            *customers.columns,
            "cluster",
            *self.segmenter.projection.score_names,
            label.alias("label"),
        )


def sweep_cluster_counts(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    cluster_counts: Sequence[int] = range(2, 11),
    *,
    seed: int = SEED,
) -> DataFrame:
    """Return inertia and cluster sizes per k on standardised features. Rows must be complete."""
    models = {}
    if not df.isEmpty():
        scaled_df = Scaler.fit(df, features).transform(df)
        models = fit_kmeans(scaled_df, id_col, features, cluster_counts, seed=seed)
    rows = [
        (k, sum(model.sizes), model.inertia, min(model.sizes), max(model.sizes))
        for k, model in models.items()
        if len(model.sizes) == k
    ]
    schema = "k int, n_samples bigint, inertia double, smallest_cluster bigint, largest_cluster bigint"
    return create_small_dataframe(df.sparkSession, rows, schema)
