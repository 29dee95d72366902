"""Unsupervised PCA projections, customer segmentation and residence labelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.errors import ModelNotFoundError, require_columns
from loadloom.models.pca import Projection
from loadloom.models.segmentation import (
    ResidenceLabeller,
    Segmenter,
    sweep_cluster_counts,
)
from loadloom.models.store import load_model, save_model
from loadloom.operators import behavior, power
from loadloom.operators.class_metrics import classification_report
from loadloom.operators.comparison import stack
from loadloom.plans import features, inputs
from loadloom.plans.ingest import clean_and_store_lines
from loadloom.session import materialize, create_small_dataframe
from loadloom.sources.tables import SAMPLE_FEATURES, read_table
from loadloom.sources.workspace import Workspace

_POWER_COMPONENTS = 10


def pca_projection(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Project each complete sample onto the first two principal components."""
    samples = inputs.read_complete_samples(spark, data_dir)
    if len(samples.take(2)) < 2:
        return create_small_dataframe(
            spark, [], "sample_id bigint, pca_1 double, pca_2 double"
        )
    projection = Projection.fit(samples, SAMPLE_FEATURES, n_components=2)
    save_model(
        spark, projection, Workspace.open(spark, output_dir).model_path("projection")
    )
    return projection.transform(samples).select("sample_id", *projection.score_names)


def _save_segmenter(segmenter: Segmenter, workspace: Workspace) -> None:
    save_model(workspace.spark, segmenter, workspace.model_path("segmenter"))
    workspace.report("cluster_sizes", dict(enumerate(segmenter.clusters.sizes)))


def kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_clusters: int = 3,
) -> DataFrame:
    """Return each complete sample's k-means cluster and distance to the centroid."""
    samples = inputs.read_complete_samples(spark, data_dir)
    segmenter = Segmenter.fit(
        samples, "sample_id", SAMPLE_FEATURES, n_clusters=n_clusters
    )
    _save_segmenter(segmenter, Workspace.open(spark, output_dir))
    return segmenter.transform(samples).select("sample_id", "cluster", "distance")


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and cluster sizes for k from 2 to 10, for use in an elbow plot."""
    samples = inputs.read_complete_samples(spark, data_dir)
    return sweep_cluster_counts(samples, "sample_id", SAMPLE_FEATURES)


def segment_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster the text export's customers by consumption features and add PCA scores."""
    return segment_export(
        inputs.read_export_lines(spark, data_dir), Workspace.open(spark, output_dir)
    )


def segment_export(
    lines: DataFrame, workspace: Workspace, *, n_clusters: int = 3
) -> DataFrame:
    """Compute and publish consumption features, clusters and two PCA scores from export lines."""
    readings = clean_and_store_lines(lines, workspace, must_keep_some=True)
    customer_features = materialize(power.compute_consumption_features(readings))
    segmenter = Segmenter.fit(
        customer_features,
        "customer_id",
        power.CONSUMPTION_FEATURES,
        n_clusters=n_clusters,
        n_components=_POWER_COMPONENTS,
    )
    _save_segmenter(segmenter, workspace)
    columns = [*customer_features.columns, "cluster", "pca_1", "pca_2"]
    return workspace.publish(
        "segments", segmenter.transform(customer_features).select(*columns)
    )


def assign_segments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a segmenter on the export and assign clusters to both export and metered customers.

    Metered customers are only scored with the saved model, so they cannot affect the centroids.
    """
    workspace = Workspace.open(spark, output_dir)
    training_workspace = Workspace.open(spark, workspace.path("training"))
    export_segments = segment_export(
        inputs.read_export_lines(spark, data_dir), training_workspace
    )
    metered_features = features.consumption_features(spark, data_dir)
    metered_segments = apply_saved_segments(
        metered_features, training_workspace.model_path("segmenter")
    )
    output_cols = (col("customer_id").cast("string"), "cluster", "pca_1", "pca_2")
    combined = stack(
        {
            "export": export_segments.select(*output_cols),
            "metered": metered_segments.select(*output_cols),
        },
        "source",
    )
    assignments = workspace.publish(
        "assignments", combined.select("source", *output_cols)
    )
    workspace.report_table(
        "customers", assignments.groupBy("source", "cluster").count()
    )
    return assignments


def apply_saved_segments(homes: DataFrame, model_path: str) -> DataFrame:
    """Add each home's `cluster` and PCA scores using a saved segmenter, without refitting."""
    segmenter = load_model(homes.sparkSession, model_path)
    if not isinstance(segmenter, Segmenter):
        raise ModelNotFoundError(
            f"{model_path} holds a {type(segmenter).__name__}, not segments"
        )
    require_columns(homes, *segmenter.projection.scaler.features)
    return segmenter.transform(homes)


def label_customers(
    customer_features: DataFrame, workspace: Workspace, *, n_components: int = 2
) -> DataFrame:
    """Label customers from behavioural features, save the labeller and report per-label stats."""
    customer_features = materialize(customer_features)
    labeller = ResidenceLabeller.fit(customer_features, n_components=n_components)
    save_model(workspace.spark, labeller, workspace.model_path("labeller"))
    labelled = labeller.transform(customer_features)
    label_summaries = behavior.summarize_segments(labelled, "label").collect()
    workspace.report("labels", [row.asDict() for row in label_summaries])
    return labelled


def label_export(
    lines: DataFrame, workspace: Workspace, *, n_components: int = 2
) -> DataFrame:
    """Label the export's customers as secondary or primary residences and publish the result."""
    readings = clean_and_store_lines(lines, workspace, must_keep_some=True)
    customer_features = behavior.behavioral_features(
        readings, tie_break=["line_id"]
    ).drop("n_readings")
    labelled = label_customers(customer_features, workspace, n_components=n_components)
    return workspace.publish("labelled_customers", labelled)


def residence_labels_3d(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Label residences using three principal components and join each customer's declared type."""
    customer_features = features.behavioral_features(spark, data_dir)
    labelled = label_customers(
        customer_features, Workspace.open(spark, output_dir), n_components=3
    )
    known_residences = read_table(spark, data_dir, "known_residences")
    return labelled.join(known_residences, "customer_id", "left").select(
        "customer_id",
        "occupancy_rate",
        "pca_1",
        "pca_2",
        "pca_3",
        "cluster",
        "label",
        col("residence_type").alias("declared_type"),
    )


def label_agreement(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Evaluate cluster-derived labels against the declared residence types."""
    customer_features = features.behavioral_features(spark, data_dir)
    labelled = label_customers(customer_features, Workspace.open(spark, output_dir))
    label_pairs = labelled.join(
        inputs.read_declared_types(spark, data_dir), "customer_id"
    )
    label_pairs = label_pairs.withColumnsRenamed(
        {"residence_type": "y_true", "label": "y_pred"}
    )
    return classification_report(label_pairs, by=[])
