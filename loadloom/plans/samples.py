"""Jobs that validate the labelled feature table and preprocess it for training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from loadloom.domain import SEED, TEST_SHARE, TRAIN
from loadloom.models.store import save_model
from loadloom.operators import feature_table, outliers, series, splits
from loadloom.operators.scaling import Scaler
from loadloom.plans import inputs
from loadloom.session import materialize
from loadloom.sources import csv_files, filesystem
from loadloom.sources.tables import SAMPLE_FEATURES, SCHEMAS
from loadloom.sources.workspace import Workspace

ID = "sample_id"
TIME = "observed_at"
LABEL = "residence_type"


def count_by(frame: DataFrame, column: str) -> dict[str, int]:
    """Count rows per value of a low-cardinality column, such as a split, cluster or valid label."""
    return dict(sorted(frame.groupBy(column).count().collect()))


def read_samples_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled feature table from CSV. A missing column raises an error that names it."""
    return csv_files.read_csv(
        spark, folder, SCHEMAS["training_samples"], multiLine=True
    )


def class_distribution(samples: DataFrame) -> DataFrame:
    return feature_table.compute_class_distribution(
        samples, SAMPLE_FEATURES, label_col=LABEL, time_col=TIME
    )


def load_labeled_samples(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the samples to CSV, read them back and return their class distribution."""
    folder = Workspace.open(spark, output_dir).write_csv(
        "samples", inputs.samples(spark, data_dir)
    )
    return class_distribution(read_samples_csv(spark, folder))


def check_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each feature to catch values that would break clustering."""
    return feature_table.check_features(
        inputs.samples(spark, data_dir), SAMPLE_FEATURES
    )


def encode_feature_matrix(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Encode samples as feature vectors with integer labels for training outside this library.

    The feature names and label index are saved so that predictions can be decoded.
    """
    workspace = Workspace.open(spark, output_dir)
    samples = inputs.samples(spark, data_dir)
    feature_cols = feature_table.feature_names(samples, id_col=ID, label_col=LABEL)
    filesystem.write_json(spark, workspace.path("feature_names.json"), feature_cols)
    label_index = workspace.write_table(
        "labels", feature_table.build_label_index(samples, LABEL)
    )
    return feature_table.encode(
        samples, feature_cols, label_index, id_col=ID, label_col=LABEL
    )


def fill_feature_table(
    spark: SparkSession, data_dir: str, *, method: str = "interpolate"
) -> DataFrame:
    """Impute missing feature values from neighbouring samples in time order, keeping all rows."""
    samples = inputs.samples(spark, data_dir).withColumn("undated", col(TIME).isNull())
    imputed = series.fill_missing(
        samples, [], ["undated", TIME, ID], SAMPLE_FEATURES, method
    )
    return imputed.select(ID, "seq", *SAMPLE_FEATURES, LABEL, "n_missing")


def _filter_outliers(
    samples: DataFrame, is_inlier: Column, workspace: Workspace
) -> DataFrame:
    n_samples, n_inliers = samples.agg(count("*"), count_if(is_inlier)).first()
    workspace.report(
        "outliers", {"n_samples": n_samples, "n_removed": n_samples - n_inliers}
    )
    return samples.filter(is_inlier).drop(TIME)


def outliers_iqr(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Keep samples within Tukey's IQR bounds on every feature; robust to extreme values."""
    samples = inputs.samples(spark, data_dir)
    is_inlier = outliers.is_within_iqr_bounds(samples, SAMPLE_FEATURES)
    return _filter_outliers(samples, is_inlier, Workspace.open(spark, output_dir))


def outliers_zscore(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Keep samples within three standard deviations on every feature; less strict than IQR."""
    samples = inputs.samples(spark, data_dir)
    is_inlier = outliers.is_within_zscore_threshold(samples, SAMPLE_FEATURES)
    return _filter_outliers(samples, is_inlier, Workspace.open(spark, output_dir))


def _fit_and_apply_scaler(
    split_samples: DataFrame, method: str, workspace: Workspace
) -> DataFrame:
    scaler = Scaler.fit(
        split_samples.filter(col("split") == TRAIN), SAMPLE_FEATURES, method
    )
    save_model(workspace.spark, scaler, workspace.model_path("scaler"))
    return scaler.transform(split_samples)


def _scale_samples(
    spark: SparkSession, data_dir: str, method: str, output_dir: str | None
) -> DataFrame:
    split_samples = splits.split_by_time(inputs.samples(spark, data_dir), TIME, ID)
    scaled = _fit_and_apply_scaler(
        split_samples, method, Workspace.open(spark, output_dir)
    )
    return scaled.select(ID, "split", *SAMPLE_FEATURES)


def scale_standard(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Standardize features, fitting the scaler on the training split only to avoid data leakage."""
    return _scale_samples(spark, data_dir, "standard", output_dir)


def scale_minmax(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale features to [0, 1] on the training split; test values may fall outside it."""
    return _scale_samples(spark, data_dir, "minmax", output_dir)


def split_chronological(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split samples chronologically so that the test set follows the training set."""
    workspace = Workspace.open(spark, output_dir)
    samples = inputs.samples(spark, data_dir)
    sequenced = splits.add_chronological_seq_and_split(
        samples.select(ID, TIME, LABEL), TIME, ID
    )
    split_samples = workspace.write_table("splits", sequenced)
    workspace.report("split_sizes", count_by(split_samples, "split"))
    return split_samples


def split_random(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED
) -> DataFrame:
    """Create a reproducible random train/test split with exact sizes, 80/20 by default."""
    samples = inputs.samples(spark, data_dir).select(ID, LABEL)
    return splits.split_randomly(samples, ID, test_share=test_share, seed=seed)


def balance_classes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Balance the sample counts of the two residence types so that neither dominates training."""
    workspace = Workspace.open(spark, output_dir)
    samples = inputs.samples(spark, data_dir).select(ID, TIME, LABEL)
    labelled = feature_table.filter_labelled_rows(samples, LABEL)
    balanced = workspace.write_table(
        "balanced", splits.balance_classes(labelled, LABEL, ID)
    )
    workspace.report(
        "classes",
        {"before": count_by(labelled, LABEL), "after": count_by(balanced, LABEL)},
    )
    return balanced


def prepare_training_set(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers, balance classes, split chronologically and standardize features."""
    workspace = Workspace.open(spark, output_dir)
    samples = inputs.samples(spark, data_dir)
    labelled = feature_table.filter_labelled_rows(samples, LABEL)
    is_inlier = outliers.is_within_iqr_bounds(samples, SAMPLE_FEATURES)
    balanced = materialize(
        splits.balance_classes(labelled.filter(is_inlier), LABEL, ID)
    )
    scaled = _fit_and_apply_scaler(
        splits.split_by_time(balanced, TIME, ID), "standard", workspace
    )
    columns = [ID, LABEL, "split", *SAMPLE_FEATURES]
    stored = workspace.write_table(
        "samples", scaled.select(*columns), partition_by="split"
    )

    filter_stages = array(lit("labelled"), when(is_inlier, "without_outliers"))
    filter_stage_rows = labelled.select(explode(filter_stages).alias("stage"), LABEL)
    all_stage_rows = filter_stage_rows.union(
        stored.select(explode(array(lit("balanced"), "split")), LABEL)
    )
    workspace.report_table(
        "stages", all_stage_rows.rollup("stage", LABEL).count().dropna(subset="stage")
    )
    return stored.select(*columns)
