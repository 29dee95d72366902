"""Synthetic readings that can be shared in place of real ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_samp

from loadloom.domain import EPOCHS, SECONDARY, SEED
from loadloom.models.autoencoder import Autoencoder
from loadloom.models.averaging import TrainingSchedule
from loadloom.models.store import save_model
from loadloom.operators import power, profiling, similarity, synthesis
from loadloom.plans import inputs
from loadloom.plans.ingest import clean_and_store_lines
from loadloom.plans.profiling import POWER_BINS
from loadloom.session import run_concurrently, materialize
from loadloom.sources.tables import read_table
from loadloom.sources.workspace import Workspace

_SYNTHETIC = "synthetic_readings"
# An export has few customers, so smaller batches give the autoencoder enough training steps.
_EXPORT_BATCH_SIZE = 16


def learn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit daily load profiles to the real readings: one overall and one per residence type."""
    known_residences = read_table(spark, data_dir, "known_residences")
    return synthesis.learn_profiles(inputs.readings(spark, data_dir), known_residences)


def synthesize_from_presets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Generate a synthetic day per declared home. Uses no real readings, so it can be shared."""
    homes = inputs.read_declared_types(spark, data_dir)
    return publish_preset_days(homes, Workspace.open(spark, output_dir))


def synthesize_mixed_fleet(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish preset days for synthetic homes matching the declared homes' count and type ratio.

    Unlike `synthesize_from_presets`, the output does not expose the ID or type of any real home.
    """
    is_secondary = (col("residence_type") == SECONDARY).cast("double")
    declared_types = inputs.read_declared_types(spark, data_dir)
    n_homes, secondary_share = declared_types.agg(count("*"), avg(is_secondary)).first()
    homes = synthesis.generate_homes(
        spark, n_homes, secondary_share=secondary_share or 0.0
    )
    return publish_preset_days(homes, Workspace.open(spark, output_dir))


def publish_preset_days(homes: DataFrame, workspace: Workspace) -> DataFrame:
    """Publish a synthetic day for each home with a `residence_type` and write summary reports."""
    synthetic = workspace.publish(_SYNTHETIC, synthesis.generate_preset_days(homes))
    summary = synthetic.agg(
        avg("power_kw").alias("mean_power"),
        F.max("power_kw").alias("max_power"),
        stddev_samp("power_kw").alias("std_power"),
    )
    workspace.report("summary", summary.first().asDict())
    workspace.report_table(
        "hourly_curves", profiling.compute_load_curve(synthetic, "residence_type")
    )
    return synthetic


def synthesize_calibrated(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Generate synthetic days matching the export's mean and variance, with similarity reports."""
    return synthesize_calibrated_from_lines(
        inputs.read_export_lines(spark, data_dir), Workspace.open(spark, output_dir)
    )


def synthesize_calibrated_from_lines(
    lines: DataFrame, workspace: Workspace, *, n_homes: int | None = None
) -> DataFrame:
    """Generate calibrated synthetic days from export lines, by default one per real customer."""
    real = clean_and_store_lines(lines, workspace, must_keep_some=True).drop("line_id")
    profile, n_homes, _ = run_concurrently(
        workspace.spark,
        lambda: synthesis.learn_profiles(real).first().asDict(),
        lambda: n_homes or real.select("customer_id").distinct().count(),
        lambda: workspace.write_csv("real_readings", real),
    )
    workspace.report("profile", profile)
    homes = synthesis.generate_homes(workspace.spark, n_homes)
    synthetic = workspace.publish(
        _SYNTHETIC, synthesis.generate_calibrated_days(homes, profile)
    )
    _write_comparison_reports(
        real, synthetic.withColumn("set_name", lit("calibrated")), workspace
    )
    return synthetic


def _write_comparison_reports(
    real: DataFrame, synthetic_set: DataFrame, workspace: Workspace
) -> None:
    combined = profiling.union_sources(real, synthetic_set)
    write_report = workspace.report_table
    run_concurrently(
        workspace.spark,
        lambda: write_report(
            "similarity", similarity.build_similarity_report(real, synthetic_set)
        ),
        lambda: write_report(
            "summary", profiling.summarize_distribution(combined, "source")
        ),
        lambda: write_report(
            "hourly_curves", profiling.compute_load_curve(combined, "source")
        ),
        lambda: write_report(
            "histograms",
            profiling.compute_shared_bin_histogram(
                combined, "source", "power_kw", POWER_BINS
            ),
        ),
    )


def synthesize_vae(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Sample synthetic days from a VAE to reproduce the variation between real homes."""
    workspace = Workspace.open(spark, output_dir)
    real = inputs.readings(spark, data_dir)
    synthetic = _publish_vae_days(
        real, workspace, TrainingSchedule(epochs=epochs, seed=seed)
    )
    synthetic_set = synthetic.withColumn("set_name", lit("autoencoder"))
    workspace.report_table(
        "similarity", similarity.build_similarity_report(real, synthetic_set)
    )
    return synthetic


def synthesize_vae_from_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_days: int = 500,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Sample `n_days` synthetic days from a VAE trained on the export."""
    lines = inputs.read_export_lines(spark, data_dir)
    workspace = Workspace.open(spark, output_dir)
    return synthesize_vae_from_lines(
        lines, workspace, n_days=n_days, epochs=epochs, seed=seed
    )


def synthesize_vae_from_lines(
    lines: DataFrame,
    workspace: Workspace,
    *,
    n_days: int | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Train a VAE on export lines, then publish synthetic days and comparison reports.

    Generates one day per real profile by default.
    """
    real = clean_and_store_lines(lines, workspace, must_keep_some=True).drop("line_id")
    schedule = TrainingSchedule(epochs=epochs, batch_size=_EXPORT_BATCH_SIZE, seed=seed)
    synthetic, _ = run_concurrently(
        workspace.spark,
        lambda: _publish_vae_days(real, workspace, schedule, n_days),
        lambda: workspace.write_csv("real_readings", real),
    )
    _write_comparison_reports(
        real, synthetic.withColumn("set_name", lit("autoencoder")), workspace
    )
    return synthetic


def _publish_vae_days(
    real: DataFrame,
    workspace: Workspace,
    schedule: TrainingSchedule,
    n_days: int | None = None,
) -> DataFrame:
    profiles = materialize(power.compute_day_profiles(real).drop("n_readings"))
    generator = Autoencoder(schedule=schedule).fit(profiles)
    save_model(workspace.spark, generator, workspace.model_path("day_generator"))
    homes = synthesis.generate_homes(
        workspace.spark, profiles.count() if n_days is None else n_days
    )
    return workspace.publish(_SYNTHETIC, generator.generate(homes, seed=schedule.seed))
