"""Jobs that profile meter readings and compare them with synthetic datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from loadloom.operators import outliers, profiling, similarity
from loadloom.plans import inputs
from loadloom.sources.tables import read_table

POWER_BINS = 50


def _read_real_and_trial_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.readings(spark, data_dir), inputs.read_trial_readings(spark, data_dir)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings table, including total and valid row counts and time range."""
    return profiling.compute_overview(read_table(spark, data_dir, "meter_readings"))


def daily_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily power quantiles for low-cost monitoring across all meters."""
    return profiling.estimate_daily_quantiles(inputs.readings(spark, data_dir))


def daily_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct customer counts to detect non-reporting meters."""
    return profiling.estimate_daily_customers(
        read_table(spark, data_dir, "meter_readings")
    )


def reading_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outlier readings per customer, using each customer's own IQR bounds."""
    outlier_summary = outliers.summarize_outliers_by_key(
        inputs.readings(spark, data_dir), "customer_id", "power_kw"
    )
    return outlier_summary.select(
        "customer_id",
        col("n_values").alias("n_readings"),
        "lower_fence",
        "upper_fence",
        "n_below",
        "n_above",
        "mean_kept",
    )


def hourly_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate real and synthetic power by hour of day to reveal misaligned peaks."""
    return profiling.compute_load_curve(
        profiling.union_sources(*_read_real_and_trial_readings(spark, data_dir)),
        "source",
    )


def distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of power for real and synthetic readings."""
    return profiling.summarize_distribution(
        profiling.union_sources(*_read_real_and_trial_readings(spark, data_dir)),
        "source",
    )


def power_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute real and synthetic power histograms with shared bins so they can be overlaid."""
    readings = profiling.union_sources(*_read_real_and_trial_readings(spark, data_dir))
    return profiling.compute_shared_bin_histogram(
        readings, "source", "power_kw", POWER_BINS
    )


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each synthetic dataset with real readings using exact distances and a KS test."""
    return similarity.build_similarity_report(
        *_read_real_and_trial_readings(spark, data_dir)
    )


def similarity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distribution distances by hour of day to show where synthetic data differs."""
    real, trials = (
        df.withColumn("hour_of_day", hour("read_at"))
        for df in _read_real_and_trial_readings(spark, data_dir)
    )
    return similarity.compute_distances(real, trials, ["hour_of_day"])


def similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distances in a single scan to rule out poor datasets before the exact report."""
    return similarity.approximate_distances(
        *_read_real_and_trial_readings(spark, data_dir)
    )
