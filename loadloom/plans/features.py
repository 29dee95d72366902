"""Compute per-customer features from meter readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, posexplode, posexplode_outer

from loadloom.operators import behavior, power
from loadloom.plans import inputs
from loadloom.sources.tables import read_table
from loadloom.sources.workspace import Workspace
from loadloom.streaming.corrections import CurrentFeatures, CurrentReadings


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy in kWh per customer and date, the input to all occupancy metrics."""
    return behavior.daily_energy(inputs.readings(spark, data_dir))


def _compute_behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    readings_df = inputs.readings(spark, data_dir)
    return behavior.behavioral_features(readings_df, tie_break=inputs.TIE_BREAK_COLUMNS)


def periodic_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and weekly Fourier amplitudes of each customer's consumption."""
    return _compute_behavioral_features(spark, data_dir).select(
        "customer_id", "n_readings", "fft_daily_amp", "fft_weekly_amp"
    )


def behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of behavioral features per customer, used for residence labelling."""
    return _compute_behavioral_features(spark, data_dir).drop("n_readings")


def spectrum_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest magnitudes in each customer's power spectrum, at any frequency."""
    peaks_df = power.compute_power_spectrum(inputs.readings(spark, data_dir))
    return peaks_df.select(
        "customer_id", posexplode_outer("magnitudes").alias("place", "magnitude")
    )


def consumption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of power consumption features per customer, used for segmentation."""
    return power.compute_consumption_features(inputs.readings(spark, data_dir))


def customer_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average load profile by hour of day.

    Customers whose readings cover fewer than 12 of the 24 hours are excluded.
    """
    exploded_hours = posexplode(arrays_zip("n_readings", "power_kw")).alias(
        "hour_of_day", "hour"
    )
    profiles_df = power.compute_day_profiles(inputs.readings(spark, data_dir))
    return profiles_df.select("customer_id", exploded_hours).select(
        "customer_id", "hour_of_day", "hour.*"
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, mean occupancy and mean daily kWh per declared residence type."""
    occupancy_df = behavior.occupancy(daily_energy(spark, data_dir))
    known_residences_df = read_table(spark, data_dir, "known_residences")
    return behavior.summarize_segments(
        behavior.with_declared_segment(occupancy_df, known_residences_df), "segment"
    )


def merge_reading_corrections(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected readings into the stored table of latest readings."""
    job = CurrentReadings(Workspace.open(spark, output_dir))
    return job.catch_up(read_table(spark, data_dir, "meter_readings"))


def refresh_behavioral_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored customer features with late-arriving and corrected readings."""
    job = CurrentFeatures(Workspace.open(spark, output_dir))
    return job.catch_up(read_table(spark, data_dir, "meter_readings"))
