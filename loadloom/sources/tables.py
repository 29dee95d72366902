"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data folder.

Timestamps are timezone-naive UTC and power is in kW.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadloom.errors import require_columns
from loadloom.sources.filesystem import join_path

SAMPLE_FEATURES = tuple(f"feature_{i}" for i in range(1, 11))

SCHEMAS = {
    # Typed raw readings, including duplicates, corrections and invalid values.
    "meter_readings": (
        "reading_id bigint, customer_id bigint, read_at timestamp_ntz, power_kw double,"
        " received_at timestamp_ntz"
    ),
    # Lines of a grid operator's export, with values as unparsed strings.
    "meter_export": (
        "line_id bigint, export_file string, id_pdl string, horodate string, valeur string"
    ),
    # User-uploaded CSV files, one whole file per row.
    "upload_files": "file_id bigint, file_name string, uploaded_at timestamp_ntz, csv_text string",
    # Residence types declared by customers.
    "known_residences": "customer_id bigint, residence_type string",
    # A labelled feature table.
    "training_samples": (
        "sample_id bigint, observed_at timestamp_ntz, "
        + "".join(f"{name} double, " for name in SAMPLE_FEATURES)
        + "residence_type string"
    ),
    # Hourly consumption of buildings and feeders.
    "load_series": "series_id bigint, ds timestamp_ntz, y double",
    # Predictions from external classifiers.
    "class_predictions": (
        "prediction_id bigint, model_name string, y_true string, y_pred string, prob_rs double"
    ),
    # Forecasts from external models.
    "issued_forecasts": (
        "forecast_id bigint, customer_id bigint, model_name string, issued_at timestamp_ntz,"
        " target_at timestamp_ntz, y_pred double"
    ),
    # Sets of synthetic daily load profiles, proposed as substitutes for real readings.
    "trial_profiles": "profile_id bigint, set_name string, read_at timestamp_ntz, power_kw double",
    # Linear classifiers with manually specified coefficients.
    "scorecards": (
        "model_name string, intercept double, weights array<double>,"
        " scaler_means array<double>, scaler_scales array<double>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table. A missing column fails the job rather than being read as null."""
    df = spark.read.parquet(join_path(data_dir, f"{name}.parquet"))
    require_columns(df, *StructType.fromDDL(SCHEMAS[name]).names)
    return df


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder, using the schema of the named table."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
