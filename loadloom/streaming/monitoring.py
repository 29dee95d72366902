"""Streaming jobs that score samples and monitor forecast errors against actual readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt
from pyspark.sql.streaming import DataStreamWriter

from loadloom.functions.times import day_of, hour_start
from loadloom.models import scorecards
from loadloom.operators import forecast_errors
from loadloom.operators.readings import normalize_readings
from loadloom.operators.series import compute_hourly_means
from loadloom.session import cached
from loadloom.sources.batch_tables import AppendTable, KeyedTable
from loadloom.sources.tables import SAMPLE_FEATURES
from loadloom.sources.workspace import Workspace
from loadloom.streaming.job import StreamJob


class ResidenceScorer(StreamJob):
    """Appends each scorecard's prediction for each sample, along with per-batch counts."""

    table = "training_samples"

    def __init__(
        self,
        workspace: Workspace,
        scorecards_df: DataFrame,
        features: Sequence[str] = SAMPLE_FEATURES,
    ):
        super().__init__(workspace)
        self._cards = scorecards.filter_valid_scorecards(scorecards_df, len(features))
        self._features = features
        self.predictions = AppendTable(
            workspace.spark,
            workspace.path("predictions"),
            "model_name string, sample_id bigint, predicted_type string,"
            " prob_rs double, confidence double",
        )
        self._tallies = AppendTable(
            workspace.spark,
            workspace.path("tallies"),
            "model_name string, predicted_type string, n_samples bigint, confidence double",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        predictions_df = scorecards.score(
            stream_df, self._cards, "sample_id", self._features
        )
        return predictions_df.writeStream.foreachBatch(self.apply)

    def apply(self, predictions_df: DataFrame, batch_id: int) -> None:
        self.predictions.append(predictions_df, batch_id)
        groups = self.predictions.read_batch(batch_id).groupBy(
            "model_name", "predicted_type"
        )
        totals_df = groups.agg(
            F.count("*").alias("n_samples"), F.sum("confidence").alias("confidence")
        )
        self._tallies.append(totals_df, batch_id)

    def result(self) -> DataFrame:
        """Return the running summary from per-batch totals, without scanning the predictions."""
        n_samples = F.sum("n_samples")
        return (
            self._tallies.read()
            .groupBy("model_name", "predicted_type")
            .agg(
                n_samples.alias("n_samples"),
                (F.sum("confidence") / n_samples).alias("mean_confidence"),
            )
        )


class ForecastMonitor(StreamJob):
    """Maintains each model's daily error metrics against a static table of issued forecasts.

    Forecasts, hourly actuals and error sums are all partitioned by week and customer bucket, and
    the stream itself is stateless. When a late reading updates an hour, that day's errors are
    recomputed for the affected bucket only.
    """

    table = "meter_readings"

    def __init__(self, workspace: Workspace, forecasts_df: DataFrame):
        super().__init__(workspace)
        self._issued = forecasts_df

        def make_table(name: str, schema: str, *keys: str) -> KeyedTable:
            layout = {"dated_by": "day", "bucketed_by": "customer_id"}
            return KeyedTable(
                workspace.spark, workspace.path(name), schema, keys, **layout
            )

        self._forecasts = make_table(
            "forecasts",
            "forecast_id bigint, customer_id bigint, model_name string, day date,"
            " target_at timestamp_ntz, y_pred double",
            "forecast_id",
        )
        self.hours = make_table(
            "hourly_actuals",
            "customer_id bigint, day date, hour int, n_readings bigint, value double",
            *("customer_id", "day", "hour"),
        )
        self.errors = make_table(
            "daily_errors",
            "model_name string, day date, bucket bigint, n_pairs bigint,"
            " residuals double, errors double, squares double",
            *("model_name", "day", "bucket"),
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        forecasts_df = self._issued.withColumn("day", day_of("target_at"))
        self._forecasts.upsert(forecasts_df, batch_id=0)
        readings_df = forecast_errors.filter_to_forecast_period(
            self._issued, normalize_readings(stream_df)
        )
        return readings_df.writeStream.foreachBatch(self.apply)

    def apply(self, readings_df: DataFrame, batch_id: int) -> None:
        count = col("n_readings")
        residual = col("residual")
        with cached(
            compute_hourly_means(readings_df).withColumn(
                "day", day_of(hour_start("hour"))
            )
        ) as new_df:
            combined_df = new_df.unionByName(
                self.hours.read(new_df.select(*self.hours.keys))
            )
            mean = (F.sum(col("value") * count) / F.sum(count)).alias("value")
            hourly_df = combined_df.groupBy(*self.hours.keys).agg(
                F.sum(count).alias("n_readings"), mean
            )
            self.hours.upsert(hourly_df, batch_id)

        bucket = self.hours.bucket().alias("bucket")
        affected_keys_df = (
            self.hours.read_batch(batch_id).select("day", bucket).distinct()
        )
        forecasts_df = self._forecasts.read(affected_keys_df)
        actuals_df = self.hours.read(affected_keys_df)
        joined_df = forecast_errors.join_hourly_actuals(forecasts_df, actuals_df)
        error_sums_df = joined_df.groupBy("model_name", "day", bucket).agg(
            F.count("*").alias("n_pairs"),
            F.sum(residual).alias("residuals"),
            F.sum(F.abs(residual)).alias("errors"),
            F.sum(residual * residual).alias("squares"),
        )
        self.errors.upsert(error_sums_df, batch_id)

    def result(self) -> DataFrame:
        n_pairs = F.sum("n_pairs")
        groups = self.errors.read().groupBy("model_name", "day")
        return groups.agg(
            n_pairs.alias("n_pairs"),
            (F.sum("residuals") / n_pairs).alias("mean_residual"),
            (F.sum("errors") / n_pairs).alias("mae"),
            sqrt(F.sum("squares") / n_pairs).alias("rmse"),
        )
