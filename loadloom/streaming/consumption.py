"""Incremental daily energy and occupancy aggregates over streaming readings.

An arbitrarily late reading still updates its day, so a watermark could never evict daily
aggregates. They are kept in the stored table instead, and the stream itself is stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loadloom.operators import behavior
from loadloom.operators.readings import normalize_readings
from loadloom.session import cached
from loadloom.sources.batch_tables import KeyedTable
from loadloom.sources.workspace import Workspace
from loadloom.streaming.job import StreamJob


class DailyEnergy(StreamJob):
    """Upserts the daily aggregates affected by each batch of readings."""

    table = "meter_readings"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.days = KeyedTable(
            workspace.spark,
            workspace.path("daily_energy"),
            "customer_id bigint, day date, n_readings bigint, daily_energy_kwh double,"
            " is_weekend boolean, is_low_day boolean",
            keys=["customer_id", "day"],
            dated_by="day",
            bucketed_by="customer_id",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(behavior.daily_energy(normalize_readings(batch_df))) as new_df:
            stored_df = self.days.read(new_df.select(*self.days.keys))
            self.days.upsert(
                behavior.merge_daily_aggregates(new_df.unionByName(stored_df)), batch_id
            )

    def result(self) -> DataFrame:
        return self.days.read()


class Occupancy(DailyEnergy):
    """Updates daily energy, then recomputes occupancy for the affected customers only."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.customers = KeyedTable(
            workspace.spark,
            workspace.path("occupancy"),
            "customer_id bigint, total_days bigint, low_days bigint, occupancy_rate double,"
            " mean_daily_kwh double, weekend_weekday_ratio double",
            keys=["customer_id"],
            bucketed_by="customer_id",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        affected_keys_df = (
            self.days.read_batch(batch_id).select("customer_id").distinct()
        )
        self.customers.upsert(
            behavior.occupancy(self.days.read(affected_keys_df)), batch_id
        )

    def result(self) -> DataFrame:
        return self.customers.read()
