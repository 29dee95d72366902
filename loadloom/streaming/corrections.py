"""Jobs that keep readings and features up to date as late, duplicate and corrected data arrives.

Both jobs consume either a stream or, through `catch_up`, a growing source table.
The two modes must not be mixed in one workspace.
"""

import math
from contextlib import ExitStack
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    lit,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from loadloom.functions.times import day_of
from loadloom.operators.behavior import BEHAVIORAL_FEATURES, behavioral_features
from loadloom.operators.corrections import (
    READING_KEY,
    READING_PRECEDENCE,
    current_readings,
)
from loadloom.operators.readings import normalize_readings, with_energy
from loadloom.session import cached, create_small_dataframe
from loadloom.sources.batch_tables import PARTITION_COLUMNS, AppendTable, KeyedTable
from loadloom.sources.workspace import Workspace
from loadloom.streaming.job import StreamJob


class CurrentReadings(StreamJob):
    """Deduplicates readings across batches, keeping the last received per customer and time."""

    table = "meter_readings"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.readings = KeyedTable(
            workspace.spark,
            workspace.path("current_readings"),
            "customer_id bigint, read_at timestamp_ntz, reading_id bigint, power_kw double,"
            " energy_kwh double, received_at timestamp_ntz",
            keys=READING_KEY,
            precedence=READING_PRECEDENCE,
            dated_by="read_at",
            bucketed_by="customer_id",
        )
        self._deliveries = AppendTable(
            workspace.spark,
            workspace.path("deliveries"),
            "received_on string, n_rows bigint, checksum decimal(38)",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitioned_df = self.readings.arrange(normalize_readings(batch_df))
        # Here and on read, derive energy after the shuffle to reduce the shuffle size.
        self.readings.upsert(
            with_energy(current_readings(partitioned_df, PARTITION_COLUMNS)), batch_id
        )

    def result(self) -> DataFrame:
        return with_energy(self.readings.read())

    def resume(self) -> int | None:
        """Complete any interrupted batch and return the last batch id."""
        return self.readings.last_batch()

    def catch_up(self, source_df: DataFrame, n_batches: int = 3) -> DataFrame:
        """Apply new or changed deliveries, oldest first, in at most `n_batches` batches.

        A delivery is all rows received on one day. Changes are detected by a checksum of those
        rows, so a reading is picked up even if its `received_at` is backdated.
        """
        last_batch_id = self.resume()
        row_hash = xxhash64(*READING_KEY, *READING_PRECEDENCE, "power_kw").cast(
            "decimal(38)"
        )
        deliveries_df = source_df.groupBy(_received_date()).agg(
            count("*"), F.sum(row_hash)
        )
        pending = sorted(
            set(deliveries_df.collect()) - set(self._deliveries.read().collect())
        )
        batches = batched(pending, max(math.ceil(len(pending) / n_batches), 1))
        for batch_id, batch in enumerate(
            batches, 0 if last_batch_id is None else last_batch_id + 1
        ):
            self.apply(
                source_df.filter(_received_date_filter([day for day, _, _ in batch])),
                batch_id,
            )
            applied_df = create_small_dataframe(
                self.workspace.spark, batch, self._deliveries.schema
            )
            self._deliveries.append(applied_df.coalesce(1), batch_id)
        return self.result()


def _received_date() -> Column:
    return coalesce(day_of("received_at").cast("string"), lit(""))


def _received_date_filter(days: list[str]) -> Column:
    """Match rows received on `days`. The redundant range check lets Parquet skip row groups."""
    dates = array(*(lit(day).try_cast("date") for day in days))
    in_range = day_of("received_at").between(array_min(dates), array_max(dates))
    return _received_date().isin(days) & (in_range | col("received_at").isNull())


class CurrentFeatures(CurrentReadings):
    """Upserts readings, then recomputes behavioural features for the affected customers."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        day_count_column, *double_columns = BEHAVIORAL_FEATURES
        doubles_ddl = ", ".join(f"{name} double" for name in double_columns)
        self.features = KeyedTable(
            workspace.spark,
            workspace.path("behavioral_features"),
            f"customer_id bigint, n_readings bigint, {day_count_column} bigint, {doubles_ddl}",
            keys=["customer_id"],
            bucketed_by="customer_id",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        self._refresh(batch_id)

    def result(self) -> DataFrame:
        return self.features.read()

    def resume(self) -> int | None:
        last_batch_id = super().resume()
        if last_batch_id != self.features.last_batch():
            self._refresh(last_batch_id)
        return last_batch_id

    def _refresh(self, batch_id: int) -> None:
        affected_keys_df = (
            self.readings.read_batch(batch_id).select("customer_id").distinct()
        )
        with ExitStack() as stack:
            history_dfs = [
                stack.enter_context(cached(df.select(*READING_KEY, "energy_kwh")))
                for df in self.readings.read_by_owner(affected_keys_df)
            ]
            features_df = reduce(
                DataFrame.unionByName, map(behavioral_features, history_dfs)
            )
            self.features.upsert(features_df, batch_id)
