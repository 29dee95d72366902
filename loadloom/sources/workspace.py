"""The output folder for a job's tables, CSV exports, models and reports."""

import logging
import uuid
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from loadloom.session import get_shared_dir
from loadloom.sources import csv_files, filesystem

log = logging.getLogger("loadloom")


@dataclass(frozen=True)
class Workspace:
    """Manages named outputs under a root folder.

    Writing to an existing name overwrites only that output.
    """

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None = None) -> Self:
        """Open a workspace at `output_dir`, or at a new path in the cluster's shared folder."""
        if output_dir is None:
            output_dir = filesystem.join_path(
                get_shared_dir(spark), f"loadloom-{uuid.uuid4().hex}"
            )
        log.info("writing to %s", output_dir)
        return cls(spark, str(output_dir))

    def path(self, *parts: str) -> str:
        return filesystem.join_path(self.root, *parts)

    def model_path(self, name: str) -> str:
        return self.path("models", f"{name}.json")

    def write_table(
        self, name: str, df: DataFrame, *, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back, truncating its lineage."""
        df.write.parquet(self.path(name), mode="overwrite", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame, *, gzip: bool = False) -> str:
        """Export CSV files with headers and return their folder."""
        folder = self.path("csv", name)
        csv_files.write_csv(df, folder, mode="overwrite", gzip=gzip)
        return folder

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result as both Parquet and CSV, computing it only once."""
        stored_df = self.write_table(name, df)
        self.write_csv(name, stored_df)
        return stored_df

    def report(self, name: str, metrics: Any) -> None:
        """Log a small set of metrics and write them to `reports/<name>.json`."""
        log.info("%s: %s", name, metrics)
        filesystem.write_json(self.spark, self.path("reports", f"{name}.json"), metrics)

    def report_table(self, name: str, df: DataFrame) -> None:
        """Write a report whose size depends on the data to `reports/<name>` as JSON Lines."""
        folder = self.path("reports", name)
        df.write.json(folder, mode="overwrite", ignoreNullFields=False)
        log.info("%s: see %s", name, folder)
