"""Streaming ingestion of export lines and uploaded files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loadloom.operators import cleaning, uploads
from loadloom.session import cached, create_small_dataframe
from loadloom.sources.batch_tables import AppendTable
from loadloom.sources.tables import SCHEMAS
from loadloom.sources.workspace import Workspace
from loadloom.streaming.job import StreamJob


class ExportCleaner(StreamJob):
    """Routes each export line to either the valid readings or the quarantine.

    Both are partitions of one file sink, so a line is parsed once and committed exactly once.
    """

    table = "meter_export"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed_df = cleaning.parse_and_validate_lines(stream_df, "line_id")
        writer = parsed_df.writeStream.format("parquet").partitionBy("outcome")
        return writer.option("path", self.workspace.path("lines"))

    def result(self) -> DataFrame:
        return cleaning.get_valid_readings(self._outcomes())

    def quarantine(self) -> DataFrame:
        return cleaning.get_quarantined_lines(self._outcomes())

    def _outcomes(self) -> DataFrame:
        spark = self.workspace.spark
        schema = cleaning.parse_and_validate_lines(
            create_small_dataframe(spark, [], SCHEMAS[self.table]), "line_id"
        ).schema
        return spark.read.schema(schema).parquet(self.workspace.path("lines"))


class UploadIntake(StreamJob):
    """Loads or rejects each uploaded file as a whole and records its status in an audit table."""

    table = "upload_files"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.register = AppendTable(
            workspace.spark,
            workspace.path("register"),
            "file_id bigint, status string, n_records bigint, n_loaded bigint, energy_kwh double",
        )
        self.readings = AppendTable(
            workspace.spark,
            workspace.path("readings"),
            "file_id bigint, record_no bigint, customer_id string, read_at timestamp_ntz,"
            " power_kw double, energy_kwh double, header array<string>, cells array<string>",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)

    def apply(self, files_df: DataFrame, batch_id: int) -> None:
        n_tasks = uploads.count_tasks(files_df)
        parsed_df = uploads.parse_records(files_df, repair_dates=False, n_tasks=n_tasks)
        with cached(parsed_df) as records_df, cached(
            uploads.validate(records_df)
        ) as validation_df:
            # Materialize the caches first, or both sides of the join would race to parse the files.
            validation_df.count()
            # Write the audit table last, so it never references uncommitted readings.
            self.readings.append(
                uploads.accepted_readings(records_df, validation_df), batch_id
            )
            self.register.append(validation_df, batch_id)

    def result(self) -> DataFrame:
        return self.register.read()
