"""Base class for streaming jobs, with shared checkpoint and trigger handling."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadloom.sources.workspace import Workspace


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables share a workspace. Reopen it to resume."""

    # Name of the job's input table.
    table: ClassVar[str]

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer that loads the input stream into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '5 minutes'), or `availableNow`."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", self.workspace.path("progress")
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
