"""Common wrapper for running streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a `table` callable that reads its current output.

    Restarting with the same `out_dir` resumes from the checkpoint without losing or duplicating rows.
    """

    writer: DataStreamWriter
    out_dir: str
    table: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger, such as `processingTime="10 minutes"`."""
        writer = self.writer.option("checkpointLocation", f"{self.out_dir}/checkpoint")
        return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.table()
