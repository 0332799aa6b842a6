"""Wrapper for running a configured streaming query."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob:
    """A streaming job checkpointed under `folder`. `read` returns its output table."""

    def __init__(
        self, writer: DataStreamWriter, folder: str, read: Callable[[], DataFrame]
    ):
        self._writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
        self.read = read

    def start(self, every: timedelta) -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self._writer.trigger(
            processingTime=f"{every.total_seconds()} seconds"
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the output table."""
        self._writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()
