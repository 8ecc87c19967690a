"""Base class for all streams: a checkpointed query that writes micro-batches to tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluice.scratch import materialize


class StreamingTable(ABC):
    """A streaming result stored under ``folder``, along with the query's checkpoint.

    Restarting with the same folder resumes from the checkpoint. Spark then replays the batch
    that was in progress, so :meth:`store` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute'.

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.output_mode == "update":
            # A stateful batch commits its state when evaluated, so materialize it once, in full.
            batch_df = materialize(batch_df)
        if not batch_df.isEmpty():
            self.store(batch_df, batch_id)
