"""Base class for streaming jobs, with labelled micro-batches and a per-job checkpoint."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that writes its micro-batches to tables under ``<output>/<name>``.

    On restart, Spark replays the unfinished batch with the same label. Tables commit each label
    only once, which gives exactly-once output.
    """

    # Namespaces the checkpoint and tables of each job type.
    name: ClassVar[str]

    def __init__(self, output: str) -> None:
        self.folder = f"{output}/{self.name}"

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch. Must be idempotent for a given label."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches committed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as "1 minute", else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all data currently available in ``stream`` and return the result."""
        self.start(stream).awaitTermination()
        try:
            return self.read()
        except FileNotFoundError:
            # No data has ever arrived. Write an empty batch to initialize the table schemas.
            self.store(stream.sparkSession.createDataFrame([], stream.schema), "empty")
            return self.read()
