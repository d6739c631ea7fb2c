"""Base class and helpers for streaming jobs, which read from any source and persist their results.

Jobs use no watermarks because late rows must always be counted. Offsets and state are stored in
the job's directory, and every sink is idempotent, so replayed batches are not counted twice.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyloom.sources.batch_table import BatchTable, KeyedTable
from tallyloom.workspace import scratch


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and result under one directory."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query over the input streams and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results persisted so far."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def _keyed_table(
        self, schema: str, *keys: str, additive: bool = False
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/result", schema, keys, additive)

    def _batch_table(self, schema: str, name: str = "result") -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)


def foreach_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch in update mode, then delete the tables it staged."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch():
            handler(batch_df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)
