"""Streaming jobs for block file ingestion and transaction activity."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.operators import activity
from tallyloom.sources import blocks
from tallyloom.sources.batch_table import KeyedTable
from tallyloom.streaming.jobs import StreamJob, foreach_batch


class BlockIngest(StreamJob):
    """Append transactions from incoming block files using Spark's exactly-once file sink."""

    _SCHEMA = """
        file_name string, block_no int, tx_no int, timestamp_utc timestamp,
        n_inputs int, n_outputs int, total_amount_satoshi bigint
    """

    def _writer(self, files: DataFrame) -> DataStreamWriter:
        transactions = blocks.flatten_transactions(blocks.decode(files))
        output_df = transactions.drop("block_timestamp", "total_amount_btc")
        return output_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/result"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/result")


class MinuteActivity(StreamJob):
    """Aggregate ledger activity per minute, keeping one small state row per active minute."""

    @cached_property
    def _minutes(self) -> KeyedTable:
        schema = """
            timestamp_utc timestamp, tx_count bigint, tx_volume_btc double,
            avg_inputs double, avg_outputs double
        """
        return self._keyed_table(schema, "timestamp_utc")

    def _writer(self, transactions: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            activity.bucket_activity(transactions), self._minutes.write
        )

    def result(self) -> DataFrame:
        return self._minutes.read().withColumnRenamed("timestamp_utc", "window_start")
