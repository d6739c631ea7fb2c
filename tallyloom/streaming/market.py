"""Live features over a stream of price bars."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    collect_list,
    concat,
    desc,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.operators import activity, bars, features
from tallyloom.operators.features import ForecastConfig
from tallyloom.operators.ordering import top_per_group
from tallyloom.operators.upserts import FeatureTable
from tallyloom.streaming.jobs import StreamJob, foreach_batch
from tallyloom.workspace import stage


class MarketFeatures(StreamJob):
    """Maintain a live feature table from price bar and transaction streams.

    A stream-stream outer join would require a watermark and could not update an emitted bar, so
    both streams are upserted into a persisted table instead.
    """

    @cached_property
    def _table(self) -> FeatureTable:
        return FeatureTable(self.spark, f"{self.folder}/result")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(batch_df)
        new_bars = staged_df.filter("bar is not null").select("bar.*")
        transactions = staged_df.filter("tx is not null").select("tx.*")
        self._table.apply(new_bars, transactions, f"batch-{batch_id}")

    def _writer(self, new_bars: DataFrame, transactions: DataFrame) -> DataStreamWriter:
        bar_struct = struct(
            "bar_id", "market", "unix_timestamp", *bars.BAR_VALUES
        ).alias("bar")
        tx_events = transactions.select(struct("*").alias("tx"))
        events = new_bars.select(bar_struct).unionByName(
            tx_events, allowMissingColumns=True
        )
        return foreach_batch(events, self._merge)

    def result(self) -> DataFrame:
        bar_columns = ["bar_id", "market", "timestamp_utc", "price_close"]
        return self._table.read().select(*bar_columns, *activity.ACTIVITY_COLUMNS)


class PriceMomentum(StreamJob):
    """Track each market's latest bar, rolling mean and momentum, allowing out-of-order bars.

    State per market is the bar count and the bars in the latest window frame. Each micro-batch is
    limited to one frame of bars per market before the shuffle to avoid skew from busy markets.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        preceding: int = ForecastConfig.preceding,
    ):
        super().__init__(spark, job_dir)
        self._frame_rows = preceding + 1
        schema = """
            market string, n_bars bigint,
            frame array<struct<timestamp_utc: timestamp, bar_id: bigint, price_close: double>>
        """
        self._markets = self._keyed_table(schema, "market")

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaned_bars = features.clean_bars(bars.with_timestamps(batch_df))
        newest_first = [desc("timestamp_utc"), desc("bar_id")]
        bar_struct = struct("timestamp_utc", "bar_id", "price_close")
        latest_bars = top_per_group(
            cleaned_bars, ["market"], newest_first, self._frame_rows
        )
        updates = (
            latest_bars.groupBy("market")
            .agg(collect_list(bar_struct).alias("arrived"))
            .join(cleaned_bars.groupBy("market").count(), "market")
        )
        candidates = coalesce(concat("arrived", "frame"), "arrived")
        new_state = updates.join(
            self._markets.read(before=batch_id), "market", "left"
        ).select(
            "market",
            expr("count + coalesce(n_bars, 0) as n_bars"),
            F.slice(sort_array(candidates, asc=False), 1, self._frame_rows).alias(
                "frame"
            ),
        )
        self._markets.write(new_state, batch_id)

    def _writer(self, new_bars: DataFrame) -> DataStreamWriter:
        projected_df = new_bars.select(
            "bar_id", "market", "unix_timestamp", "price_close"
        )
        return foreach_batch(projected_df, self._advance)

    def result(self) -> DataFrame:
        closes = array_compact("frame.price_close")
        mean = try_divide(
            aggregate(closes, lit(0.0), lambda acc, x: acc + x), size(closes)
        )
        latest_columns = ["latest.bar_id", "latest.timestamp_utc", "latest.price_close"]
        return (
            self._markets.read()
            .withColumn("latest", get("frame", 0))
            .select("market", "n_bars", *latest_columns, mean.alias("price_1h_avg"))
            .withColumn("price_momentum", features.momentum())
        )
