"""Join price bars with ledger activity.

Each bar is joined to the one-minute transaction bucket that starts exactly at its timestamp.
Activity columns default to 0 for unmatched bars.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, xxhash64

from tallyloom.functions.times import HOUR, MINUTE, parse_instant
from tallyloom.operators import activity, bars
from tallyloom.operators.upserts import FeatureTable, is_late
from tallyloom.sources.inputs import Source, load
from tallyloom.sources.merge_table import read_stored
from tallyloom.sources.tables import write_table
from tallyloom.workspace import new_staging_path, scratch

__all__ = [
    "market_features",
    "features_time_slice",
    "features_late_refresh",
    "feature_join_coverage",
    "hourly_market_rollup",
]


def store_features(
    timestamped_bars: DataFrame, transactions: DataFrame, path: str
) -> DataFrame:
    """Write bars joined with ledger activity, and verify that the join preserved the row count.

    Files are clustered by timestamp so that time-range queries can skip irrelevant files.
    """
    joined = activity.with_activity(
        timestamped_bars, activity.bucket_activity(transactions)
    )
    # The hash spreads skewed timestamps, such as null, across multiple files.
    clustered = joined.repartitionByRange(
        "timestamp_utc", xxhash64(*timestamped_bars.columns)
    )
    stored = write_table(clustered.sortWithinPartitions("timestamp_utc"), path)
    n_bars = timestamped_bars.count()
    n_stored = stored.count()
    if n_stored != n_bars:
        raise RuntimeError(f"{path} holds {n_stored} feature rows for {n_bars} bars")
    return stored


@scratch()
def market_features(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write the feature table, joining each bar with the ledger activity for its minute."""
    timestamped_bars = bars.with_timestamps(load(spark, source, "price_bars")).select(
        "bar_id", "market", "timestamp_utc", "unix_timestamp", *bars.BAR_VALUES
    )
    transactions = load(spark, source, "chain_transactions")
    return store_features(
        timestamped_bars, transactions, output or new_staging_path(spark, "features")
    )


def features_time_slice(
    spark: SparkSession,
    source: Source,
    *,
    start: str = "2012-06-15 00:30:00",
    end: str = "2012-06-15 00:45:00",
    features: str | None = None,
) -> DataFrame:
    """Return features for all markets between ``start`` and ``end`` (inclusive, UTC).

    ``features`` is the output path of ``market_features`` or ``features_late_refresh``. If omitted,
    only the requested range is computed, with the filter pushed down to both input scans.
    """
    start_epoch = parse_instant(start)
    end_epoch = parse_instant(end)
    timestamp = col("timestamp_utc")
    start_ts, end_ts, tx_end_ts = (
        timestamp_seconds(lit(s)) for s in (start_epoch, end_epoch, end_epoch + MINUTE)
    )
    # Epoch seconds always have Parquet statistics; timestamps only do under some settings.
    pushdown_filter = col("unix_timestamp").between(
        start_epoch, math.floor(end_epoch) + 1.0
    )
    if features:
        table = read_stored(spark, features).filter(pushdown_filter)
    else:
        timestamped_bars = bars.with_timestamps(
            load(spark, source, "price_bars").filter(pushdown_filter)
        )
        transactions = load(spark, source, "chain_transactions").filter(
            timestamp.between(start_ts, tx_end_ts)
        )
        table = activity.with_activity(
            timestamped_bars, activity.bucket_activity(transactions)
        )
    return table.filter(timestamp.between(start_ts, end_ts)).select(
        "bar_id", "market", "timestamp_utc", "price_close", "tx_count", "tx_volume_btc"
    )


@scratch()
def features_late_refresh(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write features from on-time transactions, then merge in late-arriving transactions.

    Rerunning after the source grows merges the new data, giving the same result as a full rebuild.
    ``refreshed`` flags bars with late-arriving transactions.
    """
    table = FeatureTable(spark, output or new_staging_path(spark, "features"))
    all_bars = load(spark, source, "price_bars")
    transactions = load(spark, source, "chain_transactions")
    table.apply(all_bars, transactions.filter(~is_late()), "punctual")
    table.refresh(all_bars, transactions)
    return table.read().selectExpr(
        "bar_id",
        "market",
        "timestamp_utc",
        *activity.ACTIVITY_COLUMNS,
        "late_tx_count > 0 as refreshed",
    )


def feature_join_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much ledger activity the feature join matches, per market and day."""
    timestamped_bars = bars.with_timestamps(load(spark, source, "price_bars"))
    minute_activity = activity.bucket_activity(
        load(spark, source, "chain_transactions")
    )
    return activity.join_coverage(timestamped_bars, minute_activity)


def hourly_market_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Resample the latest bars to hourly candles and join them with hourly ledger activity."""
    latest_bars = bars.latest_per_minute(
        bars.with_minute_timestamps(load(spark, source, "price_bars"))
    )
    hourly_activity = activity.bucket_activity(
        load(spark, source, "chain_transactions"), HOUR
    )
    volumes = hourly_activity.select("timestamp_utc", "tx_count", "tx_volume_btc")
    joined = activity.with_activity(bars.resample_candles(latest_bars, HOUR), volumes)
    return joined.withColumnRenamed("timestamp_utc", "hour_utc")
