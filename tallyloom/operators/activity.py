"""Aggregate ledger activity into time buckets and join it to price bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    explode,
    expr,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from tallyloom.functions.times import DAY, MINUTE, period_start, utc_date
from tallyloom.operators.skew import skew_join

ACTIVITY_COLUMNS = ["tx_count", "tx_volume_btc", "avg_inputs", "avg_outputs"]


def aggregate_by_period(
    transactions: DataFrame, seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate timestamped transactions by period, with the period start as ``timestamp_utc``."""
    start = period_start("timestamp_utc", seconds).alias("timestamp_utc")
    return (
        transactions.filter("timestamp_utc is not null").groupBy(start).agg(*aggregates)
    )


def bucket_activity(transactions: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Compute transaction count, volume and mean input and output counts per non-empty period.

    Supports streaming DataFrames.
    """
    return aggregate_by_period(
        transactions,
        seconds,
        count("*").alias("tx_count"),
        F.sum("total_amount_btc").alias("tx_volume_btc"),
        avg("n_inputs").alias("avg_inputs"),
        avg("n_outputs").alias("avg_outputs"),
    )


def with_activity(bars: DataFrame, activity: DataFrame) -> DataFrame:
    """Left join activity on an exact ``timestamp_utc`` match, filling missing metrics with 0."""
    metric_cols = activity.drop("timestamp_utc").columns
    joined = skew_join(bars, activity, ["timestamp_utc"])
    return joined.select(*bars.columns, *metric_cols).fillna(0, metric_cols)


def fill_missing_minutes(activity: DataFrame) -> DataFrame:
    """Add a zero-filled row for each missing minute of every UTC day that has activity."""
    days = activity.select(period_start("timestamp_utc", DAY).alias("day")).distinct()
    midnight = unix_seconds("day")
    minute_starts = explode(sequence(midnight, midnight + (DAY - MINUTE), lit(MINUTE)))
    grid = days.select(minute_starts.alias("start")).select(
        timestamp_seconds("start").alias("timestamp_utc")
    )
    return grid.join(activity, "timestamp_utc", "left").fillna(0, ACTIVITY_COLUMNS)


def rolling_activity(activity: DataFrame, preceding: int) -> DataFrame:
    """Compute mean volume and max count over each minute and the ``preceding`` minutes.

    Minutes without activity count as 0.
    """
    start = unix_seconds("timestamp_utc")
    frames = explode(sequence(start, start + preceding * MINUTE, lit(MINUTE)))
    return (
        activity.withColumn("frame", frames)
        .groupBy(timestamp_seconds("frame").alias("timestamp_utc"))
        .agg(
            (F.sum("tx_volume_btc") / (preceding + 1)).alias("tx_volume_btc_1h_avg"),
            F.max("tx_count").alias("tx_count_1h_max"),
        )
    )


def join_coverage(bars: DataFrame, activity: DataFrame) -> DataFrame:
    """Count bars with activity, and matched and unmatched transactions, per market and UTC day."""
    day = utc_date("timestamp_utc").alias("day_utc")
    bar_counts = (
        bars.filter("timestamp_utc is not null")
        .groupBy("market", "timestamp_utc")
        .count()
    )
    matched = (
        with_activity(bar_counts, activity.select("timestamp_utc", "tx_count"))
        .groupBy("market", day)
        .agg(
            F.sum("count").alias("n_bars"),
            expr("sum(if(tx_count > 0, count, 0)) as n_active_bars"),
            F.sum("tx_count").alias("n_tx_matched"),
        )
    )
    daily_totals = activity.groupBy(day).agg(F.sum("tx_count").alias("n_tx"))
    return skew_join(matched, daily_totals, ["day_utc"]).selectExpr(
        *matched.columns, "coalesce(n_tx, 0) - n_tx_matched as n_tx_unmatched"
    )
