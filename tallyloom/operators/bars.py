"""Cleaning, data quality checks and resampling for minute price bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    max_by,
    min_by,
    when,
)

from tallyloom.functions.numeric import finite_or_null
from tallyloom.functions.times import (
    DAY,
    MINUTE,
    from_epoch,
    period_number,
    period_start,
)

PRICES = ["price_open", "price_high", "price_low", "price_close"]
BAR_VALUES = [*PRICES, "volume_btc"]


def with_timestamps(bars: DataFrame) -> DataFrame:
    """Add ``timestamp_utc`` from ``unix_timestamp``, dropping fractional seconds."""
    return bars.withColumn("timestamp_utc", from_epoch("unix_timestamp"))


def _minute_start() -> Column:
    return period_start(from_epoch("unix_timestamp"), MINUTE)


def with_minute_timestamps(bars: DataFrame) -> DataFrame:
    """Return timestamped bars with ``minute_utc``, replacing non-finite values with null."""
    values = (finite_or_null(name).alias(name) for name in BAR_VALUES)
    minute_bars = bars.select(
        "market", _minute_start().alias("minute_utc"), "bar_id", *values
    )
    return minute_bars.filter("minute_utc is not null")


def latest_per_minute(minute_bars: DataFrame) -> DataFrame:
    """Deduplicate bars by market and minute, keeping the last to arrive (highest ``bar_id``)."""
    return minute_bars.groupBy("market", "minute_utc").agg(
        F.max("bar_id").alias("bar_id"),
        *(max_by(name, "bar_id").alias(name) for name in BAR_VALUES),
    )


def resample_candles(minute_bars: DataFrame, seconds: int) -> DataFrame:
    """Resample deduplicated minute bars to longer OHLCV candles starting at ``timestamp_utc``."""

    def minute_if_not_null(name: str) -> Column:
        return when(isnotnull(name), col("minute_utc"))

    start = period_start("minute_utc", seconds).alias("timestamp_utc")
    return minute_bars.groupBy("market", start).agg(
        count("*").alias("n_bars"),
        min_by("price_open", minute_if_not_null("price_open")).alias("price_open"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        max_by("price_close", minute_if_not_null("price_close")).alias("price_close"),
        F.sum("volume_btc").alias("volume_btc"),
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Return ``market, gap_start, gap_end, missing_minutes`` for each run of missing minutes.

    Intraday gaps are found per day, and gaps spanning midnight from one summary row per market
    and day, so no window partition holds a market's entire series.
    """
    bar_minutes = with_minute_timestamps(bars).select(
        "market",
        period_number("minute_utc", DAY).alias("day"),
        period_number("minute_utc", MINUTE).alias("minute"),
    )
    minute_window = Window.partitionBy("market", "day").orderBy("minute")
    within_days = bar_minutes.distinct().select(
        "market",
        col("minute").alias("last"),
        lead("minute").over(minute_window).alias("next"),
    )
    day_window = Window.partitionBy("market").orderBy("day")
    across_days = (
        bar_minutes.groupBy("market", "day")
        .agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
        .select("market", "last", lead("first").over(day_window).alias("next"))
    )
    return (
        within_days.unionByName(across_days)
        .filter("next > last + 1")
        .selectExpr(
            "market",
            f"timestamp_seconds((last + 1) * {MINUTE}) as gap_start",
            f"timestamp_seconds(next * {MINUTE}) as gap_end",
            "next - last - 1 as missing_minutes",
        )
    )


def count_quality_issues(bars: DataFrame) -> DataFrame:
    """Count the bars failing each data quality check, per market. A bar may fail several."""
    cleaned = bars.withColumns({name: finite_or_null(name) for name in BAR_VALUES})
    has_all_prices = expr(" and ".join(f"{name} is not null" for name in PRICES))
    min_price = least(*PRICES)
    max_price = greatest(*PRICES)
    out_of_range = (col("price_high") < max_price) | (col("price_low") > min_price)
    return cleaned.groupBy("market").agg(
        count("*").alias("n_bars"),
        expr("count_if(unix_timestamp is null) as n_no_time"),
        expr(f"count_if(unix_timestamp % {MINUTE} != 0) as n_off_minute"),
        (count(_minute_start()) - count_distinct(_minute_start())).alias("n_repeated"),
        count_if(~has_all_prices).alias("n_missing_price"),
        count_if(min_price <= 0).alias("n_non_positive"),
        count_if(has_all_prices & out_of_range).alias("n_bad_range"),
        expr("count_if(volume_btc is null or volume_btc < 0) as n_bad_volume"),
    )
