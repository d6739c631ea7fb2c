"""Labels and rolling features of price series, for predicting whether the price will rise."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.numeric import finite_or_null
from tallyloom.functions.times import MINUTE, period_number
from tallyloom.operators.activity import rolling_activity, with_activity
from tallyloom.operators.ordering import number_rows_and_matches, with_sliding_window
from tallyloom.workspace import stage

# Feature columns of the price models, in feature vector order.
MODEL_INPUTS = (
    "price_close",
    "tx_count",
    "tx_volume_btc",
    "price_momentum",
    "tx_volume_btc_1h_avg",
    "tx_count_1h_max",
)
PRICE_INPUTS = ("price_close", "price_momentum")
LEDGER_INPUTS = tuple(name for name in MODEL_INPUTS if name not in PRICE_INPUTS)


@dataclass(frozen=True)
class ForecastConfig:
    """Settings for the prediction target and the lookback window.

    Attributes:
        horizon: number of bars the label looks ahead.
        threshold: relative increase the close must exceed for label 1.
        preceding: number of bars before the current one in a rolling window.
        series: columns that identify a series; empty if all bars form a single series.
        tiebreak: columns that order bars with the same timestamp.
    """

    horizon: int = 10
    threshold: float = 0.001
    preceding: int = 60
    series: tuple[str, ...] = ("market",)
    tiebreak: tuple[str, ...] = ("bar_id",)

    def __post_init__(self):
        if self.horizon < 1 or self.preceding < 0:
            raise ValueError("horizon must be positive, and preceding not negative")


def _price_rise_label(future_close: Column, threshold: float) -> Column:
    """Return 1 if the close rises by more than ``threshold``, otherwise 0.

    The label is null if the future close is null, and 0 if only the current close is null.
    """
    has_risen = future_close > col("price_close") * (1 + threshold)
    return when(has_risen, 1).when(future_close.isNotNull(), 0)


def momentum() -> Column:
    """Return the ratio of the close to its rolling mean, or null if the mean is 0."""
    return try_divide("price_close", "price_1h_avg")


def clean_bars(bars: DataFrame) -> DataFrame:
    """Drop bars without a timestamp and replace non-finite closes with null."""
    timestamped = bars.filter("timestamp_utc is not null")
    return timestamped.withColumn("price_close", finite_or_null("price_close"))


def _with_positions(bars: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add row numbers to cleaned bars: ``position`` for all, ``match_no`` for those with a close."""
    order = [*config.series, "timestamp_utc", *config.tiebreak]
    return number_rows_and_matches(
        clean_bars(bars), order, col("price_close").isNotNull()
    )


def with_labels(bars: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add ``position``, ``future_price``, ``future_time`` and ``label`` to timestamped bars.

    The future bar is ``horizon`` rows ahead, regardless of elapsed time. The label is null if that
    bar is missing or has no close. Labelled bars therefore map one-to-one to future closes, so the
    future close's row number, ``label_no``, numbers the labelled bars of a series consecutively.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "future_price": lead("price_close", config.horizon).over(window),
            "label_no": lead("match_no", config.horizon).over(window),
            "future_time": lead("timestamp_utc", config.horizon).over(window),
        }

    ordered = _with_positions(bars, config)
    windowed = with_sliding_window(
        ordered, "position", config.series, build_lead_columns, following=config.horizon
    )
    label = _price_rise_label(col("future_price"), config.threshold)
    return windowed.drop("match_no").withColumn("label", label)


def with_rolling_inputs(bars: DataFrame, config: ForecastConfig) -> DataFrame:
    """Add rolling features to bars that have activity columns and consecutive positions.

    Bars with a null close count towards other bars' window frames but are dropped from the result,
    as are bars with a rolling mean of 0.
    """

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-config.preceding, 0)
        return {
            "price_1h_avg": avg("price_close").over(frame),
            "tx_volume_btc_1h_avg": avg("tx_volume_btc").over(frame),
            "tx_count_1h_max": F.max("tx_count").over(frame),
        }

    windowed = with_sliding_window(
        bars,
        "position",
        config.series,
        build_rolling_columns,
        preceding=config.preceding,
    )
    return windowed.withColumn("price_momentum", momentum()).dropna(
        subset=list(MODEL_INPUTS)
    )


def build_training_rows(labelled: DataFrame, config: ForecastConfig) -> DataFrame:
    """Build training rows from ``with_labels`` output, dropping unlabelled bars before windowing."""
    valid_bars = labelled.filter("label is not null").withColumn(
        "position", col("label_no")
    )
    return with_rolling_inputs(valid_bars.drop("label_no"), config)


def label_distribution(
    bars: DataFrame, horizons: Sequence[int], thresholds: Sequence[float]
) -> DataFrame:
    """Count labelled bars and positive labels per market, horizon and threshold."""

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"close_in_{h}": lead("price_close", h).over(window) for h in horizons}

    def count_labels(horizon: int, threshold: float) -> Column:
        future_close = col(f"close_in_{horizon}")
        return struct(
            lit(horizon).alias("horizon"),
            lit(float(threshold)).alias("threshold"),
            count(future_close).alias("n_labelled"),
            F.sum(_price_rise_label(future_close, threshold)).alias("n_positive"),
        )

    label_counts = array(
        *(count_labels(*setting) for setting in product(horizons, thresholds))
    )
    return (
        with_sliding_window(
            _with_positions(bars, ForecastConfig()),
            "position",
            ["market"],
            build_lead_columns,
            following=max(horizons),
        )
        .groupBy("market")
        .agg(label_counts.alias("settings"))
        .select("market", inline("settings"))
        .filter("n_labelled > 0")
        .withColumn("positive_share", try_divide("n_positive", "n_labelled"))
    )


def time_based_features(
    minute_bars: DataFrame, activity: DataFrame, config: ForecastConfig
) -> DataFrame:
    """Compute the label and rolling features with horizon and lookback in minutes instead of rows.

    ``minute_bars`` must have at most one bar per market and minute.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        horizon_frame = window.rangeBetween(config.horizon, config.horizon)
        return {
            "price_1h_avg": avg("price_close").over(
                window.rangeBetween(-config.preceding, 0)
            ),
            "future_price": F.max("price_close").over(horizon_frame),
        }

    closes = minute_bars.filter("price_close is not null").select(
        *config.series,
        col("minute_utc").alias("timestamp_utc"),
        period_number("minute_utc", MINUTE).alias("minute"),
        "price_close",
    )
    enriched = with_activity(
        closes, stage(rolling_activity(activity, config.preceding))
    )
    windowed = with_sliding_window(
        enriched,
        "minute",
        config.series,
        build_window_columns,
        config.preceding,
        config.horizon,
    )
    label = _price_rise_label(col("future_price"), config.threshold)
    return windowed.withColumns({"price_momentum": momentum(), "label": label})
