"""Build ML datasets: labels, rolling features, summary statistics and train/test splits.

Each market is a time series of its timestamped bars, ordered by time and then by ``bar_id``.
Horizons and window frames are measured in rows, except in ``clock_window_features``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import activity, bars, evaluation, features, splits
from tallyloom.operators.features import MODEL_INPUTS, ForecastConfig
from tallyloom.operators.splits import SEED, TEST_SIZE
from tallyloom.plans.spam import load_instances
from tallyloom.sources.inputs import Source, load
from tallyloom.sources.merge_table import read_stored

__all__ = [
    "direction_labels",
    "label_balance",
    "rolling_features",
    "clock_window_features",
    "feature_label_correlation",
    "random_split",
    "time_split",
    "keyed_split",
]

BAR_KEY_COLUMNS = ("bar_id", "market", "timestamp_utc")
ROLLING_COLUMNS = (
    "price_1h_avg",
    "price_momentum",
    "tx_volume_btc_1h_avg",
    "tx_count_1h_max",
)


def _closes(spark: SparkSession, source: Source) -> DataFrame:
    timestamped_bars = bars.with_timestamps(load(spark, source, "price_bars"))
    return timestamped_bars.select(*BAR_KEY_COLUMNS, "price_close")


def _load_minute_volumes(spark: SparkSession, source: Source) -> DataFrame:
    minutes = activity.bucket_activity(load(spark, source, "chain_transactions"))
    return minutes.select("timestamp_utc", "tx_count", "tx_volume_btc")


def load_labelled_bars(
    spark: SparkSession,
    source: Source,
    outlook: ForecastConfig,
    stored: str | None = None,
) -> DataFrame:
    """Load all timestamped bars with ledger activity and labels.

    Reads the feature table at ``stored`` if given, otherwise the source tables.
    """
    if stored:
        features_df = read_stored(spark, stored)
    else:
        features_df = activity.with_activity(
            _closes(spark, source), _load_minute_volumes(spark, source)
        )
    selected_df = features_df.select(
        *BAR_KEY_COLUMNS, "price_close", "tx_count", "tx_volume_btc"
    )
    return features.with_labels(selected_df, outlook)


def direction_labels(
    spark: SparkSession,
    source: Source,
    *,
    horizon: int = ForecastConfig.horizon,
    threshold: float = ForecastConfig.threshold,
) -> DataFrame:
    """Label each bar by whether its forward return over ``horizon`` bars exceeds ``threshold``."""
    labelled = features.with_labels(
        _closes(spark, source), ForecastConfig(horizon, threshold)
    )
    return labelled.filter("future_price is not null").select(
        *BAR_KEY_COLUMNS, "price_close", "future_price", "label"
    )


def label_balance(
    spark: SparkSession,
    source: Source,
    *,
    horizons: Sequence[int] = (1, 10, 60),
    thresholds: Sequence[float] = (0.0005, 0.001, 0.002),
) -> DataFrame:
    """Compute the class balance for each market, horizon and threshold."""
    return features.label_distribution(_closes(spark, source), horizons, thresholds)


def rolling_features(
    spark: SparkSession,
    source: Source,
    *,
    horizon: int = ForecastConfig.horizon,
    threshold: float = ForecastConfig.threshold,
    preceding: int = ForecastConfig.preceding,
) -> DataFrame:
    """Build the model-ready table of labels and rolling price and ledger features."""
    config = ForecastConfig(horizon, threshold, preceding)
    rows = features.build_training_rows(
        load_labelled_bars(spark, source, config), config
    )
    return rows.select(
        *BAR_KEY_COLUMNS,
        "label",
        "price_close",
        "tx_count",
        "tx_volume_btc",
        *ROLLING_COLUMNS,
    )


def clock_window_features(
    spark: SparkSession,
    source: Source,
    *,
    horizon: int = ForecastConfig.horizon,
    threshold: float = ForecastConfig.threshold,
    preceding: int = ForecastConfig.preceding,
) -> DataFrame:
    """Build labels and rolling features over time-based windows.

    Windows are measured in minutes rather than rows, so missing bars do not widen them.
    """
    latest_bars = bars.latest_per_minute(
        bars.with_minute_timestamps(load(spark, source, "price_bars"))
    )
    config = ForecastConfig(horizon, threshold, preceding)
    return features.time_based_features(
        latest_bars, _load_minute_volumes(spark, source), config
    ).selectExpr(
        "market",
        "timestamp_utc as minute_utc",
        "price_close",
        *ROLLING_COLUMNS,
        "label",
    )


def feature_label_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feature's summary statistics and its correlation with the label."""
    return evaluation.label_correlations(rolling_features(spark, source), MODEL_INPUTS)


def random_split(
    spark: SparkSession,
    source: Source,
    *,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Assign each bar to the training or test set using a reproducible random split."""
    split = splits.random_split_by_key("bar_id", test_size, seed).alias("split")
    return load(spark, source, "price_bars").select("bar_id", "market", split)


def time_split(
    spark: SparkSession,
    source: Source,
    *,
    test_size: float = TEST_SIZE,
    horizon: int = ForecastConfig.horizon,
) -> DataFrame:
    """Hold out the end of each series, leaving a gap before it to prevent label leakage."""
    timestamped_bars = (
        _closes(spark, source)
        .select(*BAR_KEY_COLUMNS)
        .filter("timestamp_utc is not null")
    )
    return splits.chronological_split(
        timestamped_bars, ["timestamp_utc", "bar_id"], ["market"], test_size, horizon
    )


def keyed_split(
    spark: SparkSession,
    source: Source,
    *,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Split spam instances by docid so that duplicates of a page stay in the same split."""
    split = splits.random_split_by_key("docid", test_size, seed).alias("split")
    return load_instances(spark, source).select("line_id", "dataset", "docid", split)
