"""Price analysis tables, updated incrementally as block files and price files arrive."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyloom.operators import activity
from tallyloom.operators.features import (
    ForecastConfig,
    build_training_rows,
    with_labels,
)
from tallyloom.operators.skew import with_group_total
from tallyloom.operators.upserts import PARTITION_DAYS, time_partition
from tallyloom.sources import blocks, prices
from tallyloom.sources.merge_table import CommitLog, MergeTable
from tallyloom.workspace import stage

_TRANSACTIONS_SCHEMA = """
    file_name string, block_timestamp bigint, n_inputs int, n_outputs int,
    total_amount_satoshi bigint, total_amount_btc double, timestamp_utc timestamp
"""
_FEATURES_SCHEMA = f"""
    file_name string, line_no bigint, timestamp_utc timestamp,
    {", ".join(f"{name} double" for name in prices.COLUMN_NAMES.values())},
    tx_count bigint, tx_volume_btc double, avg_inputs double, avg_outputs double
"""
_MODEL_ROWS_SCHEMA = """
    timestamp_utc timestamp, copy_no int, label int, price_close double, tx_count bigint,
    tx_volume_btc double, price_1h_avg double, price_momentum double, tx_volume_btc_1h_avg double,
    tx_count_1h_max bigint
"""


def _expand_weeks(
    weeks: Iterable[int], close_counts: Mapping[int, int], margin: int
) -> set[int]:
    """Return the ``weeks`` that have bars, padded on each side to cover ``margin`` close prices."""
    weeks, expanded = set(weeks), set()
    for ordered_weeks in (sorted(close_counts), sorted(close_counts, reverse=True)):
        remaining = 0
        for week in ordered_weeks:
            if week in weeks or remaining > 0:
                expanded.add(week)
            remaining = margin if week in weeks else remaining - close_counts[week]
    return expanded


class PriceTables:
    """The ``transactions/``, ``features/`` and ``model_rows/`` tables of one price series.

    Tables are partitioned by week. Ingested rows record their source file, and reloading a file
    replaces its rows. Loads are therefore idempotent: they can be retried after an interruption
    and applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str, forecast_config: ForecastConfig):
        week = time_partition("timestamp_utc", PARTITION_DAYS)
        self._outlook = forecast_config
        self._closes = CommitLog(spark, f"{path}/closes_per_week")
        self.transactions = MergeTable(
            spark, f"{path}/transactions", _TRANSACTIONS_SCHEMA, week
        )
        self.features = MergeTable(spark, f"{path}/features", _FEATURES_SCHEMA, week)
        self.model_rows = MergeTable(
            spark, f"{path}/model_rows", _MODEL_ROWS_SCHEMA, week
        )

    def apply(
        self,
        block_file_names: Sequence[str],
        block_files: DataFrame,
        price_file_names: Sequence[str],
        price_lines: DataFrame,
    ) -> None:
        """Ingest the given files and recompute the weekly partitions they can affect."""

        def upsert_by_file(
            existing: DataFrame, names: Sequence[str], updates: DataFrame
        ) -> DataFrame:
            unchanged = existing.filter(~col("file_name").isin(list(names)))
            return unchanged.select(*updates.columns).unionByName(updates)

        decoded = blocks.flatten_transactions(blocks.decode(block_files))
        transactions = stage(decoded.select(*self.transactions.columns))
        changed_weeks = self.transactions.partitions_of(transactions)
        merged = upsert_by_file(
            self.transactions.read(changed_weeks), block_file_names, transactions
        )
        self.transactions.replace(changed_weeks, merged)

        new_bars = stage(
            prices.parse_valid_bars(prices.validate_price_lines(price_lines))
        )
        changed_weeks |= self.features.partitions_of(new_bars)
        bars = upsert_by_file(
            self.features.read(changed_weeks), price_file_names, new_bars
        )
        minute_activity = activity.bucket_activity(
            self.transactions.read(changed_weeks)
        )
        self.features.replace(
            changed_weeks, activity.with_activity(bars, minute_activity)
        )

        self._relabel(changed_weeks)
        for table in (self.transactions, self.features, self.model_rows):
            table.expire()

    def _relabel(self, changed_weeks: set[int]) -> None:
        """Rebuild the model rows for the changed weeks and the weeks that depend on them.

        Labels and window frames are row-based rather than time-based, so the affected range is
        derived from the number of close prices per week.
        """
        by_week = self.features.read(changed_weeks).groupBy(self.features.partition)
        close_counts = dict(self._closes.latest().get("closes", []))
        close_counts |= dict(by_week.agg(count("price_close")).collect())
        self._closes.append({"closes": sorted(close_counts.items())})

        margin = self._outlook.horizon + self._outlook.preceding
        affected = _expand_weeks(changed_weeks, close_counts, margin)
        context = self.features.read(_expand_weeks(affected, close_counts, margin))
        labelled = stage(with_labels(context, self._outlook))
        with_min_position = with_group_total(
            labelled, ["timestamp_utc"], "first", F.min("position")
        )
        with_copy_no = with_min_position.withColumn(
            "copy_no", expr("int(position - first)")
        )
        rows = build_training_rows(with_copy_no, self._outlook)
        self.model_rows.replace(
            affected, rows.filter(self.model_rows.partition.isin(affected))
        )
