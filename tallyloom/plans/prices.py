"""Ingest, validate and upsert one-minute price bars."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import bars
from tallyloom.operators.upserts import CurrentBars
from tallyloom.sources import prices
from tallyloom.sources.arrivals import split_by_arrival
from tallyloom.sources.inputs import Source, load, repartition_if_small
from tallyloom.sources.reports import RunReport
from tallyloom.sources.tables import write_table
from tallyloom.workspace import new_staging_path, scratch

__all__ = [
    "price_csv_ingest",
    "ingest_prices_by_name",
    "price_quality_report",
    "price_gaps",
    "price_bars_upsert",
]


@scratch()
def price_csv_ingest(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Ingest valid price CSV lines as typed bars and quarantine invalid lines.

    Writes ``bars/`` and ``quarantine/``, and reports both row counts, the schema and sample rows.
    """
    output = output or new_staging_path(spark, "prices")
    validated_lines = prices.validate_price_lines(
        repartition_if_small(load(spark, source, "price_csv_lines"))
    )
    valid = write_table(
        prices.parse_valid_bars(validated_lines).drop("line_no"), f"{output}/bars"
    )
    rejected = write_table(
        prices.rejected_lines(validated_lines), f"{output}/quarantine"
    )
    report = RunReport(spark, output)
    report.facts(valid_lines=valid.count(), rejected_lines=rejected.count())
    report.preview("bars", valid)
    return valid


@scratch()
def ingest_prices_by_name(
    spark: SparkSession, path: str, *, output: str | None = None
) -> DataFrame:
    """Ingest price CSV files into one typed table, regardless of column order or count.

    Reports the row count, schema and sample rows.
    """
    output = output or new_staging_path(spark, "prices")
    stored = write_table(prices.read_prices_by_name(spark, path), output)
    report = RunReport(spark, output)
    report.facts(rows=stored.count())
    report.preview("bars", stored)
    return stored


def price_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count bars with missing, misaligned, duplicate or invalid values per market."""
    return bars.count_quality_issues(load(spark, source, "price_bars"))


def price_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps between bars, which make row-based horizons and windows span too much time."""
    return bars.find_gaps(load(spark, source, "price_bars"))


def price_bars_upsert(
    spark: SparkSession, source: Source, *, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert bars, keeping the latest record for each market and minute.

    Bars are applied in ``loads`` batches in arrival order. Each upsert is idempotent.
    """
    table = CurrentBars(spark, output or new_staging_path(spark, "bars"))
    for batch in split_by_arrival(load(spark, source, "price_bars"), "bar_id", loads):
        table.apply(batch)
    return table.read()
