"""Decode raw block files and summarize ledger activity.

Each file is read up to its first corrupt block. Corruption never fails a job or affects
other files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from tallyloom.functions.times import MINUTE, utc_date
from tallyloom.operators import activity, paths, sketches
from tallyloom.operators.upserts import BlockTable
from tallyloom.sources import blocks
from tallyloom.sources.inputs import (
    Source,
    load_all_block_files,
    load,
    repartition_if_small,
)
from tallyloom.sources.reports import RunReport
from tallyloom.sources.tables import write_table
from tallyloom.workspace import new_staging_path, scratch

__all__ = [
    "block_file_audit",
    "decode_blocks",
    "ledger_etl",
    "ledger_transaction_details",
    "ledger_block_merge",
    "block_chain_heights",
    "minute_activity",
    "minute_activity_grid",
    "approx_amount_quantiles",
]


def _blocks(spark: SparkSession, source: Source) -> DataFrame:
    return blocks.decode(repartition_if_small(load(spark, source, "block_files")))


def block_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much of each block file could be decoded and why decoding stopped."""
    return blocks.audit_block_files(
        repartition_if_small(load_all_block_files(spark, source))
    )


def decode_blocks(spark: SparkSession, source: Source) -> DataFrame:
    """Decode block files into one row per block, with nested transactions."""
    return _blocks(spark, source).select(
        "file_name",
        "block_no",
        "prev_block_hash",
        "block_timestamp",
        "nonce",
        "n_transactions",
        blocks.detailed_transactions().alias("transactions"),
    )


def ledger_etl(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Decode block files, write one summary row per transaction, and report the file count."""
    output = output or new_staging_path(spark, "transactions")
    transactions = blocks.flatten_transactions(_blocks(spark, source))
    output_df = write_table(transactions.drop("file_name", "block_no", "tx_no"), output)
    RunReport(spark, output).facts(
        block_files=load_all_block_files(spark, source).count()
    )
    return output_df


def ledger_transaction_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return each transaction's ID, inputs and amounts, deduplicated across blocks."""
    return blocks.distinct_transactions(
        repartition_if_small(load(spark, source, "block_files"))
    )


@scratch()
def ledger_block_merge(
    spark: SparkSession, source: Source, *, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge block files into a deduplicated block table, skipping files already processed.

    New files are applied in ``loads`` batches, so an interruption loses at most one batch of work.
    """
    table = BlockTable(spark, output or new_staging_path(spark, "blocks"))
    table.apply(load(spark, source, "block_files"), loads)
    return table.read()


def block_chain_heights(spark: SparkSession, source: Source) -> DataFrame:
    """Link blocks to their parents to identify forks, chain breaks and block intervals."""
    return paths.compute_chain_order(_blocks(spark, source))


def minute_activity(
    spark: SparkSession, source: Source, *, seconds: int = MINUTE
) -> DataFrame:
    """Aggregate transactions into tumbling windows of length ``seconds``, omitting empty ones."""
    buckets = activity.bucket_activity(
        load(spark, source, "chain_transactions"), seconds
    )
    return buckets.select(
        col("timestamp_utc").alias("window_start"),
        timestamp_seconds(unix_seconds("timestamp_utc") + seconds).alias("window_end"),
        *activity.ACTIVITY_COLUMNS,
    )


def minute_activity_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-minute ledger activity for each active day, zero-filling missing minutes."""
    minutes = activity.bucket_activity(load(spark, source, "chain_transactions"))
    return activity.fill_missing_minutes(minutes).withColumnRenamed(
        "timestamp_utc", "minute_utc"
    )


def approx_amount_quantiles(
    spark: SparkSession, source: Source, *, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate daily p50, p90 and p99 transaction amounts, which total volume does not capture."""
    amounts = load(spark, source, "chain_transactions").select(
        utc_date("timestamp_utc").alias("day_utc"),
        col("total_amount_satoshi").alias("satoshi"),
    )
    percentiles = (50, 90, 99)
    non_null_amounts = amounts.dropna()
    daily_quantiles = sketches.approx_integer_percentiles(
        non_null_amounts, "day_utc", "satoshi", percentiles, rank_error
    )
    return daily_quantiles.selectExpr(
        "day_utc",
        "n_values as n_transactions",
        *(
            f"quantiles[{i}] as p{percentile}_satoshi"
            for i, percentile in enumerate(percentiles)
        ),
        "largest as max_satoshi",
    )
