"""Decode raw ledger block files, one file at a time, into block and transaction DataFrames."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.functions.times import from_epoch
from tallyloom.sources.batch_table import BYTES_PER_BATCH
from tallyloom.sources.block_format import record_batches, transaction_details
from tallyloom.sources.filesystem import require_paths
from tallyloom.sources.text_files import file_path, percent_decode

# Glob pattern for block files, and the number of satoshis (the smallest ledger unit) per coin.
FILE_PATTERN = "blk*.dat"
SATOSHI_PER_COIN = 100_000_000

_LISTING_OPTIONS = {"pathGlobFilter": FILE_PATTERN, "recursiveFileLookup": True}

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
RECORD_SCHEMA = """
    file_name string, block_no int, block_hash string, prev_block_hash string,
    block_timestamp bigint, nonce bigint,
    transactions array<struct<n_inputs: int, n_outputs: int, total_amount_satoshi: bigint>>,
    status string, n_bytes bigint, good_bytes bigint
"""
DETAIL_SCHEMA = """
    block_hash string, block_timestamp bigint,
    transactions array<struct<
        tx_id: string,
        inputs: array<struct<prev_tx_hash: string, prev_out_idx: bigint>>,
        output_satoshi: array<bigint>
    >>
"""


def _as_block_files(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        file_path().alias("file_name"),
        col("modificationTime").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def read_block_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty ``blk*.dat`` under ``path`` as ``file_name, modified_at, file_bytes``.

    ``file_name`` is the full path, so same-named files in different directories don't collide.
    """
    require_paths(spark, "block files", path)
    return _as_block_files(spark.read.load(path, "binaryFile", **_LISTING_OPTIONS))


def with_empty_files(files: DataFrame) -> DataFrame:
    """Add zero-byte files to ``read_block_files`` output; Spark lists them but returns no rows."""
    # Build the file list DataFrame in the JVM, where Spark already holds the listing.
    uris = files.sparkSession.range(1).select(explode(lit(files._jdf.inputFiles())))
    path = percent_decode(regexp_replace("col", r"^(\w+):///", "$1:/"))
    listed_files = uris.select(path.alias("file_name"))
    empty = listed_files.join(files, "file_name", "left_anti")
    return files.unionByName(
        empty.withColumn("file_bytes", lit(b"")), allowMissingColumns=True
    )


def stream_block_files(
    spark: SparkSession, path: str, max_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream block files as they are moved into ``path``, with the ``read_block_files`` schema."""
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA).option(
        "maxBytesPerTrigger", max_bytes
    )
    return _as_block_files(reader.load(path, "binaryFile", **_LISTING_OPTIONS))


def _decode_records(files: DataFrame) -> DataFrame:
    """Return one row per valid block, plus a ``status`` row per file for where parsing stopped."""
    schema = StructType.fromDDL(RECORD_SCHEMA)
    decode = partial(record_batches, schema=to_arrow_schema(schema))
    return files.select("file_name", "file_bytes").mapInArrow(decode, schema)


def decode(files: DataFrame) -> DataFrame:
    """Return one row per block, with each transaction's input count, output count and total.

    Parsing stops at the first corrupt block in a file; earlier blocks are kept.
    """
    blocks = (
        _decode_records(files)
        .where("status is null")
        .drop("status", "n_bytes", "good_bytes")
    )
    return blocks.withColumn("n_transactions", size("transactions"))


def detailed_transactions() -> Column:
    """Return a decoded block's transactions, enriched with the block timestamp and BTC amount."""
    return transform(
        "transactions",
        lambda tx: struct(
            "block_timestamp",
            tx.n_inputs.alias("n_inputs"),
            tx.n_outputs.alias("n_outputs"),
            tx.total_amount_satoshi.alias("total_amount_satoshi"),
            (tx.total_amount_satoshi / SATOSHI_PER_COIN).alias("total_amount_btc"),
        ),
    )


def block_amount_btc() -> Column:
    """Return a decoded block's total output in BTC, summed as decimal to avoid 64-bit overflow."""
    zero = lit(0).cast("decimal(38,0)")
    satoshi = aggregate(
        "transactions.total_amount_satoshi", zero, lambda acc, x: acc + x
    )
    return satoshi.cast("double") / SATOSHI_PER_COIN


def flatten_transactions(blocks: DataFrame) -> DataFrame:
    """Explode decoded blocks to one row per transaction; ``tx_no`` is its index in the block."""
    block_keys = ["file_name", "block_no"]
    exploded = blocks.select(
        *block_keys, "block_timestamp", posexplode("transactions").alias("tx_no", "tx")
    )
    return exploded.select(
        *block_keys,
        "tx_no",
        "block_timestamp",
        "tx.*",
        (col("tx.total_amount_satoshi") / SATOSHI_PER_COIN).alias("total_amount_btc"),
        from_epoch("block_timestamp").alias("timestamp_utc"),
    )


def distinct_transactions(files: DataFrame) -> DataFrame:
    """Return deduplicated transactions with their inputs, amounts, occurrence and block counts."""
    schema = StructType.fromDDL(DETAIL_SCHEMA)
    decode = partial(
        record_batches, schema=to_arrow_schema(schema), describe=transaction_details
    )
    blocks = files.select("file_name", "file_bytes").mapInArrow(decode, schema)
    transactions = blocks.select(
        "block_hash", "block_timestamp", inline("transactions")
    )
    return transactions.groupBy("tx_id", "inputs", "output_satoshi").agg(
        count("*").alias("n_copies"),
        count_distinct("block_hash").alias("n_blocks"),
        F.min("block_timestamp").alias("first_timestamp"),
    )


def audit_block_files(files: DataFrame) -> DataFrame:
    """Return each file's size, decoded block, transaction and byte counts, and parse status."""
    return (
        _decode_records(files)
        .groupBy("file_name")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            count("block_no").alias("n_blocks"),
            coalesce(F.sum(array_size("transactions")), lit(0)).alias("n_transactions"),
            F.max("good_bytes").alias("good_bytes"),
            F.max("status").alias("status"),
        )
    )
