"""Read and write plain text files, with optional line numbering on read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
    when,
)

from tallyloom.operators.ordering import sum_before
from tallyloom.operators.skew import skew_join
from tallyloom.sources.filesystem import require_paths
from tallyloom.workspace import stage

# Spark's directory name placeholder for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _scan(spark: SparkSession, path: str) -> DataFrame:
    require_paths(spark, "text files", path)
    return spark.read.text(path, recursiveFileLookup=True)


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def file_path() -> Column:
    """Return each row's source file path. Filtering on it prunes whole files."""
    return percent_decode(col("_metadata.file_path"))


def partition_value(key: str) -> Column:
    """Extract the value of the last ``<key>=<value>`` directory in ``file_name``; null if none."""
    value = substring_index(substring_index("file_name", f"/{key}=", -1), "/", 1)
    decoded = when(value == _HIVE_DEFAULT_PARTITION, "").otherwise(
        percent_decode(value)
    )
    return when(col("file_name").contains(f"/{key}="), decoded)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob pattern as ``file_name, line``, including blank lines."""
    return _scan(spark, path).select(
        file_path().alias("file_name"), col("value").alias("line")
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of each non-empty file without reading its contents."""
    require_paths(spark, "files", path)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.select(file_path().alias("file_name"))


def read_numbered_lines(
    spark: SparkSession, path: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read text files as ``file_name, line_no, line_id, line``, numbering lines in file order.

    ``line_no`` counts from 0 in each file, and ``line_id`` across all files in name order. Large
    files are read in parallel splits. A line's number is its index in its split plus the row count
    of preceding splits, which avoids sorting the text. ``only`` limits the scan to the given files.
    """
    split_keys = ["file_name", "_start"]
    file_filter = lit(True) if only is None else file_path().isin(list(only))
    raw_df = _scan(spark, path).filter(file_filter)
    lines = stage(
        raw_df.select(
            file_path().alias("file_name"),
            col("_metadata.file_block_start").alias("_start"),
            monotonically_increasing_id().alias("_row"),
            col("value").alias("line"),
        )
    )
    file_offset = sum_before("_rows", Window.partitionBy("file_name").orderBy("_start"))
    global_offset = sum_before("_rows", Window.orderBy(*split_keys))
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .withColumns({"_in_file": file_offset, "_overall": global_offset})
    )
    return skew_join(lines, split_offsets, split_keys).selectExpr(
        "file_name",
        "_row - _first + _in_file as line_no",
        "_row - _first + _overall as line_id",
        "line",
    )


def write_lines(
    df: DataFrame, line: Column | str, path: str, by: str | None = None
) -> None:
    """Write one line per row, overwriting all existing output.

    If ``by`` is set, partition the output by that column into ``<by>=<value>`` directories.
    """
    partition_cols = [by] if by else []
    writer = df.select(line, *partition_cols).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").partitionBy(*partition_cols).text(path)
