"""Load job inputs from a directory of Parquet tables, from raw files, or from both."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.skew import estimate_size_bytes
from tallyloom.sources.blocks import read_block_files, with_empty_files
from tallyloom.sources.spam_files import read_instance_lines, read_models
from tallyloom.sources.tables import read_table
from tallyloom.sources.text_files import list_files, read_lines, read_numbered_lines

# Spark's minimum scan split size, and the smallest input whose parsing justifies a separate task.
MIN_SPLIT_BYTES = 4 * 2**20
MIN_TASK_BYTES = 96 * 2**10


@dataclass(frozen=True)
class Inputs:
    """Input paths. Raw files, when configured, take precedence over the corresponding table.

    Attributes:
        tables: directory of ``<name>.parquet`` tables.
        corpus: plain text files, for ``corpus_lines``. Each file is one work.
        adjacency: text files of ``u v1 v2 ...`` lines, for ``peer_adjacency``.
        blocks: directory or glob pattern of ``blk*.dat`` files, for ``block_files``.
        prices: CSV files with a header row, for ``price_csv_lines``.
        judgments: text files of ``docid label`` lines, for ``spam_judgments``.
        instances: text files of instances by dataset name, for ``spam_instances``.
        models: directories of ``feature<TAB>weight`` files by model name, for ``spam_weights``.
    """

    tables: str | None = None
    corpus: str | None = None
    adjacency: str | None = None
    blocks: str | None = None
    prices: str | None = None
    judgments: str | None = None
    instances: Mapping[str, str] | None = None
    models: Mapping[str, str] | None = None


Source = str | PathLike | Inputs


def _as_inputs(source: Source) -> Inputs:
    return source if isinstance(source, Inputs) else Inputs(tables=fspath(source))


def load(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load the input ``name`` from raw files if configured, otherwise from its table."""
    inputs = _as_inputs(source)
    match name:
        case "corpus_lines" if inputs.corpus:
            lines = read_numbered_lines(spark, inputs.corpus)
            return lines.select("line_id", col("file_name").alias("work_name"), "line")
        case "peer_adjacency" if inputs.adjacency:
            return read_lines(spark, inputs.adjacency)
        case "block_files" if inputs.blocks:
            return read_block_files(spark, inputs.blocks)
        case "price_csv_lines" if inputs.prices:
            return read_numbered_lines(spark, inputs.prices).drop("line_id")
        case "spam_judgments" if inputs.judgments:
            return read_lines(spark, inputs.judgments)
        case "spam_instances" if inputs.instances:
            return read_instance_lines(spark, inputs.instances)
        case "spam_weights" if inputs.models:
            return read_models(spark, inputs.models)
    if inputs.tables is None:
        raise ValueError(
            f"The job needs {name}: name a folder of tables or its raw files"
        )
    return read_table(spark, inputs.tables, name)


def load_all_block_files(spark: SparkSession, source: Source) -> DataFrame:
    """Load ``block_files`` including empty raw files, for jobs that count files."""
    files = load(spark, source, "block_files")
    return with_empty_files(files) if _as_inputs(source).blocks else files


def list_price_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``file_name`` of each non-empty price file without reading its lines."""
    raw_path = _as_inputs(source).prices
    files = (
        list_files(spark, raw_path)
        if raw_path
        else load(spark, source, "price_csv_lines")
    )
    return files.select("file_name").distinct()


def load_price_lines(
    spark: SparkSession, source: Source, file_names: Sequence[str]
) -> DataFrame:
    """Load ``price_csv_lines`` for a subset of ``list_price_files``, skipping other files."""
    if raw_path := _as_inputs(source).prices:
        return read_numbered_lines(spark, raw_path, only=file_names).drop("line_id")
    return load(spark, source, "price_csv_lines").filter(
        col("file_name").isin(list(file_names))
    )


def load_text(spark: SparkSession, source: Source) -> DataFrame:
    """Scan the corpus as ``work_name, line`` without staging, for jobs that ignore line order."""
    corpus = _as_inputs(source).corpus
    if corpus:
        return repartition_if_small(
            read_lines(spark, corpus).withColumnRenamed("file_name", "work_name")
        )
    return repartition_if_small(load(spark, source, "corpus_lines")).drop("line_id")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for parallel parsing only if it is too small to split across all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_tasks = min(parallelism, size_bytes // MIN_TASK_BYTES)
    n_splits = 1 + size_bytes // MIN_SPLIT_BYTES
    return df.repartition(n_tasks) if n_tasks >= 2 * n_splits else df
