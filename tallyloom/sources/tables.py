"""Parquet tables and their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.sources.filesystem import require_paths

SCHEMAS = {
    "block_files": "file_name string, modified_at timestamp, file_bytes binary",
    "chain_transactions": (
        "block_timestamp bigint, n_inputs int, n_outputs int, total_amount_satoshi bigint, "
        "total_amount_btc double, timestamp_utc timestamp, loaded_at timestamp"
    ),
    "corpus_lines": "line_id bigint, work_name string, line string",
    "documents": "doc_id bigint, text string",
    "peer_adjacency": "line_id bigint, line string",
    "peer_edges": "src string, dst string, seen_at timestamp",
    "price_bars": (
        "bar_id bigint, market string, unix_timestamp double, price_open double, "
        "price_high double, price_low double, price_close double, volume_btc double"
    ),
    "price_csv_lines": "file_name string, line_no bigint, line string",
    "rank_sources": "set_name string, node_id string",
    "search_queries": "query_id bigint, terms array<string>",
    "spam_instances": "line_id bigint, dataset string, line string",
    "spam_judgments": "file_name string, line string",
    "spam_weights": "model_name string, feature bigint, weight double",
}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet`` with its declared schema."""
    path = f"{base_path}/{name}.parquet"
    require_paths(spark, f"table {name}", path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def write_table(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet, and return a DataFrame that reads it back.

    ``files`` sets the output file count by repartitioning, which preserves upstream parallelism.
    """
    (df.repartition(files) if files else df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def from_rows(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from local rows. It has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
