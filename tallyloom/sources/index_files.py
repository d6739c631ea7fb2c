"""Read and write the inverted index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.types import StructType

from tallyloom.operators.skew import skew_join
from tallyloom.sources.filesystem import SharedPath
from tallyloom.sources.tables import write_table

INDEX_SCHEMA = "term string, segment bigint, df bigint, postings array<struct<doc_id: bigint, tf: bigint>>"

# Filters on up to this many distinct terms are pushed down to Parquet to skip row groups.
MAX_PUSHDOWN_TERMS = 500


def write_index(segments: DataFrame, path: str) -> DataFrame:
    """Overwrite the index with ``segments``, sorted by term within each file."""
    conformed_df = segments.to(StructType.fromDDL(INDEX_SCHEMA))
    return write_table(conformed_df.sortWithinPartitions("term", "segment"), path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments of a stored index."""
    if not SharedPath(spark, f"{path}/*.parquet").exists():
        raise FileNotFoundError(
            f"No inverted index at {path}; run inverted_index_build first"
        )
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def read_postings(spark: SparkSession, path: str, terms: DataFrame) -> DataFrame:
    """Return ``term, doc_id, tf`` for the given terms, filtering before exploding postings."""
    segments = read_index(spark, path)
    term_rows = terms.select("term").distinct().take(MAX_PUSHDOWN_TERMS + 1)
    if len(term_rows) <= MAX_PUSHDOWN_TERMS:
        segments = segments.filter(col("term").isin([row.term for row in term_rows]))
    matched_segments = skew_join(segments, terms.select("term"), ["term"], "left_semi")
    return matched_segments.select("term", inline("postings"))
