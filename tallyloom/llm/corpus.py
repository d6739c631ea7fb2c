"""Shared corpus helpers for fold assignment, sampling, id range bucketing and row replication."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

_SAMPLED_IDS_PER_RANGE = 50


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fold(n_folds: int) -> Column:
    """Assign a document's fold: the CRC-32 of its ``doc_id`` as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def uniform_hash(seed: int, *keys: str) -> Column:
    """Hash the keys and seed to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys, lit(seed)), 11) / 2.0**53


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically by ``key`` and ``seed``, using two scans."""
    # Filter first; otherwise every partition would contribute max_rows candidate rows.
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(uniform_hash(seed, key) < fraction)
        .orderBy(uniform_hash(seed, key), *df.columns)
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_documents: int, seed: int
) -> DataFrame:
    """Sample ``doc_id, text, label`` for up to ``max_documents`` ids without shuffling text.

    Labels other than 0 and 1, null ids, and ids with conflicting labels are excluded.
    """
    label = col(label_col).cast("int")
    consistent_df = (
        labels_df.filter(label.isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    sampled_df = bounded_sample(consistent_df, "doc_id", max_documents, seed)
    return docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")


def collect_examples(
    examples_df: DataFrame, n_features: int, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect ``features`` and ``label`` for up to ``max_rows`` distinct rows, in sorted order."""
    table = (
        examples_df.distinct().orderBy(*examples_df.columns).limit(max_rows).toArrow()
    )
    features = table["features"].combine_chunks().flatten().to_numpy()
    return features.reshape(-1, n_features), table["label"].to_numpy()


def id_range_bucket(df: DataFrame, n_ranges: int) -> Column:
    """Bucket ``doc_id`` into ascending ranges with similar row counts. Nulls go to bucket 0.

    Bounds are sampled from the id column alone, since range partitioning would compute full rows.
    """
    ids_df = df.select(col("doc_id").cast("long")).dropna()
    sample = bounded_sample(
        ids_df, "doc_id", _SAMPLED_IDS_PER_RANGE * n_ranges, seed=0
    ).toArrow()
    ids = np.sort(sample["doc_id"].to_numpy()) if len(sample) else np.zeros(1, int)
    upper_bounds = ids[(np.arange(1, n_ranges + 1) * len(ids) - 1) // n_ranges]
    bounds_col = expr(f"array({', '.join(f'{bound}L' for bound in upper_bounds)})")
    steps = lit([2**exponent for exponent in reversed(range(n_ranges.bit_length()))])

    def bisect(bucket: Column, step: Column) -> Column:
        exceeds_bound = col("doc_id") > try_element_at(bounds_col, bucket + step)
        return when(exceeds_bound, bucket + step).otherwise(bucket)

    return least(aggregate(steps, lit(0), bisect), lit(n_ranges - 1))


def row_key() -> Column:
    """Build a non-null key from ``doc_id`` and a row hash, so identical rows share a key."""
    digest = xxhash64(struct("*").cast("string"))
    return struct("doc_id", digest.alias("digest")).alias("row_key")


def repeat_rows(docs: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replicate each distinct row of ``docs`` according to ``counts_df`` (``row_key, copies``).

    Identical rows are deduplicated before the single shuffle to avoid skew in the join.
    """
    keyed_df = docs.select(row_key(), struct("*").alias("row"))
    # Joining on the struct itself would add a cast and trigger a second shuffle.
    keys = {"id": coalesce("row_key.doc_id", lit(0)), "digest": col("row_key.digest")}
    copies_df = counts_df.filter("copies > 0").withColumns(keys)
    joined_df = (
        keyed_df.withColumns(keys)
        .dropDuplicates(list(keys))
        .join(copies_df, list(keys))
    )
    return joined_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def apply_preserving_columns(
    docs: DataFrame,
    input_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` and return exactly the columns of ``docs``.

    Columns not in ``input_columns`` are temporarily renamed to avoid collisions with those it adds.
    """
    names = [
        name if name in input_columns else f"extra_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*names)).select(*names).toDF(*docs.columns)
