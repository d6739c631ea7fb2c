"""Approximate nearest neighbours by multi-index hashing, reranked by exact cosine similarity.

Vectors are hash-partitioned by id into shards, and queries into blocks, so frequent vectors and
buckets do not cause skew. Each task indexes one shard and searches it for one block of queries.
Each query expands its Hamming radius until any vector closer than its current k-th neighbour would
fall within it at the given confidence. Searches on clustered data stop after a few probes, while
searches on uniform data maintain recall.

A single shard holds few of a query's neighbours, so its local k-th candidate implies a much larger
radius than the global one. All shards therefore run the cheapest probes first. Their merged results
bound the radius of a second pass, which runs only for the queries that need it.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tallyloom.llm.corpus import bounded_sample
from tallyloom.llm.multi_index import BinaryCoder, MultiIndex
from tallyloom.sources.tables import from_rows
from tallyloom.workspace import stage

# Number of vector components in a full shard or query block: 32 MB as doubles.
TASK_COMPONENTS = 2**22
# Minimum shard count for small tables, subject to a minimum number of rows per shard.
_FEWEST_SHARDS, _FEWEST_ROWS = 16, 1_024


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @property
    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]


def _load_vectors(rows: pa.Table, dimension: int) -> _Vectors:
    """Load vectors, deduplicated by id and sorted by ascending id."""
    ids = rows["vec_id"].to_numpy()
    values = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dimension)
    )
    order = (
        np.lexsort([*values.T[::-1], ids])
        if len(set(ids)) < len(ids)
        else ids.argsort()
    )
    ids, first_idx = np.unique(ids[order], return_index=True)
    values = values[order[first_idx]].astype(float, copy=False)
    return _Vectors(ids, values, np.sqrt(np.einsum("ij,ij->i", values, values)))


class _TopK:
    """Tracks the top ``k`` rows for each query, by descending score and then ascending row."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.rows = np.zeros((n_queries, k), int)

    def offer(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        k = self.scores.shape[1]
        is_candidate = score >= self.scores[query, -1]
        updated_queries = np.unique(query[is_candidate])
        query = np.concatenate([updated_queries.repeat(k), query[is_candidate]])
        row = np.concatenate([self.rows[updated_queries].ravel(), row[is_candidate]])
        score = np.concatenate(
            [self.scores[updated_queries].ravel(), score[is_candidate]]
        )
        order = np.lexsort((row, -score, query))
        top_idx = order[
            query[order].searchsorted(updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.rows[updated_queries] = (
            score[top_idx],
            row[top_idx],
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    # A null component makes the sum null, and Spark sorts NaN above infinity.
    is_valid = col("vec_id").isNotNull() & squared_norm.between(
        math.ulp(0), np.finfo(float).max.item()
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


@dataclass(frozen=True)
class _NeighbourSearch:
    """A configured search. Each candidate's ``radius`` is expected to cover any closer vector."""

    coder: BinaryCoder
    k: int
    confidence: float
    n_shards: int

    def _probe_shard(self, rows: pa.Table, block: pa.Table, steps: range) -> pa.Table:
        coder = self.coder
        radius_table = self.coder.radius_table(self.confidence)
        shard, queries = (
            _load_vectors(table, len(coder.centre)) for table in (rows, block)
        )
        max_radii = block["radius"].to_numpy()[
            np.unique(block["vec_id"], return_index=True)[1]
        ]
        index = MultiIndex(coder.encode(shard.units))
        unit_queries = queries.units
        codes = coder.encode(unit_queries)
        top_k = _TopK(len(unit_queries), self.k)
        active = np.arange(len(unit_queries))
        for step in steps:
            radii = radius_table[
                coder.angle_steps(unit_queries[active], top_k.scores[active, -1])
            ]
            radii = np.minimum(radii, max_radii[active])
            active = active[radii >= step]
            radii = radii[radii >= step]
            if not len(active):
                break
            for active_idx, row in index.step(codes[active], radii, step):
                not_self = queries.ids[active[active_idx]] != shard.ids[row]
                query = active[active_idx[not_self]]
                row = row[not_self]
                dot_products = np.einsum(
                    "ij,ij->i", queries.values[query], shard.values[row]
                )
                top_k.offer(
                    query, row, dot_products / (queries.norms[query] * shard.norms[row])
                )
        query, rank = np.isfinite(top_k.scores).nonzero()
        row = top_k.rows[query, rank]
        score = top_k.scores[query, rank]
        columns = {
            "query_id": queries.ids[query],
            "vec_id": shard.ids[row],
            "score": score,
        }
        return pa.table(
            columns
            | {"radius": radius_table[coder.angle_steps(unit_queries[query], score)]}
        )

    def probe(self, vectors: DataFrame, queries: DataFrame, steps: range) -> DataFrame:
        """Return each shard's top candidates from ``steps``, limited to each query's ``radius``."""
        n_blocks = 1 + queries.count() * len(self.coder.centre) // TASK_COMPONENTS
        vector_keys = {
            "shard": _hash_partition_id(self.n_shards),
            "block": _explode_partition_ids(n_blocks),
        }
        query_keys = {
            "shard": _explode_partition_ids(self.n_shards),
            "block": _hash_partition_id(n_blocks),
        }
        grouped_vectors = vectors.withColumns(vector_keys).groupBy(*vector_keys)
        return grouped_vectors.cogroup(
            queries.withColumns(query_keys).groupBy(*query_keys)
        ).applyInArrow(
            lambda rows, block: self._probe_shard(rows, block, steps),
            "query_id long, vec_id long, score double, radius long",
        )

    def best(self, candidates: DataFrame) -> DataFrame:
        """Return the top ``k`` candidates for each query, with their ``rank``."""
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= self.k)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    bits: int = 128,
    confidence: float = 0.98,
    sample_size: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the cosine similarity in double
    precision, and ties go to the smaller id. A query never matches its own id, and matches all
    other vectors if there are fewer than ``k``. Rows are dropped if their id is null, or if their
    vector is null, zero, non-finite, contains a null or does not have the most common dimension.
    Rows are deduplicated by id, keeping the vector that sorts first. Empty input returns no rows,
    and other columns are not read.

    Args:
        bits: the length of the binary codes, a multiple of 64 up to 512.
        confidence: the probability of finding a query's true k-th nearest neighbour.
        sample_size: the maximum size of the seeded sample used to learn the rotation.
    """
    if k < 1 or bits not in range(64, 513, 64) or not 0 < confidence < 1:
        raise ValueError(
            "Need k >= 1, bits in 64, 128, ..., 512, and confidence between 0 and 1"
        )
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dimension_counts = vectors.groupBy(size("embedding").alias("length")).count()
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        schema = "query_id long, rank int, vec_id long, score double"
        return from_rows(vectors.sparkSession, [], schema)
    dimension, n_vectors = most_common
    vectors, queries = (
        df.filter(size("embedding") == dimension) for df in (vectors, queries)
    )
    sample = bounded_sample(vectors, "vec_id", sample_size, seed).toArrow()
    coder = BinaryCoder.fit(_load_vectors(sample, dimension).units, bits, seed)
    n_shards = 1 + n_vectors * dimension // TASK_COMPONENTS
    n_shards = max(n_shards, min(_FEWEST_SHARDS, n_vectors // _FEWEST_ROWS))
    search = _NeighbourSearch(coder, k, confidence, n_shards)
    first_pass_steps = bits // 8

    queries = stage(queries.withColumn("radius", lit(bits)))
    neighbours = stage(
        search.best(search.probe(vectors, queries, range(first_pass_steps)))
    )
    radii = neighbours.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "radius"
    )
    bounded_queries = (
        queries.drop("radius").join(radii, "vec_id", "left").fillna({"radius": bits})
    )
    pending_queries = stage(bounded_queries.filter(col("radius") >= first_pass_steps))
    if not pending_queries.isEmpty():
        extra_candidates = search.probe(
            vectors, pending_queries, range(first_pass_steps, bits + 1)
        )
        neighbours = search.best(neighbours.drop("rank").union(extra_candidates))
    return neighbours.select("query_id", "rank", "vec_id", "score")
