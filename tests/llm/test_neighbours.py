"""Tests for nearest neighbour search, validated against brute force."""

import math

import numpy as np
import pytest

from tallyloom.llm import multi_index, neighbours, queries
from tallyloom.sources.tables import from_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_rows, write_corpus


def recall(results: list, embeddings: list[tuple]) -> float:
    """Return recall@5 against brute-force search, asserting that scores and ranks are exact."""
    ids = np.array([row[0] for row in embeddings])
    vectors = np.array([row[1] for row in embeddings])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        similarities = dict(
            zip(ids.tolist(), (unit_vectors * unit_vectors[query_idx]).sum(axis=1))
        )
        del similarities[ids[query_idx]]
        expected_ids = sorted(
            similarities, key=lambda vec_id: (-similarities[vec_id], vec_id)
        )[:5]
        query_results = sorted(row for row in results if row.query_id == ids[query_idx])
        assert [row.rank for row in query_results] == [1, 2, 3, 4, 5]
        assert query_results == sorted(
            query_results, key=lambda row: (-row.score, row.vec_id)
        )
        assert (
            max(abs(row.score - similarities[row.vec_id]) for row in query_results)
            < 1e-12
        )
        hits += [row.vec_id in expected_ids for row in query_results]
    return np.mean(hits)


@pytest.mark.parametrize("wide_from", [1, 10**6])
def test_probing_returns_each_code_within_radius_exactly_once(monkeypatch, wide_from):
    monkeypatch.setattr(multi_index, "_WIDE_SUBSTRING_ROWS", wide_from)
    codes = np.random.default_rng(0).integers(0, 256, (2000, 8), np.uint8)
    query_codes = codes[:9]
    radius = 25
    index = multi_index.MultiIndex(codes)
    matches = [
        pair
        for step in range(radius + 1)
        for batch in index.step(query_codes, np.full(9, radius), step)
        for pair in zip(*batch)
    ]
    distances = np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2)
    assert sorted(matches) == list(zip(*(distances <= radius).nonzero()))


def test_recall_on_sample_embeddings(spark, medium):
    results = queries.embedding_neighbours(spark, medium).collect()
    assert (
        recall(results, read_rows(medium, "embeddings", "vec_id", "embedding")) >= 0.95
    )


@pytest.mark.parametrize(
    ("dimension", "spread", "offset"), [(3, 9, 0), (48, 0.3, 2), (300, 9, 0)]
)
def test_recall_across_shards_with_skewed_data(
    spark, tmp_path, monkeypatch, dimension, spread, offset
):
    monkeypatch.setattr(neighbours, "TASK_COMPONENTS", 500 * dimension)
    rng = np.random.default_rng(dimension)
    centroids = rng.standard_normal((20, dimension)) + offset
    vectors = centroids[rng.integers(0, 20, 3000)] + spread * rng.standard_normal(
        (3000, dimension)
    )
    vectors[::3] = vectors[0]
    corpus_dir = write_corpus(
        tmp_path, [], embeddings=list(enumerate(vectors.tolist()))
    )
    results = queries.embedding_neighbours(spark, corpus_dir).collect()
    assert (
        recall(results, read_rows(corpus_dir, "embeddings", "vec_id", "embedding"))
        >= 0.95
    )


def test_cluster_spanning_shards_is_resolved_without_cogroup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "TASK_COMPONENTS", 50 * 32)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((100, 32)).repeat(8, axis=0) + rng.normal(
        0, 0.02, (800, 32)
    )
    corpus_dir = write_corpus(
        tmp_path, [], embeddings=list(enumerate(vectors.tolist()))
    )
    result_df = queries.embedding_neighbours(spark, corpus_dir)
    assert "CoGroup" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        recall(
            result_df.collect(),
            read_rows(corpus_dir, "embeddings", "vec_id", "embedding"),
        )
        == 1
    )


def test_ignores_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_COMPONENTS", 2)
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [0.0, 2.0]),
        (7, [5.0, 0.0]),
        (3, [0.0, -1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors = from_rows(spark, rows, "vec_id long, embedding array<float>")
    vectors = vectors.selectExpr("*", "'x' AS score", "1 AS shard", "2 AS rank")
    result_df = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id != 3"))
    assert_same_rows(
        result_df, [(0, 1, 3, 0.0), (0, 2, 7, 0.0), (7, 1, 0, 0.0), (7, 2, 3, -1.0)]
    )
    assert neighbours.nearest_neighbours(vectors, vectors.limit(0)).isEmpty()
