"""Tests for SimHash near-duplicate grouping, validated against an all-pairs comparison."""

import math
import random

import numpy as np
import pytest
import xxhash

from tallyloom.llm import queries, simhash
from tallyloom.operators.components import component_roots
from tallyloom.sources.tables import from_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, document_rows, generate_prose, read_rows


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: list[int], max_distance: int) -> list[set[int]]:
    unvisited, groups = set(fingerprints), []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                fp
                for fp in unvisited
                if ((fp ^ member) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            group.extend(neighbours)
        groups.append(set(group))
    return groups


def test_groups_match_brute_force(spark, corpus):
    texts = read_rows(corpus, "documents", "doc_id", "text")
    docs = [(doc_id, reference_simhash(text)) for doc_id, text in texts]
    expected = []
    for group in reference_groups([fingerprint for _, fingerprint in docs], 4):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in docs
            if fingerprint in group
        ]
        min_doc_id = min(doc_id for doc_id, _ in members if doc_id is not None)
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    assert_same_rows(queries.simhash_groups(spark, corpus), expected)


@pytest.mark.parametrize(
    ("max_distance", "slice_rows"), [(4, 2048), (4, 7), (1, 7), (7, 20)]
)
def test_skewed_posting_lists_preserve_connectivity(
    spark, configure, monkeypatch, max_distance, slice_rows
):
    monkeypatch.setattr(simhash, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(simhash, "SCOUTING_ROWS", 5)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng = random.Random(max_distance)
    centroids = [0, 2**64 - 1, rng.getrandbits(64)]
    unsigned_fingerprints = {
        rng.choice(centroids)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        for _ in range(600)
    }
    fingerprints = (
        np.array(list(unsigned_fingerprints), np.uint64).view(np.int64).tolist()
    )
    df = from_rows(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    groups = reference_groups(fingerprints, max_distance)
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert_same_rows(
        component_roots(simhash.fingerprint_links(df, max_distance)), expected
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_ROWS", 200)
    original_search = simhash._links_within
    pair_counts = []

    def search_spy(tiles, max_distance):
        postings = tiles.orderBy("list", "low", "high", "side").toArrow()
        if len(postings):
            pair_counts.extend(
                len(left) for left, _ in simhash._iter_candidate_pairs(postings)
            )
        return original_search(tiles, max_distance)

    monkeypatch.setattr(simhash, "_links_within", search_spy)
    # The leaf node is within the Hamming threshold of one group member; the isolated node, of none.
    group = range(2**13)
    leaf_node = 0b1111 << 16
    isolated_node = 0b11111 << 24
    df = from_rows(
        spark, [(fp,) for fp in [*group, leaf_node, isolated_node]], "fingerprint long"
    )
    roots = component_roots(simhash.fingerprint_links(df))
    assert_same_rows(roots, [(node, 0) for node in [*group[1:], leaf_node]])
    # Ten posting lists contain the whole group, so a naive search compares every pair ten times.
    assert sum(pair_counts) < math.comb(len(group), 2)


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_resolves_to_single_root(spark, shuffled):
    nodes = random.Random(1).sample(range(300), 300) if shuffled else range(300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    roots = component_roots(from_rows(spark, edges, "node long, parent long"))
    assert_same_rows(roots, [(node, 0) for node in range(1, 300)])


def test_deduplication_keeps_one_row_per_group(spark, as_if_large):
    long_text = generate_prose(1, 3000)
    texts = [
        long_text,
        generate_prose(2, 50),
        long_text + " more",
        None,
        "",
        long_text.upper(),
    ]
    rows = document_rows(texts)
    null_id_rows = [
        (None, long_text, None, None, None),
        (None, generate_prose(3, 50), None, None, None),
    ]
    docs = from_rows(spark, [*rows, *[rows[1]] * 30, *null_id_rows], DOCUMENT_SCHEMA)
    assert_same_rows(
        simhash.drop_near_duplicates(docs), [rows[0], rows[1], rows[3], null_id_rows[1]]
    )
