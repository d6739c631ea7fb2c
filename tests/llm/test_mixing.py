"""Tests for source mixing, validated against known targets and a brute-force knapsack search."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import mixing, queries
from tallyloom.sources.tables import from_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, edge_case_rows, read_rows


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), max_size=4),
    st.integers(0, 150),
)
def test_knapsack_matches_brute_force(histogram, budget):
    lengths, counts = (
        np.array(list(values), int) for values in (histogram, histogram.values())
    )
    selected_counts = mixing.nearest_subset(lengths, counts, budget, seed=0)
    subset_sums = {
        np.dot(subset, lengths) for subset in product(*(range(n + 1) for n in counts))
    }
    assert (selected_counts <= counts).all()
    assert selected_counts @ lengths == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.array([5_000_000, *range(3000, 0, -1)])
    counts = np.array([1, *[10**7] * 3000])
    budget = int(lengths @ counts) // 3 + 1
    selected_counts = mixing.fit_budget(lengths, counts, budget, seed=0)
    assert selected_counts @ lengths == budget
    assert selected_counts[1:] / counts[1:] == pytest.approx(1 / 3, abs=0.03)


def test_excess_budget_is_redistributed_from_capped_sources(spark, as_if_large):
    # The weights are 5, 2, 1 and 5. Source B is capped first; its excess takes source a to its cap.
    word_counts = {"B": 2, "a": 7, "é": 50, None: 41}
    rows = [
        (doc_id, "w", None, source, 1)
        for source, size in word_counts.items()
        for doc_id in range(size)
    ]
    docs = from_rows(spark, rows, DOCUMENT_SCHEMA)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, (5, 2, 1)))
    expected = [
        ("B", 6.0, 6),
        ("a", 21.0, 21),
        ("é", 73 / 6, 12),
        (None, 73 * 5 / 6, 61),
    ]
    assert_same_rows(plan.groupBy("source", "target").sum("taken"), expected)


def test_plan_counts_words_and_samples_whole_documents(spark, corpus):
    plan = queries.source_mix(spark, corpus).collect()
    docs = read_rows(corpus, "documents", "doc_id", "source", "text")
    expected_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, source, text in docs
    ]
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in plan], expected_sizes
    )
    assert all(
        row.taken == row.size * row.copies and 0 <= row.copies <= 3 for row in plan
    )
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))


def test_sources_meet_their_targets(spark, medium):
    totals = (
        queries.source_mix(spark, medium)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert max(abs(actual - target) for _, target, actual in totals) <= 1


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = from_rows(spark, edge_case_rows(), DOCUMENT_SCHEMA)
    weight_rows = [("src1", 1.0), ("src2", 3.0), (None, 1.0)]
    weights = from_rows(spark, weight_rows, "source string, weight double")
    expected_counts = Counter()
    for row in mixing.plan_mix(docs, weights, budget_share=0.1).collect():
        expected_counts[row.doc_id, row.source] += row.copies
    mixed = mixing.mix_sources(docs.repartition(5), weights, budget_share=0.1).collect()
    assert Counter((row.doc_id, row.source) for row in mixed) == expected_counts
    assert {row.source for row in mixed} == {"src1", "src2", None}
    assert set(mixed) <= set(edge_case_rows())


@pytest.mark.parametrize("max_cut_offs", [1, 5, 1000])
def test_cutoffs_select_planned_rows(spark, monkeypatch, max_cut_offs):
    monkeypatch.setattr(mixing, "MAX_CUT_OFFS", max_cut_offs)
    # The last source contains only duplicates, so its cutoff falls between identical rows.
    rows = [*edge_case_rows(), *[(77, "one and the same row", "en", "src3", 20)] * 900]
    docs = from_rows(spark, rows, DOCUMENT_SCHEMA)
    weights = mixing.cyclic_weights(docs, (5, 2, 1, 1))
    plan = mixing.plan_mix(docs, weights).collect()
    expected = [
        (row.doc_id, row.source, row.size) for row in plan for _ in range(row.copies)
    ]
    assert len({row.copies for row in plan if row.doc_id == 77}) == 2
    mixed = mixing.mix_sources(docs, weights)
    assert_same_rows(
        mixed.select("doc_id", "source", mixing.word_count("text")), expected
    )
