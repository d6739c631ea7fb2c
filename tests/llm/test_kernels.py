"""Tests that kernels accept arbitrary texts and return results independent of batching."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import language, minhash, toxicity
from tallyloom.llm.batches import bounded_slices
from tallyloom.llm.text_features import extract_features
from tests.llm.corpora import FRAGMENTS

WORDS = [" idiot ", " idiott", '"', "you ", "not "]
PARTS = st.sampled_from([*FRAGMENTS, *WORDS]) | st.text(max_size=2)
BATCHES = st.lists(st.lists(PARTS, max_size=12).map("".join), min_size=1, max_size=5)


def language_kernel():
    batch = pa.record_batch(
        {"lang": ["x", "y", "z"], "text": ["the idiot", "aab é", "42"]}
    )
    ngrams = [counts["gram"].to_numpy() for counts in language._count_ngrams([batch])]
    filters = language._build_filters("xyz", ngrams)
    return lambda texts: filters._identify(texts).to_pylist()


def minhash_kernel():
    probes = minhash._first_probes(64)
    return (
        lambda texts: minhash.MinHash(bins=64)._fingerprints(texts, probes).to_pylist()
    )


def toxicity_kernel():
    severity = np.array([[0.9, 0.5, 0.0]])
    scanner = toxicity.ToxicityModel(("idiot",), severity, np.zeros(6)).scanner()
    return lambda texts: toxicity._document_features(
        scanner.scan(texts), severity
    ).tolist()


def quality_kernel():
    return lambda texts: extract_features(texts).tolist()


@pytest.fixture(
    scope="module",
    params=[language_kernel, minhash_kernel, toxicity_kernel, quality_kernel],
)
def kernel(request):
    return request.param()


@settings(max_examples=300, deadline=None)
@given(BATCHES)
def test_batch_results_match_single_row_results(kernel, texts):
    batch = pa.array(texts, pa.string())
    assert kernel(batch) == [kernel(batch[i : i + 1])[0] for i in range(len(texts))]


def test_ngrams_span_chunk_boundaries_in_long_words(monkeypatch):
    identify = language_kernel()
    texts = pa.array(["theaabidiot" * 9, "é"])
    expected = identify(texts)
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 7)
    assert identify(texts) == expected


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_bounded_slices_cover_all_items_within_budget(costs, budget):
    chunks = [
        costs[chunk_slice]
        for chunk_slice in bounded_slices(np.array(costs, int), budget)
    ]
    assert sum(chunks, []) == costs
    assert all(sum(chunk[:-1]) <= budget for chunk in chunks)
