"""Tests for MinHash fingerprints, validated against exact Jaccard similarity."""

import numpy as np
import pytest

from tallyloom.llm.minhash import MinHash, to_hex
from tallyloom.sources.tables import from_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose


def jaccard(first: str, second: str) -> float:
    a, b = (
        {*zip(*(text.split()[offset:] for offset in range(5)))}
        for text in (first, second)
    )
    return len(a & b) / len(a | b)


def compute_similarities(spark, minhash: MinHash, pairs: list[tuple]) -> list[float]:
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    pairs_df = from_rows(spark, pairs, "a string, b string")
    return [row[0] for row in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("n_words", [20, 1500])
def test_estimates_are_unbiased_for_sparse_and_dense_sketches(spark, bits, n_words):
    pairs = []
    for seed in range(120):
        words = generate_prose(seed, n_words).split()
        other_words = generate_prose(1000 + seed, n_words).split()
        n_shared = n_words * (seed % 6 + 4) // 10
        pairs.append(
            (" ".join(words), " ".join(words[:n_shared] + other_words[n_shared:]))
        )
    errors = np.subtract(
        compute_similarities(spark, MinHash(bits=bits), pairs),
        [jaccard(*p) for p in pairs],
    )
    assert abs(errors.mean()) < 0.02
    assert errors.std() < (0.08 if bits == 1 else 0.05)


def test_similarity_is_one_for_equivalent_texts_and_low_for_unrelated_texts(spark):
    assert set(
        compute_similarities(
            spark, MinHash(), [(text, text) for text in EDGE_CASE_TEXTS]
        )
    ) == {1}
    assert compute_similarities(
        spark, MinHash(), [(None, " "), ("", "word"), ("A  b", "a\nB")]
    ) == [1, 0, 1]
    assert (
        max(
            compute_similarities(
                spark, MinHash(), [(f"w{n}", f"v{n}") for n in range(200)]
            )
        )
        < 0.1
    )


def test_fingerprint_is_independent_of_batch_position(spark):
    texts = [*EDGE_CASE_TEXTS, *reversed(EDGE_CASE_TEXTS)]
    fingerprints = (
        documents(spark, texts)
        .coalesce(1)
        .select(to_hex(MinHash().fingerprint("text")))
    )
    fingerprints = [row[0] for row in fingerprints.collect()]
    assert fingerprints == fingerprints[::-1]
    assert fingerprints[0] == "0" * 256


def test_long_text_is_not_truncated(spark):
    prefix = generate_prose(1, 300_000)
    (similarity,) = compute_similarities(
        spark, MinHash(), [(prefix, f"{prefix} {generate_prose(2, 300_000)}")]
    )
    assert similarity == pytest.approx(0.5, abs=0.1)
    assert compute_similarities(spark, MinHash(), []) == []
