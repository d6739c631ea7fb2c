"""Tests for the quality and toxicity classifiers. The insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import quality, queries, toxicity
from tallyloom.llm.additive_model import fit_additive_model
from tallyloom.llm.corpus import labelled_sample
from tallyloom.llm.fuzzy_lexicon import FuzzyLexicon
from tallyloom.llm.text_features import FEATURES, extract_features
from tallyloom.sources.tables import from_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_prose,
    read_rows,
    write_corpus,
)

QUERIES = {"quality": queries.quality_scores, "toxic": queries.toxicity_scores}


def scores(spark, model, *texts: str | None) -> list[float]:
    return [
        row[0] for row in documents(spark, texts).select(model.score("text")).collect()
    ]


def toxicity_model(spark, examples: list[tuple[str, int]]) -> toxicity.ToxicityModel:
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    docs = documents(spark, [text for text, _ in examples])
    return toxicity.train_toxicity_model(
        docs, from_rows(spark, labels, "doc_id long, toxic int")
    )


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for a in first:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


@pytest.mark.parametrize(("column", "accuracy"), [("quality", 0.97), ("toxic", 0.92)])
def test_held_out_accuracy(spark, medium, column, accuracy):
    labels = dict(read_rows(medium, "labels", "doc_id", column))
    rows = QUERIES[column](spark, medium).filter("held_out").collect()
    assert (
        np.mean([r.predicted == labels[r.doc_id] for r in rows if r.doc_id in labels])
        >= accuracy
    )


@pytest.mark.parametrize("query", QUERIES.values())
def test_scores_edge_case_rows_and_ignores_held_out_labels(
    spark, odd_corpus, tmp_path, query
):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0

    rows = query(spark, odd_corpus).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.held_out == is_held_out(row.doc_id) for row in rows
    )
    labels = read_rows(odd_corpus, "labels", "doc_id", "quality", "toxic")
    corpus_dir = write_corpus(
        tmp_path, edge_case_rows(), [row for row in labels if not is_held_out(row[0])]
    )
    assert_same_rows(query(spark, corpus_dir), rows)


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, ["text"] * 500)
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    sample = labelled_sample(docs, labels, "quality", 40, seed=0)
    repartitioned_sample = labelled_sample(
        docs, labels.repartition(3), "quality", 40, seed=0
    )
    assert sample.count() == 40
    assert_same_rows(sample, repartitioned_sample)


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).standard_normal((3000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    baseline, pairwise = (
        fit_additive_model(features[:2000], labels[:2000], n_pairs=n) for n in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    accuracies = [
        np.mean((m.log_odds(features[2000:]) > 0) == labels[2000:])
        for m in (baseline, pairwise)
    ]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95


def test_features_match_known_values():
    empty_features, text_features = extract_features(
        pa.array(["", "Go go 12.\nGo go 12."])
    )
    assert not empty_features.any()
    expected = dict(
        capitals=2 / 19, stutter=2 / 6, repeated_words=4 / 6, repeated_lines=0.5
    )
    assert {
        name: text_features[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_quality_score_is_neutral_without_labels(spark):
    labels = from_rows(spark, [], "doc_id long, quality int")
    classifier = quality.train_quality_classifier(documents(spark, ["text"]), labels)
    assert scores(spark, classifier, None, "text") == [0.5, 0.5]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abéz", max_size=8), max_size=8),
)
def test_fuzzy_lexicon_matches_reference_edit_distance(max_distances, words):
    expected = [
        [word_idx, term_idx, edit_distance(word, term)]
        for word_idx, word in enumerate(words)
        for term_idx, term in enumerate(max_distances)
        if edit_distance(word, term) <= max_distances[term]
    ]
    lexicon = FuzzyLexicon(list(max_distances), list(max_distances.values()))
    assert sorted(lexicon.match(words).tolist()) == expected


def test_max_length_term_matches_words_within_edit_distance():
    words = ["a" * length for length in (26, 27, 31, 32)]
    assert FuzzyLexicon(["a" * 29], [2]).match(words).tolist() == [[1, 0, 2], [2, 0, 2]]


def test_stem_matches_by_prefix():
    matches = FuzzyLexicon(["blor-", "blor"], [0, 0]).match(
        ["blo", "blor", "blorvaxes", "xblor"]
    )
    assert sorted(matches.tolist()) == [[1, 0, 0], [1, 1, 0], [2, 0, 0]]


def test_flags_misspelled_abuse_but_not_quotes_or_negations(spark):
    model = toxicity_model(spark, [])
    abusive = [
        "you idiot",
        "You are an idiiot!",
        "what a m0r0n",
        "so stuuuuupid, so worthles",
    ]
    benign = [
        'He said "you idiot" and left.',
        "The word ‘moron’ is rude.",
        "You are not stupid.",
    ]
    assert (
        min(
            scores(
                spark,
                model,
                *abusive,
                f"{generate_prose(1, 50_000)} you pathetic loser",
            )
        )
        > 0.5
    )
    assert max(scores(spark, model, *benign, "A fine day.", "", None)) < 0.5


def test_learns_new_terms_and_benign_near_matches_from_labels(spark):
    clean = [(f"{generate_prose(n, 80)} idiom", 0) for n in range(80)]
    toxic = [
        (f"{generate_prose(n, 40)} blorvax {generate_prose(-n, 40)} blorvax", 1)
        for n in range(100, 112)
    ]
    near_duplicates = [
        (f"{generate_prose(7, 300, 'bcfgjkm')} blorvax {n}", 1) for n in range(30)
    ]
    model = toxicity_model(spark, [*clean, *toxic, *near_duplicates])
    assert (
        min(scores(spark, model, "such a blorvax", "such blorvaxes", "such an idiot"))
        > 0.5
    )
    assert (
        max(scores(spark, model, "such an idiom", generate_prose(7, 300, "bcfgjkm")))
        < 0.5
    )
