"""Tests for language identification: held-out accuracy, false positive correction and filtering."""

import numpy as np
import pytest

from tallyloom.llm import language, queries
from tallyloom.sources.tables import from_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, generate_prose, read_rows

ALPHABETS = {
    f"l{n:02d}": "".join(chr(0x4E00 + 5 * n + k) for k in range(8)) for n in range(11)
}


@pytest.fixture(scope="module")
def filters(spark):
    texts = [
        (lang, generate_prose(seed, 200, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    rows = [
        (doc_id, text, lang, None, None) for doc_id, (lang, text) in enumerate(texts)
    ]
    docs = from_rows(
        spark, [*rows, (999, "no label", None, None, None)], DOCUMENT_SCHEMA
    )
    return language.train_language_filters(docs, documents_per_language=12)


def test_held_out_accuracy(spark, medium):
    labels = dict(read_rows(medium, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, medium).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) > 0.97


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus):
    texts = dict(read_rows(odd_corpus, "documents", "doc_id", "text"))
    for row in queries.language_predictions(spark, odd_corpus).collect():
        has_letter = any(map(str.isalpha, texts[row.doc_id] or ""))
        assert row.lang_pred == ("en" if has_letter else "und")
        assert 0 <= row.score <= has_letter


def test_supports_more_than_eight_languages(spark, filters):
    docs = documents(
        spark, [generate_prose(77, 12, alphabet) for alphabet in ALPHABETS.values()]
    )
    predictions = docs.select(filters.identify("text")["lang_pred"]).collect()
    assert [row[0] for row in predictions] == list(ALPHABETS)


def test_score_is_corrected_for_false_positives(spark):
    rng = np.random.default_rng(0)
    filter_bits = np.packbits(rng.random((2**16, 2)) < [0.9, 0.1], axis=1)
    filters = language.LanguageFilters(
        ("full", "sparse"), filter_bits, np.array([0.9, 0.1]) ** 3
    )
    text = "".join(map(chr, rng.integers(0x4E00, 0x9000, 100_000)))
    (prediction,) = documents(spark, [text]).select(filters.identify("text")).first()
    assert prediction.score < 0.02


def test_filters_out_unknown_and_unselected_languages(spark, filters):
    texts = [
        *(generate_prose(1, 30, ALPHABETS[lang]) for lang in ("l00", "l09")),
        generate_prose(1, 30),
        "42",
        None,
    ]
    docs = documents(spark, texts)
    assert [
        row.doc_id for row in language.filter_by_language(docs, filters).collect()
    ] == [0, 1]
    filtered_df = language.filter_by_language(docs, filters, languages=["l09"])
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_language_is_undetermined_without_labels(spark):
    docs = documents(spark, ["some words", "42"])
    filters = language.train_language_filters(docs.limit(0))
    assert docs.select(filters.identify("text")).collect() == [(("und", 0),)] * 2
    assert [
        row.doc_id for row in language.filter_by_language(docs, filters).collect()
    ] == [0]
