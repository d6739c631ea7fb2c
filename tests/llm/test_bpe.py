"""Test BPE encoding and decoding against the reference ``tokenizers`` library."""

import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm import bpe, pieces, queries
from tallyloom.llm.batches import RaggedArray
from tallyloom.llm.pair_index import MergeRules, merge_words
from tallyloom.sources.tables import from_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import FRAGMENTS, EDGE_CASE_TEXTS, documents, read_rows

TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def tokenizer(spark, request) -> str:
    return pieces.read_tokenizer(spark, request.param)


@pytest.fixture(scope="module")
def codecs(tokenizer):
    return bpe.Codec(tokenizer), Tokenizer.from_str(tokenizer)


def assert_tokenizers_match(
    codec: bpe.Codec, reference: Tokenizer, texts: list[str]
) -> None:
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [
        row_ids.tolist() for row_ids in np.split(ids.values, ids.offsets[1:-1])
    ] == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_codec_matches_reference_on_arbitrary_text(codecs, texts):
    assert_tokenizers_match(*codecs, texts)


def test_cache_eviction_does_not_change_results(codecs, monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 10)
    for text in EDGE_CASE_TEXTS[1:]:
        assert_tokenizers_match(*codecs, [text, "the same words"])


def test_other_pre_tokenizers_fall_back_to_whole_text_encoding(tokenizer):
    spec = json.loads(tokenizer)
    assert pieces.supports_piecewise_encoding(spec)
    spec["pre_tokenizer"] = None
    assert not pieces.supports_piecewise_encoding(spec)
    assert_tokenizers_match(
        bpe.Codec(json.dumps(spec)),
        Tokenizer.from_str(json.dumps(spec)),
        EDGE_CASE_TEXTS[1:],
    )


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    rules = MergeRules([(0, 0, 1), (1, 0, 2)])
    merged = merge_words(
        RaggedArray(np.zeros(9, int), np.array([0, 5, 5, 6, 9])), rules
    )
    assert merged.values.tolist() == [1, 2, 0, 2]
    assert merged.offsets.tolist() == [0, 2, 2, 3, 4]


def test_rejects_unsupported_tokenizers(spark, tokenizer):
    spec = json.loads(tokenizer)
    spec["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(documents(spark, ["a"]), json.dumps(spec))
    with pytest.raises(ValueError, match="listed before"):
        MergeRules([(1, 0, 2), (0, 0, 1)])


def test_digests_match_reference(spark, corpus):
    reference = Tokenizer.from_str(pieces.read_tokenizer(spark, queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = [
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, False).encode(),
        ]
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert_same_rows(queries.bpe_round_trip(spark, corpus), expected)


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_encoding_round_trips(spark, packed):
    tokenizer = pieces.read_tokenizer(spark, queries.BYTE_TOKENIZER)
    conflicting_names = {"lang": "Token_Ids", "source": "decoded"}
    docs = documents(spark, EDGE_CASE_TEXTS).withColumnsRenamed(conflicting_names)
    tokens = bpe.encode(docs, tokenizer, keep=docs.columns, packed=packed)
    decoded = bpe.decode(tokens, tokenizer, keep=["doc_id", "decoded"])
    assert_same_rows(
        decoded, [(n, text or "") for n, text in enumerate(EDGE_CASE_TEXTS)]
    )


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, [0, None, 10**6, -5, 0])]
    tokens = from_rows(spark, rows, "n int, token_ids array<int>")
    decoded = bpe.decode(
        tokens, pieces.read_tokenizer(spark, queries.WORD_TOKENIZER), keep=["n"]
    )
    assert_same_rows(decoded, [(1, ""), (2, "! !")])
