"""Tests for token files: varint encoding, on-disk layout and lossless round trips."""

import random
import shutil
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tallyloom.llm import queries, varint
from tallyloom.llm.batches import RaggedArray, lengths_to_offsets
from tallyloom.llm.pieces import read_tokenizer
from tallyloom.llm.token_files import read_token_files, tokenize, write_token_files
from tallyloom.sources.tables import from_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import FRAGMENTS, EDGE_CASE_TEXTS, documents, read_rows

NUMBERS = st.integers(0, 2**32 - 1) | st.sampled_from(
    [255, 256, 65535, 65536, 2**24 - 1, 2**24]
)


def pack_token_ids(*ids: int) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture
def stored(spark, tmp_path):
    rows = [
        (2**62 + 1, pack_token_ids(70_000, 9)),
        (-4, pack_token_ids(70_000, 70_000, 3)),
        (2**62, None),
    ]
    output_dir = tmp_path / "with space"
    write_token_files(
        from_rows(spark, rows, "doc_id long, token_ids binary"), str(output_dir)
    )
    return output_dir


@given(st.lists(st.lists(NUMBERS, max_size=9), max_size=5))
def test_varint_round_trip(sequences):
    numbers = RaggedArray(
        np.array(sum(sequences, []), "<u4"),
        lengths_to_offsets([len(seq) for seq in sequences]),
    )
    control, data = varint.encode(numbers)
    decoded = varint.decode(control.values, data.values, numbers.lengths)
    assert decoded.values.tolist() == numbers.values.tolist()


def test_varint_encodes_known_values():
    numbers = np.array([1, 256, 65536, 2**24, 7], "<u4")
    control, data = varint.encode(RaggedArray(numbers, np.array([0, 5])))
    assert control.values.tolist() == [0b11_10_01_00, 0]
    assert data.values.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0]


def test_files_match_reference_tokenizer_in_doc_id_order(spark, corpus):
    reference_tokenizer = Tokenizer.from_str(
        read_tokenizer(spark, queries.BYTE_TOKENIZER)
    )
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, len(ids), zlib.crc32(pack_token_ids(*ids))))
    rows = (
        queries.token_file_round_trip(spark, corpus)
        .orderBy("doc_id", "start")
        .collect()
    )
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows], expected
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_tokenize_matches_reference_on_random_texts(spark, name):
    tokenizer_json = read_tokenizer(spark, name)
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(5_000)]
    texts += EDGE_CASE_TEXTS[1:]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    expected = [
        (doc_id, pack_token_ids(*encoding.ids, 7))
        for doc_id, encoding in enumerate(encodings)
    ]
    assert_same_rows(
        tokenize(documents(spark, texts), tokenizer_json, end_id=7), expected
    )


def test_ids_are_ranked_by_frequency_then_id(spark, stored):
    ranking = spark.read.parquet(f"{stored}/ranking")
    assert_same_rows(ranking, [(0, 70_000, 3), (1, 3, 1), (2, 9, 1)])


def test_ignores_files_from_failed_attempts(spark, stored):
    shutil.copy(
        next(stored.glob("shards/*.tok")), stored / "shards" / "0000000-abandoned.tok"
    )
    expected = [
        (-4, 0, 3, pack_token_ids(70_000, 70_000, 3)),
        (2**62, 3, 0, b""),
        (2**62 + 1, 3, 2, pack_token_ids(70_000, 9)),
    ]
    assert_same_rows(read_token_files(spark, str(stored)), expected)


@pytest.mark.parametrize("kept_bytes", [0, 7, -1])
def test_reading_truncated_file_raises(spark, stored, kept_bytes):
    shard = min(stored.glob("shards/*.tok"))
    shard.write_bytes(shard.read_bytes()[:kept_bytes])
    with pytest.raises(PythonException, match="damaged|shorter"):
        read_token_files(spark, str(stored)).collect()


def test_writing_to_existing_dataset_raises(spark, stored):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            from_rows(spark, [], "doc_id long, token_ids binary"), str(stored)
        )
