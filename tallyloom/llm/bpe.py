"""Byte-pair encoding (BPE) and decoding using a pair occurrence index.

Each task collects the previously unseen words in its partition, indexes the positions of every
adjacent symbol pair, and applies the active merges to all of those words at once in ascending rank
order. The ``tokenizers`` library only normalizes and pre-tokenizes. No shuffle is required.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Tokenizer

from tallyloom.llm.batches import (
    SLICE_BYTES,
    RaggedArray,
    bounded_slices,
    byte_slices,
    code_points,
    lengths_to_offsets,
    pack,
    unpack,
    sanitize_text,
)
from tallyloom.llm.pair_index import MergeRules, merge_words
from tallyloom.llm.pieces import (
    TOKEN_ID,
    PieceEncoder,
    supports_piecewise_encoding,
    is_plain_token,
)

_UNSUPPORTED = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def _validate_tokenizer(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    unsupported = [option for option in _UNSUPPORTED if model.get(option)]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if not all(map(is_plain_token, spec["added_tokens"])):
        unsupported.append("added tokens with matching options")
    if unsupported:
        raise ValueError(f"Tokenizers with {', '.join(unsupported)} are not supported")


def _token_bytes(token: str, byte_map: dict[str, int]) -> bytes:
    return (
        bytes(map(byte_map.get, token))
        if byte_map.keys() >= set(token)
        else token.encode()
    )


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes. Space and non-printable bytes are coded from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


class Codec:
    """Encodes and decodes batches of texts within a single task."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._rules = MergeRules(rules)
        self._inner = self._character_ids(vocabulary, "")
        self._final = self._character_ids(
            vocabulary, model.get("end_of_word_suffix") or ""
        )

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer
        self.encode = PieceEncoder(
            self._encode_pieces, supports_piecewise_encoding(spec)
        )

        self._byte_level = spec["decoder"] is not None
        byte_map = _byte_alphabet() if self._byte_level else {}
        tokens = {
            n: _token_bytes(text, byte_map)
            for text, n in (vocabulary | self._added).items()
        }
        self._tokens = pa.array(
            [tokens.get(n) for n in range(max(tokens) + 2)], pa.large_binary()
        )
        self._is_token = self._tokens.is_valid().to_numpy(zero_copy_only=False)

    @staticmethod
    def _character_ids(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
        """Map each code point plus ``suffix`` to its id. Missing ids and the last entry are -1."""
        char_ids = {
            ord(t[0]): n for t, n in vocabulary.items() if t and t[1:] == suffix
        }
        table = np.full(max(char_ids, default=0) + 2, -1)
        table[list(char_ids)] = list(char_ids.values())
        return table

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        words, piece_offsets, added_ids = [], [0], {}
        for piece in pieces.to_numpy(zero_copy_only=False):
            for part in self._added_pattern.split(piece):
                if part in self._added:
                    added_ids[len(words)] = self._added[part]
                    words.append(part[0])
                else:
                    words += self._words(part)
            piece_offsets.append(len(words))

        characters, offsets = code_points(pa.array(words, pa.string()))
        symbols = self._inner.take(characters, mode="clip")
        symbols[offsets[1:] - 1] = self._final.take(
            characters[offsets[1:] - 1], mode="clip"
        )
        # Each added token is represented by a one-character placeholder word.
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        in_vocab = symbols >= 0
        merged = merge_words(
            RaggedArray(symbols[in_vocab], lengths_to_offsets(in_vocab)[offsets]),
            self._rules,
        )
        return RaggedArray(merged.values, merged.offsets[piece_offsets])

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each list of token ids to text."""
        in_vocab = self._is_token.take(ids.values, mode="clip")
        tokens = self._tokens.take(ids.values[in_vocab])
        lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(in_vocab)[ids.offsets], tokens
        )
        if not self._byte_level:
            return pc.binary_join(lists, pa.scalar(b" ", tokens.type)).cast(pa.string())
        joined = pc.binary_join(lists, pa.scalar(b"", tokens.type)).to_pylist()
        return pa.array([raw.decode(errors="replace") for raw in joined], pa.string())


def _ids_to_arrow(ids: RaggedArray, packed: bool) -> pa.Array:
    if packed:
        return pack(ids)
    return pa.ListArray.from_arrays(
        ids.offsets.astype(np.int32), ids.values.view(np.int32)
    )


def _ids_from_arrow(ids: pa.Array) -> RaggedArray:
    if not pa.types.is_list(ids.type):
        return unpack(ids, TOKEN_ID)
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    return RaggedArray(
        ids.flatten().fill_null(-1).to_numpy().view(TOKEN_ID),
        lengths_to_offsets(lengths),
    )


def _map_with_codec(
    df: DataFrame,
    input_col: Column,
    keep: Sequence[str],
    tokenizer_json: str,
    kernel: Callable[[Codec, pa.Array], Iterator[tuple[slice, list[pa.Array]]]],
    result_ddl: str,
) -> DataFrame:
    """Stream a kernel's output in slices, since it can be several times as large as its input."""
    _validate_tokenizer(json.loads(tokenizer_json))
    result_schema = StructType.fromDDL(result_ddl)
    keep_schema = df.select(
        *(name for name in keep if name.lower() not in result_schema.names)
    ).schema
    schema = StructType([*keep_schema, *result_schema])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in batches:
            codec = codec or Codec(tokenizer_json)
            *keep_columns, values = batch.columns
            for rows, results in kernel(codec, values):
                yield pa.record_batch(
                    [*(c[rows] for c in keep_columns), *results], schema.names
                )

    return df.select(
        *keep_schema.names, input_col.alias(result_schema.names[0])
    ).mapInArrow(process_partition, schema)


def encode(
    docs: DataFrame,
    tokenizer_json: str,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode ``text`` and return the ``keep`` columns, ``token_ids`` and ``n_tokens``.

    The ids match the ``tokenizers`` library with no special tokens, truncation or padding. When
    identical pairs overlap, the leftmost is merged first. Each input row produces one output row,
    including duplicates and rows with null ids, so empty input gives empty output. Null text gives
    no ids, and any length is encoded in full. Result columns replace same-named ``keep`` columns.

    Args:
        tokenizer_json: a BPE tokenizer serialized as JSON; see ``read_tokenizer``.
        packed: return the ids as one binary value of little-endian 32-bit integers, not an array.
        with_decoded: also decode the ids into a ``decoded`` column in the same pass.
    """

    def encode_batch(
        codec: Codec, texts: pa.Array
    ) -> Iterator[tuple[slice, list[pa.Array]]]:
        for rows in byte_slices(texts):
            ids = codec.encode(texts[rows])
            decoded = [codec.decode(ids)] if with_decoded else []
            yield rows, [_ids_to_arrow(ids, packed), pa.array(ids.lengths), *decoded]

    result_ddl = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    result_ddl += ", decoded string" if with_decoded else ""
    return _map_with_codec(
        docs, sanitize_text("text"), keep, tokenizer_json, encode_batch, result_ddl
    )


def decode(
    df: DataFrame, tokenizer_json: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed or array ``token_ids`` and return the ``keep`` columns and ``decoded``.

    Special tokens are included in the text. A tokenizer with no decoder joins tokens with spaces.
    Null lists decode to an empty string, and null or unknown ids are skipped.
    """

    def decode_batch(
        codec: Codec, column: pa.Array
    ) -> Iterator[tuple[slice, list[pa.Array]]]:
        for rows in bounded_slices(
            _ids_from_arrow(column).lengths * TOKEN_ID.itemsize, SLICE_BYTES
        ):
            yield rows, [codec.decode(_ids_from_arrow(column[rows]))]

    packed = df.schema["token_ids"].dataType == BinaryType()
    ids = col("token_ids").cast("binary" if packed else "array<int>")
    return _map_with_codec(
        df, ids, keep, tokenizer_json, decode_batch, "decoded string"
    )
