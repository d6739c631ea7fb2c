"""Encode texts piecewise, caching token ids to avoid re-encoding words within a partition."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyloom.llm.batches import RaggedArray, pack, unpack
from tallyloom.sources.filesystem import SharedPath

# Token ids are stored and exchanged as little-endian unsigned 32-bit integers.
TOKEN_ID = np.dtype("<u4")
# The piece cache is cleared once it exceeds this size.
CACHE_BYTES = 32 * 2**20

_PIECEWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Pre-tokenizer configs that split at every boundary used by ``split_into_pieces``.
_PIECEWISE_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a tokenizer file as a JSON string from ``folder``, a local path or a URI.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    if "://" in folder:
        return SharedPath(spark, f"{folder}/{name}").read_text()
    return Path(folder, name).read_text(encoding="utf-8")


def is_plain_token(added: dict) -> bool:
    """Return whether an added token is matched literally, regardless of the surrounding text."""
    return not any(
        added[option] for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


def supports_piecewise_encoding(config: dict) -> bool:
    """Return whether piecewise encoding is known to match whole-text encoding for a tokenizer."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    splitter = next(iter(get_steps(config["pre_tokenizer"], "pretokenizers")), {})
    normalizers = get_steps(config["normalizer"], "normalizers")
    added_tokens = config["added_tokens"]
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        all(step in _PIECEWISE_NORMALIZERS for step in normalizers)
        and any(splitter | supported == splitter for supported in _PIECEWISE_SPLITTERS)
        and all(map(is_plain_token, added_tokens))
        and len(split_into_pieces(contents)[0]) == len(added_tokens)
    )


def find_split_points(data: np.ndarray) -> np.ndarray:
    """Flag UTF-8 byte offsets where whitespace starts or a comma or period follows a letter."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    # All non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    is_visible = data > ord(" ")
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)

    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    return split_mask


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at ``find_split_points`` and return the flattened pieces and per-text offsets."""
    data, offsets = unpack(texts)
    split_mask = find_split_points(data)
    split_mask[offsets] = True
    bounds = np.flatnonzero(split_mask)
    return pack(RaggedArray(data, bounds)).view(pa.string()), np.searchsorted(
        bounds, offsets
    )


class PieceEncoder:
    """Encodes texts as token ids, calling ``encode`` only for pieces that are not cached.

    If ``piecewise`` is False, each text is treated as a single piece.
    """

    def __init__(
        self, encode: Callable[[pa.Array], RaggedArray], piecewise: bool = True
    ):
        self._encode = encode
        self._piecewise = piecewise
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if self._known.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(pieces), -1)
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        cache_misses = pieces.filter(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_indices < 0] = len(self._known) + np.arange(
                len(cache_misses)
            )
            ids, offsets = self._encode(cache_misses)
            self._known = pa.concat_arrays([self._known, cache_misses])
            self._ids = pa.concat_arrays(
                [self._ids, pack(RaggedArray(ids.astype(TOKEN_ID), offsets))]
            )
        return self._ids.take(cache_indices)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        unsplit = (texts, np.arange(len(texts) + 1))
        pieces, text_offsets = split_into_pieces(texts) if self._piecewise else unsplit
        encoded = pieces.dictionary_encode()
        ids, offsets = unpack(
            self._look_up(encoded.dictionary).take(encoded.indices), TOKEN_ID
        )
        return RaggedArray(ids, offsets[text_offsets])
