"""Vectorized word splitting and shingle hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyloom.llm.batches import RaggedArray, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: a vocabulary of distinct words and each text's indices into it."""

    distinct: pa.Array
    texts: RaggedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64s, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase texts and split them on Unicode whitespace."""
    # Arrow's own Unicode splitter sometimes keeps the trailing space of a batch's last text.
    normalized = pc.replace_substring_regex(texts, r"[^\PZ ]|\x{85}", " ")
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(normalized))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return EncodedWords(
        encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets)
    )


def shingle_hashes(words: EncodedWords, size: int) -> RaggedArray:
    """Hash each ``size``-word shingle. Shorter texts yield one, or none if they have no words."""
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = words.texts.lengths
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    starts = lengths_to_offsets(lengths + size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hashes[words.texts.values]
    rolling = padded
    for step in range(1, size):
        rolling = rolling[:-1] * GOLDEN_RATIO_64 + padded[step:]
    counts = np.maximum(lengths - size + 1, lengths > 0)
    return RaggedArray(
        mix64(rolling[concat_ranges(starts[:-1], counts)]), lengths_to_offsets(counts)
    )
