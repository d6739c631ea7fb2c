"""Language-agnostic document features for separating prose from low-quality text."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.batches import RaggedArray, code_points
from tallyloom.llm.shingles import shingle_hashes, split_words

# Character classes, defined by Unicode category prefix. The first matching class is used.
_CHARACTER_CLASSES = {
    "capitals": ("Lu",),
    "other_letters": ("L", "M"),
    "digits": ("N",),
    "punctuation": ("P",),
    "symbols": ("S",),
    "spaces": ("Z", "C"),
}
_WORD_FEATURES = (
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    "letterless_words",
    "clause_ends",
    "stutter",
    "repeated_words",
    "repeated_bigrams",
    "repeated_5grams",
)
_LINE_FEATURES = ("log_line_length", "finished_lines", "repeated_lines")
FEATURES = (*_CHARACTER_CLASSES, *_WORD_FEATURES, *_LINE_FEATURES)


def _mean_per_list(lists: RaggedArray, values: np.ndarray) -> np.ndarray:
    """Return the mean of the per-item ``values`` for each list, or 0 for an empty list."""
    return lists.sums(values) / np.maximum(lists.lengths, 1)


def _duplicate_fraction(lists: RaggedArray) -> np.ndarray:
    """Return the fraction of each list's items whose low 40 bits duplicate an earlier item's."""
    keys = np.sort(
        lists.owners.astype(np.int64) << 40 | lists.values.astype(np.int64) & 2**40 - 1
    )
    return _mean_per_list(lists, np.diff(keys, prepend=-1) == 0)


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _character_features(texts: pa.Array) -> list[np.ndarray]:
    characters = code_points(texts)
    char_counts = np.bincount(characters.values)
    class_lookup = np.zeros(len(char_counts), np.uint8)
    for code_point in np.flatnonzero(char_counts):
        category = unicodedata.category(chr(code_point))
        class_lookup[code_point] = [
            category.startswith(c) for c in _CHARACTER_CLASSES.values()
        ].index(True)
    n_classes = len(_CHARACTER_CLASSES)
    flat_indices = characters.owners * n_classes + class_lookup.take(characters.values)
    class_counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return list(class_counts.T / np.maximum(characters.lengths, 1))


def _word_features(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    vocab, word_ids = words
    lengths = pc.utf8_length(vocab).to_numpy()
    has_no_letters = ~_matches(vocab, r"\pL")
    ends_clause = _matches(vocab, r"\pL[.,;:?!]$")
    vocab_features = (lengths, lengths <= 3, lengths > 15, has_no_letters, ends_clause)
    repeats_previous = (np.diff(word_ids.values, prepend=-1) == 0) & (
        np.diff(word_ids.owners, prepend=-1) == 0
    )
    return [
        np.log1p(word_ids.lengths),
        *(
            _mean_per_list(word_ids, feature.take(word_ids.values))
            for feature in vocab_features
        ),
        _mean_per_list(word_ids, repeats_previous),
        _duplicate_fraction(word_ids),
        *(_duplicate_fraction(shingle_hashes(words, size)) for size in (2, 5)),
    ]


def _line_features(texts: pa.Array) -> list[np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    line_ids = RaggedArray(encoded.indices.to_numpy(), lines.offsets.to_numpy())
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    ends_sentence = _matches(encoded.dictionary, r"""[.?!。？！]["'”»]?\s*$""")
    return [
        np.log1p(_mean_per_list(line_ids, lengths.take(line_ids.values))),
        _mean_per_list(line_ids, ends_sentence.take(line_ids.values)),
        _duplicate_fraction(line_ids),
    ]


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. An empty text yields all zeros."""
    columns = [
        *_character_features(texts),
        *_word_features(texts),
        *_line_features(texts),
    ]
    return np.column_stack(columns)
