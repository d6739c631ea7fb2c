"""Fuzzy-match lexicon terms in texts and score each hit by its context."""

import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm.additive_model import sigmoid
from tallyloom.llm.batches import RaggedArray
from tallyloom.llm.fuzzy_lexicon import MAX_EDITS, FuzzyLexicon
from tallyloom.llm.pieces import PieceEncoder

# A text is encoded as a sequence of these codes. Hit codes (>= _FIRST_HIT) follow their word.
_WORD, _OPENS, _CLOSES, _REPORTS, _NEGATES, _ADDRESSES, _FIRST_HIT = range(7)

# English cue words that change the meaning of a nearby term.
_CUE_WORDS = {
    _REPORTS: "said says wrote writes called calls quoted quotes word words term phrase slur means",
    _NEGATES: "not never nobody isn aren wasn weren",
    _ADDRESSES: "you your yours yourself yourselves",
}
_CUES = {word: code for code, words in _CUE_WORDS.items() for word in words.split()}

# Baseline log-odds that a hit is abusive, followed by the adjustment for each context.
_PLAIN = 2.5
_QUOTED = -3.5
_REPORTED = -1.5
_NEGATED = -3.0
_ADDRESSED = 2.0
# Context window sizes, in tokens, for quotation marks, cue words and negations.
_QUOTE_WINDOW = 40
_CUE_WINDOW = 6
_NEGATION_WINDOW = 2

_WORD_PATTERN = re.compile(r"\$?[^\W_]+(?:[@$*]+[^\W_]+)*")
_QUOTE_PATTERN = "[\"'“”„«»‘’]"
# Matches a word, an opening quote or a closing quote. Apostrophes within words are skipped.
_TOKEN = re.compile(
    rf"({_WORD_PATTERN.pattern})|((?<!\w){_QUOTE_PATTERN}(?=[\w$])|[«„])|{_QUOTE_PATTERN}(?!\w)"
)
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")


def spelling(word: str) -> str:
    """Normalize a word: apply NFKC, lowercase, decode leetspeak and cap character runs at two."""
    word = unicodedata.normalize("NFKC", word).lower()
    if not (word.isalpha() or word.isdigit()):
        word = word.translate(_LEETSPEAK_TABLE)
    return _REPEATED_CHAR_PATTERN.sub(r"\1\1", word)


def extract_spellings(text: str) -> set[str]:
    """Return the distinct normalized words in a text."""
    return set(map(spelling, set(_WORD_PATTERN.findall(text))))


class Hits(NamedTuple):
    """Lexicon hits in a batch of texts, ordered by position.

    Attributes:
        text: the index of the text containing each hit.
        place: the token position of each hit in the batch. One word can match several terms.
        variant: ``term * (MAX_EDITS + 1) + edits``.
        abuse: the probability that the word is used abusively, not quoted, reported or negated.
        lengths: the number of tokens in each text.
    """

    text: np.ndarray
    place: np.ndarray
    variant: np.ndarray
    abuse: np.ndarray
    lengths: np.ndarray


class HitScanner:
    """Scans full texts for lexicon hits, matching each distinct word only once per partition."""

    def __init__(self, lexicon: FuzzyLexicon):
        self._lexicon = lexicon
        self._read = PieceEncoder(self._codes)

    def _codes(self, pieces: pa.Array) -> RaggedArray:
        words, codes, offsets = [], [], [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            for word, opening_quote in _TOKEN.findall(piece):
                words.append(spelling(word))
                quote_code = _OPENS if opening_quote else _CLOSES
                codes.append(_CUES.get(words[-1], _WORD) if word else quote_code)
            offsets.append(len(codes))
        word, term, edits = self._lexicon.match(words).T
        hit_codes = _FIRST_HIT + term * (MAX_EDITS + 1) + edits
        codes_with_hits = np.insert(np.array(codes, int), word + 1, hit_codes)
        return RaggedArray(codes_with_hits, offsets + word.searchsorted(offsets))

    def scan(self, texts: pa.Array) -> Hits:
        """Find all lexicon hits and score each one from its context windows."""
        codes = self._read(texts)
        is_token = codes.values < _FIRST_HIT
        tokens = codes.values[is_token]
        text_ids = codes.owners[is_token]
        hit_indices = np.flatnonzero(~is_token)
        positions = hit_indices - np.arange(len(hit_indices)) - 1

        def distance_to(code: int, direction: int) -> np.ndarray:
            """Return each hit's distance to the previous (-1) or next (1) ``code`` in its text."""
            code_positions = np.flatnonzero(tokens == code)
            if not len(code_positions):
                return np.full(len(positions), np.inf)
            next_index = code_positions.searchsorted(positions + (direction > 0))
            nearest = code_positions.take(next_index - (direction < 0), mode="clip")
            gap = (nearest - positions) * direction
            return np.where(
                (gap > 0) & (text_ids[nearest] == text_ids[positions]), gap, np.inf
            )

        def is_near(code: int) -> np.ndarray:
            return (
                np.minimum(distance_to(code, -1), distance_to(code, 1)) <= _CUE_WINDOW
            )

        has_open_quote = distance_to(_OPENS, -1) < np.minimum(
            distance_to(_CLOSES, -1), _QUOTE_WINDOW
        )
        is_quoted = has_open_quote & (
            distance_to(_CLOSES, 1) < np.minimum(distance_to(_OPENS, 1), _QUOTE_WINDOW)
        )
        is_negated = distance_to(_NEGATES, -1) <= _NEGATION_WINDOW
        is_addressed = is_near(_ADDRESSES) & ~is_quoted & ~is_negated
        adjustments = _QUOTED * is_quoted + _REPORTED * is_near(_REPORTS)
        adjustments += _NEGATED * is_negated + _ADDRESSED * is_addressed
        variants = codes.values[hit_indices].astype(int) - _FIRST_HIT
        return Hits(
            text_ids[positions],
            positions,
            variants,
            sigmoid(_PLAIN + adjustments),
            codes.sums(is_token),
        )
