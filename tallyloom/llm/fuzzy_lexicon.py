"""Find the lexicon terms within a bounded edit distance of a word.

A word's Levenshtein automaton is stored as one bitset per edit count: bit ``i`` is set if the
first ``i`` characters of the word can be consumed with that many edits. The automaton is
intersected with the lexicon trie, and branches with no active states are pruned. Words are
processed in vectorized batches, one trie level at a time.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tallyloom.llm.batches import (
    RaggedArray,
    code_points,
    lengths_to_offsets,
    concat_ranges,
)

MAX_EDITS = 2
# The states of the longest word that can match must fit into 32 bits.
MAX_TERM_LENGTH = 31 - MAX_EDITS
# A term ending in this marker is a stem: it matches any word with that exact prefix.
STEM_MARKER = "-"
_STATE_BATCH_SIZE = 2**19


class FuzzyLexicon:
    """A trie of distinct terms, each with its own tolerance (maximum edit distance)."""

    def __init__(self, terms: Sequence[str], tolerances: Sequence[int]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"Terms must have 1 to {MAX_TERM_LENGTH} characters")
        subtree_tolerance = {"": 0}
        for term, tolerance in zip(terms, tolerances, strict=True):
            for prefix in accumulate(term.removesuffix(STEM_MARKER)):
                subtree_tolerance[prefix] = max(
                    tolerance, subtree_tolerance.get(prefix, 0)
                )
        # Breadth-first order: a node's children are contiguous and follow the previous node's.
        prefixes = sorted(subtree_tolerance, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], int
        )
        self._n_children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = lengths_to_offsets(self._n_children)[:-1] + 1
        last_characters = [0, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        self._alphabet, self._letter = np.unique(last_characters, return_inverse=True)
        self._tolerance_below = np.array(
            [subtree_tolerance[prefix] for prefix in prefixes], np.int8
        )
        self._term_at, self._stem_at = np.full((2, len(prefixes)), -1)
        for term_idx, term in enumerate(terms):
            term_by_node = (
                self._stem_at if term.endswith(STEM_MARKER) else self._term_at
            )
            term_by_node[node_by_prefix[term.removesuffix(STEM_MARKER)]] = term_idx
        self._tolerances = np.array(tolerances, int)

    def match(self, words: Sequence[str]) -> np.ndarray:
        """Return ``word index, term index, edits`` for each term within its tolerance of a word.

        Rows are sorted by word index. Words longer than ``MAX_TERM_LENGTH + MAX_EDITS`` are
        skipped, so they do not match stems either.
        """
        valid_idx = np.flatnonzero(
            [len(word) <= MAX_TERM_LENGTH + MAX_EDITS for word in words]
        )
        batch_size = 1 + _STATE_BATCH_SIZE // max(
            len(self._tolerances), len(self._alphabet)
        )
        results = [np.zeros((0, 3), int)]
        for start in range(0, len(valid_idx), batch_size):
            batch_idx = valid_idx[start : start + batch_size]
            characters = code_points(pa.array([words[i] for i in batch_idx.tolist()]))
            results += [
                np.column_stack([batch_idx[w], t, e])
                for w, t, e in self._intersect(characters)
            ]
        matches = np.concatenate(results)
        return matches[matches[:, 0].argsort(kind="stable")]

    def _transitions(self, words: RaggedArray) -> np.ndarray:
        """Build the transition table: a bitmask of target states per word and trie letter."""
        letters = self._alphabet.searchsorted(words.values).clip(
            max=len(self._alphabet) - 1
        )
        positions = np.arange(len(letters)) - words.offsets[words.owners]
        bits = ((self._alphabet[letters] == words.values) << positions + 1).astype(
            np.uint32
        )
        table = np.zeros((len(words.lengths), len(self._alphabet)), np.uint32)
        np.add.at(table.ravel(), words.owners * len(self._alphabet) + letters, bits)
        return table

    def _intersect(self, words: RaggedArray):
        transitions = self._transitions(words)
        accepting = (1 << words.lengths).astype(np.uint32)
        word, node = np.arange(len(accepting)), np.zeros(len(accepting), int)
        states = [
            np.full(len(word), 2 ** (e + 1) - 1, np.uint32)
            for e in range(MAX_EDITS + 1)
        ]
        while len(word):
            fan_out = self._n_children[node]
            word, node = word.repeat(fan_out), concat_ranges(
                self._first_child[node], fan_out
            )
            prev_states = [state.repeat(fan_out) for state in states]
            char_mask = transitions.take(
                word * len(self._alphabet) + self._letter[node]
            )
            states = [prev_states[0] << 1 & char_mask]
            for same_edits, fewer_edits in zip(prev_states[1:], prev_states):
                # Transitions in order: match, insertion, substitution, deletion.
                states.append(
                    same_edits << 1 & char_mask
                    | fewer_edits
                    | (fewer_edits | states[-1]) << 1
                )

            min_edits = sum((state == 0).view(np.int8) for state in states)
            active = np.flatnonzero(min_edits <= self._tolerance_below[node])
            word, node, states = (
                word[active],
                node[active],
                [state[active] for state in states],
            )

            terminal_idx = np.flatnonzero(self._term_at[node] >= 0)
            terms = self._term_at[node[terminal_idx]]
            edits = sum(
                state[terminal_idx] & accepting[word[terminal_idx]] == 0
                for state in states
            )
            is_match = edits <= self._tolerances[terms]
            yield word[terminal_idx[is_match]], terms[is_match], edits[is_match]

            stem_matches = np.flatnonzero((self._stem_at[node] >= 0) & (states[0] != 0))
            yield word[stem_matches], self._stem_at[node[stem_matches]], np.zeros_like(
                stem_matches
            )
