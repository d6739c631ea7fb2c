"""Vectorized BPE merging, using an inverted index from symbol pairs to their positions."""

import heapq
from itertools import pairwise

import numpy as np

from tallyloom.llm.batches import RaggedArray, lengths_to_offsets

_NONE = -1


class MergeRules:
    """BPE merge rules ``left, right -> merged`` over token ids, ranked by list index."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self.rules = rules
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(rules))
        creation_rank = np.full(np.max(rules, initial=0).astype(int) + 1, _NONE)
        np.maximum.at(creation_rank, merged, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "A merge is listed before a merge that makes one of its parts"
            )
        pairs = left << 32 | right
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NONE)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if no rule matches."""
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NONE)


class _PairIndex:
    """Words stored as doubly linked lists of symbols, with pair positions indexed by merge rank.

    Entries invalidated by a merge are deleted lazily: they are skipped when their rank is popped.
    A trailing sentinel symbol makes reads and writes through a -1 link safe.
    """

    def __init__(self, words: RaggedArray, rules: MergeRules):
        self._rules = rules
        self.symbols = np.append(words.values.astype(np.int64), _NONE)
        positions = np.arange(len(self.symbols))
        self._next = positions + 1
        self._previous = positions - 1
        self._next[words.offsets - 1] = _NONE
        self._previous[words.offsets] = _NONE
        self._positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._register(positions[:-1])

    def _register(self, positions: np.ndarray) -> None:
        """Index each position by the rank of the pair that currently starts there."""
        ranks = self._rules.rank_of(
            self.symbols[positions], self.symbols[self._next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _NONE])
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._positions:
                heapq.heappush(self.active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping occurrences left to right, e.g. every other pair in ``aaaa``."""
        positions = np.unique(positions)
        indices = np.arange(len(positions))
        is_run_start = self._previous[positions] != np.roll(positions, 1)
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def merge_lowest_rank(self) -> None:
        """Merge all occurrences of the lowest-rank active pair and index the resulting pairs."""
        rank = heapq.heappop(self.active_ranks)
        left, right, merged = self._rules.rules[rank]
        pos = np.concatenate(self._positions.pop(rank))
        pos = pos[
            (self.symbols[pos] == left) & (self.symbols[self._next[pos]] == right)
        ]
        if not len(pos):
            return
        if left == right:
            pos = self._leftmost(pos)
        right_pos = self._next[pos]
        next_pos = self._next[right_pos]
        self.symbols[pos], self.symbols[right_pos] = merged, _NONE
        self._next[pos], self._previous[next_pos] = next_pos, pos
        prev_pos = self._previous[pos]
        self._register(np.concatenate([pos, prev_pos[prev_pos != _NONE]]))


def merge_words(words: RaggedArray, rules: MergeRules) -> RaggedArray:
    """Merge the symbols of every word in ascending rank order until no rule applies."""
    index = _PairIndex(words, rules)
    while index.active_ranks:
        index.merge_lowest_rank()
    is_valid = index.symbols != _NONE
    return RaggedArray(
        index.symbols[is_valid], lengths_to_offsets(is_valid)[words.offsets]
    )
