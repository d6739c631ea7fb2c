"""Document fingerprinting with one-permutation MinHash.

Each word shingle is hashed once and assigned to a bin, which keeps its minimum hash. An empty
bin copies the first non-empty bin in its own random probe sequence (optimal densification,
Shrivastava 2017). Only the lowest bits of each bin are stored, and comparisons correct for
random collisions (Li and Koenig 2010). No shuffle is required.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    forall,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from tallyloom.llm.batches import matrix_to_list_array, map_texts
from tallyloom.llm.shingles import GOLDEN_RATIO_64, mix64, shingle_hashes, split_words

_EMPTY = np.iinfo(np.uint64).max


def _first_probes(n_bins: int) -> np.ndarray:
    """Return a matrix whose ``[i, j]`` is the first attempt at which bin ``i`` probes bin ``j``."""
    first_attempt = np.full((n_bins, n_bins), -1, np.int32)
    bin_idx = np.arange(n_bins)
    for attempt in count():
        probed = mix64(
            (bin_idx + attempt * n_bins).astype(np.uint64) * GOLDEN_RATIO_64
        ) % np.uint64(n_bins)
        unvisited = first_attempt[bin_idx, probed] < 0
        first_attempt[bin_idx[unvisited], probed[unvisited]] = attempt
        if attempt % n_bins == 0 and first_attempt.min() >= 0:
            return first_attempt


@dataclass(frozen=True)
class MinHash:
    """A MinHash configuration. Only fingerprints with the same configuration are comparable.

    Attributes:
        bins: the number of bins. The similarity estimation error is about ``0.5 / sqrt(bins)``.
        bits: the number of low-order bits stored per bin.
        shingle_words: the number of lower-cased words per shingle.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and bins * bits a multiple of 64"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a text, packed into an array of longs.

        A text with fewer than ``shingle_words`` words is treated as one shingle. Null, empty and
        blank texts get an all-zero fingerprint. The result depends only on the full text, so equal
        texts have equal fingerprints regardless of other columns and rows.
        """
        probes = _first_probes(self.bins)
        return map_texts(
            lambda texts: self._fingerprints(texts, probes), text, "array<long>"
        )

    def _fingerprints(self, texts: pa.Array, probes: np.ndarray) -> pa.Array:
        shingles = shingle_hashes(split_words(texts), self.shingle_words)
        bins = (shingles.values >> np.uint64(32)).astype(np.int64) * self.bins >> 32
        min_hashes = np.full((len(texts), self.bins), _EMPTY, np.uint64)
        np.minimum.at(
            min_hashes.ravel(),
            shingles.owners * np.int64(self.bins) + bins,
            shingles.values,
        )

        for sketch in min_hashes:
            empty = (sketch == _EMPTY).nonzero()[0]
            filled = (sketch != _EMPTY).nonzero()[0]
            if len(empty) and len(filled):
                source_idx = (
                    probes.take(empty, axis=0).take(filled, axis=1).argmin(axis=1)
                )
                sketch[empty] = sketch[filled[source_idx]]

        # Salt by bin index, or bins copied from one source would share low bits and collide together.
        salted = mix64(
            min_hashes + np.arange(self.bins, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        n_words = self.bins // len(shifts)
        low_bits = (salted & np.uint64(2**self.bits - 1)).reshape(
            len(texts), n_words, len(shifts)
        )
        packed = np.bitwise_or.reduce(low_bits << shifts, axis=2)
        packed[shingles.lengths == 0] = 0
        return matrix_to_list_array(packed.view(np.int64))

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles from their fingerprints.

        Returns 1 if neither text has words, 0 if only one does, and null for a null fingerprint.
        """
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = lit(int(np.uint64(lowest_bits).view(np.int64)))

        def count_differing_bins(left: Column, right: Column) -> Column:
            diff_bits = left.bitwiseXOR(right)
            shifted = (shiftrightunsigned(diff_bits, bit) for bit in range(self.bits))
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        def is_all_zero(fingerprint: Column | str) -> Column:
            return forall(fingerprint, lambda word: word == 0)

        counts = zip_with(first, second, count_differing_bins)
        n_differing = aggregate(counts, lit(0), lambda acc, x: acc + x)
        estimate = 1 - n_differing / (self.bins * (1 - 0.5**self.bits))
        is_disjoint = (is_all_zero(first) != is_all_zero(second)) | (estimate < 0)
        return when(is_disjoint, 0.0).otherwise(estimate)


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lower-case hexadecimal string."""
    digits = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(digits, ""))
