"""Learned binary codes for vectors, and multi-index hashing (Norouzi, Punjani, Fleet 2012)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyloom.llm.batches import bounded_slices, lengths_to_offsets, concat_ranges

_CANDIDATE_BATCH_SIZE = 2**16
# Minimum number of codes for 16-bit substrings. Below this, their buckets are too sparse to help.
_WIDE_SUBSTRING_ROWS = 2**16
_ANGLE_STEPS = 512


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes unit vectors as the sign bits of their centred, rotated coordinates."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, bits: int, seed: int, iterations: int = 20
    ) -> "BinaryCoder":
        """Fit to a sample of unit vectors by iterative quantization (Gong and Lazebnik 2011).

        Alternates between computing the codes and solving for the rotation that fits them best.
        """
        # Shrink the mean so that the centre of a tiny sample cannot equal one of its vectors.
        centre = unit_vectors.sum(axis=0) / (len(unit_vectors) + unit_vectors.shape[1])
        centred = unit_vectors - centre
        random_init = np.random.default_rng(seed).standard_normal(
            (unit_vectors.shape[1], bits)
        )
        cross_cov = np.zeros_like(random_init)
        for _ in range(iterations):
            # The random initialization preserves directions that the sample does not span.
            u, _, vt = np.linalg.svd(random_init + cross_cov, full_matrices=False)
            rotation = u @ vt
            cross_cov = centred.T @ np.sign(centred @ rotation)
        return cls(centre, rotation)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of packed bytes."""
        return np.packbits((unit_vectors - self.centre) @ self.rotation > 0, axis=1)

    def radius_table(self, confidence: float) -> np.ndarray:
        """Build a lookup table from angle (0 to pi) to the Hamming radius covering that angle.

        Each bit differs with a probability of about angle / pi; the radius is the ``confidence``
        quantile of that binomial distribution.
        """
        bits = self.rotation.shape[1]
        flips = np.arange(bits + 1)
        flip_prob = np.linspace(0, 1, _ANGLE_STEPS + 1)[:, None]
        binom_coeffs = np.array([math.comb(bits, n) for n in range(bits + 1)], float)
        cdf = (
            binom_coeffs * flip_prob**flips * (1 - flip_prob) ** (bits - flips)
        ).cumsum(axis=1)
        return (cdf < confidence).sum(axis=1).clip(max=bits)

    def angle_steps(self, unit_vectors: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Map cosine similarities to ``radius_table`` indices, measuring angles from the centre."""
        half_chord = np.sqrt(np.maximum(1 - cosines, 0) / 2)
        centred_norms = np.linalg.norm(unit_vectors - self.centre, axis=1)
        angles = 2 * np.arcsin(np.minimum(half_chord / centred_norms, 1))
        return np.ceil(angles / np.pi * _ANGLE_STEPS).astype(int)


class MultiIndex:
    """An index with one hash table for each of the ``m`` substrings of the codes.

    Step ``r`` probes table ``r mod m`` with ``r div m`` bits flipped. By the pigeonhole principle,
    steps 0 to ``r`` together cover every code within Hamming distance ``r``.
    """

    def __init__(self, codes: np.ndarray):
        self._substring = np.dtype(
            np.uint16 if len(codes) >= _WIDE_SUBSTRING_ROWS else np.uint8
        )
        self._keys = np.arange(256**self._substring.itemsize)
        self._codes = codes.view(np.uint64)
        tables = codes.view(self._substring).T
        self._members = [keys.argsort(kind="stable") for keys in tables]
        self._sizes = [np.bincount(keys, minlength=len(self._keys)) for keys in tables]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]

    def _probe(self, keys: np.ndarray, table: int, flips: int):
        masks = self._keys[np.bitwise_count(self._keys) == flips]
        for query_slice in bounded_slices(
            np.full(len(keys), len(masks)), _CANDIDATE_BATCH_SIZE
        ):
            buckets = (keys[query_slice, None] ^ masks).ravel()
            query_idx = np.arange(query_slice.start, query_slice.stop).repeat(
                len(masks)
            )
            sizes = self._sizes[table][buckets]
            for batch in bounded_slices(sizes, _CANDIDATE_BATCH_SIZE):
                positions = concat_ranges(
                    self._starts[table][buckets[batch]], sizes[batch]
                )
                yield query_idx[batch].repeat(sizes[batch]), self._members[table].take(
                    positions
                )

    def step(
        self, codes: np.ndarray, radii: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``query, row`` pairs within ``radii`` that no earlier step found."""
        n_tables = len(self._members)
        flips, table = divmod(step, n_tables)
        for query, row in self._probe(
            codes.view(self._substring)[:, table], table, flips
        ):
            diff_bits = codes.view(np.uint64).take(query, axis=0) ^ self._codes.take(
                row, axis=0
            )
            distance = sum(np.bitwise_count(diff_bits).T, np.int16(0))
            in_radius = np.flatnonzero(distance <= radii.take(query))
            table_distances = np.bitwise_count(
                diff_bits.take(in_radius, axis=0).view(self._substring)
            )
            new_matches = in_radius[table_distances.argmin(axis=1) == table]
            yield query[new_matches], row[new_matches]
