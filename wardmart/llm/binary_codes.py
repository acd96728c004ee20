"""Learned 64-bit binary codes for vectors, with Hamming radius search.

Based on Gong and Lazebnik, "Iterative Quantization", and Norouzi, Punjani and Fleet, "Fast Search
in Hamming Space with Multi-Index Hashing".
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from wardmart.llm.words import lengths_to_offsets, ranges

CODE_BITS = 64
# Sized so that each hash table has about as many keys as an index block has rows.
SUBSTRING_BITS = (13, 13, 13, 13, 12)
ROTATION_ITERATIONS = 30


@dataclass(frozen=True)
class BinaryQuantizer:
    """Quantizes vectors to the sign bits of their rotated components.

    Stored vectors are augmented with an extra dimension so that they all have the same norm. The
    maximum inner product then corresponds to the smallest angle, which is what the codes measure.
    """

    rotation: np.ndarray
    max_norm: float

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, seed: int) -> Self:
        """Fit by alternating between sign quantization and solving for the best-fit rotation."""
        points = _project_to_unit_sphere(sample, max_norm)
        axes = np.linalg.eigh(points.T @ points)[1][:, -CODE_BITS:]
        rotation = _orthogonalize(
            np.random.default_rng(seed).normal(size=(axes.shape[1], CODE_BITS))
        )
        points = points @ axes
        for _ in range(ROTATION_ITERATIONS):
            rotation = _orthogonalize(points.T @ np.sign(points @ rotation))
        return cls(axes @ rotation, max_norm)

    @property
    def dimensions(self) -> int:
        return len(self.rotation) - 1

    def stored_codes(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_sign_bits(
            _project_to_unit_sphere(vectors, self.max_norm) @ self.rotation
        )

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_sign_bits(vectors @ self.rotation[:-1])


class MultiIndexHashTable:
    """Indexes binary codes with one hash table per code substring.

    The search radius is divided among the substrings. Two codes within the full radius must be
    within the sub-radius on at least one substring, so probing every table finds all matches.
    """

    def __init__(self, codes: np.ndarray):
        self._codes, self._tables = codes, []
        for shift, bits in zip(
            lengths_to_offsets(SUBSTRING_BITS).tolist(), SUBSTRING_BITS
        ):
            keys = (codes >> np.uint64(shift)).astype(np.int64) & (1 << bits) - 1
            counts = np.bincount(keys, minlength=1 << bits)
            popcounts = np.bitwise_count(np.arange(1 << bits))
            masks = [
                np.flatnonzero(popcounts <= sub_radius)
                for sub_radius in range(bits + 1)
            ]
            self._tables.append(
                (shift, np.argsort(keys), lengths_to_offsets(counts), counts, masks)
            )

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted row indices of all codes within Hamming distance `radius` of `code`."""
        is_match = np.zeros(len(self._codes), bool)
        for i, (shift, rows, offsets, counts, masks) in enumerate(
            self._tables[: radius + 1]
        ):
            sub_radius = min((radius - i) // len(self._tables), len(masks) - 1)
            keys = masks[sub_radius] ^ (int(code) >> shift) % len(counts)
            candidates = rows[ranges(offsets[keys], counts[keys])]
            is_match[candidates] = (
                np.bitwise_count(self._codes[candidates] ^ code) <= radius
            )
        return np.flatnonzero(is_match)


def _project_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _orthogonalize(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _pack_sign_bits(components: np.ndarray) -> np.ndarray:
    return np.packbits(components > 0, axis=1).view(np.uint64).ravel()
