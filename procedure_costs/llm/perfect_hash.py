"""Minimal perfect hashing with the hash-and-displace algorithm.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress", ESA 2009. Keys are hashed
into buckets. In descending order of size, each bucket gets the first displacement that maps its
keys to free slots. A single-key bucket stores its slot directly.
"""

from itertools import count

import numpy as np
import pyarrow as pa

from procedure_costs.llm.hashing import GOLDEN_GAMMA, hash_strings, mix64


class MinimalPerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions. Any other string maps to an arbitrary slot."""

    def __init__(self, keys: pa.Array):
        hashes = hash_strings(keys)
        if not len(hashes) or len(np.unique(hashes)) < len(hashes):
            raise ValueError(
                "A perfect hash needs at least one key, and keys with distinct hashes"
            )
        self._size = len(hashes)
        self._displacements = np.zeros(self._size, np.int64)
        buckets = self._bucket(hashes)
        occupied = np.zeros(self._size, bool)
        bucket_sizes = np.bincount(buckets)[buckets]
        for size in range(bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == size)
            self._place(
                hashes[key_indices[np.argsort(buckets[key_indices])]].reshape(-1, size),
                occupied,
            )
        self._displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)

    def slots(self, strings: pa.Array) -> np.ndarray:
        hashes = hash_strings(strings)
        displacements = self._displacements[self._bucket(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displace(hashes, displacements)
        )

    def _place(self, pending: np.ndarray, occupied: np.ndarray) -> None:
        """Find displacements for equal-sized buckets, given as one row of hashes per bucket."""
        for displacement in count():
            if not len(pending):
                return
            slots = self._displace(pending, np.array([displacement]))
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            occupied[slots[collision_free]] = True
            self._displacements[self._bucket(pending[collision_free, 0])] = displacement
            pending = pending[~collision_free]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).astype(np.int64)

    def _displace(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return self._bucket(
            mix64(hashes + displacements.astype(np.uint64) * GOLDEN_GAMMA)
        )
