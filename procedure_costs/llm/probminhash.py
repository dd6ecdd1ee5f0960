"""Probability Jaccard similarity of weighted shingles, computed exactly or estimated with ProbMinHash.

See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability
distributions", ICDM 2018, and Ertl, "ProbMinHash", TKDE 2022. If no shingle repeats within
a text, the similarity reduces to the ordinary Jaccard index.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from procedure_costs.llm.hashing import (
    GOLDEN_GAMMA,
    SHINGLE_WORDS,
    mix64,
    shingle_hashes,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents are linked if the probability Jaccard similarity of their shingles (`words` words each)
    is at least `threshold`. Banding has a false negative rate of at most `miss_rate` at the threshold,
    and far less for more similar pairs. `block_shingles` only affects task size.
    """

    threshold: float = 0.8
    words: int = SHINGLE_WORDS
    bands: int = 48
    registers_per_band: int = 4
    miss_rate: float = 1e-4
    block_shingles: int = 1 << 16

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shared_bands < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], with enough short bands to keep to miss_rate"
            )

    @property
    def shared_bands(self) -> int:
        """The minimum number of bands that a linked pair shares, with probability at least 1 - `miss_rate`."""
        p_match = self.threshold**self.registers_per_band
        pmf = (
            math.comb(self.bands, n) * p_match**n * (1 - p_match) ** (self.bands - n)
            for n in range(self.bands)
        )
        return sum(p_miss <= self.miss_rate for p_miss in accumulate(pmf))


class WeightedShingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with weights that sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray


def compute_weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> list[WeightedShingles]:
    """Weight shingles by 1 + ln(count), normalized per text, so that a heavily repeated line does not dominate."""
    weighted = []
    for hashes in shingle_hashes(texts, shingle_size):
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        weights = 1 + np.log(counts)
        weighted.append(WeightedShingles(unique_hashes, weights / weights.sum()))
    return weighted


def compute_signatures(
    texts: Sequence[WeightedShingles], num_registers: int
) -> np.ndarray:
    """Return a ProbMinHash signature of `num_registers` shingle hashes per text.

    Two signatures match in a register with probability equal to the similarity of their texts.
    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a
    random register, which keeps the earliest. A shingle stops once its arrival time reaches the
    maximum over its text's registers, so a text takes about n + m ln m arrivals instead of n * m.
    """
    shingles, weights = map(np.concatenate, zip(*texts))
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text.hashes) for text in texts]
    )
    min_arrivals = np.full(len(texts) * num_registers, np.inf)
    signatures = np.zeros(len(texts) * num_registers, np.uint64)
    elapsed, num_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        draws = (
            np.arange(num_draws, num_draws + max(num_draws // 4, 1), dtype=np.uint64)[
                :, None
            ]
            + 1
        )
        random_bits = mix64(shingles + draws * GOLDEN_GAMMA)
        interarrival_times = -np.log(((random_bits >> 11) + 0.5) * 2.0**-53)
        interarrival_times[0] += elapsed
        unit_times = (
            np.cumsum(interarrival_times, axis=0)
            if len(draws) > 1
            else interarrival_times
        )
        arrivals = unit_times / weights
        slots = text_indices * num_registers + (
            mix64(random_bits) % num_registers
        ).astype(np.intp)
        np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
        draw_indices, shingle_indices = np.nonzero(arrivals == min_arrivals[slots])
        signatures[slots[draw_indices, shingle_indices]] = shingles[shingle_indices]

        active = np.flatnonzero(
            arrivals[-1]
            < min_arrivals.reshape(-1, num_registers).max(axis=1)[text_indices]
        )
        shingles = shingles[active]
        weights = weights[active]
        text_indices = text_indices[active]
        elapsed = unit_times[-1, active]
        num_draws += len(draws)
    return signatures.reshape(-1, num_registers)


def probability_jaccard(left: WeightedShingles, right: WeightedShingles) -> float:
    """Compute the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i), in O(n log n) time."""
    indices = np.minimum(
        np.searchsorted(right.hashes, left.hashes), len(right.hashes) - 1
    )
    is_shared = right.hashes[indices] == left.hashes
    x = left.weights[is_shared]
    y = right.weights[indices[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # In this order, the y term is the max up to i and the x term after i. Unshared shingles have only one term.
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


class OverlapBounds:
    """Computes upper bounds on the similarity of one text to every text in its block, in a single pass."""

    def __init__(self, texts: Sequence[WeightedShingles]):
        hashes, self._weights = map(np.concatenate, zip(*texts))
        self._starts = np.cumsum([0, *(len(text.hashes) for text in texts)])
        self._numbers = np.unique(hashes, return_inverse=True)[1]
        self._spread = np.zeros(self._numbers.max() + 1)

    def of(self, text_index: int) -> np.ndarray:
        """Return ab / (a + b - ab) per text, where a and b are the two texts' total weights on shared shingles."""
        text_slice = slice(self._starts[text_index], self._starts[text_index + 1])
        self._spread[self._numbers[text_slice]] = self._weights[text_slice]
        matched_weights = self._spread[self._numbers]
        self._spread[self._numbers[text_slice]] = 0
        a, b = (
            np.add.reduceat(weights, self._starts[:-1])
            for weights in (matched_weights, self._weights * (matched_weights > 0))
        )
        return a * b / np.maximum(a + b - a * b, np.finfo(float).tiny)
