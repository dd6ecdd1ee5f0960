"""Vectorized 64-bit hashing of strings and sliding windows, deterministic across machines."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from procedure_costs.llm.workers import get_string_buffers

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

SHINGLE_WORDS = 5


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end of `data`."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each value of a string or binary array."""
    data, offsets = get_string_buffers(strings)
    lengths = np.diff(offsets)
    lane_counts = (lengths >> 3) + 1
    first_lane = np.cumsum(lane_counts) - lane_counts
    positions = np.repeat(offsets[:-1] - 8 * first_lane, lane_counts) + 8 * np.arange(
        lane_counts.sum()
    )
    remaining = np.repeat(offsets[1:], lane_counts) - positions
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    lanes = sliding_uint64(data.tobytes())[positions] & masks[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(lanes + (remaining + 1).astype(np.uint64) * GOLDEN_GAMMA), first_lane
    )


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Reduce every window of `width` positions by doubling. Each input value already spans `covered` positions."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive hashes."""
    return mix64(left * GOLDEN_GAMMA + right)


def shingle_hashes(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the hashes of each text's shingles of `shingle_size` words, in order.

    Texts are lowercased and split on whitespace. A text with fewer words, even an empty one, yields one shingle.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    word_hashes = hash_strings(words.flatten())
    window_hashes = reduce_sliding_windows(word_hashes, shingle_size, chain)
    return [
        (
            window_hashes[start : end - shingle_size + 1]
            if end - start >= shingle_size
            else reduce_sliding_windows(
                np.pad(word_hashes[start:end], (0, shingle_size - (end - start))),
                shingle_size,
                chain,
            )
        )
        for start, end in pairwise(words.offsets.to_pylist())
    ]
