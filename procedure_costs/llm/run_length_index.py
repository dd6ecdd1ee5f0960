"""A run-length BWT index (r-index) for computing matching statistics within a block of passages.

See Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in
BWT-runs bounded space", JACM 2020. The Burrows-Wheeler transform (BWT) of repetitive text has few
runs, and the suffix array is sampled only at run boundaries.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

# Alphabet: the end-of-text sentinel, the passage separator, then the 256 byte values.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_WORD = 7


class RunLengthIndex:
    """Stores the symbol, length, and first and last suffix array samples of each BWT run."""

    def __init__(self, passages: Sequence[bytes]):
        self._starts = np.cumsum([0, *(len(passage) + 1 for passage in passages)])
        self._text = (
            np.frombuffer(b" ".join([*passages, b" "]), np.uint8).astype(np.uint16)
            + _FIRST_BYTE
        )
        self._text[self._starts[1:] - 1], self._text[-1] = _SEPARATOR, _END

        suffix_array = _build_suffix_array(self._text)
        bwt = self._text[suffix_array - 1]
        run_starts = np.flatnonzero(_differs_from_previous(bwt))
        self.symbols = bwt[run_starts]
        self.lengths = np.diff(run_starts, append=len(bwt))
        self.first_samples, self.last_samples = (
            suffix_array[run_starts],
            suffix_array[run_starts + self.lengths - 1],
        )

    def matching_statistics(self) -> Iterator[np.ndarray]:
        """Yield an array per passage with the length of each position's longest match elsewhere in the block.

        A suffix's longest match is with one of its two neighbours in the suffix array. Inside a run,
        both neighbours are preceded by the same symbol as the suffix, so its match length is that of the
        previous position minus one. A longer match can only begin at a sampled run boundary.
        """
        boundary_lcp = _common_prefix_lengths(
            self._text, self.last_samples[:-1], self.first_samples[1:]
        )
        match_ends = np.zeros(len(self._text), np.int64)
        for samples in (self.last_samples[:-1], self.first_samples[1:]):
            match_ends[samples] = np.maximum(
                match_ends[samples], samples + boundary_lcp
            )
        match_ends = np.maximum.accumulate(match_ends)
        for start, next_start in pairwise(self._starts.tolist()):
            end = next_start - 1
            yield np.minimum(match_ends[start:end], end) - np.arange(start, end)


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    keys = _pack_symbols(text)
    suffix_array = np.argsort(keys)
    suffixes = suffix_array
    keys = keys[suffix_array]
    positions = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    prefix_length = _SYMBOLS_PER_WORD
    while len(suffixes):
        is_group_start = _differs_from_previous(keys)
        rank[suffixes] = group_ranks = np.maximum.accumulate(positions * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        suffixes = suffixes[tied]
        positions = positions[tied]
        keys = group_ranks[tied] << 32 | rank[suffixes + prefix_length]
        sort_order = np.argsort(keys, kind="stable")
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        suffix_array[positions] = suffixes
        prefix_length *= 2
    return suffix_array


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length per pair of distinct suffixes, comparing words, then symbols."""
    lcp = np.zeros(len(left), np.int64)
    for units, step in ((_pack_symbols(text), _SYMBOLS_PER_WORD), (text, 1)):
        active = np.flatnonzero(units[left + lcp] == units[right + lcp])
        while len(active):
            lcp[active] = offsets = lcp[active] + step
            active = active[
                units[left[active] + offsets] == units[right[active] + offsets]
            ]
    return lcp


def _pack_symbols(text: np.ndarray) -> np.ndarray:
    """Pack the seven symbols starting at each position into one integer that preserves lexicographic order."""
    padded = np.pad(text, (0, _SYMBOLS_PER_WORD))
    words = np.zeros(len(text), np.int64)
    for offset in range(_SYMBOLS_PER_WORD):
        words = words << _SYMBOL_BITS | padded[offset : offset + len(text)]
    return words


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])
