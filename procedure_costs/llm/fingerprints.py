"""Fixed-size MinHash fingerprints that estimate the Jaccard similarity of two texts' word shingle sets.

One-permutation hashing assigns each shingle to a bin and keeps each bin's minimum hash (Li, Owen and
Zhang, NeurIPS 2012). Empty bins are filled by optimal densification (Shrivastava, ICML 2017). Only the
low bits of each bin are stored (Li and König, WWW 2010), and `likeness` corrects for the
resulting random collisions.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.llm.corpus import select_texts
from procedure_costs.llm.hashing import (
    GOLDEN_GAMMA,
    SHINGLE_WORDS,
    mix64,
    shingle_hashes,
)
from procedure_costs.llm.workers import apply_in_slices

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of `bins * bits` bits, packed into an array of 64-bit words."""

    bins: int = 256
    bits: int = 4
    words: int = SHINGLE_WORDS

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be a power of two up to 32, and bins times bits a multiple of 64"
            )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and `fingerprint` for every row.

        Texts with the same lowercased words have the same fingerprint; null, empty and blank
        texts share one. Text is never truncated. Rows with a null or duplicate doc_id are each
        fingerprinted. Other columns are ignored, and empty input produces an empty result.
        """
        return select_texts(docs).select(
            "doc_id", self.of(F.col("text")).alias("fingerprint")
        )

    def of(self, text: Column) -> Column:
        """Compute the fingerprint of each value in a text column."""

        @F.arrow_udf("array<bigint>")
        def fingerprint(texts: pa.Array) -> pa.Array:
            packed = apply_in_slices(self.sketch, texts)
            return pa.FixedSizeListArray.from_arrays(
                packed.ravel(), packed.shape[1]
            ).cast(pa.list_(pa.int64()))

        return fingerprint(F.coalesce(text, F.lit("")))

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Return null if either is null."""
        low_bit_mask = int(
            np.uint64(sum(1 << shift for shift in range(0, 64, self.bits))).astype(
                np.int64
            )
        )

        def count_mismatched_bins(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(
                    F.lit(low_bit_mask)
                )
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatched_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        expected_random_mismatches = self.bins * (1 - 2.0**-self.bits)
        estimate = F.greatest(1 - mismatches / expected_random_mismatches, F.lit(0.0))
        return F.when(left.isNotNull() & right.isNotNull(), estimate)

    def sketch(self, texts: pa.Array) -> np.ndarray:
        """Return the fingerprints as a matrix with one row of packed 64-bit words per text."""
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN)
        for row, hashes in zip(min_hashes, shingle_hashes(texts, self.words)):
            np.minimum.at(row, (hashes % self.bins).astype(np.intp), hashes >> 1)
        # Rehash each value with its bin index so that bins densified from the same source collide independently.
        values = mix64(
            self._densify(min_hashes)
            + np.arange(self.bins, dtype=np.uint64) * GOLDEN_GAMMA
        )
        low_bits = (values & ((1 << self.bits) - 1)).reshape(
            len(texts), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        ).view(np.int64)

    def _densify(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its own pseudorandom probe sequence."""
        sort_keys = mix64(
            np.arange(1, self.bins**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(self.bins, -1)
        dense, (rows, empty_bins) = min_hashes.copy(), np.nonzero(
            min_hashes == _EMPTY_BIN
        )
        for source_bins in np.argsort(sort_keys, axis=0):
            dense[rows, empty_bins] = probed_hashes = min_hashes[
                rows, source_bins[empty_bins]
            ]
            rows = rows[probed_hashes == _EMPTY_BIN]
            empty_bins = empty_bins[probed_hashes == _EMPTY_BIN]
        return dense
