"""Test that fingerprints give unbiased Jaccard similarity estimates for both short and long texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from procedure_costs.llm.fingerprints import Fingerprinter
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    reference_shingles,
)


def jaccard(left, right):
    left = set(reference_shingles(left))
    right = set(reference_shingles(right))
    return len(left & right) / len(left | right)


def estimate_similarities(spark, fingerprinter, pairs):
    similarity = fingerprinter.likeness(
        fingerprinter.of(F.col("a")), fingerprinter.of(F.col("b"))
    )
    return [
        row[0]
        for row in spark.createDataFrame(pairs, "a string, b string")
        .select(similarity)
        .collect()
    ]


@pytest.mark.parametrize("words, bits", [(8, 4), (60, 1), (1_500, 4), (60, 32)])
def test_estimates_are_unbiased_with_low_variance(spark, words, bits):
    pairs = [
        tuple(
            f"{generate_text(n, words)} {generate_text(f'{side}{n}', words // 2)}"
            for side in "ab"
        )
        for n in range(150)
    ]
    errors = np.array(estimate_similarities(spark, Fingerprinter(bits=bits), pairs)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.07


def test_similarity_is_one_for_same_words_and_near_zero_for_unrelated_texts(spark):
    pairs = [
        ("A b\n c", " a B c "),
        (None, " "),
        *((generate_text(n, 99), generate_text(n + 50, 99)) for n in range(30)),
    ]
    same, blank, *unrelated = estimate_similarities(spark, Fingerprinter(), pairs)
    assert same == blank == 1 and min(unrelated) == 0 and max(unrelated) < 0.08


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(1, 20_000)
    (similarity,) = estimate_similarities(
        spark, Fingerprinter(), [(prefix, f"{prefix} {generate_text(2, 20_000)}")]
    )
    assert similarity == pytest.approx(0.5, abs=0.12)


def test_handles_edge_cases_and_empty_input(spark):
    rows = Fingerprinter().documents(documents(spark, EDGE_CASE_DOCS)).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) and {
        len(row.fingerprint) for row in rows
    } == {16}
    assert len({tuple(row.fingerprint) for row in rows}) == len(
        {tuple(reference_shingles(text)) for _, text in EDGE_CASE_DOCS}
    )
    assert Fingerprinter().documents(documents(spark, [])).collect() == []
