"""Test that the key Bloom filter has no false negatives, even when saturated."""

import pytest

from procedure_costs.llm import corpus
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "filter_words, most_passed", [(1 << 21, 105), (8, 400), (2, 1_000)]
)
def test_bloom_filter_split_has_no_false_negatives(
    spark, monkeypatch, filter_words, most_passed
):
    monkeypatch.setattr(corpus, "_FILTER_WORDS", filter_words)
    docs = (
        spark.range(1_000)
        .selectExpr("id AS doc_id", "'same' AS text")
        .withColumn("key", corpus.row_key())
    )
    candidates_df, unmatched_df = (
        df.select("doc_id")
        for df in corpus.split_by_key_bloom_filter(docs, docs.filter("doc_id < 100"))
    )
    assert_same_rows(candidates_df.union(unmatched_df), spark.range(1_000))
    assert (
        unmatched_df.filter("doc_id < 100").isEmpty()
        and candidates_df.count() <= most_passed
    )
