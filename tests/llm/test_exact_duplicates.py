"""Test that heavy hitters and rare texts are flagged consistently, and that heavy hitters avoid a shuffle."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from procedure_costs.llm.exact_duplicates import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from procedure_costs.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.support import EDGE_CASE_DOCS, documents, collect_unchanged_rows
from tests.support import assert_same_rows

ROWS = EDGE_CASE_DOCS + [
    (10, "One"),
    (11, "one "),
    (None, "one"),
    (12, "tie"),
    (12, "tie"),
]


def expected_duplicate_flags(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id


@pytest.mark.parametrize("counters", [1, 6, 1_000])
def test_duplicate_flags_are_independent_of_sketch_size(spark, counters):
    assert_same_rows(
        mark_exact_duplicates(documents(spark, ROWS), counters).drop("digest"),
        expected_duplicate_flags(ROWS),
    )


def test_keeps_one_row_per_distinct_text(spark):
    docs = documents(spark, ROWS)
    expected = {
        row
        for row, (*_, is_kept) in zip(ROWS, expected_duplicate_flags(ROWS))
        if is_kept
    }
    assert_same_rows(
        collect_unchanged_rows(drop_exact_duplicates(docs, counters=6), docs), expected
    )


def test_misra_gries_counts_are_within_error_bound(spark):
    items = spark.range(0, 6_000, 1, 5).selectExpr(
        "IF(id % 3 = 0, -1, IF(id < 1200, -2, id % 400)) AS item"
    )
    exact_counts = Counter(row.item for row in items.collect())
    summary = dict(misra_gries(items, 9).collect())
    assert {-1, -2} <= set(summary) and len(summary) <= 9
    assert all(
        count - 600 <= summary.get(item, 0) <= count
        for item, count in exact_counts.items()
    )


def test_heavy_hitter_rows_span_multiple_partitions(spark, many_partitions):
    docs = spark.range(0, 40_000, 1, 8).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'same', string(id)) AS text"
    )
    duplicates = (
        mark_exact_duplicates(docs)
        .withColumn("task", F.spark_partition_id())
        .filter("group_size > 1")
    )
    task_counts = duplicates.groupBy("task", "keep_id", "group_size").count().collect()
    assert len(task_counts) > 1 and {
        (row.keep_id, row.group_size) for row in task_counts
    } == {(39_998, 20_000)}


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_sample_documents_match_reference_sql(spark, data_root):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{data_root}/sf0.01/documents.parquet'"
    )
    result = exact_duplicates(spark, f"{data_root}/sf0.01")
    expected = connection.sql(EXACT_DUPLICATES_SQL)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
