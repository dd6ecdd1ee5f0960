"""Tests that the distributed primitives match their native Spark equivalents and mitigate key skew."""

import random
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from procedure_costs.distributed.components import with_component
from procedure_costs.distributed.joins import HotKeys, balanced_join
from procedure_costs.distributed.ordering import (
    count_below,
    compute_exact_quantiles,
    with_row_number,
    rank_descending,
    with_running_total,
    top_n_per_group,
)
from procedure_costs.distributed.scratch import (
    materialize,
    materialized,
    releasing_shuffles,
)
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    get_executed_plan,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def scores(spark):
    return spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 200) AS team", "CAST(id * id % 7 AS DOUBLE) score"
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, skewed, nothing_fits_broadcast, how):
    right = spark.range(200).selectExpr("id % 100 AS key", "id AS value")
    salted = balanced_join(skewed, right, "key", how)
    plain = skewed.join(right, "key", how)
    assert "_left_piece" in get_executed_plan(salted)
    assert sorted(salted.collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_distributes_hot_and_null_keys_across_partitions(
    spark, nothing_fits_broadcast, many_partitions
):
    df = spark.range(300_000).selectExpr("id", "IF(id % 2 = 0, 0L, NULL) AS key")
    assert (
        max_partition_fraction(
            balanced_join(df, spark.range(10).toDF("key"), "key", "left")
        )
        < 0.3
    )


def test_distributes_duplicate_rows_across_partitions(
    spark, nothing_fits_broadcast, many_partitions
):
    duplicates = materialize(
        spark.range(300_000).selectExpr("0L AS key", "'same' AS value")
    )
    assert (
        max_partition_fraction(
            balanced_join(duplicates, spark.range(10).toDF("key"), "key")
        )
        < 0.3
    )


def test_hot_key_threshold_is_relative_to_partition_size(spark):
    uniform_keys = spark.range(1_000_000).selectExpr("id % 100 AS key")
    assert HotKeys.of(uniform_keys, ["key"]).pieces == {}


def test_supplied_hot_keys_skip_left_side_scan(spark, skewed, nothing_fits_broadcast):
    failing_left = skewed.filter(F.raise_error("evaluated").isNull())
    joined = balanced_join(
        failing_left,
        spark.range(5).toDF("key"),
        "key",
        hot_keys=lambda: HotKeys.of(skewed, ["key"]),
    )
    assert "_left_piece" in get_executed_plan(joined)


def test_many_to_many_join_salts_hot_key_on_both_sides(
    spark, nothing_fits_broadcast, many_partitions
):
    left, right = (
        spark.range(7_000).selectExpr("id DIV 6500 AS key", f"id AS {name}")
        for name in "ab"
    )
    joined = balanced_join(left, right, "key", many_to_many=True)
    assert "_left_piece" in get_executed_plan(
        joined
    ) and "_right_piece" in get_executed_plan(joined)
    expected = 6_500**2 + 500**2, sum(range(6_500)) ** 2 + sum(range(6_500, 7_000)) ** 2
    assert joined.agg(F.count("*"), F.sum(F.col("a") * F.col("b"))).first() == expected


def test_broadcasts_small_join_side(spark, skewed):
    assert "BroadcastHashJoin" in get_executed_plan(
        balanced_join(skewed, spark.range(5).toDF("key"), "key")
    )


def test_rejects_joins_that_are_unsafe_to_salt(spark, skewed):
    with pytest.raises(ValueError):
        balanced_join(skewed, skewed, "key", "full")
    with pytest.raises(TypeError):
        balanced_join(skewed, spark.range(1).selectExpr("0 AS key"), "key")


def test_row_numbers_are_contiguous_across_range_partitions(spark, many_partitions):
    df = spark.range(1_000).selectExpr("id * 37 % 1000 AS value")
    assert_same_rows(
        with_row_number(df, [F.desc("value")], "place"),
        [(1_000 - value, value) for value in range(1_000)],
    )
    assert with_row_number(df.filter("value < 0"), ["value"], "place").collect() == []


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    df = spark.range(1_000).selectExpr("id * 37 % 1000 AS value")
    expected = [(value, value + 1, value * (value + 1) // 2) for value in range(1_000)]
    assert_same_rows(
        with_running_total(df, ["value"], "value", "place", "total"), expected
    )


@pytest.mark.parametrize("bounds", [[], [3], [-(2**63), 2, 2, 5, 2**63 - 1]])
def test_binary_search_counts_bounds_below_value(spark, bounds):
    actual = spark.range(8).select("id", count_below(bounds, F.col("id")))
    assert_same_rows(
        actual, [(value, sum(bound < value for bound in bounds)) for value in range(8)]
    )


def test_ranks_match_sql_rank_when_ties_span_partitions(scores, many_partitions):
    expected = scores.withColumn(
        "rank", F.rank().over(Window.partitionBy("team").orderBy(F.desc("score")))
    )
    assert_same_rows(rank_descending(scores, "team", "score", "id", "rank"), expected)


def test_exact_quantiles_match_builtin_percentile(scores, many_partitions):
    fractions = {"low": 0, "third": 1 / 3, "median": 0.5, "high": 1}
    expected = scores.groupBy("team").agg(
        F.count("*"), *(F.percentile("score", p) for p in fractions.values())
    )
    assert_same_rows(
        compute_exact_quantiles(scores, "team", "score", "id", fractions), expected
    )


def test_top_n_applies_partial_limit_before_shuffle(scores):
    assert "2, Partial" in get_executed_plan(
        top_n_per_group(scores, ["team"], ["id"], 2, "place")
    )


@pytest.mark.parametrize("final_edges", [10_000, 40])
def test_connected_components_of_chain_star_and_random_graphs(spark, final_edges):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)] + [
        (400, node) for node in range(400, 600)
    ]
    edges += [
        (rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)
    ] * 2
    labelled = with_component(
        spark.range(820),
        "id",
        spark.createDataFrame(edges, "a long, b long"),
        final_edges,
    )
    components = (
        labelled.groupBy("component").agg(F.collect_list("id").alias("nodes")).collect()
    )
    assert sorted(
        sorted(row.nodes) for row in components
    ) == reference_connected_components(range(820), edges)


def test_scratch_tables_use_checkpoint_dir_and_context_manager_cleans_up(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(spark.range(3)).inputFiles()[0]
    )
    with materialized(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


def test_releases_shuffle_files_after_materialization(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    with releasing_shuffles(spark):
        materialize(spark.range(1_000).repartition(4))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
