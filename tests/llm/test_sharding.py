"""Tests that the largest shard size matches the dynamic programming optimum and that groups are never split."""

import random
import zlib
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from procedure_costs.llm.queries import shard_assignments
from procedure_costs.llm.sharding import assign_shards, find_minimax_boundaries
from tests.llm.support import EDGE_CASE_DOCS, documents, read_sample_rows
from tests.support import assert_same_rows


def min_shard_capacity(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best, end - prefix_sums)[: i + 1].min()
                for i, end in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def group_by_shard(rows):
    shards = [
        list(shard)
        for _, shard in groupby(
            sorted(rows, key=lambda r: (r.shard, r.slot)), lambda r: r.shard
        )
    ]
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
    return shards


@pytest.mark.parametrize(
    "shards, giant, cells_per_pass",
    [(7, 0, 8), (24, 0, 64), (24, 10**12, 256), (1, 0, 8)],
)
def test_boundaries_are_optimal_at_any_search_granularity(
    spark, shards, giant, cells_per_pass
):
    rng = random.Random(shards)
    sizes = [8 + int(rng.lognormvariate(5, 1.5)) for _ in range(900)] + [8 + giant]
    end_offsets = list(accumulate(sizes))
    boundaries = find_minimax_boundaries(
        spark.createDataFrame(pa.table({"end": end_offsets})), shards, cells_per_pass
    )
    shard_sizes = [
        end - start for start, end in pairwise([0, *boundaries, end_offsets[-1]])
    ]
    assert (
        set(boundaries) <= set(end_offsets)
        and len(shard_sizes) == shards
        and min(shard_sizes) > 0
    )
    assert max(shard_sizes) == min_shard_capacity(sizes, shards)


@pytest.mark.parametrize("shards, used", [(3, 3), (40, 11)])
def test_assigns_slot_to_every_edge_case_doc(spark, many_partitions, shards, used):
    rows = assign_shards(documents(spark, EDGE_CASE_DOCS), shards).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCS]
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded],
    )
    assert len(group_by_shard(rows)) == used


def test_skewed_group_is_not_split_across_shards(
    spark, nothing_fits_broadcast, many_partitions
):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'same', lpad(id, 4, '0')) AS text"
    )
    assert [
        len(shard) for shard in group_by_shard(assign_shards(docs, 5).collect())
    ] == [3_000, *[1_500] * 4]


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_sample_shards_are_optimal(spark, data_root):
    group_sizes = {}
    for _, text in sorted(read_sample_rows(f"{data_root}/sf0.01")):
        group_sizes[text] = group_sizes.get(text, 0) + len(text.encode()) + 8
    shards = group_by_shard(shard_assignments(spark, f"{data_root}/sf0.01").collect())
    assert len(shards) == 24
    assert max(
        sum(row.size for row in shard) for shard in shards
    ) == min_shard_capacity(group_sizes.values(), 24)
