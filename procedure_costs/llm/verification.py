"""Verify near-duplicate candidate groups of any size by exact similarity, in tasks of bounded size.

Each group is split into blocks, and each block is verified together with the group's pivot. This
resolves a large cluster of near duplicates in one pass. Unmatched nodes, which did not connect to
the pivot in their own block, are then compared with the other blocks, one pair of blocks per
tile. Only enough links are returned to preserve the connected components.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.distributed.joins import balanced_join, with_group_totals
from procedure_costs.distributed.scratch import materialize
from procedure_costs.llm.probminhash import (
    OverlapBounds,
    SimilarityConfig,
    probability_jaccard,
    compute_weighted_shingles,
)
from procedure_costs.llm.workers import iter_rows, slice_text_batches

# A node's role in a tile: a query, a comparison target only, or already connected to the pivot.
_SEEKING, _SOUGHT, _SETTLED = range(3)

# Per-node overhead added to the shingle count, so that blocks of very short texts are also bounded.
_NODE_LOAD = 64

# Above this many blocks of unmatched nodes, a pruning pass costs less than the tiles it can eliminate.
_UNMATCHED_BLOCKS_THRESHOLD = 8

_ROUNDING_TOLERANCE = 1e-9
_SHINGLE_FREQUENCY_SCHEMA = "shingle long, holders long, node long, weight double"


def verify_candidate_links(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, root) links connecting all verified near duplicates that share a pivot.

    `candidates` has columns (pivot, node, shingles), and `texts` has columns (node, text).
    """
    candidates = materialize(
        with_group_totals(candidates, "pivot", blocks=_block_count(config))
    )
    is_pivot = F.col("node") == F.col("pivot")
    block_ids = F.when(is_pivot, _all_block_ids("blocks")).otherwise(
        F.array(_node_block_id("blocks"))
    )
    links = _verify(
        _select_tile_assignments(
            candidates, F.lit(0), F.explode(block_ids), F.lit(_SEEKING)
        ),
        texts,
        config,
    )

    matched = links.filter(F.col("root") == F.col("pivot")).select(
        "pivot", "node", F.lit(_SETTLED).alias("role")
    )
    multi_block_members = candidates.filter((F.col("blocks") > 1) & ~is_pivot).join(
        matched, ["pivot", "node"], "left"
    )
    multi_block_members = materialize(multi_block_members.fillna({"role": _SOUGHT}))
    if not multi_block_members.filter(_is_unmatched()).isEmpty():
        assignments = _assign_cross_block_tiles(
            _with_shared_weight(multi_block_members, texts, config), config
        )
        links = links.union(_verify(assignments, texts, config))
    return links.select("node", "root")


def _with_shared_weight(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add `shared`, an upper bound on the shingle weight that a node shares with the rest of its group.

    Defaults to 1. Groups with many unmatched nodes, such as templated pages, derive it from shingle frequencies.
    """
    unmatched_block_counts = (
        members.filter(_is_unmatched())
        .groupBy("pivot")
        .agg(_block_count(config).alias("count"))
    )
    large_groups = unmatched_block_counts.filter(
        F.col("count") > _UNMATCHED_BLOCKS_THRESHOLD
    )
    if large_groups.isEmpty():
        return members.withColumn("shared", F.lit(1.0))
    large_group_members = balanced_join(
        members, large_groups, "pivot", "left_semi"
    ).select("pivot", "node")
    shared_weights = (
        texts.join(large_group_members, "node", "left_semi")
        .mapInArrow(
            lambda batches: _count_shingle_frequencies(batches, config),
            _SHINGLE_FREQUENCY_SCHEMA,
        )
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            F.min("node").alias("node"),
            F.min("weight").alias("weight"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg((1 - F.sum("weight")).alias("shared"))
    )
    return materialize(
        members.join(
            large_group_members.join(shared_weights, "node"), ["pivot", "node"], "left"
        ).fillna({"shared": 1})
    )


def _assign_cross_block_tiles(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign tiles that pair each unmatched node with every group member it could still match.

    For shared weights a and b, the similarity is at most ab / (a + b - ab). To reach the threshold
    t, both weights must be at least t, and one must be "strong": at least 2t / (1 + t).
    """
    min_similarity = config.threshold - _ROUNDING_TOLERANCE
    join_keys = ["pivot", "strong_seekers"]
    eligible = members.filter(F.col("shared") >= min_similarity)
    is_strong = F.col("shared") >= 2 * min_similarity / (1 + min_similarity)
    queries = eligible.filter(_is_unmatched()).withColumn(
        "strong_seekers", is_strong.cast("int")
    )
    targets = eligible.withColumn(
        "strong_seekers",
        F.explode(F.when(is_strong, F.lit([0, 1])).otherwise(F.lit([1]))),
    )
    row_counts, column_counts = (
        side.groupBy(join_keys).agg(_block_count(config).alias(name))
        for name, side in (("rows", queries), ("columns", targets))
    )
    grid_sizes = row_counts.join(column_counts, join_keys)
    queries, targets = (
        balanced_join(side, grid_sizes, join_keys) for side in (queries, targets)
    )

    def encode_row_id(row: Column) -> Column:
        return 2 * row + F.col("strong_seekers")

    all_row_ids = F.explode(F.transform(_all_block_ids("rows"), encode_row_id))
    query_assignments = _select_tile_assignments(
        queries,
        encode_row_id(_node_block_id("rows")),
        F.explode(_all_block_ids("columns")),
        F.lit(_SEEKING),
    )
    return query_assignments.union(
        _select_tile_assignments(
            targets, all_row_ids, _node_block_id("columns"), F.col("role")
        )
    )


def _verify(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    tile_keys = ["pivot", "row", "column"]
    tiles = (
        assignments.join(texts, "node")
        .select(*assignments.columns, "text")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
    )
    links = tiles.mapInArrow(
        lambda batches: _link_tiles(batches, config), "pivot long, node long, root long"
    )
    return materialize(links)


def _select_tile_assignments(
    members: DataFrame, row: Column, column: Column, role: Column
) -> DataFrame:
    return members.select(
        "pivot", row.alias("row"), column.alias("column"), "node", role.alias("role")
    )


def _is_unmatched() -> Column:
    return F.col("role") != _SETTLED


def _block_count(config: SimilarityConfig) -> Column:
    """Return an aggregate expression for the number of blocks a group of nodes needs."""
    return F.least(
        F.ceil(F.sum(F.col("shingles") + _NODE_LOAD) / config.block_shingles),
        F.count("*"),
    )


def _node_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _count_shingle_frequencies(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's document frequency per batch, with the first node containing it and its weight there."""
    for batch in slice_text_batches(batches):
        shingle_sets = compute_weighted_shingles(batch["text"], config.words)
        hashes, weights = map(np.concatenate, zip(*shingle_sets))
        nodes = np.repeat(
            batch["node"].to_numpy(),
            [len(shingle_set.hashes) for shingle_set in shingle_sets],
        )
        shingles, first_indices, frequencies = np.unique(
            hashes.view(np.int64), return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "shingle": shingles,
                "holders": frequencies,
                "node": nodes[first_indices],
                "weight": weights[first_indices],
            }
        )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    tiles = groupby(iter_rows(batches), itemgetter(0, 1, 2))
    links = (
        (pivot, node, root)
        for (pivot, _, _), tile_rows in tiles
        for node, root in _link_tile(pivot, [row[3:] for row in tile_rows], config)
    )
    for link_batch in batched(links, 1 << 14):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*link_batch)],
            ["pivot", "node", "root"],
        )


def _link_tile(
    pivot: int, tile_rows: list[tuple], config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Return (node, component root) for each linked node in a tile of (node, role, text). The pivot is always a root.

    The pivot is queried first. Nodes connected to it can be skipped because all unmatched nodes are queried.
    """
    nodes, roles, texts = zip(
        *sorted(tile_rows, key=lambda row: (row[0] != pivot, row[0]))
    )
    shingle_sets = compute_weighted_shingles(
        pa.array(texts, pa.large_string()), config.words
    )
    bounds = OverlapBounds(shingle_sets)
    min_similarity = config.threshold - _ROUNDING_TOLERANCE
    roots = np.where(np.array(roles) == _SETTLED, pivot, nodes)
    for query_idx, (node, role) in enumerate(zip(nodes, roles)):
        if role != _SEEKING or (roots[query_idx] == pivot and node != pivot):
            continue
        for target_idx in np.flatnonzero(
            (bounds.of(query_idx) >= min_similarity) & (roots != roots[query_idx])
        ).tolist():
            if (
                roots[target_idx] != roots[query_idx]
                and probability_jaccard(
                    shingle_sets[query_idx], shingle_sets[target_idx]
                )
                >= min_similarity
            ):
                new_root, old_root = sorted(
                    (roots[query_idx], roots[target_idx]),
                    key=lambda root: root != pivot,
                )
                roots[roots == old_root] = new_root
    return (
        (node, root)
        for node, role, root in zip(nodes, roles, roots.tolist())
        if root != node and role != _SETTLED
    )
