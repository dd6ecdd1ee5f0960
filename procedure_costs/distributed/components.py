"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
Each iteration merges every node into its neighbour with the smallest hash. This shrinks the
graph by a constant factor regardless of topology, so even a long chain takes O(log n)
iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.distributed.joins import balanced_join
from procedure_costs.distributed.scratch import materialize

# Contraction stops once at most this many edges (1.6 MB) remain; a single task processes the rest.
MAX_SINGLE_TASK_EDGES = 100_000


def with_component(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    max_final_edges: int = MAX_SINGLE_TASK_EDGES,
) -> DataFrame:
    """Add a `component` column identifying the connected component of each row's `node_col`.

    `edges` has two bigint node ID columns and is undirected. Duplicate edges and self-loops are allowed.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    contractions = []
    while edges.count() > max_final_edges:
        contraction = materialize(
            _label_by_min_hash_neighbour(edges, seed=len(contractions))
        )
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", contraction), "b", contraction)
        )
        contractions.append(contraction)

    labels = materialize(
        edges.coalesce(1).mapInArrow(_label_small_graph, "node bigint, label bigint")
    )
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "label", labels))
    return _relabel(df.withColumn("component", F.col(node_col)), "component", labels)


def build_star_edges(
    members: DataFrame, group_cols: list[str], node_col: str
) -> DataFrame:
    """Connect each node to its group's smallest node, producing one edge per member rather than per pair."""
    centres = (
        members.groupBy(group_cols)
        .agg(F.min(node_col).alias("_centre"), F.max(node_col).alias("_last"))
        .filter(F.col("_centre") != F.col("_last"))
        .drop("_last")
    )
    return balanced_join(
        members.select(*group_cols, node_col), materialize(centres), group_cols
    ).select(node_col, "_centre")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _label_by_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = F.array("a", "b")
    neighbours = edges.withColumn("node", F.explode(endpoints)).withColumn(
        "neighbour", F.explode(endpoints)
    )
    return neighbours.groupBy("node").agg(
        F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour")).alias("label")
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the node IDs in `node_col` with their labels. Unlabelled nodes keep their ID."""
    labelled_df = balanced_join(df, labels.toDF(node_col, "_label"), node_col, "left")
    return labelled_df.withColumn(node_col, F.coalesce("_label", node_col)).select(
        df.columns
    )


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node ID in its component, using hooking and pointer jumping."""
    edges = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pa.record_batch({"node": nodes, "label": nodes[root]})
