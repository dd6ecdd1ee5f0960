"""Exact distance-based spatial joins that avoid all-pairs comparison within a neighbourhood.

Target rows have a `point` column and query rows have an `origin` column, both built by
`functions.geo.point`. A search starts on a coarse grid and compares cell bounding boxes rather
than individual points. Cells that cannot be accepted or pruned by their boxes are subdivided and
compared again, until the number of candidate pairs is linear in the input. Exact distances are
computed only for those pairs, so a dense cluster costs a few more passes instead of a quadratic join.

Inputs are read several times and should be materialized.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procedure_costs.distributed.joins import balanced_join, enrich_with_details
from procedure_costs.distributed.scratch import materialize
from procedure_costs.functions import geo

# Subdivision stops once at most this many candidate pairs remain per input point, or the cells are
# a millimetre wide. Neither limit affects results: every remaining pair gets an exact distance check.
PAIRS_PER_POINT = 32
_MIN_CELL_EDGE_KM = 1e-6

_SUBDIVISIONS_PER_EDGE = 4
_BITS_PER_AXIS = 21
_NODE_PAIR = ["node_a", "node_b"]


def search_within_radius(
    origins: DataFrame,
    points: DataFrame,
    join_key: str,
    radius_km: float,
    pairs_per_point: float = PAIRS_PER_POINT,
    sites: DataFrame | None = None,
) -> tuple[dict[float, DataFrame], DataFrame]:
    """Match each origin, exactly once, to every point within `radius_km` that shares its `join_key`.

    Returns a tuple. The first item maps a grid edge length to origins paired with each `cell` whose
    points are all within the radius. The second pairs origins with the remaining points, near the boundary.

    Cells are selected once per position, across all `join_key` values. If `points` share only a few
    locations, pass `sites` with each location's `point` and row `count` to search those instead.
    """
    origin_counts = materialize(origins.groupBy("origin").count())
    if sites is None:
        sites = points.select("point", F.lit(1).alias("count"))

    def join_origins(cells: DataFrame) -> DataFrame:
        return enrich_with_details(origins, cells.select("origin", "cell"), "origin")

    max_pairs = pairs_per_point * _sum_column(
        origin_counts.select("count").union(sites.select("count")), "count"
    )
    origin_box = geo.point_box(F.col("origin"))
    box = F.col("box")
    edge_km = _search_cell_edge_km(radius_km)
    max_chord_km = geo.chord_km(radius_km)
    candidates = _find_candidate_cells(origin_counts, sites, radius_km)
    contained_by_edge = {}
    while True:
        boxes = balanced_join(candidates, _subdivide_cells(sites, edge_km), "cell")
        boxes = boxes.withColumn("pairs", F.col("count") * F.col("points"))
        # Each origin is replicated per candidate cell, so the coarsest grid within the pair limit is the cheapest.
        if _sum_column(boxes, "pairs") <= max_pairs:
            return contained_by_edge, _measure(
                join_origins(candidates), points, join_key, edge_km, radius_km
            )
        is_contained = (geo.chord_upper_bound(origin_box, box) <= max_chord_km).alias(
            "inside"
        )
        in_range = boxes.filter(geo.chord_lower_bound(origin_box, box) <= max_chord_km)
        in_range = materialize(
            in_range.select(
                *origin_counts.columns,
                F.col("part").alias("cell"),
                "pairs",
                is_contained,
            )
        )
        edge_km /= _SUBDIVISIONS_PER_EDGE
        if _sum_column(in_range, "pairs") <= max_pairs or edge_km < _MIN_CELL_EDGE_KM:
            return contained_by_edge, _measure(
                join_origins(in_range), points, join_key, edge_km, radius_km
            )
        contained_by_edge[edge_km] = join_origins(in_range.filter("inside"))
        candidates = in_range.filter("NOT inside").drop("pairs", "inside")


def find_nearest_candidates(
    origins: DataFrame,
    key_columns: Sequence[str],
    points: DataFrame,
    join_key: str,
    radius_km: float,
    k: int,
    pairs_per_point: float = PAIRS_PER_POINT,
) -> DataFrame:
    """Pair each origin with a small superset of its `k` nearest points within `radius_km`, including ties.

    `key_columns` uniquely identify an origin.
    """
    max_pairs = pairs_per_point * (origins.count() + points.count())
    edge_km = _search_cell_edge_km(radius_km)
    candidates = _find_candidate_cells(origins, points, radius_km)
    while True:
        boxes = balanced_join(
            candidates, _subdivide_cells(points, edge_km, join_key), [join_key, "cell"]
        )
        remaining = _prune_candidate_boxes(boxes, key_columns, radius_km, k)
        remaining = materialize(
            remaining.select(*origins.columns, F.col("part").alias("cell"), "points")
        )
        candidates = remaining.drop("points")
        edge_km = edge_km / _SUBDIVISIONS_PER_EDGE
        if _sum_column(remaining, "points") <= max_pairs or edge_km < _MIN_CELL_EDGE_KM:
            return _measure(candidates, points, join_key, edge_km, radius_km)


def link_cell_id(position: Column, link_km: float) -> Column:
    """Return a position's cell ID on a grid where all points in a cell are within `link_km` of each other."""
    edge_km = _link_cell_edge_km(link_km)
    if edge_km * 2 ** (_BITS_PER_AXIS - 2) < geo.EARTH_RADIUS_KM:
        raise ValueError(
            f"A link of {link_km} km is too short for the grid's cell numbers"
        )
    cell = geo.grid_cell(position, edge_km)
    return sum(
        cell[axis] * (1 << axis_index * _BITS_PER_AXIS)
        for axis_index, axis in enumerate("xyz")
    )


def find_linked_cells(
    points: DataFrame, link_km: float, pairs_per_point: float = PAIRS_PER_POINT
) -> DataFrame:
    """Return the `link_cell_id` pairs where a point in one cell is within `link_km` of a point in the other."""
    max_pairs = pairs_per_point * points.count()
    edge_km = _link_cell_edge_km(link_km)
    pairs = _find_neighbouring_boxes(points, link_km)
    links = []
    while True:
        classified = materialize(_classify_box_pairs(pairs, geo.chord_km(link_km)))
        links.append(classified.filter("linked").select(_NODE_PAIR).distinct())
        unresolved = classified.filter(~F.col("linked")).join(
            links[-1], _NODE_PAIR, "left_anti"
        )
        if _sum_column(unresolved, "pairs") <= max_pairs or edge_km < _MIN_CELL_EDGE_KM:
            break
        pairs = _join_cell_contents(
            unresolved, materialize(_subdivide_cells(points, edge_km))
        )
        edge_km /= _SUBDIVISIONS_PER_EDGE

    pairs = _join_cell_contents(unresolved, _with_cell(points, edge_km))
    links.append(
        pairs.filter(
            geo.distance_km(F.col("point_a"), F.col("point_b")) <= link_km
        ).select(_NODE_PAIR)
    )
    return reduce(DataFrame.union, links)


def _search_cell_edge_km(radius_km: float) -> float:
    return 2 * (geo.chord_km(radius_km) + geo.TOLERANCE_KM)


def _link_cell_edge_km(link_km: float) -> float:
    return (geo.chord_km(link_km) - geo.TOLERANCE_KM) / math.sqrt(3)


def _sum_column(df: DataFrame, column: str) -> float:
    return df.agg(F.sum(column)).first()[0] or 0


def _with_cell(points: DataFrame, edge_km: float) -> DataFrame:
    return points.withColumn("cell", geo.grid_cell(F.col("point"), edge_km))


def _find_candidate_cells(
    origins: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Pair each origin with the neighbouring cells that may contain a point within `radius_km`.

    The result is materialized because the planner's size estimates miss the row fan-out.
    """
    edge_km = _search_cell_edge_km(radius_km)
    origin = F.col("origin")
    occupied = materialize(
        _compute_bounding_boxes(points, edge_km).select(
            F.col("part").alias("cell"), "box"
        )
    )
    neighbours = balanced_join(
        origins.withColumn("cell", F.explode(geo.neighbouring_cells(origin, edge_km))),
        occupied,
        "cell",
    )
    in_range = neighbours.filter(
        geo.chord_lower_bound(geo.point_box(origin), F.col("box"))
        <= geo.chord_km(radius_km)
    )
    return materialize(in_range.select(*origins.columns, "cell"))


def _measure(
    candidates: DataFrame,
    points: DataFrame,
    join_key: str,
    edge_km: float,
    radius_km: float,
) -> DataFrame:
    return (
        balanced_join(
            _with_cell(points, edge_km),
            candidates,
            [join_key, "cell"],
            many_to_many=True,
        )
        .withColumn("distance_km", geo.distance_km(F.col("origin"), F.col("point")))
        .filter(F.col("distance_km") <= radius_km)
    )


def _compute_bounding_boxes(
    points: DataFrame, edge_km: float, *group_columns: Column | str
) -> DataFrame:
    """Compute the point count (`points`) and bounding `box` per group and non-empty cell (`part`)."""
    point = F.col("point")
    grouped = points.groupBy(
        *group_columns, geo.grid_cell(point, edge_km).alias("part")
    )
    return grouped.agg(
        F.count("*").alias("points"), geo.bounding_box(point).alias("box")
    )


def _subdivide_cells(
    points: DataFrame, edge_km: float, *group_columns: str
) -> DataFrame:
    return _compute_bounding_boxes(
        _with_cell(points, edge_km),
        edge_km / _SUBDIVISIONS_PER_EDGE,
        *group_columns,
        "cell",
    )


def _prune_candidate_boxes(
    boxes: DataFrame, key_columns: Sequence[str], radius_km: float, k: int
) -> DataFrame:
    """For each origin, drop boxes that are entirely outside the radius or farther than `k` other points."""
    origin_box = geo.point_box(F.col("origin"))
    box = F.col("box")
    origin_window = Window.partitionBy(*key_columns)
    cumulative_points = F.sum("points").over(origin_window.orderBy("farthest"))
    return (
        boxes.withColumns(
            {
                "nearest": geo.chord_lower_bound(origin_box, box),
                "farthest": geo.chord_upper_bound(origin_box, box),
            }
        )
        .filter(F.col("nearest") <= geo.chord_km(radius_km))
        .withColumn(
            "enough_at",
            F.when(cumulative_points >= k, F.col("farthest")).otherwise(math.inf),
        )
        .withColumn("horizon", F.min("enough_at").over(origin_window))
        .filter(F.col("nearest") <= F.col("horizon"))
    )


def _find_neighbouring_boxes(points: DataFrame, link_km: float) -> DataFrame:
    """Pair the bounding boxes of cells that may be linked. Each join block holds at most a few hundred cells."""
    edge_km = _link_cell_edge_km(link_km)
    cells = _compute_bounding_boxes(
        points, edge_km, link_cell_id(F.col("point"), link_km).alias("node")
    )
    block_edge_km = _search_cell_edge_km(link_km) + 2 * edge_km
    corner = F.col("box.low")
    replicated_cells = materialize(
        cells.withColumn(
            "block", F.explode(geo.neighbouring_cells(corner, block_edge_km))
        )
    )
    cells_with_block = cells.withColumn("block", geo.grid_cell(corner, block_edge_km))
    join_condition = (F.col("block_a") == F.col("block_b")) & (
        F.col("node_a") < F.col("node_b")
    )
    return _suffix_columns(replicated_cells, "a").join(
        _suffix_columns(cells_with_block, "b"), join_condition
    )


def _classify_box_pairs(pairs: DataFrame, max_chord_km: float) -> DataFrame:
    """Drop box pairs that are entirely out of range, and flag those entirely in range as `linked`."""
    boxes = F.col("box_a"), F.col("box_b")
    return pairs.filter(geo.chord_lower_bound(*boxes) <= max_chord_km).select(
        *_NODE_PAIR,
        F.col("part_a").alias("cell_a"),
        F.col("part_b").alias("cell_b"),
        (F.col("points_a").cast("double") * F.col("points_b")).alias("pairs"),
        (geo.chord_upper_bound(*boxes) <= max_chord_km).alias("linked"),
    )


def _join_cell_contents(cell_pairs: DataFrame, contents: DataFrame) -> DataFrame:
    joined_a = balanced_join(
        cell_pairs, _suffix_columns(contents, "a"), "cell_a", many_to_many=True
    )
    return balanced_join(
        joined_a, _suffix_columns(contents, "b"), "cell_b", many_to_many=True
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
