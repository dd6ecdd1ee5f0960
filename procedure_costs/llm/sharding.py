"""Partition a corpus into contiguous shards that minimise the largest shard size, using only DataFrame functions.

Groups are ordered and assigned cumulative end offsets. Binary search finds the minimum capacity
at which greedy packing fits within the requested shard count, and boundaries are chosen for that
capacity. The full set of offsets stays in Spark: the search runs on a bucketed summary, which is
refined only around candidate boundaries until each one is an actual group end offset.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.distributed.joins import with_group_totals
from procedure_costs.distributed.ordering import count_below, with_running_total
from procedure_costs.distributed.scratch import materialize
from procedure_costs.llm.corpus import sha256, select_texts

# Storage overhead per document, in bytes.
RECORD_OVERHEAD = 8

# Approximate number of summary buckets collected per pass. Lower values need more passes to reach the same capacity.
CELLS_PER_PASS = 1 << 14

_NEIGHBOURING_ENDS = 16


def assign_shards(
    docs: DataFrame, num_shards: int, buckets_per_pass: int = CELLS_PER_PASS
) -> DataFrame:
    """Return doc_id, size, text_crc32, `shard` and the zero-based `slot` within that shard for each row.

    Size is the text's UTF-8 byte length plus 8, with null treated as empty. Identical texts form a
    group that is never split, so an oversized group or text produces one large shard. Groups are
    ordered by minimum doc_id (nulls first, ties broken by digest), and rows within a group by
    doc_id. Duplicate rows each get a slot. Shards are empty only if there are fewer groups than
    shards. Other columns are ignored, and empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    doc_sizes = select_texts(docs).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + RECORD_OVERHEAD).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        sha256("text").alias("digest"),
    )
    grouped = with_group_totals(
        materialize(doc_sizes), "digest", first_id=F.min("doc_id")
    )
    doc_offsets = materialize(
        with_running_total(
            grouped, ["first_id", "digest", "doc_id"], "size", "position", "end"
        )
    )
    group_ends = materialize(
        doc_offsets.groupBy("digest").agg(F.max("end").alias("end")).select("end")
    )

    sharded = doc_offsets.withColumn(
        "shard",
        count_below(
            find_minimax_boundaries(group_ends, num_shards, buckets_per_pass),
            F.col("end"),
        ),
    )
    shard_starts = sharded.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    return sharded.join(F.broadcast(shard_starts), "shard").select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("position") - F.col("first_position")).alias("slot"),
    )


def find_minimax_boundaries(
    group_ends: DataFrame, num_shards: int, buckets_per_pass: int = CELLS_PER_PASS
) -> list[int]:
    """Return the end offset of every shard but the last, chosen from the distinct running totals in `end`.

    The summary allows a boundary anywhere in an unresolved range, so its minimum capacity is a
    lower bound on the true minimum. Boundaries that meet this bound without approximation are optimal.
    """
    summary = _BoundarySummary(group_ends, buckets_per_pass)
    while True:
        capacity = bisect_left(
            range(summary.total + 1),
            True,
            key=lambda candidate: _is_feasible_capacity(summary, candidate, num_shards),
        )
        summary.guessed.clear()
        boundaries = _choose_boundaries(summary, capacity, num_shards)
        if not summary.guessed:
            return boundaries
        summary.refine()


class _BoundarySummary:
    """Tracks a subset of group end offsets on the driver, and which ranges between them are unresolved."""

    def __init__(self, group_ends: DataFrame, buckets_per_pass: int):
        self._group_ends = group_ends
        self._cells_per_pass = buckets_per_pass
        self._ends: list[int] = [0]
        # Maps the first end offset in each unresolved bucket to the log2 of the bucket width.
        self._coarse: dict[int, int] = {}
        self.guessed: set[int] = set()
        self.total: int = group_ends.agg(F.max("end")).first()[0] or 0
        self._fetch(F.lit((self.total // buckets_per_pass).bit_length()))

    def at_most(self, offset: int) -> int:
        """Return the last candidate boundary at or before `offset`."""
        return self._around(offset)[0]

    def at_least(self, offset: int) -> int:
        """Return the first candidate boundary at or after `offset`."""
        return self._around(offset)[1]

    def nearest(self, offset: int) -> int:
        return min(self._around(offset), key=lambda end: abs(end - offset))

    def refine(self) -> None:
        """Subdivide buckets containing an approximate boundary, and nearby buckets it may move into next."""
        buckets_by_width = defaultdict(set)
        for index in self.guessed:
            for end in self._ends[
                max(index - _NEIGHBOURING_ENDS, 0) : index + _NEIGHBOURING_ENDS
            ]:
                if end in self._coarse:
                    bits = self._coarse.pop(end)
                    buckets_by_width[bits].add(end >> bits)
        refinement_bits = max(
            (
                self._cells_per_pass // sum(map(len, buckets_by_width.values()))
            ).bit_length()
            - 1,
            2,
        )
        cases = (
            f"WHEN shiftright(`end`, {bits}) IN ({', '.join(map(str, bucket_ids))}) THEN {max(bits - refinement_bits, 0)}"
            for bits, bucket_ids in buckets_by_width.items()
        )
        self._fetch(F.expr(f"CASE {' '.join(cases)} END"))

    def _fetch(self, bits: Column) -> None:
        """Collect each bucket's first and last end offset. `bits` is the log2 of its width, or null to skip it."""
        selected_ends = self._group_ends.withColumn("bits", bits).filter(
            F.col("bits").isNotNull()
        )
        bucket_stats = selected_ends.groupBy(
            "bits", F.expr("shiftright(`end`, bits)")
        ).agg(F.min("end"), F.max("end"), F.count("*"))
        known_ends = set(self._ends)
        for bucket_bits, _, first, last, count in bucket_stats.collect():
            known_ends.update((first, last))
            if count > 2:
                self._coarse[first] = bucket_bits
        self._ends = sorted(known_ends)

    def _around(self, offset: int) -> tuple[int, int]:
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self._ends, offset) - 1
        if self._ends[index] == offset:
            return offset, offset
        if self._ends[index] in self._coarse:
            self.guessed.add(index)
            return offset, offset
        return self._ends[index], self._ends[index + 1]


def _is_feasible_capacity(
    summary: _BoundarySummary, capacity: int, num_shards: int
) -> bool:
    """Return whether all groups fit when each shard is packed greedily up to `capacity`."""
    offset = 0
    for _ in range(num_shards):
        offset = summary.at_most(offset + capacity)
    return offset == summary.total


def _choose_boundaries(
    summary: _BoundarySummary, capacity: int, num_shards: int
) -> list[int]:
    """Choose boundaries that keep every shard within a feasible `capacity`.

    Greedy packing would leave all spare capacity in the last shards. Instead, each boundary is as
    close to an even split as possible, provided the remaining groups fit into the remaining shards
    with at least one group per shard.
    """
    lower_bounds = [summary.total]
    upper_bounds = [summary.total]
    for _ in range(num_shards - 1):
        lower_bounds.append(summary.at_least(lower_bounds[-1] - capacity))
        upper_bounds.append(summary.at_most(upper_bounds[-1] - 1))
    boundaries, start = [], 0
    for remaining in range(num_shards - 1, 0, -1):
        balanced_end = summary.nearest(
            start + (summary.total - start) // (remaining + 1)
        )
        capped_end = min(
            balanced_end, upper_bounds[remaining], summary.at_most(start + capacity)
        )
        start = max(capped_end, lower_bounds[remaining], summary.at_least(start + 1))
        boundaries.append(start)
    return boundaries
