"""Compute row numbers, ranks, quantiles and top-N rows without sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procedure_costs.distributed.joins import (
    balanced_join,
    ensure_size_stats,
    with_group_totals,
)
from procedure_costs.distributed.scratch import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a global, 1-based row number column ordered by `order_by`.

    `order_by` must have no ties. Rows are range-partitioned and numbered within each partition.
    Only the partition row counts are collected, to compute each partition's starting offset.
    """
    sorted_df = _sort_into_range_partitions(df, order_by)
    return sorted_df.select(_position(sorted_df).alias(output_col), *df.columns)


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_col: str,
    position_col: str,
    total_col: str,
) -> DataFrame:
    """Add a 1-based row number as `position_col` and the running total of the integer `value_col` as `total_col`.

    Ties in `order_by` are broken arbitrarily. Each range partition is summed in its own task.
    """
    sorted_df = _sort_into_range_partitions(df, order_by)
    window = (
        Window.partitionBy(_range_partition_id())
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = _sum_preceding_partitions(sorted_df, F.sum(value_col)) + F.sum(
        value_col
    ).over(window)
    return sorted_df.select(
        *df.columns,
        _position(sorted_df).alias(position_col),
        running_total.alias(total_col),
    )


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the `bounds` less than `value` using binary search. `bounds` must be in ascending order."""
    bounds_array = _bigint_array(bounds)
    strides = _bigint_array(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    ).cast("array<int>")

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def rank_descending(
    df: DataFrame, group_col: str, score_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add each row's SQL `rank()` by descending `score_col` within its non-null `group_col`."""
    numbered_df = with_row_number(
        df, [group_col, F.desc(score_col), id_col], "_position"
    )
    ties = (
        numbered_df.groupBy(group_col, score_col)
        .agg(F.min("_position").alias("_tie_start"), F.count("*").alias("_tied"))
        .filter(F.col("_tied") > 1)
    )
    joined_df = with_group_totals(
        numbered_df, group_col, _group_start=F.min("_position")
    )
    joined_df = balanced_join(
        joined_df, ensure_size_stats(ties), [group_col, score_col], "left"
    )
    rank = F.coalesce("_tie_start", "_position") - F.col("_group_start") + 1
    return joined_df.select(*df.columns, rank.alias(output_col))


def compute_exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    id_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's `row_count` and one interpolated quantile of `value_col` per probability.

    Spark's `percentile` holds all values of a group in one task's memory. This instead numbers
    the rows with a distributed sort and selects only those at the required positions.
    """
    numbered_df = with_row_number(
        df.select(group_col, value_col, id_col),
        [group_col, value_col, id_col],
        "_position",
    )
    group_ranges = numbered_df.groupBy(group_col).agg(
        F.min("_position").alias("_start"), F.count("*").alias("row_count")
    )
    offsets = {
        name: (F.col("row_count") - 1) * float(probability)
        for name, probability in probabilities.items()
    }
    positions = [
        F.col("_start") + round_fn(offset)
        for offset in offsets.values()
        for round_fn in (F.floor, F.ceil)
    ]
    positions_df = group_ranges.select(
        "_start",
        "row_count",
        F.explode(F.array_distinct(F.array(*positions))).alias("_position"),
    )

    def value_at(offset: Column) -> Column:
        return F.max(
            F.when(F.col("_position") == F.col("_start") + offset, F.col(value_col))
        )

    def interpolate_quantile(offset: Column) -> Column:
        lower = value_at(F.floor(offset))
        upper = value_at(F.ceil(offset))
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (offset - F.floor(offset))
        )

    return (
        numbered_df.join(ensure_size_stats(positions_df), "_position")
        .groupBy(group_col, "row_count")
        .agg(
            *(
                interpolate_quantile(offset).alias(name)
                for name, offset in offsets.items()
            )
        )
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `output_col`.

    Spark applies a limit on `row_number` both before and after the shuffle, so each task
    shuffles at most `n` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn(output_col, row_number)
        .filter(F.col(output_col) <= n)
        .withColumn(output_col, F.col(output_col).cast("bigint"))
    )


def _sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )


def _range_partition_id() -> Column:
    return F.shiftright("_id", _ROW_OFFSET_BITS).cast("int")


def _position(sorted_df: DataFrame) -> Column:
    return (
        _sum_preceding_partitions(sorted_df, F.count("*"))
        + F.col("_id") % (1 << _ROW_OFFSET_BITS)
        + 1
    )


def _sum_preceding_partitions(sorted_df: DataFrame, aggregate: Column) -> Column:
    """Return the sum of `aggregate` over all range partitions preceding the current row's partition."""
    partition_sums = dict(
        sorted_df.groupBy(_range_partition_id()).agg(aggregate).collect()
    )
    prefix_sums = accumulate(
        (partition_sums.get(i) or 0 for i in range(max(partition_sums, default=0))),
        initial=0,
    )
    return _bigint_array(list(prefix_sums))[_range_partition_id()]


def _bigint_array(values: Sequence[int]) -> Column:
    return F.expr(
        f"CAST(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"
    )
