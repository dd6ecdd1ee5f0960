"""Skew-resistant equi-joins that salt hot keys to keep tasks balanced."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.distributed.scratch import materialize

SAMPLE_FRACTION = 0.01
MAX_PUSHDOWN_VALUES = 1_000

# Each split of a hot key targets a quarter of a shuffle partition, but must be large enough
# for its size to be estimated from the sample.
_SPLITS_PER_PARTITION = 4
_MIN_SAMPLES_PER_SPLIT = 5

# The Bloom filter has one 64-bit word per few keys, up to a cap. Saturated words cause too many false positives.
_BLOOM_BITS_PER_KEY = 4
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_MAX_KEYS_PER_WORD = 32
_BLOOM_MAX_WORDS = 1 << 21


@dataclass(frozen=True)
class HotKeys:
    """The number of splits (salt values) for each hot key, indexed by key hash.

    This affects only how evenly a join's work is distributed, never its result.
    """

    pieces: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by sampling `df` in a single pass."""
        return cls.of_sample(df.select(*keys).sample(SAMPLE_FRACTION, seed=0), keys)

    @classmethod
    def of_sample(cls, sample: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Find the keys in `sample` that need multiple splits. There are always fewer than the target split count."""
        target_splits = _SPLITS_PER_PARTITION * int(
            sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counts = (
            sample.select(F.xxhash64(*keys).alias("digest")).rollup("digest").count()
        )
        frequent_keys = counts.filter(F.col("count") > _MIN_SAMPLES_PER_SPLIT).orderBy(
            F.desc("count")
        )
        top_counts = dict(frequent_keys.limit(target_splits + 1).collect())
        split_size = max(
            top_counts.pop(None, 0) / target_splits, _MIN_SAMPLES_PER_SPLIT
        )
        return cls(
            {
                digest: math.ceil(count / split_size)
                for digest, count in top_counts.items()
                if count > split_size
            }
        )

    @classmethod
    def with_row_count(cls, df: DataFrame, key: str) -> tuple["HotKeys", int]:
        """Return the hot non-null values of `key` and the exact row count of `df`, computed in a single pass."""
        target_splits = _SPLITS_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        is_sampled = (F.rand(0) < SAMPLE_FRACTION) & F.isnotnull(key)
        counts = (
            df.select(F.when(is_sampled, F.xxhash64(key)).alias("digest"))
            .rollup("digest")
            .count()
        )
        # Two counts have a null digest: the rollup's grand total, which is the largest, and the unsampled row count.
        top_counts = counts.orderBy(F.desc("count")).take(target_splits + 2)
        row_count = top_counts[0]["count"] if top_counts else 0
        split_size = max(
            row_count * SAMPLE_FRACTION / target_splits, _MIN_SAMPLES_PER_SPLIT
        )
        hot_counts = {
            digest: count
            for digest, count in top_counts
            if digest is not None and count > split_size
        }
        return (
            cls(
                {
                    digest: math.ceil(count / split_size)
                    for digest, count in hot_counts.items()
                }
            ),
            row_count,
        )

    def piece_count(self, keys: Sequence[str]) -> Column:
        digest_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        in_list_sql = ", ".join(f"{digest}L" for digest in self.pieces)
        map_entries_sql = ", ".join(
            f"{digest}L, {count}" for digest, count in self.pieces.items()
        )
        return F.expr(
            f"IF({digest_sql} IN ({in_list_sql}), map({map_entries_sql})[{digest_sql}], 1)"
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def ensure_size_stats(df: DataFrame) -> DataFrame:
    """Materialize `df` to get accurate size statistics, unless it can already be broadcast.

    The planner assumes an aggregate of a large table is also large. Materializing the aggregate
    exposes its actual size, so joining it back can avoid shuffling the large table.
    """
    return df if fits_broadcast(df) else materialize(df)


def materialize_sample(df: DataFrame) -> DataFrame:
    """Materialize a sample for `HotKeys.of_sample`, so it can be reused without rescanning `df`."""
    return materialize(df.sample(SAMPLE_FRACTION, seed=0))


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
    hot_keys: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Compute `left.join(right, on, how)` without sending a hot key to a single task.

    A side within the broadcast threshold is broadcast. Otherwise, each hot key in `left`
    is salted and the matching rows of `right` are replicated for every salt value. Set
    `many_to_many` to salt both sides when `right` can also be skewed.

    Detecting hot keys requires a scan of `left`. If that is expensive, or the same keys are
    joined repeatedly, pass `hot_keys`, which is called only if neither side is broadcast.

    Adaptive query execution (AQE) alone is not enough: it does not split a join that reads
    directly from an aggregate, or one with balanced inputs but skewed output.
    """
    if how not in (
        ("inner",) if many_to_many else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(
            f"A {how} join would repeat the rows that are copied to each piece"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if left.select(keys).dtypes != right.select(keys).dtypes:
        raise TypeError(
            f"The join columns {keys} must have the same types on both sides"
        )
    if fits_broadcast(right):
        return left.join(F.broadcast(right), keys, how)
    if left.isStreaming:
        return left.join(right, keys, how)
    if how == "inner" and fits_broadcast(left):
        return F.broadcast(left).join(right, keys)

    left_hot_keys = hot_keys() if hot_keys else HotKeys.of(left, keys)
    right_hot_keys = HotKeys.of(right, keys) if many_to_many else HotKeys({})
    salt_cols = []
    if left_hot_keys.pieces:
        salt_cols.append("_left_piece")
        left, right = _split(
            left, right, left_hot_keys.piece_count(keys), salt_cols[-1]
        )
    if right_hot_keys.pieces:
        salt_cols.append("_right_piece")
        right, left = _split(
            right, left, right_hot_keys.piece_count(keys), salt_cols[-1]
        )
    return left.join(right, keys + salt_cols, how).drop(*salt_cols)


def enrich_with_details(df: DataFrame, details_df: DataFrame, on: str) -> DataFrame:
    """Join the materialized `df` to `details_df`, which has few rows per key, for use in further joins.

    A large `df` is not rewritten if `details_df` can be broadcast on each scan. Otherwise the result goes
    through `ensure_size_stats`, so no shuffle is repeated and a small result can itself be broadcast.
    """
    joined_df = balanced_join(df, details_df, on)
    return (
        joined_df
        if fits_broadcast(details_df) and not fits_broadcast(df)
        else ensure_size_stats(joined_df)
    )


def prefilter_by_values(df: DataFrame, key_col: str, keys_df: DataFrame) -> DataFrame:
    """Prefilter `df` for a join, keeping at least the rows whose non-null `key_col` occurs in `keys_df`.

    A short value list is pushed down to the scan, skipping most of a table sorted by `key_col`.
    A long list would match most pages anyway, so `df` is then returned unfiltered.
    """
    values = [
        value
        for (value,) in keys_df.select(key_col)
        .dropna()
        .distinct()
        .take(MAX_PUSHDOWN_VALUES + 1)
    ]
    return (
        df
        if len(values) > MAX_PUSHDOWN_VALUES
        else df.filter(F.col(key_col).isin(values))
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `keys` may occur in the materialized `keys_df` and rows that cannot match.

    A broadcast Bloom filter of bounded size splits the rows map-side, so a join only has to
    shuffle the candidates. Rows with equal keys stay together. All rows are candidates if the
    keys can be broadcast directly, differ in type, or exceed the filter's capacity.
    """
    keys_df = keys_df.select(*keys)
    if fits_broadcast(keys_df) or df.select(*keys).dtypes != keys_df.dtypes:
        return df, df.limit(0)
    num_keys = keys_df.count()
    if num_keys > _BLOOM_MAX_KEYS_PER_WORD * _BLOOM_MAX_WORDS:
        return df, df.limit(0)
    digest = F.xxhash64(*keys)
    word_index = F.pmod(
        F.shiftright(digest, 6 * _BLOOM_BITS_PER_KEY),
        min(num_keys // _BLOOM_KEYS_PER_WORD + 1, _BLOOM_MAX_WORDS),
    )
    bit_offsets = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def bloom_filter_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Run `balanced_join` with a selective, materialized `right`. Rows the Bloom filter rejects are not shuffled."""
    candidates_df, unmatched_df = split_by_bloom_filter(left, right, keys)
    joined_df = balanced_join(
        candidates_df,
        right,
        keys,
        how,
        hot_keys=hot_keys or (lambda: HotKeys.of(left, keys)),
    )
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def with_group_totals(df: DataFrame, group_col: str, **aggregates: Column) -> DataFrame:
    """Add aggregates per non-null `group_col`, like a window function but without sending a group to one task."""
    totals_df = df.groupBy(group_col).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return balanced_join(df, ensure_size_stats(totals_df), group_col)


def _split(
    skewed_df: DataFrame, other_df: DataFrame, num_splits: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt `skewed_df` and replicate the matching rows of `other_df` for every salt value.

    The salt is derived from a row's position in its partition, so identical rows are spread out too.
    Hot-key rows are first sorted by a hash of their values, so a retried task assigns the same salts.
    """
    sorted_df = skewed_df.sortWithinPartitions(
        F.when(num_splits > 1, F.xxhash64(*skewed_df.columns))
    )
    return (
        sorted_df.withColumn(
            salt_col, F.pmod(F.hash(F.monotonically_increasing_id()), num_splits)
        ),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_splits - 1))),
    )
