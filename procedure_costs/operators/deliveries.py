"""Incremental claim deliveries: find the rows they replace and the prices they affect.

Stored claims record their source file in `delivery_file`, which is null for rows from the
initial load. File names sort in delivery order.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procedure_costs.columns import (
    CLAIM_KEY,
    CODE,
    NPI,
    SOURCE_ORDER,
    PRICE_KEY,
    PROVIDER_COUNT,
    STREET,
    ZIP,
)
from procedure_costs.distributed.joins import (
    MAX_PUSHDOWN_VALUES,
    HotKeys,
    fits_broadcast,
    ensure_size_stats,
    prefilter_by_values,
    split_by_bloom_filter,
    bloom_filter_join,
)
from procedure_costs.distributed.scratch import materialize
from procedure_costs.functions.text import pad_zip, strip_white_space_fast
from procedure_costs.operators.cleaning import clean_claims
from procedure_costs.operators.pricing import (
    aggregate_prices,
    detect_price_changes,
    aggregate_large_claims_table,
)

DELIVERY_FILE = "delivery_file"


def to_stored_claims(claims: DataFrame) -> DataFrame:
    """Add a null `delivery_file` for the initial load of the stored claims table."""
    return claims.withColumn(DELIVERY_FILE, F.lit(None).cast("string"))


def is_delivered() -> Column:
    return F.col(DELIVERY_FILE).isNotNull()


def is_missing_key() -> Column:
    """Check whether a delivered claim cannot be matched because its provider or code is null."""
    return F.col(NPI).isNull() | F.col(CODE).isNull()


def get_latest_delivered_claims(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the delivered claims to upsert: all rows from the latest file for each provider and code.

    This is a single-pass equivalent of applying the files sequentially. Stored rows from the same
    or a later file take precedence over late-arriving or redelivered rows. Only rows whose key
    appears in multiple files are joined.
    """
    incoming = (
        delivered.filter(~is_missing_key())
        .withColumnRenamed("file_name", DELIVERY_FILE)
        .select(stored.columns)
    )
    versions = incoming.select(
        *CLAIM_KEY, DELIVERY_FILE, F.lit(False).alias("stored")
    ).union(
        stored.filter(is_delivered()).select(*CLAIM_KEY, DELIVERY_FILE, F.lit(True))
    )
    version = F.struct(DELIVERY_FILE, "stored")
    latest = F.col("latest")
    conflicting_keys = (
        versions.groupBy(*CLAIM_KEY)
        .agg(F.min(version).alias("earliest"), F.max(version).alias("latest"))
        .filter(F.col("earliest") != latest)
        .drop("earliest")
    )
    is_latest = latest.isNull() | (
        ~latest["stored"] & (latest[DELIVERY_FILE] == F.col(DELIVERY_FILE))
    )
    return (
        bloom_filter_join(
            incoming, ensure_size_stats(conflicting_keys), CLAIM_KEY, "left"
        )
        .filter(is_latest)
        .select(stored.columns)
    )


def find_affected_groups(
    stored: DataFrame,
    incoming: DataFrame,
    hot_keys: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Return the distinct (street, code) keys of incoming claims and the claims they replace.

    `hot_keys` supplies the skewed (provider, code) keys, which avoids an extra scan of `stored`.
    """
    candidates = prefilter_by_values(stored, NPI, incoming).select(NPI, *PRICE_KEY)
    replaced = bloom_filter_join(
        candidates, _distinct_claim_keys(incoming), CLAIM_KEY, "left_semi", hot_keys
    )
    return materialize(
        replaced.select(*PRICE_KEY)
        .union(incoming.select(*PRICE_KEY))
        .dropna()
        .distinct()
    )


def build_practice_index(claims: DataFrame) -> DataFrame:
    """Build an index of distinct (street, normalized ZIP, NPI) rows for locating a street's claims and prices."""
    return claims.select(
        STREET, pad_zip(strip_white_space_fast(ZIP)).alias(ZIP), NPI
    ).distinct()


def exceeds_pruning_limits(claims: DataFrame) -> bool:
    """Check whether the distinct provider and ZIP counts both exceed the `prefilter_by_values` pushdown limit."""
    counts = claims.agg(
        F.approx_count_distinct(NPI),
        F.approx_count_distinct(pad_zip(strip_white_space_fast(ZIP))),
    ).first()
    return min(counts) > MAX_PUSHDOWN_VALUES


def filter_by_groups(
    df: DataFrame, groups: DataFrame, hot_keys: Callable[[], HotKeys] | None = None
) -> DataFrame:
    """Filter claims or prices to the (street, code) keys in `groups`."""
    return bloom_filter_join(df, groups, PRICE_KEY, "left_semi", hot_keys)


def price_stored_claims(
    stored: DataFrame, code_list: DataFrame, **cleaning
) -> DataFrame:
    """Aggregate stored claims into price rows, ordering delivered claims after the initial load."""
    return aggregate_prices(
        clean_claims(stored, code_list, **cleaning), order=_claim_order()
    )


def price_groups(
    stored: DataFrame,
    groups: DataFrame,
    code_list: DataFrame,
    hot_streets: Callable[[], HotKeys] | None = None,
    **cleaning,
) -> DataFrame:
    """Compute `price_stored_claims` for only the (street, code) keys in `groups`.

    If `groups` is too large to broadcast, claims are prefiltered with a Bloom filter and the prices
    are semi-joined to remove false positives, so claims are never shuffled just for filtering.
    In that case, passing `hot_streets` aggregates them with `aggregate_large_claims_table`.
    """
    if fits_broadcast(groups):
        return price_stored_claims(
            filter_by_groups(stored, groups), code_list, **cleaning
        )
    candidates, _ = split_by_bloom_filter(stored, groups, PRICE_KEY)
    if hot_streets:
        prices = aggregate_large_claims_table(
            clean_claims(candidates, code_list, **cleaning),
            "street",
            _claim_order(),
            hot_streets,
        )
    else:
        prices = price_stored_claims(candidates, code_list, **cleaning)
    return prices.join(groups, list(PRICE_KEY), "left_semi")


def build_price_changeset(old_prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Diff the old and new prices, marking each changed row as `inserted`, `updated` or `deleted`."""
    value_columns = [name for name in new_prices.columns if name not in PRICE_KEY]
    is_unchanged = reduce(
        and_, (F.col(name).eqNullSafe(F.col("old")[name]) for name in value_columns)
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col(PROVIDER_COUNT).isNull(), "deleted")
        .when(~is_unchanged, "updated")
    )
    return (
        new_prices.join(
            old_prices.select(*PRICE_KEY, F.struct(*value_columns).alias("old")),
            list(PRICE_KEY),
            "full",
        )
        .select(*new_prices.columns, change_type.alias("edit"))
        .filter(F.col("edit").isNotNull())
    )


def preview_price_changes(
    stored: DataFrame, delivered: DataFrame, code_list: DataFrame
) -> DataFrame:
    """Return the price changes that applying the deliveries would cause. Only affected groups are priced."""
    incoming = materialize(get_latest_delivered_claims(stored, delivered))
    groups = find_affected_groups(stored, incoming)
    updated = bloom_filter_join(
        stored, _distinct_claim_keys(incoming), CLAIM_KEY, "left_anti"
    ).unionByName(incoming)
    return detect_price_changes(
        *(price_groups(claims, groups, code_list) for claims in (stored, updated))
    )


def summarize_file_changes(stored: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Count each file's inserted, replaced and later superseded rows if files were applied in name order.

    Rows are pre-aggregated by key and file, so each window partition holds one row per file.
    """
    is_loaded = F.col("outcome") == "loaded"
    delivered = parsed_lines.filter(is_loaded).select(*CLAIM_KEY, "file_name")
    all_keys = delivered.unionByName(
        stored.select(*CLAIM_KEY), allowMissingColumns=True
    ).filter(~is_missing_key())
    delivery_window = Window.partitionBy(*CLAIM_KEY).orderBy("file_name")
    row_count = F.col("count")
    key_counts = all_keys.groupBy(*CLAIM_KEY, "file_name").count()
    key_counts = key_counts.withColumns(
        {
            "before": F.lag(row_count).over(delivery_window),
            "after": F.lead(row_count).over(delivery_window),
        }
    )
    change_counts = key_counts.groupBy("file_name").agg(
        F.sum(F.when(F.isnull("before"), row_count)).alias("inserted_rows"),
        F.sum(F.when(F.isnotnull("before"), row_count)).alias("replacing_rows"),
        F.sum("before").alias("replaced_rows"),
        F.sum(F.when(F.isnotnull("after"), row_count)).alias("lost_rows"),
        F.sum(F.when(F.isnull("after"), row_count)).alias("surviving_rows"),
    )
    load_counts = parsed_lines.groupBy("file_name").agg(
        F.count_if(F.col("outcome") == "rejected").alias("rejected_lines"),
        F.count_if(is_loaded).alias("loaded_rows"),
        F.count_if(is_loaded & is_missing_key()).alias("keyless_rows"),
    )
    return load_counts.join(change_counts, "file_name", "left").fillna(0)


def _claim_order() -> tuple[Column, str]:
    return is_delivered(), SOURCE_ORDER


def _distinct_claim_keys(claims: DataFrame) -> DataFrame:
    return ensure_size_stats(claims.select(*CLAIM_KEY).distinct())
