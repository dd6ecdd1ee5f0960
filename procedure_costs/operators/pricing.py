"""Average prices over cleaned claims.

Distinct providers are counted in two stages: by group and provider, then by group, with partial
aggregation before each shuffle. Spark plans `count_distinct` the same way. This distributes a
skewed group by provider, so no task holds all of a group's providers in memory.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procedure_costs.columns import (
    AMOUNT_COLUMNS,
    CITY,
    CODE,
    NAME,
    NPI,
    SOURCE_ORDER,
    PRICE_KEY,
    PROVIDER_COUNT,
    SERVICES,
    ESTIMATED_PAYMENT,
    STATE,
    STREET,
    ZIP,
)
from procedure_costs.distributed.joins import (
    HotKeys,
    balanced_join,
    fits_broadcast,
    ensure_size_stats,
)
from procedure_costs.distributed.ordering import with_row_number
from procedure_costs.operators.cleaning import clean_claims, deduplicate_code_list

# Minimum number of providers for a price to be considered reliable.
MIN_PROVIDER_COUNT = 3

PLACE_COLUMNS = (STREET, ZIP, CITY, STATE, NAME)

Grain = Literal["street", "zip"]
_GRAIN_COLUMNS = {"street": STREET, "zip": ZIP}


def mean_amounts() -> list[Column]:
    """Return aggregate expressions for the unweighted mean of each of the four amount columns."""
    return [F.avg(amount).alias(amount) for amount in AMOUNT_COLUMNS]


def provider_count() -> Column:
    """Return an aggregate expression for the exact number of distinct providers."""
    return F.count_distinct(NPI).alias(PROVIDER_COUNT)


def aggregate_prices(
    cleaned_claims: DataFrame,
    grain: Grain = "street",
    order: Sequence[Column | str] = (SOURCE_ORDER,),
    *,
    by_place: bool = False
) -> DataFrame:
    """Build the price table, with one row per location (street or ZIP) and code.

    The name and remaining address columns come from the group's first claim by `order`, which
    must have no ties. Identical street lines in different cities form one group. Set `by_place`
    if the claims are already partitioned by the grain column.
    """
    grain_col = _GRAIN_COLUMNS[grain]
    detail_cols = [name for name in PLACE_COLUMNS if name != grain_col]
    # Both aggregations are sort-based. With no shuffle between them, they share one sort if NPI is last in the key.
    # Otherwise NPI goes first, because claim files are already sorted by provider.
    group_key = (grain_col, CODE, NPI) if by_place else (NPI, grain_col, CODE)
    per_provider = cleaned_claims.groupBy(*group_key).agg(
        F.count("*").alias("claims"),
        *(F.sum(amount).alias(amount) for amount in AMOUNT_COLUMNS),
        F.min(F.struct(*order, *detail_cols)).alias("first"),
    )
    return per_provider.groupBy(grain_col, CODE).agg(
        *((F.sum(amount) / F.sum("claims")).alias(amount) for amount in AMOUNT_COLUMNS),
        F.count("*").alias(PROVIDER_COUNT),
        *(F.min("first")[name].alias(name) for name in detail_cols),
    )


def aggregate_large_claims_table(
    cleaned_claims: DataFrame,
    grain: Grain = "street",
    order: Sequence[Column | str] = (SOURCE_ORDER,),
    hot_places: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Run `aggregate_prices` on a large claims table, trading extra scans for less shuffling.

    A provider rarely has the same code twice, so pre-aggregating by provider sends nearly every claim through
    a second shuffle. Only hot keys take that path; other claims are repartitioned by location once and aggregated.
    Detecting hot keys takes an extra pass over `cleaned_claims`, unless `hot_places` supplies them.
    """
    if fits_broadcast(cleaned_claims):
        return aggregate_prices(cleaned_claims, grain, order)
    grain_col = _GRAIN_COLUMNS[grain]
    hot_keys = hot_places() if hot_places else HotKeys.of(cleaned_claims, [grain_col])
    is_hot = hot_keys.piece_count([grain_col]) > 1 if hot_keys.pieces else F.lit(False)
    regular_claims = cleaned_claims.filter(~is_hot).repartition(grain_col)
    skewed_claims = cleaned_claims.filter(is_hot)
    return aggregate_prices(regular_claims, grain, order, by_place=True).union(
        aggregate_prices(skewed_claims, grain, order)
    )


def aggregate_street_prices(
    cleaned_claims: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Build the price table with `extra_aggs` in place of the provider count.

    This takes one shuffle instead of two, and Spark prunes columns that are unused downstream.
    """
    first_claim_aggs = (
        F.min_by(name, SOURCE_ORDER).alias(name)
        for name in PLACE_COLUMNS
        if name != STREET
    )
    return cleaned_claims.groupBy(*PRICE_KEY).agg(
        *mean_amounts(), *extra_aggs, *first_claim_aggs
    )


def aggregate_prices_by_address(
    cleaned_claims: DataFrame, spellings: DataFrame
) -> DataFrame:
    """Aggregate prices by ZIP, canonical street and code, using `spellings` from `unify_street_spellings`.

    Unlike the price table, this neither splits an address across spelling variants nor merges
    cities that share a street line.
    """
    return (
        balanced_join(
            cleaned_claims.select(SOURCE_ORDER, NPI, ZIP, *PRICE_KEY, *AMOUNT_COLUMNS),
            ensure_size_stats(spellings),
            [ZIP, STREET],
        )
        .groupBy(ZIP, "main_street", CODE)
        .agg(*mean_amounts(), provider_count())
    )


def filter_multi_provider_prices(
    prices: DataFrame, min_providers: int = MIN_PROVIDER_COUNT
) -> DataFrame:
    """Keep prices based on at least `min_providers` providers."""
    return prices.filter(F.col(PROVIDER_COUNT) >= min_providers)


def assign_price_ids(prices: DataFrame) -> DataFrame:
    """Add an `id` column holding the row number, ordered by street and code."""
    return with_row_number(prices, PRICE_KEY, "id")


def compute_listed_procedure_prices(
    claims: DataFrame, code_list: DataFrame
) -> DataFrame:
    """Compute prices per ZIP for the procedures in `code_list`, which the main price table excludes."""
    listed_claims = clean_claims(claims, code_list, code_filter="keep", strict_zip=True)
    prices = listed_claims.groupBy(ZIP, CODE).agg(*mean_amounts(), provider_count())
    return balanced_join(prices, deduplicate_code_list(code_list), CODE).select(
        ZIP, CODE, "description", *AMOUNT_COLUMNS, PROVIDER_COUNT
    )


def compute_service_weighted_prices(cleaned_claims: DataFrame) -> DataFrame:
    """Compute prices per ZIP and code weighted by service count, plus the unweighted mean estimated payment."""
    weight = F.when(F.col(SERVICES) > 0, F.col(SERVICES))
    return cleaned_claims.groupBy(ZIP, CODE).agg(
        F.coalesce(F.sum(weight), F.lit(0.0)).alias("total_services"),
        *(
            (F.sum(weight * F.col(amount)) / F.sum(weight)).alias(amount)
            for amount in AMOUNT_COLUMNS
        ),
        F.avg(ESTIMATED_PAYMENT).alias("unweighted_share"),
    )


def roll_up_prices(cleaned_claims: DataFrame) -> DataFrame:
    """Roll up each code's prices to city, state and national level."""
    area_level = (
        F.when(F.grouping(CITY) == 0, "city")
        .when(F.grouping(STATE) == 0, "state")
        .otherwise("national")
    )
    return (
        cleaned_claims.groupingSets(
            [[CODE, STATE, CITY], [CODE, STATE], [CODE]], CODE, STATE, CITY
        )
        .agg(
            area_level.alias("area_level"),
            F.count("*").alias("claim_count"),
            provider_count(),
            *mean_amounts(),
        )
        .select(
            "area_level",
            CODE,
            STATE,
            CITY,
            "claim_count",
            PROVIDER_COUNT,
            *AMOUNT_COLUMNS,
        )
    )


def find_street_collisions(cleaned_claims: DataFrame) -> DataFrame:
    """Find ZIPs whose claims are missed by lookups because their street is published under another ZIP.

    Claims are pre-aggregated, so each window partition holds only one row per ZIP.
    """
    per_zip = cleaned_claims.groupBy(*PRICE_KEY, F.col(ZIP).alias("hidden_zip")).agg(
        F.count("*").alias("claim_count"),
        provider_count(),
        F.sum(ESTIMATED_PAYMENT).alias("total"),
        F.min(SOURCE_ORDER).alias(SOURCE_ORDER),
    )
    window = Window.partitionBy(*PRICE_KEY)
    return per_zip.select(
        *PRICE_KEY,
        "hidden_zip",
        F.min_by("hidden_zip", SOURCE_ORDER).over(window).alias("published_zip"),
        "claim_count",
        PROVIDER_COUNT,
        (F.col("total") / F.col("claim_count")).alias("hidden_share"),
        (F.sum("total").over(window) / F.sum("claim_count").over(window)).alias(
            "published_share"
        ),
    ).filter(F.col("hidden_zip") != F.col("published_zip"))


def detect_price_changes(
    old_prices: DataFrame, new_prices: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return price rows that were added or removed, or whose estimated payment changed by more than `tolerance`."""
    before = old_prices.select(
        *PRICE_KEY,
        F.col(ESTIMATED_PAYMENT).alias("old_share"),
        F.col(PROVIDER_COUNT).alias("old_providers"),
    )
    after = new_prices.select(
        *PRICE_KEY,
        F.col(ESTIMATED_PAYMENT).alias("new_share"),
        F.col(PROVIDER_COUNT).alias("new_providers"),
    )
    delta = F.nanvl(F.col("new_share") - F.col("old_share"), F.lit(0.0))
    change_kind = (
        F.when(F.col("old_providers").isNull(), "added")
        .when(F.col("new_providers").isNull(), "removed")
        .when(delta > tolerance, "dearer")
        .when(delta < -tolerance, "cheaper")
    )
    return (
        before.join(after, list(PRICE_KEY), "full")
        .select(
            *PRICE_KEY,
            change_kind.alias("change_kind"),
            "old_share",
            "new_share",
            "old_providers",
            "new_providers",
        )
        .filter(F.col("change_kind").isNotNull())
    )
