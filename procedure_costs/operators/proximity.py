"""Spatial search, aggregation and clustering of prices and practices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import (
    AMOUNT_COLUMNS,
    CODE,
    NPI,
    PROVIDER_COUNT,
    LOOKUP_KEY,
    ESTIMATED_PAYMENT,
    STREET,
    ZIP,
)
from procedure_costs.distributed import spatial
from procedure_costs.distributed.components import MAX_SINGLE_TASK_EDGES, with_component
from procedure_costs.distributed.joins import (
    balanced_join,
    enrich_with_details,
    ensure_size_stats,
    with_group_totals,
)
from procedure_costs.distributed.ordering import top_n_per_group
from procedure_costs.distributed.scratch import materialize
from procedure_costs.functions.geo import format_address, grid_cell, point
from procedure_costs.functions.text import ZIP_LENGTH
from procedure_costs.operators.geocoding import (
    ADDRESS_PARTS,
    filter_valid_places,
    with_coordinates,
    with_zip_centre,
)
from procedure_costs.operators.lookup import distinct_questions


def find_nearest_offers(
    requests: DataFrame,
    geocoded_prices: DataFrame,
    gazetteer: DataFrame,
    radius_km: float = 25.0,
    max_offers: int = 3,
    pairs_per_point: float = spatial.PAIRS_PER_POINT,
) -> DataFrame:
    """For each distinct request, find the nearest offers for its code within `radius_km` of its ZIP centroid."""
    prices_with_coords = geocoded_prices.filter(
        F.col("latitude").isNotNull()
    ).withColumnRenamed(ZIP, "offer_zip")
    # Ties are broken by ascending street, so only the first `max_offers` offers at each point can qualify.
    top_per_point = top_n_per_group(
        prices_with_coords,
        ["latitude", "longitude", CODE],
        [STREET],
        max_offers,
        "place",
    )
    offers = materialize(
        top_per_point.select(
            CODE, STREET, "offer_zip", ESTIMATED_PAYMENT, point().alias("point")
        )
    )
    geocoded_requests = _geocode_requests(requests, gazetteer)
    candidates = spatial.find_nearest_candidates(
        geocoded_requests,
        LOOKUP_KEY,
        offers,
        CODE,
        radius_km,
        max_offers,
        pairs_per_point,
    )
    nearest = top_n_per_group(
        candidates, LOOKUP_KEY, ["distance_km", STREET], max_offers, "offer_rank"
    )
    return nearest.select(
        *LOOKUP_KEY, "offer_rank", STREET, "offer_zip", "distance_km", ESTIMATED_PAYMENT
    )


def compute_area_average_prices(
    requests: DataFrame,
    cleaned_claims: DataFrame,
    gazetteer: DataFrame,
    radius_km: float = 15.0,
    pairs_per_point: float = spatial.PAIRS_PER_POINT,
) -> DataFrame:
    """For each distinct request, average prices over the claims in all ZIPs within `radius_km` of its ZIP.

    Claims are pre-aggregated by ZIP and code before geocoding, and neighbours are computed once per ZIP.
    In dense areas, a grid cell entirely within the radius contributes a single pre-aggregated total.
    """
    zip_totals = materialize(
        _aggregate_by_zip(
            _prefilter_geocodable_rows(
                cleaned_claims.select(NPI, *LOOKUP_KEY, *AMOUNT_COLUMNS), gazetteer
            )
        )
    )
    geocoded_zips = with_zip_centre(zip_totals.groupBy(ZIP).count(), ZIP, gazetteer)
    centroids = materialize(geocoded_zips.select(ZIP, point().alias("point"), "count"))
    geocoded_totals = enrich_with_details(
        zip_totals, centroids.drop("count"), ZIP
    ).drop(ZIP)
    geocoded_requests = _geocode_requests(requests, gazetteer)
    cells_by_size, nearby_totals = spatial.search_within_radius(
        geocoded_requests, geocoded_totals, CODE, radius_km, pairs_per_point, centroids
    )
    for cell_size, contained_cells in cells_by_size.items():
        cell_totals = balanced_join(
            contained_cells,
            materialize(_aggregate_by_cell(geocoded_totals, cell_size)),
            [CODE, "cell"],
            many_to_many=True,
        )
        nearby_totals = nearby_totals.unionByName(cell_totals, allowMissingColumns=True)
    area_prices = nearby_totals.groupBy(*LOOKUP_KEY).agg(
        F.sum("claims").alias("claim_count"),
        (F.sum("local_providers") + F.count_distinct("roaming_npi")).alias(
            PROVIDER_COUNT
        ),
        F.sum("zips").alias("zip_count"),
        *((F.sum(amount) / F.sum("claims")).alias(amount) for amount in AMOUNT_COLUMNS),
    )
    results = geocoded_requests.select(*LOOKUP_KEY).join(
        area_prices, list(LOOKUP_KEY), "left"
    )
    return results.fillna(0, ["claim_count", PROVIDER_COUNT, "zip_count"])


def aggregate_price_map_cells(
    geocoded_prices: DataFrame, zoom_levels: tuple[int, ...] = (0, 2, 4)
) -> DataFrame:
    """Aggregate estimated payments per code on map grids of 2**level cells per degree.

    Offers are aggregated once on the finest grid, then rolled up to the coarser grids.
    """
    max_resolution = 2 ** max(zoom_levels)
    scale = F.col("cells_per_degree") / max_resolution
    return (
        geocoded_prices.filter(F.col("latitude").isNotNull())
        .withColumns(
            {
                "row": F.floor(F.col("latitude") * max_resolution),
                "col": F.floor(F.col("longitude") * max_resolution),
            }
        )
        .groupBy("row", "col", CODE)
        .agg(
            F.count("*").alias("offers"),
            F.min(ESTIMATED_PAYMENT).alias("lowest"),
            F.sum(ESTIMATED_PAYMENT).alias("total"),
            F.max(ESTIMATED_PAYMENT).alias("highest"),
        )
        .withColumn(
            "cells_per_degree",
            F.explode(F.lit([2**level for level in zoom_levels]).cast("array<bigint>")),
        )
        .withColumns(
            {
                "cell_row": F.floor(F.col("row") * scale),
                "cell_col": F.floor(F.col("col") * scale),
            }
        )
        .groupBy("cells_per_degree", "cell_row", "cell_col", CODE)
        .agg(
            F.sum("offers").alias("offer_count"),
            F.min("lowest").alias("lowest_share"),
            (F.sum("total") / F.sum("offers")).alias("mean_share"),
            F.max("highest").alias("highest_share"),
        )
    )


def find_care_hubs(
    addresses: DataFrame,
    gazetteer: DataFrame,
    link_km: float = 1.0,
    pairs_per_point: float = spatial.PAIRS_PER_POINT,
    final_edges: int = MAX_SINGLE_TASK_EDGES,
) -> DataFrame:
    """Cluster practices with exact coordinates into hubs, using single linkage at distances up to `link_km`.

    A grid cell's diagonal is just under `link_km`, so practices in the same cell are linked without
    pairwise comparison, and the hubs are the connected components of the cell graph.
    """
    formatted_addresses = addresses.select(
        "address_id", NPI, format_address(*ADDRESS_PARTS).alias("address")
    )
    practices = materialize(
        with_coordinates(formatted_addresses, "address", gazetteer).drop("address")
    )
    points = materialize(
        practices.select("latitude", "longitude")
        .distinct()
        .select(point().alias("point"))
    )
    edges = spatial.find_linked_cells(points, link_km, pairs_per_point)
    practice_cells = practices.select(
        "address_id", NPI, spatial.link_cell_id(point(), link_km).alias("cell")
    )
    return with_group_totals(
        materialize(with_component(practice_cells, "cell", edges, final_edges)),
        "component",
        hub_id=F.min("address_id"),
        hub_rows=F.count("*"),
        hub_providers=F.count_distinct(NPI),
    ).select("address_id", "hub_id", "hub_rows", "hub_providers")


def _geocode_requests(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    geocoded = with_zip_centre(distinct_questions(requests), ZIP, gazetteer)
    return materialize(geocoded.select(*LOOKUP_KEY, point().alias("origin")))


def _prefilter_geocodable_rows(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return a superset of the rows whose ZIP can be geocoded, without scanning `df` for its distinct ZIPs.

    Strings not of standard ZIP length share one join key, so the key set stays small regardless of gazetteer size.
    """

    def build_join_key(col_name: str) -> Column:
        return (
            F.when(F.length(col_name) == ZIP_LENGTH, F.col(col_name))
            .otherwise("")
            .alias("_zip")
        )

    known_zips = ensure_size_stats(
        filter_valid_places(gazetteer).select(build_join_key("place")).distinct()
    )
    return balanced_join(
        df.select("*", build_join_key(ZIP)), known_zips, "_zip", "left_semi"
    ).drop("_zip")


def _aggregate_by_zip(cleaned_claims: DataFrame) -> DataFrame:
    """Compute partial aggregates per ZIP and code that can be merged across any set of ZIPs.

    Providers who bill a code from a single ZIP cannot be double-counted, so only their count is stored.
    Multi-ZIP providers get separate rows alongside the totals, with the NPI in `roaming_npi` and the
    number of ZIPs they bill the code from in `all_zips`.
    """
    is_multi_zip = F.size("billed_from") > 1
    providers = cleaned_claims.groupBy(NPI, CODE).agg(
        F.collect_set(ZIP).alias("billed_from")
    )
    practices = providers.select(
        CODE,
        F.when(is_multi_zip, F.col(NPI)).alias("roaming_npi"),
        F.when(is_multi_zip, F.size("billed_from")).alias("all_zips"),
        (~is_multi_zip).cast("bigint").alias("local_providers"),
        F.explode("billed_from").alias(ZIP),
    )
    combined = practices.unionByName(
        cleaned_claims.select(*LOOKUP_KEY, F.lit(1).alias("claims"), *AMOUNT_COLUMNS),
        allowMissingColumns=True,
    )
    totals = combined.groupBy(*LOOKUP_KEY, "roaming_npi", "all_zips").agg(
        *_sum_columns("local_providers", "claims", *AMOUNT_COLUMNS)
    )
    return totals.withColumn("zips", F.isnull("roaming_npi").cast("bigint"))


def _aggregate_by_cell(geocoded_totals: DataFrame, cell_size: float) -> DataFrame:
    """Sum geocoded `_aggregate_by_zip` output per grid cell. A provider with all its ZIPs in one cell counts as local."""
    sum_aggs = _sum_columns("zips", "local_providers", "claims", *AMOUNT_COLUMNS)
    cell_totals = geocoded_totals.groupBy(
        grid_cell(F.col("point"), cell_size).alias("cell"), CODE, "roaming_npi"
    ).agg(F.count("*").eqNullSafe(F.max("all_zips")).alias("settled"), *sum_aggs)
    local_provider_updates = {
        "roaming_npi": F.when(~F.col("settled"), F.col("roaming_npi")),
        "local_providers": F.col("local_providers") + F.col("settled").cast("bigint"),
    }
    return (
        cell_totals.withColumns(local_provider_updates)
        .groupBy("cell", CODE, "roaming_npi")
        .agg(*sum_aggs)
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
