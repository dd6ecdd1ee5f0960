"""Connected-component grouping of providers and street spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import NPI, SOURCE_ORDER, STREET, ZIP
from procedure_costs.distributed.components import (
    MAX_SINGLE_TASK_EDGES,
    build_star_edges,
    with_component,
)
from procedure_costs.distributed.joins import (
    balanced_join,
    ensure_size_stats,
    with_group_totals,
)
from procedure_costs.distributed.scratch import materialize
from procedure_costs.functions.text import upper_ascii

_DIGEST_LENGTH = 64


def find_practice_networks(
    addresses: DataFrame, final_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Group providers into networks, connected transitively by a shared street and ZIP.

    Vertices are sites, and edges come from providers who practise at multiple sites. This graph
    is much smaller than one with providers as vertices.
    """
    site_key = ["street", "zip"]
    provider_addresses = addresses.filter(F.col(NPI).isNotNull()).select(
        "address_id", NPI, *site_key
    )
    sites = (
        provider_addresses.filter((F.trim("street") != "") & (F.trim("zip") != ""))
        .groupBy(site_key)
        .agg(F.min("address_id").alias("site_id"))
    )
    # A row without a usable address gets its own site ID, so it links to no other provider.
    site_id = F.coalesce("site_id", "address_id").alias("site_id")
    practices = materialize(
        balanced_join(
            provider_addresses, ensure_size_stats(sites), site_key, "left"
        ).select(NPI, site_id)
    )
    providers = practices.groupBy(NPI).agg(F.min("site_id").alias("site_id"))
    members = materialize(
        with_component(
            providers,
            "site_id",
            build_star_edges(practices, [NPI], "site_id"),
            final_edges,
        )
    )
    networks = with_group_totals(
        members, "component", network_id=F.min(NPI), network_size=F.count("*")
    )
    return networks.select(NPI, "network_id", "network_size")


def unify_street_spellings(
    cleaned_claims: DataFrame, final_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Map each street spelling within a ZIP to the most frequent spelling in its cluster.

    Spellings are linked if their normalized forms share the first word, usually the house number,
    and have an edit distance of at most one. Such forms share a single-wildcard variant, so
    grouping spellings by their variants avoids pairwise comparison.
    """
    streets = materialize(
        cleaned_claims.groupBy(ZIP, STREET)
        .agg(F.count("*").alias("claim_count"), F.min(SOURCE_ORDER).alias("street_id"))
        .withColumn("plain", _normalize_street(F.col(STREET)))
        .withColumn("first_word", F.substring_index("plain", " ", 1))
        .withColumn("tail", F.substr("plain", F.length("first_word") + 1))
    )
    blocking_key = [ZIP, "first_word"]
    candidate_blocks = (
        streets.groupBy(blocking_key)
        .count()
        .filter(F.col("count") > 1)
        .select(blocking_key)
    )
    variants = _generate_wildcard_variants(
        balanced_join(streets, candidate_blocks, blocking_key, "left_semi")
    )
    variant_index = materialize(
        variants.select(*blocking_key, "place", "rest", "street_id")
    )
    edges = build_star_edges(
        variant_index, [*blocking_key, "place", "rest"], "street_id"
    )

    members = materialize(
        with_component(
            streets.drop("plain", "first_word", "tail"), "street_id", edges, final_edges
        )
    )
    canonical_street = F.min_by(STREET, F.struct(-F.col("claim_count"), STREET))
    unified = with_group_totals(
        members, "component", main_street=canonical_street, spelling_count=F.count("*")
    )
    return unified.select(ZIP, STREET, "claim_count", "main_street", "spelling_count")


def _normalize_street(street: Column) -> Column:
    return F.trim(
        F.regexp_replace(F.replace(upper_ascii(street), F.lit(".")), " +", " ")
    )


def _generate_wildcard_variants(streets: DataFrame) -> DataFrame:
    """Generate a row for each wildcard substitution or insertion at each position (`place`) in `tail`."""
    positions = F.sequence(F.lit(0), F.length("tail"))
    exploded = streets.withColumn("place", F.explode(positions)).withColumn(
        "covered", F.explode(F.lit([0, 1]))
    )
    remainder = F.overlay("tail", F.lit(""), F.col("place") + 1, F.col("covered"))
    # Hash long strings to keep the shuffle size linear in the length of the street.
    return exploded.withColumn(
        "rest",
        F.when(F.length(remainder) < _DIGEST_LENGTH, remainder).otherwise(
            F.sha2(remainder, 256)
        ),
    )
