"""Cluster providers into peer groups using k-means on the procedures they bill.

A provider's profile is a unit vector that weights its codes equally. Profiles are stored as
(provider, code) rows and centroids as one row per code, so an iteration is two joins and two aggregations
with map-side combine. Memory limits neither the total number of codes nor the number per provider.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import CODE, NPI, SUBMITTED
from procedure_costs.distributed.joins import HotKeys, balanced_join
from procedure_costs.distributed.scratch import materialize
from procedure_costs.models.effects import filter_positive_claims

# Distances within this tolerance are treated as ties to allow for floating-point error.
_TIE_TOLERANCE = 1e-12


def cluster_providers(
    clean_claims: DataFrame, num_groups: int = 12, max_reassigned_fraction: float = 0.02
) -> DataFrame:
    """Return each provider's `code_count` and zero-based `peer_group`, using at most `num_groups` groups.

    Iterates until at most `max_reassigned_fraction` of providers are closer to another group's
    centroid than to their own. Each iteration lowers the total distance, which guarantees convergence.
    """
    # Sort once to colocate each provider's rows, so every iteration can combine them before the shuffle.
    profiles = materialize(clean_claims.select(NPI, CODE).distinct().orderBy(NPI, CODE))
    assignments = materialize(_init_groups_by_top_codes(profiles, num_groups))
    group_sizes, _ = _count_sizes_and_reassignments(assignments, num_groups)
    while True:
        new_assignments = materialize(
            _assign_nearest_groups(profiles, assignments, group_sizes)
        )
        new_group_sizes, num_reassigned = _count_sizes_and_reassignments(
            new_assignments, num_groups
        )
        if num_reassigned <= max_reassigned_fraction * sum(group_sizes):
            return assignments.drop("moved")
        assignments = new_assignments
        group_sizes = new_group_sizes


def compare_with_peers(clean_claims: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compare each provider's mean charge with the rest of its peer group, over the codes that both bill.

    Peer charges are the group total minus the provider's own, which avoids a pairwise self-join. The
    maximum is kept out of the sum, since subtracting it later could cause catastrophic cancellation.
    """
    group_keys = ["peer_group", CODE]
    charge = F.col("charge")
    provider_code_charges = (
        filter_positive_claims(clean_claims, [SUBMITTED])
        .groupBy(NPI, CODE)
        .agg(F.avg(SUBMITTED).alias("charge"))
    )
    charges = materialize(
        balanced_join(
            materialize(provider_code_charges),
            assignments.select(NPI, "peer_group"),
            NPI,
        )
    )
    get_hot_keys = cache(lambda: HotKeys.of(charges, group_keys))
    max_charges = charges.groupBy(group_keys).agg(
        F.max(F.struct(charge, NPI)).alias("top")
    )
    has_max_charge = F.col(NPI) == F.col("top")[NPI]
    totals = (
        balanced_join(
            charges, materialize(max_charges), group_keys, hot_keys=get_hot_keys
        )
        .filter(~has_max_charge)
        .groupBy(*group_keys, "top")
        .agg(F.sum(charge).alias("rest"), F.count("*").alias("peers"))
    )
    peer_mean = F.when(has_max_charge, F.col("rest")).otherwise(
        F.col("rest") - charge + F.col("top.charge")
    ) / F.col("peers")
    comparisons = (
        balanced_join(charges, materialize(totals), group_keys, hot_keys=get_hot_keys)
        .groupBy(NPI)
        .agg(F.count("*"), F.avg(charge), F.avg(peer_mean))
        .toDF(NPI, "compared_codes", "own_charge", "peer_charge")
    )
    return (
        assignments.join(comparisons, NPI, "left")
        .fillna({"compared_codes": 0})
        .withColumn("charge_ratio", F.try_divide("own_charge", "peer_charge"))
    )


def _count_sizes_and_reassignments(
    assignments: DataFrame, num_groups: int
) -> tuple[list[int], int]:
    """Return the size of each group and the number of reassigned providers."""
    group_sizes = F.array(
        *(F.count_if(F.col("peer_group") == group_id) for group_id in range(num_groups))
    )
    return assignments.agg(group_sizes, F.count_if("moved")).first()


def _init_groups_by_top_codes(profiles: DataFrame, num_groups: int) -> DataFrame:
    """Initialize one group for each of the most widely billed codes, plus one for all remaining providers."""
    top_codes = (
        profiles.groupBy(CODE)
        .count()
        .orderBy(F.desc("count"), CODE)
        .take(num_groups - 1)
    )
    code_rank = F.array_position(
        F.lit([row[CODE] for row in top_codes]).cast("array<string>"), F.col(CODE)
    )
    group_id = F.when(code_rank > 0, code_rank - 1).otherwise(num_groups - 1)
    assignments = profiles.groupBy(NPI).agg(
        F.count("*").alias("code_count"), F.min(group_id).alias("peer_group")
    )
    return assignments.withColumn("moved", F.lit(False))


def _assign_nearest_groups(
    profiles: DataFrame, assignments: DataFrame, group_sizes: list[int]
) -> DataFrame:
    """Assign each provider to the nearest centroid, flagging changes in `moved`. Ties keep the current group."""
    weight_cols = [f"group_{group_id}" for group_id in range(len(group_sizes))]
    weights = (
        F.expr(f"IF(peer_group = {group_id}, 1 / sqrt(code_count), 0)")
        for group_id in range(len(group_sizes))
    )
    profile_sums = materialize(
        balanced_join(profiles, assignments, NPI)
        .groupBy(CODE)
        .agg(*map(F.sum, weights))
        .toDF(CODE, *weight_cols)
    )
    squared_norms = profile_sums.agg(
        F.array(*(F.sum(F.col(name) * F.col(name)) for name in weight_cols))
    ).first()[0]

    def compute_distance(overlap: Column, group_id: Column) -> Column:
        """Return the squared distance to a centroid minus the profile's squared norm, or null for an empty group."""
        group_size = F.nullif(F.lit(group_sizes)[group_id], F.lit(0))
        return (
            F.lit(squared_norms)[group_id] / group_size
            - 2 * overlap / F.sqrt("code_count")
        ) / group_size

    overlaps = (
        balanced_join(profiles, profile_sums, CODE)
        .groupBy(NPI)
        .agg(F.array(*map(F.sum, weight_cols)).alias("overlaps"))
    )
    min_distance = F.array_min("distances")
    is_reassigned = (
        min_distance < F.col("distances")[F.col("peer_group")] - _TIE_TOLERANCE
    )
    group_id = F.when(
        is_reassigned, F.array_position("distances", min_distance) - 1
    ).otherwise(F.col("peer_group"))
    return (
        assignments.join(overlaps, NPI)
        .withColumn("distances", F.transform("overlaps", compute_distance))
        .select(
            NPI,
            "code_count",
            group_id.alias("peer_group"),
            is_reassigned.alias("moved"),
        )
    )
