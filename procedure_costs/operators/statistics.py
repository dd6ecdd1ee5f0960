"""Price distribution statistics over cleaned claims, by procedure or state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import (
    ALLOWED,
    CODE,
    NAME,
    NPI,
    SOURCE_ORDER,
    SERVICES,
    ESTIMATED_PAYMENT,
    STATE,
    SUBMITTED,
)
from procedure_costs.distributed.joins import balanced_join
from procedure_costs.distributed.ordering import (
    compute_exact_quantiles,
    rank_descending,
)
from procedure_costs.distributed.scratch import materialize

# A theta sketch keeps the 2**13 smallest hashes: exact up to that many providers, with about 1% error above it.
_SKETCH_BITS = 13

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000


def compute_price_spread(cleaned_claims: DataFrame) -> DataFrame:
    """Compute the exact range and quartiles of the estimated payment per code."""
    quantiles = {
        "lowest_share": 0,
        "q1_share": 0.25,
        "median_share": 0.5,
        "q3_share": 0.75,
        "highest_share": 1,
    }
    return compute_exact_quantiles(
        cleaned_claims, CODE, ESTIMATED_PAYMENT, SOURCE_ORDER, quantiles
    ).withColumnRenamed("row_count", "claim_count")


def find_charge_outliers(
    cleaned_claims: DataFrame, iqr_multiplier: float = 3.0, min_claims: int = 10
) -> DataFrame:
    """Find claims whose charge is more than `iqr_multiplier` interquartile ranges outside their code's quartiles."""
    charges = materialize(cleaned_claims.select(SOURCE_ORDER, NPI, CODE, SUBMITTED))
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    bounds = (
        compute_exact_quantiles(
            charges, CODE, SUBMITTED, SOURCE_ORDER, {"q1": 0.25, "q3": 0.75}
        )
        .filter(F.col("row_count") >= min_claims)
        .select(
            CODE,
            (F.col("q1") - margin).alias("lower_fence"),
            (F.col("q3") + margin).alias("upper_fence"),
        )
        .dropna()
    )
    outlier_side = F.when(F.col(SUBMITTED) < F.col("lower_fence"), "low").when(
        F.col(SUBMITTED) > F.col("upper_fence"), "high"
    )
    return (
        balanced_join(charges, materialize(bounds), CODE)
        .select(
            *charges.columns, "lower_fence", "upper_fence", outlier_side.alias("side")
        )
        .filter(F.col("side").isNotNull())
    )


def rank_providers_by_charge_ratio(cleaned_claims: DataFrame) -> DataFrame:
    """Rank providers within each state by the ratio of total charges to total allowed amounts."""
    service_count = F.col(SERVICES)
    totals = (
        cleaned_claims.filter(
            (service_count > 0) & (F.col(SUBMITTED) > 0) & (F.col(ALLOWED) > 0)
        )
        .groupBy(NPI, STATE)
        .agg(
            F.min_by(NAME, SOURCE_ORDER).alias(NAME),
            F.count("*").alias("claim_count"),
            F.sum(service_count * F.col(SUBMITTED)).alias("total_submitted"),
            F.sum(service_count * F.col(ALLOWED)).alias("total_allowed"),
        )
        .select(STATE, NPI, NAME, "claim_count", "total_submitted", "total_allowed")
        .withColumn("charge_ratio", F.try_divide("total_submitted", "total_allowed"))
    )
    return rank_descending(totals, STATE, "charge_ratio", NPI, "state_rank")


def approx_provider_counts(cleaned_claims: DataFrame) -> DataFrame:
    """Estimate distinct providers per code and state, plus a national row per code with a null state.

    Sketches are built once per state and merged for the national estimate. A theta sketch
    depends only on the set of providers, so duplicates and row order do not affect it.
    """
    per_state = cleaned_claims.groupBy(CODE, STATE).agg(
        F.count("*").alias("claim_count"),
        F.theta_sketch_agg(NPI, _SKETCH_BITS).alias("sketch"),
    )
    return per_state.groupingSets([[CODE, STATE], [CODE]], CODE, STATE).agg(
        F.sum("claim_count").alias("claim_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "provider_estimate"
        ),
    )


def approx_charge_quantiles(
    cleaned_claims: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the submitted charge, using one mergeable quantile sketch per code."""
    estimates = F.percentile_approx(
        SUBMITTED, [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return cleaned_claims.groupBy(CODE).agg(
        F.count("*").alias("claim_count"),
        *(
            estimates[index].alias(f"p{percent}_charge")
            for index, percent in enumerate(percentiles)
        ),
    )
