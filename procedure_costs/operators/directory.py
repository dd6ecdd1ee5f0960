"""Provider directory: one record per provider with its name, location and prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import AMOUNT_COLUMNS, CODE, NAME, NPI, SOURCE_ORDER
from procedure_costs.operators.pricing import mean_amounts

_MATCH_PRIORITY = ["address", "zip", "none"]
_LOCATION_COLUMNS = ("address", "latitude", "longitude", "matched_by")


def build_provider_records(
    cleaned_claims: DataFrame, geocoded_providers: DataFrame
) -> DataFrame:
    """Build one record per provider with the name on its first claim, its best geocoded address and its `procedures`.

    `geocoded_providers` is the output of `geocode_providers`. Claims are averaged per code before being
    collected into an array, so record size scales with the number of procedures rather than claims.
    """
    procedure_stats = cleaned_claims.groupBy(NPI, CODE).agg(
        F.min(F.struct(SOURCE_ORDER, NAME)).alias("first"),
        F.count("*").alias("claim_count"),
        *mean_amounts(),
    )
    procedures = F.sort_array(
        F.collect_list(F.struct(CODE, "claim_count", *AMOUNT_COLUMNS))
    )
    providers = procedure_stats.groupBy(NPI).agg(
        F.min("first")[NAME].alias(NAME), procedures.alias("procedures")
    )
    match_rank = F.array_position(F.lit(_MATCH_PRIORITY), F.col("matched_by"))
    best_locations = geocoded_providers.groupBy(F.col("provider")[NPI].alias(NPI)).agg(
        F.min(F.struct(match_rank, "provider.address_id", *_LOCATION_COLUMNS)).alias(
            "best"
        )
    )
    records = providers.join(best_locations, NPI, "left").select(
        NPI, NAME, *(f"best.{name}" for name in _LOCATION_COLUMNS), "procedures"
    )
    return records.fillna({"matched_by": "none"})


def offers(records: DataFrame) -> DataFrame:
    """Flatten the output of `build_provider_records` to one row per provider and procedure."""
    return records.select("*", F.inline("procedures")).select(
        NPI, CODE, NAME, *_LOCATION_COLUMNS, "claim_count", *AMOUNT_COLUMNS
    )
