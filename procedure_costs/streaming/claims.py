"""Incrementally update the price table from a stream of claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procedure_costs.columns import NPI, PRICE_KEY, PROVIDER_COUNT
from procedure_costs.operators.cleaning import clean_claims
from procedure_costs.operators.pricing import aggregate_street_prices
from procedure_costs.plans import outputs
from procedure_costs.sources.tables import Warehouse
from procedure_costs.streaming.sinks import start_stream, upsert_by


def maintain_price_table(
    out: Warehouse, claims: DataFrame, code_list: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the groups updated by each micro-batch of claims into the price table.

    Streaming aggregations do not support exact distinct counts. Instead, each deduplicated
    (group, provider) pair is added as a row with null amounts, and those rows are counted. State
    is one small row per group and one per pair, regardless of skew.
    """
    cleaned_claims = clean_claims(claims, code_list)
    distinct_providers = cleaned_claims.select(
        *PRICE_KEY, F.col(NPI).alias("new_provider")
    ).dropDuplicates()
    union_df = cleaned_claims.unionByName(distinct_providers, allowMissingColumns=True)
    prices = aggregate_street_prices(
        union_df, F.count("new_provider").alias(PROVIDER_COUNT)
    )
    return start_stream(
        prices, "update", out, outputs.PRICES, upsert_by(PRICE_KEY), interval
    )
