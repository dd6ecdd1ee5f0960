"""Jobs that load claim files and publish the price table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs import filesystem
from procedure_costs.columns import PROVIDER_COUNT, LOOKUP_KEY, STREET
from procedure_costs.distributed.joins import HotKeys
from procedure_costs.operators import cleaning, pricing
from procedure_costs.plans import outputs
from procedure_costs.plans.outputs import JobResult, finish_job
from procedure_costs.sources import claim_files
from procedure_costs.sources.tables import Table, Warehouse


def load_claim_files(out: Warehouse, lines: DataFrame) -> JobResult:
    """Parse CSV lines and publish the typed claims, the rejected lines and per-file counts of both.

    The parsed lines are written once, partitioned by outcome, and the two tables point at those partitions.
    """
    lazy_parsed = claim_files.parse_claim_lines(lines)
    folder = out.files(outputs.PARSED_LINES).publish(
        lazy_parsed.write.partitionBy("outcome").parquet
    )
    parsed = out.spark.read.schema(lazy_parsed.schema).parquet(folder)
    for name, outcome, partition_df in (
        (outputs.LOADED_CLAIMS, "loaded", claim_files.loaded_claims(parsed)),
        (outputs.REJECTED_LINES, "rejected", claim_files.rejected_lines(parsed)),
    ):
        if filesystem.exists(out.spark, f"{folder}/outcome={outcome}"):
            out.table(name).adopt(f"{folder}/outcome={outcome}", partition_df.schema)
        else:
            out.table(name).replace(partition_df)
    counts = out.table(outputs.CLAIM_FILE_COUNTS).replace(
        claim_files.count_lines_per_file(parsed)
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("loaded_lines", "rejected_lines")
    )
    report = counts.agg(F.count("*").alias("files"), *totals).first().asDict()
    return finish_job(
        "load_claim_files", out.table(outputs.LOADED_CLAIMS).read(), **report
    )


def build_price_table(
    out: Warehouse,
    claims: DataFrame,
    code_list: DataFrame,
    grain: pricing.Grain = "street",
    code_filter: cleaning.CodeFilter = "exclude",
    strict_zip: bool = False,
) -> JobResult:
    """Overwrite the price table, or the ZIP-level price table if `grain` is `"zip"`.

    Each file holds one sorted range of ZIPs and codes, so a lookup reads only a page or two of one file.
    """
    cleaning_rules = {"code_filter": code_filter, "strict_zip": strict_zip}
    prices, input_row_count = _price_and_count(claims, code_list, grain, cleaning_rules)
    table = out.table(outputs.PRICES if grain == "street" else outputs.PRICES_BY_ZIP)
    stored_prices = table.replace(prices, {"cleaning": cleaning_rules}, LOOKUP_KEY)
    return finish_job(
        "build_price_table",
        stored_prices,
        input_rows=input_row_count,
        **_count_price_groups(stored_prices),
    )


def store_unsorted_prices(
    table: Table, claims: DataFrame, code_list: DataFrame
) -> JobResult:
    """Overwrite `table` with unsorted prices, avoiding a shuffle when the next job does a full scan anyway."""
    cleaning_rules = {"code_filter": "exclude", "strict_zip": False}
    prices, input_row_count = _price_and_count(
        claims, code_list, "street", cleaning_rules
    )
    stored_prices = table.replace(prices, {"cleaning": cleaning_rules})
    return finish_job(
        "store_unsorted_prices",
        stored_prices,
        input_rows=input_row_count,
        **_count_price_groups(stored_prices),
    )


def build_price_table_from_files(
    out: Warehouse, lines: DataFrame, code_list: DataFrame, **options
) -> JobResult:
    """Load claim CSV files and overwrite the price table; `options` are passed to `build_price_table`."""
    load_result = load_claim_files(out, lines)
    build_result = build_price_table(out, load_result.rows, code_list, **options)
    return JobResult(build_result.rows, load_result.report | build_result.report)


def number_price_table(out: Warehouse, prices: DataFrame) -> JobResult:
    """Publish the prices with the integer ids that the serving model expects."""
    return finish_job(
        "number_price_table",
        out.table(outputs.NUMBERED_PRICES).replace(pricing.assign_price_ids(prices)),
    )


def quarantine_dropped_claims(
    out: Warehouse, claims: DataFrame, code_list: DataFrame
) -> JobResult:
    """Quarantine every claim dropped during cleaning, with all its columns and the rejection reason."""
    dropped_claims = out.table(outputs.DROPPED_CLAIMS).replace(
        cleaning.get_dropped_claims(claims, code_list)
    )
    return finish_job("quarantine_dropped_claims", dropped_claims)


def _price_and_count(
    claims: DataFrame, code_list: DataFrame, grain: pricing.Grain, cleaning_rules: dict
) -> tuple[DataFrame, int]:
    """Return the prices aggregated from the cleaned claims, and the row count before cleaning."""
    cleaned_claims = cleaning.clean_claims(claims, code_list, **cleaning_rules)
    if grain == "zip" or cleaning_rules["code_filter"] == "keep":
        return (
            pricing.aggregate_large_claims_table(cleaned_claims, grain),
            claims.count(),
        )
    # These rules retain most claims and leave streets unchanged, so hot keys can be detected on the raw column.
    hot_streets, input_row_count = HotKeys.with_row_count(claims, STREET)
    return (
        pricing.aggregate_large_claims_table(
            cleaned_claims, grain, hot_places=lambda: hot_streets
        ),
        input_row_count,
    )


def _count_price_groups(prices: DataFrame) -> dict[str, int]:
    group_count, multi_provider_count = prices.agg(
        F.count("*"), F.count_if(F.col(PROVIDER_COUNT) >= pricing.MIN_PROVIDER_COUNT)
    ).first()
    return {"groups": group_count, "multi_provider_groups": multi_provider_count}
