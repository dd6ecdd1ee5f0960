"""Queries for loading, cleaning and validating claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procedure_costs.columns import CODE, NPI, SOURCE_ORDER, SOURCE_COLUMNS, ZIP
from procedure_costs.distributed.scratch import materialize
from procedure_costs.operators import quality
from procedure_costs.operators.deliveries import (
    DELIVERY_FILE,
    summarize_file_changes,
    is_delivered,
)
from procedure_costs.plans import deliveries, outputs, prices
from procedure_costs.queries.dataset import Dataset
from procedure_costs.sources.claim_files import parse_claim_lines


def load_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed claims from raw CSV files with differing schemas."""
    data = Dataset(spark, data_dir)
    return prices.load_claim_files(data.out, data.read("claim_csv_lines")).rows


def rejected_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines quarantined by the loader, with the rejection reason."""
    data = Dataset(spark, data_dir)
    prices.load_claim_files(data.out, data.read("claim_csv_lines"))
    return data.out.table(outputs.REJECTED_LINES).read()


def upsert_claim_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries, keeping the latest record per provider and code, and return the stored claims."""
    data = Dataset(spark, data_dir)
    deliveries.get_or_create_claims_table(data.out, data.path("claims"))
    stored_claims = deliveries.apply_deliveries(
        data.out, data.read("claim_csv_lines")
    ).rows
    file_name = F.col(DELIVERY_FILE).alias("file_name")
    return stored_claims.select(
        is_delivered().alias("delivered"), SOURCE_ORDER, file_name, *SOURCE_COLUMNS
    )


def delivery_file_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert, summarizing each file's inserts, updates and claims superseded by later files."""
    data = Dataset(spark, data_dir)
    parsed = parse_claim_lines(data.read("claim_csv_lines")).select(
        "file_name", "outcome", NPI, CODE
    )
    return summarize_file_changes(data.claims, materialize(parsed))


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned claims used for all pricing, including the patient's cost share."""
    return Dataset(spark, data_dir).clean


def dropped_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims dropped during cleaning, with the rejection reason."""
    data = Dataset(spark, data_dir)
    dropped = prices.quarantine_dropped_claims(
        data.out, data.claims, data.code_list
    ).rows
    return dropped.select(SOURCE_ORDER, "reason", "missing_columns", NPI, ZIP, CODE)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the input shape, the rows dropped by each rule and the price group counts."""
    data = Dataset(spark, data_dir)
    return quality.summarize_load(data.claims, data.code_list)


def profile_claim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing and distinct values in each claim column."""
    return quality.profile_columns(Dataset(spark, data_dir).claims)


def preview_clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned claims in file order."""
    return quality.preview(Dataset(spark, data_dir).clean)


def repeated_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (provider, procedure) keys and report whether their rows are exact duplicates."""
    return quality.find_duplicate_claim_keys(Dataset(spark, data_dir).claims)


def development_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 raw claims."""
    return quality.sample_deterministically(Dataset(spark, data_dir).claims)
