"""Queries for catalog coverage and procedure code descriptions."""

from pyspark.sql import DataFrame, SparkSession

from procedure_costs.columns import CLAIM_DESCRIPTION, CODE, SOURCE_ORDER
from procedure_costs.distributed.scratch import materialize
from procedure_costs.operators import catalog, replies
from procedure_costs.plans import descriptions
from procedure_costs.plans.deliveries import get_or_create_claims_table
from procedure_costs.queries.dataset import Dataset
from procedure_costs.sources.workbooks import catalog_rows, parse_workbooks


def reconcile_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored price table with a catalog or generated description for each code."""
    dataset = Dataset(spark, data_dir)
    dataset.publish_unsorted_prices()
    return descriptions.reconcile_descriptions(
        dataset.out, dataset.catalog, dataset.replies
    ).rows


def code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each code as covered by the catalog, missing from it, or unused."""
    dataset = Dataset(spark, data_dir)
    return descriptions.check_coverage(
        dataset.out, dataset.prices, dataset.catalog
    ).rows


def missing_code_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes missing from the catalog into batches of 100, each with a description request."""
    dataset = Dataset(spark, data_dir)
    return catalog.missing_code_batches(
        catalog.code_coverage(dataset.prices, dataset.catalog)
    ).drop("requested_codes")


def undescribed_code_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retry requests for priced codes that still have no description after failed, skipped or null replies."""
    dataset = Dataset(spark, data_dir)
    generated_df = replies.extract_generated_descriptions(dataset.replies)
    merged_df = catalog.merge_descriptions(
        dataset.catalog, generated_df, ignore_null_codes=True
    )
    return catalog.build_code_batches(
        catalog.find_undescribed_codes(dataset.prices, merged_df)
    ).drop("requested_codes")


def parse_description_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw service replies into one generated description per code."""
    dataset = Dataset(spark, data_dir)
    return descriptions.store_generated(
        dataset.out, replies.extract_generated_descriptions(dataset.replies)
    ).rows


def rejected_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service calls that failed or whose reply cannot be parsed."""
    dataset = Dataset(spark, data_dir)
    return descriptions.quarantine_replies(
        dataset.out, replies.parse_replies(dataset.replies)
    ).rows


def audit_description_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each accepted reply for missing codes, unrequested codes and descriptions that are too long."""
    return replies.audit_replies(Dataset(spark, data_dir).replies)


def check_descriptions_against_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each generated description with its code's most frequent claim description to detect hallucinations."""
    dataset = Dataset(spark, data_dir)
    return replies.check_against_claims(
        replies.extract_generated_descriptions(dataset.replies), dataset.claims
    )


def merge_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge catalog and generated descriptions, giving the catalog precedence."""
    dataset = Dataset(spark, data_dir)
    return descriptions.store_merged(
        dataset.out,
        dataset.catalog,
        replies.extract_generated_descriptions(dataset.replies),
    ).rows


def description_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced codes with missing or ambiguous descriptions, most widely priced first."""
    dataset = Dataset(spark, data_dir)
    return catalog.build_review_queue(
        catalog.code_coverage(dataset.prices, dataset.catalog),
        dataset.merged,
        dataset.replies,
    )


def update_claim_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored claims with the merged descriptions and flag the matched rows."""
    dataset = Dataset(spark, data_dir)
    merged_df = materialize(dataset.merged)
    claims_table = get_or_create_claims_table(
        dataset.out, dataset.path("claims"), in_place=True
    )
    updated_df = descriptions.update_stored_descriptions(
        claims_table, merged_df, CLAIM_DESCRIPTION
    ).rows
    return catalog.flag_described(
        updated_df.select(SOURCE_ORDER, CODE, CLAIM_DESCRIPTION), merged_df
    )


def load_catalog_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load codes and descriptions from every valid XLSX edition of the catalog."""
    dataset = Dataset(spark, data_dir)
    return descriptions.load_catalog_editions(
        dataset.out, dataset.read("catalog_workbooks")
    ).rows


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's description history, with the editions in which each description was valid."""
    dataset = Dataset(spark, data_dir)
    return descriptions.merge_catalog_history(dataset.out, _load_editions(dataset)).rows


def merge_descriptions_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each catalog edition with the generated descriptions and report the impact a blank code would have had."""
    dataset = Dataset(spark, data_dir)
    generated_df = replies.extract_generated_descriptions(dataset.replies)
    return catalog.merge_descriptions_by_edition(
        materialize(_load_editions(dataset)), generated_df
    )


def _load_editions(dataset: Dataset) -> DataFrame:
    return catalog_rows(parse_workbooks(dataset.read("catalog_workbooks")))
