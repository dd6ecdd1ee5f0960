"""Queries that build, refresh and publish the price table and its variants."""

from pyspark.sql import DataFrame, SparkSession

from procedure_costs.distributed.scratch import materialize
from procedure_costs.operators import networks, pricing
from procedure_costs.operators.catalog import merge_descriptions
from procedure_costs.operators.deliveries import to_stored_claims, preview_price_changes
from procedure_costs.operators.replies import extract_generated_descriptions
from procedure_costs.plans import deliveries, prices, refresh, serving
from procedure_costs.queries.dataset import Dataset
from procedure_costs.sources.claim_files import loaded_claims, parse_claim_lines
from procedure_costs.sources.database import serving_database


def build_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average charge, allowed amount, payment and patient share per street and procedure."""
    return Dataset(spark, data_dir).publish_prices()


def price_table_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price table from the raw claim CSV files."""
    dataset = Dataset(spark, data_dir)
    return prices.build_price_table_from_files(
        dataset.out, dataset.read("claim_csv_lines"), dataset.code_list
    ).rows


def price_table_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average prices per ZIP and procedure, so that a lookup returns a single row."""
    dataset = Dataset(spark, data_dir)
    return prices.build_price_table(
        dataset.out, dataset.claims, dataset.code_list, grain="zip"
    ).rows


def listed_procedure_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices per ZIP for the common procedures excluded from the main price table."""
    dataset = Dataset(spark, data_dir)
    return pricing.compute_listed_procedure_prices(dataset.claims, dataset.code_list)


def multi_provider_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices aggregated from at least three providers."""
    return pricing.filter_multi_provider_prices(Dataset(spark, data_dir).price_table)


def number_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to the price rows, ordered by street and procedure."""
    dataset = Dataset(spark, data_dir)
    return prices.number_price_table(dataset.out, dataset.price_table).rows


def service_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices per ZIP and procedure, weighted by service count."""
    return pricing.compute_service_weighted_prices(Dataset(spark, data_dir).clean)


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each procedure's prices to the city, state and national levels."""
    return pricing.roll_up_prices(Dataset(spark, data_dir).clean)


def street_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that lookups miss because the same street line occurs in multiple ZIPs."""
    return pricing.find_street_collisions(Dataset(spark, data_dir).clean)


def unify_street_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a street address to its canonical spelling."""
    return networks.unify_street_spellings(Dataset(spark, data_dir).clean)


def price_table_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by canonical address, merging spelling variants and keeping different ZIPs separate."""
    clean_df = Dataset(spark, data_dir).clean
    return pricing.aggregate_prices_by_address(
        clean_df, networks.unify_street_spellings(clean_df)
    )


def refresh_prices_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deliveries and refresh the stored price table, rewriting only the affected groups."""
    dataset = Dataset(spark, data_dir)
    dataset.publish_prices()
    deliveries.get_or_create_claims_table(dataset.out, dataset.path("claims"))
    deliveries.apply_deliveries(dataset.out, dataset.read("claim_csv_lines"))
    return deliveries.refresh_prices(dataset.out, dataset.code_list).rows


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all preparation jobs and return the row count of each published table."""
    dataset = Dataset(spark, data_dir)
    return refresh.full_refresh(
        dataset.out, {kind: dataset.path(kind) for kind in refresh.INPUT_KINDS}
    ).rows


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the patient-facing prices that the deliveries would add, remove or change."""
    dataset = Dataset(spark, data_dir)
    delivered_df = materialize(
        loaded_claims(parse_claim_lines(dataset.read("claim_csv_lines")))
    )
    return preview_price_changes(
        to_stored_claims(dataset.claims), delivered_df, dataset.code_list
    )


def publish_prices_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price table to the serving database and read it back."""
    with serving_database(spark) as database:
        return serving.publish_prices(
            database, Dataset(spark, data_dir).price_table
        ).rows.drop("id")


def query_database_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the serving database for the distinct codes in the price and catalog tables."""
    dataset = Dataset(spark, data_dir)
    with serving_database(spark) as database:
        return serving.database_codes(
            database, dataset.price_table, dataset.catalog
        ).rows


def publish_descriptions_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish descriptions to the serving database and return the codes and descriptions in each table."""
    dataset = Dataset(spark, data_dir)
    generated_df = materialize(extract_generated_descriptions(dataset.replies))
    merged_df = materialize(merge_descriptions(dataset.catalog, generated_df))
    with serving_database(spark) as database:
        serving.load_prices_if_absent(database, dataset.price_table)
        return serving.publish_descriptions(
            database, dataset.catalog, generated_df, merged_df
        ).rows
