"""Geospatial queries over providers and prices."""

from pyspark.sql import DataFrame, SparkSession

from procedure_costs.columns import NPI
from procedure_costs.operators import directory, geocoding, networks, proximity
from procedure_costs.plans import locations
from procedure_costs.queries.dataset import Dataset


def geocode_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every provider address, falling back to its ZIP centroid."""
    dataset = Dataset(spark, data_dir)
    geocoded_df = locations.geocode_providers(
        dataset.out, dataset.read("provider_addresses"), dataset.gazetteer
    ).rows
    return geocoded_df.select(
        "provider.address_id", f"provider.{NPI}", *geocoded_df.drop("provider").columns
    )


def provider_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices per provider and procedure, with the provider's name and location."""
    dataset = Dataset(spark, data_dir)
    geocoded_df = geocoding.geocode_providers(
        dataset.read("provider_addresses"), dataset.gazetteer
    )
    return directory.offers(
        locations.publish_directory(dataset.out, dataset.clean, geocoded_df).rows
    )


def resolve_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address and fallback ZIP that needs geocoding, with its gazetteer lookup result."""
    dataset = Dataset(spark, data_dir)
    geocoder = locations.Geocoder.from_gazetteer(dataset.gazetteer)
    return locations.resolve_places(
        dataset.out, dataset.read("provider_addresses"), geocoder
    ).rows


def geocode_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add coordinates to every price row."""
    dataset = Dataset(spark, data_dir)
    return geocoding.geocode_prices(dataset.prices, dataset.gazetteer)


def nearest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, find the three nearest locations within 25 km that offer the procedure."""
    dataset = Dataset(spark, data_dir)
    geocoded_df = geocoding.geocode_prices(dataset.prices, dataset.gazetteer)
    return proximity.find_nearest_offers(
        dataset.requests, geocoded_df, dataset.gazetteer
    )


def area_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, compute the average cost across all ZIPs within 15 km."""
    dataset = Dataset(spark, data_dir)
    return proximity.compute_area_average_prices(
        dataset.requests, dataset.clean, dataset.gazetteer
    )


def price_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate patient cost by procedure and map grid cell at three zoom levels."""
    return proximity.aggregate_price_map_cells(geocode_price_table(spark, data_dir))


def care_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster practices into hubs by walking distance."""
    dataset = Dataset(spark, data_dir)
    return proximity.find_care_hubs(
        dataset.read("provider_addresses"), dataset.gazetteer
    )


def practice_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into networks by shared practice addresses."""
    return networks.find_practice_networks(
        Dataset(spark, data_dir).read("provider_addresses")
    )
