"""Jobs that geocode providers using a gazetteer or an external geocoding service."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.distributed.scratch import materialize
from procedure_costs.functions.geo import format_address
from procedure_costs.operators import directory, geocoding
from procedure_costs.operators.services import GeocodingService, request_coordinates
from procedure_costs.plans import outputs
from procedure_costs.plans.asking import fetch_with_cache
from procedure_costs.plans.outputs import JobResult, finish_job
from procedure_costs.sources.tables import Warehouse


@dataclass(frozen=True)
class Geocoder:
    """A geocoding backend that adds `latitude`, `longitude` and `error` to a DataFrame of `place` strings."""

    ask: Callable[[DataFrame], DataFrame]
    calls_per_write: int | None = None

    @classmethod
    def from_service(
        cls,
        service: GeocodingService,
        max_calls: int = 4,
        calls_per_write: int = 10_000,
    ) -> "Geocoder":
        """Wrap a service that maps a place to (latitude, longitude) or None, with up to `max_calls` concurrent calls."""
        return cls(
            partial(request_coordinates, service=service, max_calls=max_calls),
            calls_per_write,
        )

    @classmethod
    def from_gazetteer(cls, gazetteer: DataFrame) -> "Geocoder":
        """Create a geocoder backed by a lookup table of any size, with one row per known place."""
        no_error = F.lit(None).cast("string")
        return cls(
            lambda places: places.join(gazetteer, "place", "left").withColumn(
                "error", no_error
            )
        )


def geocode_providers(
    out: Warehouse, addresses: DataFrame, gazetteer: DataFrame
) -> JobResult:
    """Publish one record per provider address, with its coordinates or the geocoding error."""
    locations = out.table(outputs.PROVIDER_LOCATIONS).replace(
        geocoding.geocode_providers(addresses, gazetteer)
    )
    return finish_job("geocode_providers", locations)


def publish_directory(
    out: Warehouse, cleaned_claims: DataFrame, locations: DataFrame
) -> JobResult:
    """Overwrite the directory with one record per provider, including its location and prices."""
    records = out.table(outputs.PROVIDER_DIRECTORY).replace(
        directory.build_provider_records(cleaned_claims, locations)
    )
    return finish_job("publish_directory", records, providers=records.count())


def resolve_places(
    out: Warehouse, addresses: DataFrame, geocoder: Geocoder
) -> JobResult:
    """Geocode each distinct address once, falling back to its ZIP only if the address is unresolved.

    Responses, including those with no match, are cached for later runs. The result has one row per
    required place string and can be used as the gazetteer for `geocode_providers`.
    """

    def geocode_with_cache(lookups: DataFrame) -> DataFrame:
        cache_table = out.table(outputs.GEOCODER_RESPONSES)
        places = lookups.select("place").distinct()
        return geocoding.filter_valid_places(
            fetch_with_cache(
                cache_table, places, "place", geocoder.ask, geocoder.calls_per_write
            )
        )

    formatted_addresses = addresses.select(
        format_address(*geocoding.ADDRESS_PARTS).alias("place"), "zip"
    )
    address_counts = materialize(
        formatted_addresses.filter(F.col("place") != "").groupBy("place", "zip").count()
    )
    fallback_zip_counts = materialize(
        address_counts.join(geocode_with_cache(address_counts), "place", "left_anti")
        .filter((F.col("zip") != "") & (F.col("zip") != F.col("place")))
        .groupBy(F.col("zip").alias("place"))
        .agg(F.sum("count").alias("count"))
    )
    place_counts = (
        address_counts.drop("zip")
        .unionByName(fallback_zip_counts)
        .groupBy("place")
        .agg(F.sum("count").alias("address_rows"))
    )
    places = place_counts.join(
        geocode_with_cache(fallback_zip_counts), "place", "left"
    ).select(
        "place",
        F.col("latitude").isNotNull().alias("resolved"),
        "latitude",
        "longitude",
        "address_rows",
    )
    return finish_job("resolve_places", places)
