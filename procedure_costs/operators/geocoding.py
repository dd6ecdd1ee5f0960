"""Address geocoding using a gazetteer, a lookup table with one row per `place` string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procedure_costs.columns import CITY, CODE, ESTIMATED_PAYMENT, STATE, STREET, ZIP
from procedure_costs.distributed.joins import balanced_join, fits_broadcast
from procedure_costs.distributed.scratch import materialize
from procedure_costs.functions.geo import format_address, has_valid_coordinates

ADDRESS_PARTS = ("street", "city", "state", "zip")

# Error message for addresses that cannot be geocoded.
GEOCODE_FAILURE_MESSAGE = "Unable to geocode"


def filter_valid_places(gazetteer: DataFrame) -> DataFrame:
    """Return gazetteer entries with a non-empty `place` and valid coordinates."""
    is_valid = (F.col("place") != "") & has_valid_coordinates(
        F.col("latitude"), F.col("longitude")
    )
    return gazetteer.filter(is_valid).select("place", "latitude", "longitude")


def with_coordinates(
    df: DataFrame, place_column: str, gazetteer: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `latitude` and `longitude` by joining to the gazetteer on `place_column`."""
    return balanced_join(
        df,
        filter_valid_places(gazetteer).withColumnRenamed("place", place_column),
        place_column,
        how,
    )


def with_zip_centre(
    df: DataFrame, zip_column: str, gazetteer: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the coordinates of each row's ZIP centroid using `with_coordinates`.

    A gazetteer too large to broadcast is first filtered to the small set of ZIPs in use, to avoid
    shuffling `df`.
    """
    if not fits_broadcast(filter_valid_places(gazetteer)):
        df = materialize(df)
        distinct_zips = materialize(
            df.select(F.col(zip_column).alias("place")).distinct()
        )
        gazetteer = materialize(gazetteer.join(distinct_zips, "place", "left_semi"))
    return with_coordinates(df, zip_column, gazetteer, how)


def geocode_addresses(
    df: DataFrame, address_columns: tuple[str, ...], gazetteer: DataFrame
) -> DataFrame:
    """Add the formatted `address`, its coordinates and `matched_by`. `address_columns` must end with the ZIP.

    Addresses missing from the gazetteer fall back to the ZIP centroid, then to null coordinates.
    """
    with_centroid = (
        with_zip_centre(df, address_columns[-1], gazetteer, "left")
        .withColumnsRenamed(
            {"latitude": "_zip_latitude", "longitude": "_zip_longitude"}
        )
        .withColumn("address", format_address(*address_columns))
    )
    matched_by = F.when(F.col("latitude").isNotNull(), "address").when(
        F.col("_zip_latitude").isNotNull(), "zip"
    )
    return with_coordinates(with_centroid, "address", gazetteer, "left").select(
        *df.columns,
        "address",
        F.coalesce("latitude", "_zip_latitude").alias("latitude"),
        F.coalesce("longitude", "_zip_longitude").alias("longitude"),
        matched_by.otherwise("none").alias("matched_by"),
    )


def geocode_providers(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return coordinates or an `error` for each provider address, with the input columns nested under `provider`."""
    return geocode_addresses(addresses, ADDRESS_PARTS, gazetteer).select(
        F.struct(*addresses.columns).alias("provider"),
        "address",
        "latitude",
        "longitude",
        "matched_by",
        F.when(F.col("matched_by") == "none", GEOCODE_FAILURE_MESSAGE).alias("error"),
    )


def geocode_prices(prices: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Geocode the address of each price row."""
    address_columns = (STREET, CITY, STATE, ZIP)
    geocoded = geocode_addresses(
        prices.select(*address_columns, CODE, ESTIMATED_PAYMENT),
        address_columns,
        gazetteer,
    )
    return geocoded.select(
        STREET, CODE, ZIP, ESTIMATED_PAYMENT, "latitude", "longitude", "matched_by"
    )
