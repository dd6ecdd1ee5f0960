"""Address formatting, distance calculations and a spatial grid for proximity search.

The grid uses 3D Cartesian cubes rather than latitude and longitude, so the poles and the
date line need no special cases. Chord distance (the straight line through the globe)
increases monotonically with great-circle distance, which makes it an exact filter.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Tolerance for every chord comparison, far above the floating-point error of a coordinate.
TOLERANCE_KM = 1e-8

_AXES = ("x", "y", "z")


def format_address(*parts: Column | str) -> Column:
    """Join address parts with a comma and a space, skipping null and empty parts."""
    return F.concat_ws(", ", F.array_remove(F.array(*parts), ""))


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are non-null and in range."""
    return F.coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False)
    )


def point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Build a struct of latitude and longitude in degrees and Cartesian x, y and z in kilometres."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        F.col(latitude).alias("latitude"),
        F.col(longitude).alias("longitude"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def distance_km(a: Column, b: Column) -> Column:
    """Return the haversine distance between two points."""
    sin_half_dlat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    cos_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(
            F.sqrt(
                F.least(sin_half_dlat**2 + cos_product * sin_half_dlon**2, F.lit(1.0))
            )
        )
    )


def chord_km(surface_km: float) -> float:
    """Convert the great-circle distance `surface_km` to a chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def grid_cell(position: Column, edge_km: float) -> Column:
    """Return the cell containing a position. Grids nest exactly if their edge ratio is a power of two."""
    return F.struct(*(F.floor(position[axis] / edge_km).alias(axis) for axis in _AXES))


def neighbouring_cells(position: Column, edge_km: float) -> Column:
    """Return the eight cells that cover all points within half an edge length of a position."""
    corner = {axis: F.floor(position[axis] / edge_km - 0.5) for axis in _AXES}

    def build_cell(index: Column) -> Column:
        offsets = (F.getbit(index, F.lit(bit)) for bit in range(len(_AXES)))
        return F.struct(
            *(
                (corner[axis] + offset).alias(axis)
                for axis, offset in zip(_AXES, offsets)
            )
        )

    return F.transform(F.sequence(F.lit(0), F.lit(7)), build_cell)


def bounding_box(position: Column) -> Column:
    """Aggregate positions into an axis-aligned bounding box with `low` and `high` corners."""
    low = F.struct(*(F.min(position[axis]).alias(axis) for axis in _AXES))
    high = F.struct(*(F.max(position[axis]).alias(axis) for axis in _AXES))
    return F.struct(low.alias("low"), high.alias("high"))


def point_box(position: Column) -> Column:
    """Return the zero-size bounding box of a single position."""
    return F.struct(position.alias("low"), position.alias("high"))


def chord_lower_bound(a: Column, b: Column) -> Column:
    """Return a lower bound on the chord distance between any point in box `a` and any point in box `b`."""
    gaps = [
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    return F.sqrt(sum(gap**2 for gap in gaps)) - TOLERANCE_KM


def chord_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the chord distance between any point in box `a` and any point in box `b`."""
    spans = [
        F.greatest(a["high"][axis] - b["low"][axis], b["high"][axis] - a["low"][axis])
        for axis in _AXES
    ]
    return F.sqrt(sum(span**2 for span in spans)) + TOLERANCE_KM
