"""Distances and coordinates on a spherical Earth.

A position is a struct of `latitude` and `longitude` in degrees. Distances are in meters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from playmart.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000
# The Z-order curve quantizes 360 degrees into this many steps of about 60 cm each.
_Z_ORDER_STEPS = 2**26 - 1


def position_or_null(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return a position struct, or null if either coordinate is null or out of range."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return when(
        in_range, struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def distance_m(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the great-circle distance in meters, using the haversine formula."""
    a, b = as_column(a), as_column(b)

    def haversine(degrees: Column) -> Column:
        return sin(radians(degrees) / 2) ** 2

    cos_lat_product = cos(radians(a.latitude)) * cos(radians(b.latitude))
    hav_central_angle = haversine(
        b.latitude - a.latitude
    ) + cos_lat_product * haversine(b.longitude - a.longitude)
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(hav_central_angle, lit(1.0))))


def to_cartesian(position: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centered x, y and z, which need no special handling at the poles or the antimeridian."""
    position = as_column(position)
    latitude = radians(position.latitude)
    longitude = radians(position.longitude)
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }


def z_order(position: ColumnOrName) -> Column:
    """Return a position's Z-order index (Morton code). Close indexes tend to be geographically close."""
    position = as_column(position)

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits, ready for interleaving.
        return conv(F.bin(floor(degrees / 360 * _Z_ORDER_STEPS)), 4, 10).cast("bigint")

    return spread_bits(position.latitude + 90) * 2 + spread_bits(
        position.longitude + 180
    )
