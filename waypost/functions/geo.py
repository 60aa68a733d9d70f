"""Column expressions for coordinates and distances on a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_point(lat: Column | str = "lat", lng: Column | str = "lng") -> Column:
    """Check that coordinates are in range and not the (0, 0) sentinel for "unknown". Never null."""
    lat_col, lng_col = (
        F.col(value) if isinstance(value, str) else value for value in (lat, lng)
    )
    is_valid = (
        lat_col.between(-90, 90)
        & lng_col.between(-180, 180)
        & ((lat_col != 0) | (lng_col != 0))
    )
    return lat_col.isNotNull() & lng_col.isNotNull() & is_valid


def distance_m(
    lat_a: Column | str, lng_a: Column | str, lat_b: Column | str, lng_b: Column | str
) -> Column:
    """Return the great-circle (haversine) distance, rounded to the nearest metre."""
    lat_a_rad = F.radians(lat_a)
    lat_b_rad = F.radians(lat_b)
    lng_term = F.pow(F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2), 2)
    haversine = (
        F.pow(F.sin((lat_b_rad - lat_a_rad) / 2), 2)
        + F.cos(lat_a_rad) * F.cos(lat_b_rad) * lng_term
    )
    half_chord = F.least(F.sqrt(F.greatest(haversine, F.lit(0.0))), F.lit(1.0))
    return F.floor(2 * EARTH_RADIUS_M * F.asin(half_chord) + 0.5)


def to_cartesian(
    lat: Column | str = "lat", lng: Column | str = "lng"
) -> dict[str, Column]:
    """Return Earth-centred ``x, y, z`` in metres, continuous across the antimeridian and poles."""
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat_rad) * F.cos(lng_rad),
        "y": EARTH_RADIUS_M * F.cos(lat_rad) * F.sin(lng_rad),
        "z": EARTH_RADIUS_M * F.sin(lat_rad),
    }


def wrap_longitude(degrees: Column) -> Column:
    return F.pmod(degrees + 180, F.lit(360.0)) - 180


def map_tile(lat: Column, lng: Column, zoom: int) -> tuple[Column, Column]:
    """Return the Web Mercator tile ``(x, y)``, clamping out-of-bounds points to the edge tiles."""
    tiles_per_axis = 2**zoom
    # Web Mercator only extends to about 85 degrees latitude and diverges at the poles.
    lat_rad = F.radians(_clamp(lat, -89.0, 89.0))
    x = tiles_per_axis * (lng + 180) / 360
    y = tiles_per_axis * (1 - F.asinh(F.tan(lat_rad)) / math.pi) / 2
    tile_x, tile_y = (
        _clamp(F.floor(value), 0, tiles_per_axis - 1).cast("int") for value in (x, y)
    )
    return tile_x, tile_y


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(value, F.lit(high)))
