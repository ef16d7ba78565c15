"""Coordinate and distance functions based on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

from tunehouse.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether latitude and longitude are non-null and within their valid ranges (inclusive)."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def to_cartesian_km(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in km, avoiding edge cases at the antimeridian and poles."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {
        "x": cos(lat) * cos(lon) * EARTH_RADIUS_KM,
        "y": cos(lat) * sin(lon) * EARTH_RADIUS_KM,
        "z": sin(lat) * EARTH_RADIUS_KM,
    }


def great_circle_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the haversine distance in km between two points given in degrees."""
    sin_half_dlat = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlon = sin(radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_KM)
