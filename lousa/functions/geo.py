"""Geospatial functions for a spherical Earth, with angles in degrees and distances in km."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_position(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are in range; missing values follow SQL null semantics."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance in km; exactly 0 for identical coordinates."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z``, avoiding pole and date line edge cases."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
