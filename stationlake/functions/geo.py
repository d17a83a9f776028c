"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def cartesian_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates.

    A grid over these coordinates needs no special handling at the poles or the antimeridian.
    """
    axis_distance_km = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return {
        "x": axis_distance_km * F.cos(F.radians(lon)),
        "y": axis_distance_km * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    }


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
