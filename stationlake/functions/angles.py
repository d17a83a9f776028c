"""Column expressions for directions, in degrees clockwise from north."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.numbers import is_finite, round_half_away

SECTOR_DEGREES = 10
SECTORS = 360 // SECTOR_DEGREES
COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

# Below this mean resultant length, the unit vectors cancel out and the direction is undefined.
MIN_RESULTANT_LENGTH = 1e-6
BEARING_TOLERANCE = 1e-6


def sector(direction: Column) -> Column:
    """Return the lower bound of a direction's 10-degree sector, e.g. 0 for 360 and 350 for -5."""
    index = F.pmod(F.floor(direction % 360 / SECTOR_DEGREES), F.lit(SECTORS))
    return F.when(is_finite(direction), (index * SECTOR_DEGREES).cast("int"))


def bearing(east: Column, north: Column) -> Column:
    """Return the direction of a mean unit vector in whole degrees from 0 to 359."""
    degrees = round_half_away(
        F.degrees(F.atan2(east, north)) + 360, 0, BEARING_TOLERANCE
    )
    return F.when(
        F.hypot(east, north) >= MIN_RESULTANT_LENGTH, degrees.try_cast("int") % 360
    )


def compass_point(degrees: Column) -> Column:
    """Return the nearest of the eight compass points."""
    num_points = len(COMPASS_POINTS)
    index = F.floor(degrees * num_points / 360 + 0.5) % num_points
    return F.get(F.lit(list(COMPASS_POINTS)), index.cast("int"))
