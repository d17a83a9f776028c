"""Parsing and rounding of numeric measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*\z"
NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"

# Floating-point sums depend on row order, so results within this tolerance are treated as equal.
SUM_TOLERANCE = 1e-9


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity. Relies on Spark ordering NaN above every number."""
    return F.abs(value) < float("inf")


def parse_number(text: Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """Parse a string as a double. Missing-value markers such as ``MM`` or ``nan`` become null."""
    return F.when(text.rlike(pattern), text.try_cast("double"))


def _scale_and_snap(value: Column, places: int, tolerance: float) -> Column:
    """Scale by ``10**places`` and snap to the nearest multiple of 0.5 if within tolerance."""
    scaled = value * 10**places
    nearest_half = F.rint(scaled * 2) / 2
    within_tolerance = F.abs(scaled - nearest_half) <= tolerance * 10**places
    return F.when(within_tolerance, nearest_half).otherwise(scaled)


def round_half_even(
    value: Column, places: int, tolerance: float = SUM_TOLERANCE
) -> Column:
    """Round half to even (banker's rounding). Never returns negative zero."""
    return F.rint(_scale_and_snap(value, places, tolerance)) / 10**places + 0.0


def round_half_away(
    value: Column, places: int, tolerance: float = SUM_TOLERANCE
) -> Column:
    """Round half away from zero."""
    return F.round(_scale_and_snap(value, places, tolerance)) / 10**places
