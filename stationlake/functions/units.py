"""Conversions between US, metric and nautical units."""

from pyspark.sql import Column

# Conversion factors, at the same precision as the published figures use.
MPH_PER_MPS = 2.236936
MPS_PER_KNOT = 0.514444
MPH_PER_KNOT = 1.15078
HPA_PER_INHG = 33.8639

CONVERSION_FACTORS = {
    ("m/s", "mph"): MPH_PER_MPS,
    ("kt", "m/s"): MPS_PER_KNOT,
    ("kt", "mph"): MPH_PER_KNOT,
    ("inHg", "hPa"): HPA_PER_INHG,
}


def convert(value: Column, source: str, target: str) -> Column:
    """Convert between ``C`` and ``F``; ``m/s``, ``mph`` and ``kt``; or ``hPa`` and ``inHg``."""
    if source == target:
        return value
    if (source, target) == ("C", "F"):
        return value * 9 / 5 + 32
    if (source, target) == ("F", "C"):
        return (value - 32) * 5 / 9
    if (source, target) in CONVERSION_FACTORS:
        return value * CONVERSION_FACTORS[source, target]
    if (target, source) in CONVERSION_FACTORS:
        return value / CONVERSION_FACTORS[target, source]
    raise ValueError(f"cannot convert {source!r} to {target!r}")
