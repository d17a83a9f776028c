"""Relative humidity and dew point using the Magnus formula. Temperatures are in °C."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnus coefficients over water (Alduchov and Eskridge, 1996).
MAGNUS_SLOPE = 17.625
MAGNUS_OFFSET_C = 243.04


def _saturation_exponent(temp_c: Column) -> Column:
    return F.try_divide(MAGNUS_SLOPE * temp_c, MAGNUS_OFFSET_C + temp_c)


def relative_humidity(temp_c: Column, dewpoint_c: Column) -> Column:
    """Compute relative humidity in percent, capped at 100."""
    percent = 100 * F.exp(
        _saturation_exponent(dewpoint_c) - _saturation_exponent(temp_c)
    )
    return F.when(percent > 100, 100.0).otherwise(percent)


def dewpoint(temp_c: Column, humidity: Column) -> Column:
    """Compute the dew point in °C, or null if the humidity is not positive."""
    exponent = _saturation_exponent(temp_c) + F.log(humidity / 100)
    return F.try_divide(MAGNUS_OFFSET_C * exponent, MAGNUS_SLOPE - exponent)
