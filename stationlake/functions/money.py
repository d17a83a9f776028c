"""Exact aggregations of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.schemas import MONEY_TYPE


def mean_amount(amount: Column) -> Column:
    """Return the mean to the nearest cent (ties away from zero), or null if there are no values.

    Uses integer division on cents to avoid double rounding, since Spark's ``avg`` already rounds
    to six decimal places.
    """
    total_cents = (F.sum(amount) * 100).cast("decimal(32,0)")
    count = F.nullif(F.count(amount), F.lit(0))
    rounded = F.call_function("div", 2 * F.abs(total_cents) + count, 2 * count)
    return (
        F.when(total_cents < 0, -rounded).otherwise(rounded).cast("decimal(20,0)") / 100
    ).cast(MONEY_TYPE)
