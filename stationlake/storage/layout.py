"""Partitioning schemes for stored tables."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.schemas import TableSpec


@dataclass(frozen=True)
class PartitionLayout:
    """The period for date-partitioned tables and the bucket count for hash-partitioned tables."""

    period: Literal["day", "month", "year"]
    buckets: int

    def partition_name(self, spec: TableSpec) -> str:
        return f"part_{self.period}" if spec.dated_by else f"part_of_{self.buckets}"

    def partition(self, spec: TableSpec) -> Column:
        """Return the expression that computes a row's partition value."""
        if spec.dated_by:
            return self.period_number(F.col(spec.dated_by))
        return F.pmod(F.xxhash64(spec.key[0]), F.lit(self.buckets))

    def period_number(self, time_col: Column) -> Column:
        """Encode a time as a ``yyyyMMdd``, ``yyyyMM`` or ``yyyy`` integer; 0 if null or invalid."""
        date = time_col.try_cast("date")
        year = F.year(date).cast("bigint")
        year_month = year * 100 + F.month(date)
        values_by_period = {
            "year": year,
            "month": year_month,
            "day": year_month * 100 + F.day(date),
        }
        return F.coalesce(values_by_period[self.period], F.lit(0))


YEARLY = PartitionLayout("year", buckets=1)
MONTHLY = PartitionLayout("month", buckets=8)
DAILY = PartitionLayout("day", buckets=256)

LAYOUTS = (DAILY, MONTHLY, YEARLY)


def get_layout_for_period(period: str) -> PartitionLayout:
    """Return the layout that partitions dated tables by the given calendar period."""
    by_period = {layout.period: layout for layout in LAYOUTS}
    if period not in by_period:
        raise ValueError(
            f"unknown period {period!r}; choose from {', '.join(by_period)}"
        )
    return by_period[period]
