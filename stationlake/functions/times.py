"""Expressions for station local time (``timestamp_ntz``) and UTC timestamps (``timestamp``).

They require the session time zone to be UTC, which every reader in the library ensures.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default for ``as_of``, which jobs use instead of the system clock so that runs are reproducible.
DEFAULT_AS_OF = datetime(2024, 3, 12, 20)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Epoch seconds at the start of year 1 and at the end of year 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

LOCAL_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
STRICT_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?\z"
)
EPOCH_PATTERN = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"

# Two-digit years below this are in the 2000s, the others in the 1900s.
CENTURY_PIVOT = 70


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from ``dt``, ignoring its time zone."""
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(dt: datetime) -> int:
    """Convert ``dt`` to epoch seconds, treating a naive datetime as UTC."""
    return int((dt if dt.tzinfo else dt.replace(tzinfo=UTC)).timestamp())


def timestamp_lit(dt: datetime) -> Column:
    """Create a ``timestamp`` literal from ``dt``, treating a naive datetime as UTC."""
    return F.timestamp_seconds(F.lit(to_epoch_seconds(dt)))


def floor_hour(local_time: Column | str) -> Column:
    """Truncate a local timestamp to the hour."""
    return F.date_trunc("hour", local_time).cast("timestamp_ntz")


def floor_timestamp(time_utc: Column, interval_seconds: int) -> Column:
    """Floor a timestamp to the start of its interval. Intervals are aligned to midnight UTC."""
    seconds = F.unix_seconds(time_utc)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(interval_seconds)))


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(seconds.between(*EPOCH_RANGE), F.timestamp_seconds(seconds))


def parse_wall_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as local time. Other formats and invalid times become null."""
    return F.when(text.rlike(LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_instant(text: Column) -> Column:
    """Parse epoch seconds or an ISO 8601 timestamp, assuming UTC if it has no offset."""
    with_seconds = F.regexp_replace(text, r"^(.{16})(?!:)", "$1:00")
    return F.when(text.rlike(EPOCH_PATTERN), from_epoch(text.try_cast("double"))).when(
        text.rlike(ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def parse_full_instant(text: Column) -> Column:
    """Strictly parse an ISO 8601 timestamp with whole seconds, assuming UTC if it has no offset."""
    return F.when(text.rlike(STRICT_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def instant_from_parts(
    year: Column, month: Column, day: Column, hour: Column, minute: Column
) -> Column:
    """Build a UTC timestamp from integer fields, or null if they do not form a valid time."""
    century = F.when(year < CENTURY_PIVOT, 2000).when(year < 100, 1900).otherwise(0)
    full_year = F.when(year >= 0, year + century)
    return F.try_make_timestamp(full_year, month, day, hour, minute, F.lit(0))


def is_near_minute(time_utc: Column, minute: int, tolerance_minutes: int = 0) -> Column:
    """Check if a timestamp is within the tolerance (inclusive) of ``minute`` in the same hour."""
    micros_per_minute = 60_000_000
    micros_past_hour = F.pmod(F.unix_micros(time_utc), F.lit(60 * micros_per_minute))
    return (
        F.abs(micros_past_hour - minute * micros_per_minute)
        <= tolerance_minutes * micros_per_minute
    )
