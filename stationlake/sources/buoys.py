"""Read raw buoy records from the download client, which stores measures as strings."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.numbers import parse_number
from stationlake.functions.times import (
    instant_from_parts,
    parse_full_instant,
    parse_instant,
)
from stationlake.operators.columns import add_missing_columns
from stationlake.operators.dedupe import last_per_key
from stationlake.schemas import BUOY_ARCHIVE, BUOY_READINGS, string_columns
from stationlake.sources.tables import read_as_stored, read_with_inferred_schema

STANDARD_FEED = "stdmet"
CONTINUOUS_WIND_FEED = "cwind"
# In order of precedence when both feeds report the same timestamp.
FEEDS = (STANDARD_FEED, CONTINUOUS_WIND_FEED)

BUOY_KEY = ("station_id", "time_utc")

# Candidate column names for the full timestamp and for its components, in order of preference.
TIME_COLUMNS = ("datetime", "date_time", "time", "timestamp", "obs_time", "DATE_TIME")
TIME_PARTS = {
    "year": ("YYYY", "YY", "Year", "year"),
    "month": ("MM", "Month", "month"),
    "day": ("DD", "Day", "day"),
    "hour": ("hh", "HH", "Hr", "HR", "hour"),
    "minute": ("mm", "MIN", "Minute", "minute"),
}
OPTIONAL_TIME_PARTS = ("hour", "minute")

# Maps archive measure columns to the column names used in the metric tables.
ARCHIVE_COLUMN_MAPPING = {
    "atmp": "temp_c",
    "dewp": "dewpoint_c",
    "wdir": "wind_dir",
    "wspd": "wind_mps",
    "gst": "gust_mps",
    "pres": "pressure_hpa",
    "wtmp": "sea_temp_c",
}


def with_numeric_measures(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select the identifier columns and the given measures, parsed as numbers."""
    numeric_cols = [parse_number(F.col(name)).alias(name) for name in measures]
    return readings.select("reading_id", "feed", *BUOY_KEY, *numeric_cols)


def read_buoy_readings(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Read the timestamped records of the given feeds, with measures parsed as numbers."""
    readings = read_as_stored(spark, data_dir, BUOY_READINGS)
    filtered_df = readings.filter(F.col("feed").isin(*feeds) & F.isnotnull("time_utc"))
    return with_numeric_measures(filtered_df, measures)


def read_buoy_feed(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    feed: str = STANDARD_FEED,
) -> DataFrame:
    """Read one feed, deduplicated by station and time, keeping the last ingested record."""
    readings = read_buoy_readings(spark, data_dir, measures, [feed]).drop("feed")
    return last_per_key(readings, BUOY_KEY, ["reading_id"]).drop("reading_id")


def combine_feeds(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Merge feeds into one row per station and time, coalescing each measure in feed order.

    Only the last ingested record of each feed is used. Both feeds are deduplicated in a single
    aggregation, so only one shuffle is needed.
    """
    record = F.struct(*measures)
    ingest_order = F.col("reading_id")
    latest_per_feed = [
        F.max_by(record, F.when(F.col("feed") == feed, ingest_order)).alias(feed)
        for feed in FEEDS
    ]
    combined = [
        F.coalesce(*[F.col(feed)[m] for feed in FEEDS]).alias(m) for m in measures
    ]
    return (
        readings.groupBy(*BUOY_KEY).agg(*latest_per_feed).select(*BUOY_KEY, *combined)
    )


def assemble_buoy_times(
    df: DataFrame, parse: Callable[[Column], Column] = parse_instant
) -> DataFrame:
    """Replace the time columns of external buoy data with ``time_utc`` and ``time_source``.

    Each row uses its first non-null timestamp column, even if ``parse`` cannot parse the value.
    If there is none, the timestamp is built from its components and the source is ``parts``.
    Columns are referenced by position because Spark resolves names case-insensitively and cannot
    distinguish ``MM`` from ``mm``.
    """
    cols = {name: F.col(f"_{index}") for index, name in enumerate(df.columns)}

    def get_time_part(name: str) -> Column:
        candidates = [
            cols[alias].try_cast("int") for alias in TIME_PARTS[name] if alias in cols
        ]
        return F.coalesce(
            *candidates, F.lit(0 if name in OPTIONAL_TIME_PARTS else None).cast("int")
        )

    def time_struct(time_utc: Column, source: str) -> Column:
        return F.struct(time_utc.alias("time_utc"), F.lit(source).alias("time_source"))

    timestamps = [
        F.when(
            cols[name].isNotNull(), time_struct(parse(cols[name].cast("string")), name)
        )
        for name in TIME_COLUMNS
        if name in cols
    ]
    time = F.coalesce(
        *timestamps,
        time_struct(instant_from_parts(*map(get_time_part, TIME_PARTS)), "parts"),
    )
    time_col_names = {
        *TIME_COLUMNS,
        *(name for names in TIME_PARTS.values() for name in names),
    }
    other_cols = [
        col.alias(name) for name, col in cols.items() if name not in time_col_names
    ]
    positional_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    return positional_df.select(F.inline(F.array(time)), *other_cols)


def read_buoy_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived records with UTC timestamps and metric column names.

    Records without a valid timestamp get a rejection ``reason``.
    """
    raw_df = read_with_inferred_schema(spark, data_dir, BUOY_ARCHIVE)
    evidence = F.to_json(F.struct("*")).alias("evidence")
    parsed_df = assemble_buoy_times(raw_df.select("*", evidence), parse_full_instant)
    parsed_df = add_missing_columns(parsed_df, string_columns(*ARCHIVE_COLUMN_MAPPING))
    is_missing_time = F.isnull("time_utc")
    return parsed_df.select(
        *BUOY_KEY,
        "record_id",
        "time_source",
        *[
            parse_number(F.col(old)).alias(new)
            for old, new in ARCHIVE_COLUMN_MAPPING.items()
        ],
        F.when(is_missing_time, "no_valid_time").alias("reason"),
        F.when(is_missing_time, F.col("evidence")).alias("evidence"),
    )
