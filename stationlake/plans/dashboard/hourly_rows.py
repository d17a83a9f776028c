"""Hourly rows for the dashboard's table view, projected to the display columns."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import DEFAULT_AS_OF
from stationlake.operators.periods import (
    select_display_columns,
    newest_first,
    filter_recent_rows,
    top_rows,
)
from stationlake.sources.rollups import SOURCE_RAW, read_rollup
from stationlake.sources.tables import StationFilter
from stationlake.storage.exports import export_json
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import open_lake


def recent_hourly_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    stations: StationFilter = None,
    hours: int = 48,
    as_of: datetime = DEFAULT_AS_OF,
    source: str = SOURCE_RAW,
    lake_dir: str | None = None,
) -> DataFrame:
    """Return the hourly rows from the last ``hours`` hours and export them as JSON, newest first."""
    since = as_of - timedelta(hours=hours)
    hourly_df = read_rollup(spark, data_dir, "hourly", source, stations, since)
    recent_df = checkpoint(
        select_display_columns(filter_recent_rows(hourly_df, hours, as_of))
    )
    path = open_lake(spark, lake_dir).new_report_path("recent_hourly_rows")
    export_json(recent_df.orderBy(*newest_first()), path)
    return recent_df


def last_hourly_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    stations: StationFilter = None,
    limit: int = 100,
    source: str = SOURCE_RAW,
) -> DataFrame:
    """Return the latest ``limit`` hourly rows across all selected stations, not per station.

    The latest ``limit`` hours with data contain at least ``limit`` rows. Those hours are found from
    the key columns alone, and only their readings are aggregated.
    """
    hours = (
        read_rollup(spark, data_dir, "hourly", source, stations)
        .select("hour")
        .distinct()
    )
    since = hours.orderBy(F.desc("hour")).limit(limit).agg(F.min("hour")).first()[0]
    hourly_df = read_rollup(spark, data_dir, "hourly", source, stations, since)
    return top_rows(select_display_columns(hourly_df), newest_first(), limit)
