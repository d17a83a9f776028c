"""Dashboard summary cards: a station's key metrics over a period."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.times import DEFAULT_AS_OF
from stationlake.operators.columns import backfill_time_columns, cast_columns
from stationlake.operators.periods import (
    SUMMARY_PERIODS,
    summarise_periods,
    summary_start,
)
from stationlake.schemas import STORED_HOURLY
from stationlake.sources.rollups import SOURCE_RAW, read_rollup, read_summary_hours
from stationlake.sources.tables import StationFilter, read_table


def period_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    stations: StationFilter = None,
    periods: Sequence[str] = SUMMARY_PERIODS,
    as_of: datetime = DEFAULT_AS_OF,
    source: str = SOURCE_RAW,
) -> DataFrame:
    """Summarise each station over the last day, week and 30 days, the year and all time.

    Metrics are aggregated from hourly means, so hours with many readings get no extra weight.
    An unknown period defaults to all time. Only ``station_id`` is read from readings older than
    every period, so that a station with no readings in a period still gets a row.
    """
    since = summary_start(periods, as_of)
    hourly = read_summary_hours(spark, data_dir, source, stations, since)
    if since is not None:
        station_ids = read_rollup(spark, data_dir, "hourly", source, stations).select(
            "station_id"
        )
        hourly = hourly.unionByName(station_ids.distinct(), allowMissingColumns=True)
    return summarise_periods(hourly, periods, as_of)


def stored_period_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    stations: StationFilter = None,
    periods: Sequence[str] = SUMMARY_PERIODS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Summarise stations from the unmigrated hourly table, whose raw rows may no longer exist."""
    stored = read_table(spark, data_dir, STORED_HOURLY, stations)
    hourly = backfill_time_columns(
        cast_columns(stored, {"hour": "timestamp_ntz"}), "hourly"
    )
    return summarise_periods(hourly, periods, as_of)
