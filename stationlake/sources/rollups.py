"""Hourly and daily dashboard rollups, computed from raw readings or read from lake tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.rollups import daily_rollup, hourly_rollup
from stationlake.schemas import (
    HOURLY_SOLAR,
    SOLAR_MEASURES,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    WEATHER_RAW,
)
from stationlake.sources.tables import StationFilter, table_exists, read_table

SOURCE_RAW = "raw"
SOURCE_ROLLUPS = "rollups"

ROLLUP_TABLE_BY_GRAIN = {"hourly": WEATHER_HOURLY, "daily": WEATHER_DAILY}


def read_rollup(
    spark: SparkSession,
    data_dir: str,
    grain: str,
    source: str = SOURCE_RAW,
    stations: StationFilter = None,
    since: datetime | None = None,
) -> DataFrame:
    """Read the ``hourly`` or ``daily`` rollup; buckets starting before ``since`` may be partial.

    The ``raw`` source is always up to date. The ``rollups`` source reads the much smaller
    pre-aggregated lake tables that are maintained during loads.
    """
    if source == SOURCE_ROLLUPS:
        spec = ROLLUP_TABLE_BY_GRAIN[grain]
        # Rows written before the migration have no local time, so derive it from the key.
        bucket_start = F.col(spec.dated_by).cast("timestamp_ntz")
        return read_table(spark, data_dir, spec, stations, since).withColumn(
            "local_time", bucket_start
        )
    if source != SOURCE_RAW:
        raise ValueError(
            f"unknown source {source!r}; choose from {SOURCE_RAW}, {SOURCE_ROLLUPS}"
        )
    raw_df = read_table(spark, data_dir, WEATHER_RAW, stations, since)
    return (
        hourly_rollup(raw_df, *SOLAR_MEASURES)
        if grain == "hourly"
        else daily_rollup(raw_df)
    )


def read_summary_hours(
    spark: SparkSession,
    data_dir: str,
    source: str = SOURCE_RAW,
    stations: StationFilter = None,
    since: datetime | None = None,
) -> DataFrame:
    """Read hourly rows for summaries. Stored solar measures are unioned in to avoid a join."""
    hourly_df = read_rollup(spark, data_dir, "hourly", source, stations, since)
    if source == SOURCE_RAW or not table_exists(spark, data_dir, HOURLY_SOLAR):
        return hourly_df
    solar_df = read_table(spark, data_dir, HOURLY_SOLAR, stations, since)
    return hourly_df.unionByName(
        solar_df.withColumnRenamed("hour", "local_time"), allowMissingColumns=True
    )
