"""Compute full-table rollups and upsert them into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.columns import cast_columns
from stationlake.operators.merges import upsert_rows
from stationlake.operators.rollups import daily_rollup, hourly_rollup
from stationlake.plans.rollups.refresh import invalidate_rollups
from stationlake.schemas import (
    STORED_DAILY,
    STORED_HOURLY,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    WEATHER_RAW,
    TableSpec,
    double_columns,
)
from stationlake.session import run_concurrently
from stationlake.sources.readings import filter_keyed_readings
from stationlake.sources.tables import lake_copy, read_table
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.table import Table

# Maps each daily measure to a SQL aggregate over the day's hourly rows.
DAILY_FROM_HOURLY_AGGREGATES = {
    "temp_avg": "avg(temp_avg)",
    "temp_low": "min(temp_min)",
    "temp_high": "max(temp_max)",
    "humidity_avg": "avg(humidity_avg)",
    "wind_speed_avg": "avg(wind_speed_avg)",
    "wind_speed_low": "min(wind_speed_min)",
    "wind_speed_high": "max(wind_speed_max)",
    "wind_gust_max": "max(wind_gust_max)",
    "dew_point_avg": "avg(dew_point_avg)",
    "pressure_max": "max(pressure_max)",
    "pressure_min": "min(pressure_min)",
    "precip_total": "coalesce(sum(precip_total), 0)",
}

DAILY_FROM_HOURLY = TableSpec(
    "daily_from_hourly",
    {
        "station_id": "string",
        "day": "date",
        "hours": "bigint",
        **double_columns(*DAILY_FROM_HOURLY_AGGREGATES),
    },
    key=("station_id", "day"),
    dated_by="day",
)


def _read_stored_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = cast_columns(
        read_table(spark, data_dir, STORED_HOURLY), {"hour": "timestamp_ntz"}
    )
    return hourly.withColumn("day", F.to_date("hour")).select(*WEATHER_HOURLY.columns)


def get_or_seed_hourly_table(lake: Lake, data_dir: str) -> Table:
    """Return the lake's hourly table, seeded if missing with the hourly rows in ``data_dir``."""
    return lake.seeded_table(
        WEATHER_HOURLY, lambda: _read_stored_hourly(lake.spark, data_dir)
    )


def get_or_seed_daily_table(lake: Lake, data_dir: str) -> Table:
    """Return the lake's daily table, seeded if missing with the daily rows in ``data_dir``."""

    def read_stored_daily() -> DataFrame:
        daily = cast_columns(
            read_table(lake.spark, data_dir, STORED_DAILY), {"date": "date"}
        )
        return daily.withColumn("day", F.col("date"))

    return lake.seeded_table(WEATHER_DAILY, read_stored_daily)


def seed_weather_tables(lake: Lake, data_dir: str) -> None:
    """Seed any missing raw, hourly or daily table in the lake from ``data_dir``."""
    run_concurrently(
        lake.spark,
        lambda: lake_copy(lake, data_dir, WEATHER_RAW),
        lambda: get_or_seed_hourly_table(lake, data_dir),
        lambda: get_or_seed_daily_table(lake, data_dir),
    )


def hourly_rollup_upsert(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate the raw readings by hour, upsert them into the hourly table, and return the table.

    Stored hours with no remaining raw rows keep their values. A full rollup affects nearly every
    partition, so it is merged in one pass rather than staged first to find the affected ones.
    """
    lake = open_lake(spark, lake_dir)
    raw = read_table(spark, data_dir, WEATHER_RAW)
    hours = filter_keyed_readings(raw).select(F.col("local_time").alias("hour"))
    hourly, affected_partitions = run_concurrently(
        spark,
        lambda: get_or_seed_hourly_table(lake, data_dir),
        lambda: lake.table(WEATHER_HOURLY).partitions_of(hours),
    )
    invalidate_rollups(lake, WEATHER_HOURLY)
    hourly.replace_partitions(
        upsert_rows(hourly.read(affected_partitions), hourly_rollup(raw), hourly.key)
    )
    return hourly.read()


def daily_rollup_upsert(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate the raw readings by local date, upsert them into the daily table, and return it."""
    lake = open_lake(spark, lake_dir)
    daily = lake.table(WEATHER_DAILY)
    invalidate_rollups(lake, WEATHER_DAILY)
    daily.upsert(daily_rollup(read_table(spark, data_dir, WEATHER_RAW)))
    return daily.read()


def daily_from_hourly(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate the stored hourly rows by day, which also covers days with no remaining raw rows.

    Unlike in the daily rollup, every hour is weighted equally, so the result has its own table.
    """
    daily = (
        read_table(spark, data_dir, STORED_HOURLY)
        .groupBy("station_id", F.to_date("hour").alias("day"))
        .agg(
            F.count("*").alias("hours"),
            *[
                F.expr(aggregate).alias(name)
                for name, aggregate in DAILY_FROM_HOURLY_AGGREGATES.items()
            ],
        )
    )
    table = open_lake(spark, lake_dir).table(DAILY_FROM_HOURLY)
    table.upsert(daily)
    return table.read()
