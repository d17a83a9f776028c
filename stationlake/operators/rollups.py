"""Hourly and daily rollups of raw readings.

Both are computed from raw rows, so a daily mean weights every reading equally. The stored tables
follow three conventions: lows and highs are the min and max of the readings' *averages*; the hourly
``pressure_avg`` is the mean pressure *trend*; and ``precip_total`` sums the readings' totals, which
overcounts if a station reports a running total.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.times import floor_hour
from stationlake.operators.columns import backfill_time_columns
from stationlake.schemas import WEATHER_DAILY, WEATHER_HOURLY, WEATHER_RAW

AGGREGATES = {
    "readings": "count(*)",
    "temp_avg": "avg(avg_temp)",
    "temp_min": "min(avg_temp)",
    "temp_max": "max(avg_temp)",
    "humidity_avg": "avg(avg_humidity)",
    "humidity_min": "min(avg_humidity)",
    "humidity_max": "max(avg_humidity)",
    "wind_speed_avg": "avg(avg_wnd_spd)",
    "wind_speed_min": "min(avg_wnd_spd)",
    "wind_speed_max": "max(avg_wnd_spd)",
    "wind_gust_max": "max(avg_wnd_gust)",
    "dew_point_avg": "avg(avg_dewpt)",
    "windchill_avg": "avg(avg_wnd_chill)",
    "heatindex_avg": "avg(avg_heat_indx)",
    "pressure_max": "max(pressure_max)",
    "pressure_min": "min(pressure_min)",
    "pressure_avg": "avg(pressure_trend)",
    "precip_total": "coalesce(sum(total_precip), 0)",
    "solar_rad_max": "max(solar_rad_max)",
    "uv_max": "max(uv_max)",
}

# Maps hourly column names to daily column names where the two tables differ.
DAILY_COLUMN_RENAMES = {
    "temp_min": "temp_low",
    "temp_max": "temp_high",
    "wind_speed_min": "wind_speed_low",
    "wind_speed_max": "wind_speed_high",
    "pressure_avg": "pressure_trend",
}
AGGREGATES |= {
    daily: AGGREGATES[hourly] for hourly, daily in DAILY_COLUMN_RENAMES.items()
}

ROLLUP_INPUTS = tuple(
    name
    for name in WEATHER_RAW.columns
    if any(f"({name})" in sql for sql in AGGREGATES.values())
)
HOURLY_MEASURES = tuple(name for name in WEATHER_HOURLY.columns if name in AGGREGATES)
DAILY_MEASURES = tuple(name for name in WEATHER_DAILY.columns if name in AGGREGATES)
HEADLINE_MEASURES = (
    "temp_avg",
    "temp_low",
    "temp_high",
    "humidity_avg",
    "wind_speed_avg",
    "wind_gust_max",
    "precip_total",
)


def _roll_up(raw: DataFrame, bucket: Column, measures: Iterable[str]) -> DataFrame:
    keyed_df = raw.filter(F.isnotnull("station_id") & F.isnotnull("local_time"))
    aggregates = [F.expr(f"{AGGREGATES[name]} as {name}") for name in measures]
    return keyed_df.groupBy("station_id", bucket).agg(*aggregates)


def hourly_rollup(raw: DataFrame, *more_measures: str) -> DataFrame:
    """Aggregate to one hourly-table row per station and local hour. ``raw`` must not contain NaN."""
    hour = floor_hour("local_time").alias("hour")
    hourly_df = backfill_time_columns(
        _roll_up(raw, hour, [*HOURLY_MEASURES, *more_measures]), "hourly"
    )
    return hourly_df.selectExpr(*WEATHER_HOURLY.columns, *more_measures)


def daily_rollup(raw: DataFrame, *more_measures: str) -> DataFrame:
    """Aggregate to one daily-table row per station and local date. ``raw`` must not contain NaN."""
    date = F.to_date("local_time").alias("date")
    daily_df = backfill_time_columns(
        _roll_up(raw, date, [*DAILY_MEASURES, *more_measures]), "daily"
    )
    return daily_df.selectExpr(*WEATHER_DAILY.columns, *more_measures)


def union_grains(
    hourly_df: DataFrame, daily_df: DataFrame, *more_measures: str
) -> DataFrame:
    """Union the hourly and daily headline measures, labeling each row with its ``grain``."""
    columns = ["station_id", "local_time", *more_measures, *HEADLINE_MEASURES]
    hourly_df = hourly_df.withColumnsRenamed(DAILY_COLUMN_RENAMES).withColumn(
        "local_time", F.col("hour")
    )
    hour_grain_df = hourly_df.select(F.lit("hour").alias("grain"), *columns)
    return hour_grain_df.union(daily_df.select(F.lit("day").alias("grain"), *columns))
