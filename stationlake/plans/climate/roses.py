"""Directional distributions of wind and waves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.angles import SECTORS, bearing, compass_point, sector
from stationlake.functions.numbers import is_finite
from stationlake.functions.times import floor_hour
from stationlake.operators.quantiles import exact_median
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.buoys import read_buoy_feed
from stationlake.sources.readings import (
    filter_keyed_readings,
    filter_plausible_readings,
)
from stationlake.sources.tables import read_table
from stationlake.storage.lake import open_lake

CALM_SECTOR = -1

# The 90th percentile of 36 sector counts is the 33rd smallest.
P90_RANK = 33


def bin_wind_readings(raw_df: DataFrame) -> DataFrame:
    """Filter to plausible speeds and add ``sector``, which is null for wind without a direction."""
    wind_df = filter_plausible_readings(raw_df, "avg_wnd_spd").filter(
        F.isnotnull("station_id")
    )
    calm_sector = F.when(F.col("avg_wnd_spd") == 0, CALM_SECTOR)
    return wind_df.withColumn(
        "sector", calm_sector.otherwise(sector(F.col("avg_wnd_dir")))
    )


def prepare_wind_rose_readings(raw_df: DataFrame) -> DataFrame:
    """Return the input readings for wind roses, with ``hour_of_day`` and ``sector`` added."""
    wind_df = filter_keyed_readings(bin_wind_readings(raw_df)).filter(
        F.isnotnull("sector")
    )
    return wind_df.withColumn("hour_of_day", F.hour("local_time"))


def read_wave_rose_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input buoy records for wave roses, with ``sector`` added."""
    buoy_df = read_buoy_feed(spark, data_dir, ["mwd", "wvht"])
    return buoy_df.withColumn("sector", sector(F.col("mwd"))).dropna()


def _frequency_columns(rose_keys: Sequence[str]) -> list[Column]:
    """Return a sector's reading count and share of its rose. Each window has at most 37 rows."""
    share = F.col("count") / F.sum("count").over(Window.partitionBy(*rose_keys))
    return [F.col("count").alias("readings"), share.alias("share")]


def build_wind_roses(wind_df: DataFrame) -> DataFrame:
    rose_keys = ["station_id", "hour_of_day"]
    sectors_df = exact_median(wind_df, [*rose_keys, "sector"], "avg_wnd_spd")
    median = F.col("median").alias("median_speed")
    return sectors_df.select(
        *rose_keys, "sector", *_frequency_columns(rose_keys), median
    )


def build_wave_roses(wave_df: DataFrame) -> DataFrame:
    rose_keys = ["station_id"]
    sectors_df = exact_median(
        wave_df, [*rose_keys, "sector"], "wvht", max_height=lambda size: size
    )
    median = F.col("median").alias("median_height")
    return sectors_df.select(
        *rose_keys, "sector", *_frequency_columns(rose_keys), median, "max_height"
    )


def wind_rose_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wind rose per station and hour of day, assigning calm readings to sector -1."""
    return build_wind_roses(
        prepare_wind_rose_readings(read_table(spark, data_dir, WEATHER_RAW))
    )


def wave_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wave frequency and height per buoy and ten-degree direction sector."""
    return build_wave_roses(read_wave_rose_readings(spark, data_dir))


def wind_rose_qa(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Check each station for a failed anemometer (mostly calm) or stuck vane (one dominant sector)."""
    has_direction = F.col("sector") >= 0

    def count_readings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def nth_largest_count(n: int) -> Column:
        counts = F.sort_array(
            F.collect_list(F.when(has_direction, F.col("count"))), asc=False
        )
        return F.coalesce(F.get(counts, n - 1), F.lit(0))

    sector_sort_key = F.when(has_direction, F.struct("count", -F.col("sector")))
    checks_df = (
        bin_wind_readings(read_table(spark, data_dir, WEATHER_RAW))
        .groupBy("station_id", "sector")
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("readings"),
            count_readings_if(F.col("sector") == CALM_SECTOR).alias("calm"),
            count_readings_if(F.isnull("sector")).alias("no_direction"),
            count_readings_if(has_direction).alias("binned"),
            F.max_by("sector", sector_sort_key).alias("top_sector"),
            nth_largest_count(1).alias("top_count"),
            nth_largest_count(SECTORS - P90_RANK + 1).alias("p90_count"),
        )
        .withColumn("excessive_calm", 2 * F.col("calm") > F.col("readings"))
        .withColumn("anomalous_sector", F.col("top_count") > 3 * F.col("p90_count"))
    )
    return open_lake(spark, lake_dir).write_report("wind_rose_qa", checks_df)


def wind_direction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly wind speed and mean direction for wind arrow charts.

    Directions are averaged as unit vectors (circular mean), so 350 and 10 degrees average to north,
    not south.
    """
    has_direction = (F.col("avg_wnd_spd") > 0) & is_finite(F.col("avg_wnd_dir"))
    angle = F.when(has_direction, F.radians(F.pmod("avg_wnd_dir", F.lit(360))))
    return (
        filter_keyed_readings(read_table(spark, data_dir, WEATHER_RAW))
        .groupBy("station_id", floor_hour("local_time").alias("hour"))
        .agg(
            F.avg("avg_wnd_spd").alias("wind_speed_avg"),
            F.max("avg_wnd_gust").alias("wind_gust_max"),
            bearing(F.avg(F.sin(angle)), F.avg(F.cos(angle))).alias("wind_dir_deg"),
        )
        .withColumn("cardinal", compass_point(F.col("wind_dir_deg")))
    )
