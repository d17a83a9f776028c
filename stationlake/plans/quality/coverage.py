"""Station and sensor coverage reports for the network."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import HOUR_SECONDS, floor_hour
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.readings import filter_keyed_readings
from stationlake.sources.tables import read_as_stored, read_table

# 2**13 registers give a standard error of about 1.2 percent.
SKETCH_BITS = 13

# Maps each personal station sensor to a raw column that only that sensor populates.
SENSOR_COLUMNS = {
    "thermometer": "avg_temp",
    "hygrometer": "avg_humidity",
    "anemometer": "avg_wnd_spd",
    "wind_vane": "avg_wnd_dir",
    "barometer": "pressure_max",
    "rain_gauge": "total_precip",
    "solar": "solar_rad_max",
    "uv": "uv_max",
}


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's cardinality, using a self-union to remove insertion-order effects."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stations and station-hours per day and per month.

    Daily counts use HyperLogLog sketches and monthly counts union the daily sketches, so the
    table is scanned once and no station ids are shuffled.
    """
    hash_exprs = {
        "stations": F.xxhash64("station_id"),
        "station_hours": F.xxhash64("station_id", floor_hour("local_time")),
    }
    daily_sketches = (
        filter_keyed_readings(read_as_stored(spark, data_dir, WEATHER_RAW))
        .groupBy(F.to_date("local_time").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            *[
                F.hll_sketch_agg(expr, SKETCH_BITS).alias(name)
                for name, expr in hash_exprs.items()
            ],
        )
    )
    periods = F.create_map(
        F.lit("day"), F.col("day"), F.lit("month"), F.trunc("day", "month")
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            *[
                _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
                for name in hash_exprs
            ],
        )
    )


def sensor_inventory(
    spark: SparkSession, data_dir: str, *, lapse_hours: int = 24
) -> DataFrame:
    """Report sensor status per station, so the dashboard offers only metrics that have data.

    A sensor is ``absent`` if it never reported a value, ``lapsed`` if the station has kept
    reporting without it for more than ``lapse_hours``, and ``working`` otherwise.
    """
    sensor_stats = [
        F.struct(
            F.lit(sensor).alias("sensor"),
            (F.count(column) / F.count("*")).alias("filled_share"),
            F.max(F.when(F.isnotnull(column), F.col("local_time"))).alias(
                "last_value_at"
            ),
        )
        for sensor, column in SENSOR_COLUMNS.items()
    ]
    inactive_seconds = F.timestamp_diff("SECOND", "last_value_at", "last_reading_at")
    status = (
        F.when(F.isnull("last_value_at"), "absent")
        .when(inactive_seconds > lapse_hours * HOUR_SECONDS, "lapsed")
        .otherwise("working")
    )
    return (
        filter_keyed_readings(read_table(spark, data_dir, WEATHER_RAW))
        .groupBy("station_id")
        .agg(
            F.max("local_time").alias("last_reading_at"),
            F.array(*sensor_stats).alias("sensors"),
        )
        .select("station_id", F.inline("sensors"), "last_reading_at")
        .withColumn("status", status)
    )
