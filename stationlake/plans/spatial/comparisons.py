"""Validate personal station temperatures against neighbouring stations and the nearest airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import HOUR_SECONDS
from stationlake.functions.units import convert
from stationlake.operators.dedupe import last_per_key
from stationlake.operators.joins import Lookup
from stationlake.operators.neighbours import neighbour_medians
from stationlake.operators.proximity import join_nearest
from stationlake.operators.sequences import asof_join
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.airports import read_airport_observations
from stationlake.sources.readings import (
    filter_plausible_readings,
    filter_readings_with_epoch,
)
from stationlake.sources.registry import (
    AIRPORT,
    PERSONAL,
    filter_stations_by_kind,
    filter_with_coordinates,
    read_registry,
)
from stationlake.sources.tables import read_as_stored
from stationlake.storage.folders import checkpoint

MIN_NEIGHBOURS = 2

# A station is suspect if its mean deviation exceeds this many °F over at least this many hours.
SUSPECT_DEVIATION_F = 5
SUSPECT_HOURS = 24


def _read_station_locations(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    stations = filter_with_coordinates(
        filter_stations_by_kind(read_registry(spark, data_dir), kind)
    )
    return stations.select(F.col("station_id").alias("id"), "lat", "lon")


def _read_station_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = filter_readings_with_epoch(read_as_stored(spark, data_dir, WEATHER_RAW))
    readings = filter_plausible_readings(raw, "avg_temp")
    return readings.select(F.col("station_id").alias("id"), "epoch", "avg_temp")


def _read_airport_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_airport_observations(spark, data_dir, ["temp_c"]).dropna(
        subset="temp_c"
    )
    return last_per_key(reports, ["station_id", "time_utc"], ["report_id"]).select(
        F.col("station_id").alias("nearest_id"),
        F.col("time_utc").cast("double").alias("second"),
        convert(F.col("temp_c"), "C", "F").alias("airport_temp"),
    )


def nearest_airport_bias(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_km: float = 50.0,
    max_age_seconds: int = 5400
) -> DataFrame:
    """Compute each station's temperature bias against the nearest airport with temperature data.

    Each reading is as-of joined to the airport's latest report within ``max_age_seconds``.
    """
    airport_temps = checkpoint(_read_airport_temperatures(spark, data_dir))
    airport_ids = airport_temps.select(F.col("nearest_id").alias("id")).distinct()
    airports = _read_station_locations(spark, data_dir, AIRPORT).join(
        airport_ids, "id", "left_semi"
    )
    stations = Lookup(
        join_nearest(
            _read_station_locations(spark, data_dir, PERSONAL), airports, radius_km
        ).drop("lat", "lon")
    )
    readings = (
        stations.join(_read_station_temperatures(spark, data_dir), ["id"])
        .dropna(subset="nearest_id")
        .groupBy(
            "id",
            "nearest_id",
            F.col("epoch").cast("double").alias("second"),
            "avg_temp",
        )
        .count()
    )
    join_keys = ["nearest_id", "second"]
    reference_temps = asof_join(
        readings, airport_temps, *join_keys, "airport_temp", max_age_seconds
    )
    error = F.col("avg_temp") - F.col("airport_temp")
    weight = F.col("count")
    biases = (
        readings.join(reference_temps, join_keys)
        .groupBy("id")
        .agg(
            F.sum(weight).alias("pairs"),
            (F.sum(weight * error) / F.sum(weight)).alias("bias_f"),
            (F.sum(weight * F.abs(error)) / F.sum(weight)).alias("mean_abs_error_f"),
        )
    )
    column_renames = {"id": "station_id", "nearest_id": "airport_id"}
    return (
        stations.rows.join(biases, "id", "left")
        .fillna({"pairs": 0})
        .withColumnsRenamed(column_renames)
    )


def neighbour_check(
    spark: SparkSession, data_dir: str, *, radius_km: float = 25.0
) -> DataFrame:
    """Flag stations whose hourly temperature consistently deviates from their neighbours' median."""
    hour = F.floor(F.col("epoch") / HOUR_SECONDS).alias("step")
    temperature = F.avg("avg_temp").alias("value")
    hourly = (
        _read_station_temperatures(spark, data_dir).groupBy("id", hour).agg(temperature)
    )
    deviation = F.col("value") - F.col("median")
    exceeds_threshold = F.abs("mean_deviation") > SUSPECT_DEVIATION_F
    return (
        neighbour_medians(
            _read_station_locations(spark, data_dir, PERSONAL), hourly, radius_km
        )
        .filter(F.col("neighbours") >= MIN_NEIGHBOURS)
        .groupBy(F.col("id").alias("station_id"))
        .agg(F.count("*").alias("hours"), F.avg(deviation).alias("mean_deviation"))
        .withColumn("suspect", (F.col("hours") >= SUSPECT_HOURS) & exceeds_threshold)
    )
