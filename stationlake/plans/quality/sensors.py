"""Thermometer fault detection: stuck values and temperature spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.numbers import SUM_TOLERANCE
from stationlake.functions.times import HOUR_SECONDS, from_epoch
from stationlake.operators.sequences import find_constant_runs, with_previous_and_next
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.readings import build_measure_series
from stationlake.sources.tables import read_table

# Readings further apart than this are not treated as consecutive.
MAX_STEP_SECONDS = 2 * HOUR_SECONDS


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, *, min_hours: int = 6
) -> DataFrame:
    """Find runs in which a station's temperature is constant for at least ``min_hours``."""
    series = build_measure_series(read_table(spark, data_dir, WEATHER_RAW), "avg_temp")
    runs = find_constant_runs(
        series,
        "station_id",
        "epoch",
        "avg_temp",
        MAX_STEP_SECONDS,
        min_hours * HOUR_SECONDS,
    )
    return runs.select(
        "station_id",
        from_epoch(F.col("first")).alias("start_utc"),
        from_epoch(F.col("last")).alias("end_utc"),
        F.col("rows").alias("readings"),
        "avg_temp",
    )


def temperature_spikes(
    spark: SparkSession, data_dir: str, *, jump_f: float = 15.0
) -> DataFrame:
    """Flag readings more than ``jump_f`` above both adjacent readings, or below both."""
    series = build_measure_series(read_table(spark, data_dir, WEATHER_RAW), "avg_temp")
    rise, fall = (
        F.col("avg_temp") - F.col(neighbour) for neighbour in ("previous", "next")
    )
    threshold = jump_f + SUM_TOLERANCE
    return (
        with_previous_and_next(
            series, "station_id", "epoch", "avg_temp", MAX_STEP_SECONDS
        )
        .filter(
            ((rise > threshold) & (fall > threshold))
            | ((rise < -threshold) & (fall < -threshold))
        )
        .select(
            "load_seq",
            "station_id",
            from_epoch(F.col("epoch")).alias("time_utc"),
            "avg_temp",
            F.col("previous").alias("previous_temp"),
            F.col("next").alias("next_temp"),
        )
    )
