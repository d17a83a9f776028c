"""Derived measures computed from each raw reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.moisture import dewpoint
from stationlake.functions.units import convert
from stationlake.operators.observations import fill_humidity
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.tables import read_table

# Maps each output column to (raw column, source unit, target unit).
CONVERSIONS = {
    "temp_c": ("avg_temp", "F", "C"),
    "dewpoint_c": ("avg_dewpt", "F", "C"),
    "wind_mps": ("avg_wnd_spd", "mph", "m/s"),
    "gust_mps": ("avg_wnd_gust", "mph", "m/s"),
    "wind_kt": ("avg_wnd_spd", "mph", "kt"),
    "gust_kt": ("avg_wnd_gust", "mph", "kt"),
    "pressure_max_hpa": ("pressure_max", "inHg", "hPa"),
    "pressure_min_hpa": ("pressure_min", "inHg", "hPa"),
}


def _read_converted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_RAW).withColumns(
        {
            name: convert(F.col(column), *units)
            for name, (column, *units) in CONVERSIONS.items()
        }
    )


def raw_unit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every reading to metric and nautical units for comparison with buoys and airports."""
    readings_df = _read_converted_readings(spark, data_dir)
    return readings_df.select("load_seq", "station_id", "local_time", *CONVERSIONS)


def derive_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's humidity, derived from the dew point if its station never measures it."""
    readings_df = _read_converted_readings(spark, data_dir).filter(
        F.isnotnull("station_id")
    )
    inputs_df = readings_df.select(
        "load_seq",
        "station_id",
        "temp_c",
        "dewpoint_c",
        F.col("avg_humidity").alias("humidity"),
    )
    return fill_humidity(inputs_df).select(
        "load_seq", "station_id", "humidity", "derived"
    )


def derive_dewpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's dew point from temperature and humidity, alongside the reported value."""
    return _read_converted_readings(spark, data_dir).select(
        "load_seq",
        "station_id",
        dewpoint(F.col("temp_c"), F.col("avg_humidity")).alias("dewpoint_c"),
        F.col("dewpoint_c").alias("reported_dewpoint_c"),
    )
