"""Per-station aggregations over metric-unit observations from any network."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.moisture import relative_humidity
from stationlake.operators.columns import convert_units
from stationlake.operators.joins import lookup_join

US_UNITS = {
    "temp_c": ("C", "F"),
    "dewpoint_c": ("C", "F"),
    "sea_temp_c": ("C", "F"),
    "wind_mps": ("m/s", "mph"),
    "gust_mps": ("m/s", "mph"),
    "pressure_hpa": ("hPa", "inHg"),
}
UNIT_SYSTEMS = {"us": US_UNITS, "si": {}}


def fill_humidity(df: DataFrame) -> DataFrame:
    """Derive ``humidity`` from ``temp_c`` and ``dewpoint_c`` for stations that never measure it.

    Gaps in a measured series are not filled, so measured and ``derived`` values never mix.
    """
    stations_without_humidity = (
        df.groupBy("station_id")
        .agg((F.count("humidity") == 0).alias("derived"))
        .filter("derived")
    )
    is_derived = F.isnotnull("derived")
    estimate = relative_humidity(F.col("temp_c"), F.col("dewpoint_c"))
    return lookup_join(
        df, stations_without_humidity, ["station_id"], "left"
    ).withColumns(
        {
            "humidity": F.when(is_derived, estimate).otherwise(F.col("humidity")),
            "derived": is_derived,
        }
    )


def station_metrics(
    observations: DataFrame, stations: DataFrame, hours: int, units: str
) -> DataFrame:
    """Aggregate the observations for each ``source`` and ``station_id`` in ``stations``.

    A station with no observations gets a count of 0 and null metrics. ``hours`` only populates
    ``period_hours``; it does not filter the input.
    """
    if units not in UNIT_SYSTEMS:
        raise ValueError(
            f"unknown units {units!r}; choose from {', '.join(UNIT_SYSTEMS)}"
        )
    keys = ["source", "station_id"]
    iso_format = "yyyy-MM-dd'T'HH:mm:ssxxx"
    aggregates = {
        "time_start_utc": F.date_format(F.min("time_utc"), iso_format),
        "time_end_utc": F.date_format(F.max("time_utc"), iso_format),
        "temp_avg": F.avg("temp_c"),
        "temp_low": F.min("temp_c"),
        "temp_high": F.max("temp_c"),
        "humidity_avg": F.avg("humidity"),
        "dew_point_avg": F.avg("dewpoint_c"),
        "wind_speed_avg": F.avg("wind_mps"),
        "wind_speed_low": F.min("wind_mps"),
        "wind_speed_high": F.max("wind_mps"),
        "wind_gust_max": F.max("gust_mps"),
        "pressure_avg": F.avg("pressure_hpa"),
        "sea_temp_avg": F.avg("sea_temp_c"),
    }
    humidity = relative_humidity(F.col("temp_c"), F.col("dewpoint_c"))
    aggregated = (
        convert_units(
            observations.withColumn("humidity", humidity), UNIT_SYSTEMS[units]
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("count"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )
    return stations.join(aggregated, keys, "left").select(
        *keys,
        F.lit(hours).alias("period_hours"),
        F.coalesce("count", F.lit(0)).alias("count"),
        *aggregates,
        F.lit(units).alias("units"),
    )


class SensorSet(NamedTuple):
    """Columns checked together for completeness, and a predicate for when they are expected."""

    columns: Sequence[str]
    expected: Column


def count_populated_rows(
    df: DataFrame, sensor_sets: Mapping[str, SensorSet], threshold: float
) -> DataFrame:
    """Count the rows that meet the completeness threshold, per station and sensor set.

    A row qualifies if at least the fraction ``threshold`` of the station's active columns is
    non-null. A column is active if the station ever populates it. Rows are pre-aggregated by their
    non-null bitmask, so the table is scanned once and later steps process a few rows per station.
    """

    def non_null_bitmask(sensors: SensorSet) -> Column:
        bits = [
            F.isnotnull(name).cast("bigint") * 2**i
            for i, name in enumerate(sensors.columns)
        ]
        return F.when(sensors.expected, reduce(add, bits)).otherwise(0)

    def populated_count(name: str) -> Column:
        num_active = F.bit_count(F.bit_or(name).over(Window.partitionBy("station_id")))
        meets_threshold = (num_active > 0) & (
            F.bit_count(name) >= F.ceil(num_active * threshold)
        )
        return F.when(meets_threshold, F.col("count")).otherwise(0)

    bitmasks = [
        non_null_bitmask(sensors).alias(name) for name, sensors in sensor_sets.items()
    ]
    return (
        df.groupBy("station_id", *bitmasks)
        .count()
        .select(
            "station_id", *[populated_count(name).alias(name) for name in sensor_sets]
        )
        .groupBy("station_id")
        .agg(*[F.sum(name).alias(name) for name in sensor_sets])
    )
