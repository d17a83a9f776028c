"""Validate each station's local timestamps against its reported epoch and time zone."""

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import EPOCH_RANGE
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.readings import filter_keyed_readings
from stationlake.sources.tables import read_as_stored

# IANA zones that Spark accepts although Java lists them only as abbreviations.
FIXED_OFFSET_ZONES = ("EST", "MST", "HST")


def _is_valid_timezone(spark: SparkSession, column: str) -> Column:
    """Check whether a column holds an IANA time zone name supported by the JVM.

    Spark also accepts offsets and abbreviations, but fails the job on any other value.
    """
    java_zones = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds().toString().strip("[]")
    )
    valid_zones = sorted(
        available_timezones() & {*java_zones.split(", "), *FIXED_OFFSET_ZONES}
    )
    return F.expr(f"{column} in ({', '.join(map(repr, valid_zones))})")


def clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clock errors, and local times that map to multiple epochs, per station-day.

    Such collisions are expected in the repeated hour when daylight saving time ends. They matter
    because the raw table's key cannot distinguish those readings.
    """
    # An epoch outside the supported range uses the zone's offset at the nearest bound.
    clamped_epoch = F.least(
        F.greatest("epoch", F.lit(EPOCH_RANGE[0])), F.lit(EPOCH_RANGE[1])
    )
    utc_time = F.timestamp_seconds(clamped_epoch).cast("timestamp_ntz")
    zone = F.when(_is_valid_timezone(spark, "tz"), F.col("tz"))
    expected_local_time = F.convert_timezone(F.lit("UTC"), zone, utc_time)
    error_seconds = F.abs(
        F.timestamp_diff("SECOND", expected_local_time, "local_time")
        - (F.col("epoch") - clamped_epoch)
    )
    local_time_stats_df = (
        filter_keyed_readings(read_as_stored(spark, data_dir, WEATHER_RAW))
        .withColumn("error", error_seconds)
        .groupBy("station_id", "local_time")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.isnull("error")).alias("unverifiable"),
            F.count_if(F.col("error") > 0).alias("mismatched"),
            F.max("error").alias("error"),
            (F.min("epoch") < F.max("epoch")).alias("collides"),
        )
    )
    return local_time_stats_df.groupBy(
        "station_id", F.to_date("local_time").alias("day")
    ).agg(
        *[
            F.sum(name).alias(name)
            for name in ("readings", "unverifiable", "mismatched")
        ],
        F.max("error").alias("max_error_seconds"),
        F.count_if("collides").alias("colliding_times"),
    )
