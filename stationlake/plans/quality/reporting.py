"""Station freshness checks and reporting gap detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import (
    DEFAULT_AS_OF,
    HOUR_SECONDS,
    to_epoch_seconds,
    from_epoch,
    timestamp_lit,
)
from stationlake.operators.joins import lookup_join
from stationlake.operators.quantiles import lower_middle, values_at_ranks
from stationlake.operators.sequences import with_previous
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.networks import SOURCE_BY_KIND, read_station_activity
from stationlake.sources.readings import filter_readings_with_epoch
from stationlake.sources.registry import read_registry
from stationlake.sources.tables import read_as_stored
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import open_lake

# Loads run at most four hours apart, so a healthy station's latest reading is never older.
STALE_AFTER_SECONDS = 4 * HOUR_SECONDS


def station_status(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Write and return each station's status: ``fresh``, ``stale``, or ``silent`` (no rows)."""
    registered_stations = (
        read_registry(spark, data_dir)
        .filter(F.col("station_key").rlike(f"^({'|'.join(SOURCE_BY_KIND)}):"))
        .select("station_key", F.lit(True).alias("registered"))
    )
    age = F.coalesce(
        F.timestamp_diff("SECOND", "last_obs_utc", timestamp_lit(as_of)),
        F.try_subtract(F.lit(to_epoch_seconds(as_of)), "last_epoch"),
    )
    status = F.when(age.isNull(), "silent").when(age > STALE_AFTER_SECONDS, "stale")
    stations = (
        registered_stations.join(
            read_station_activity(spark, data_dir), "station_key", "full"
        )
        .fillna({"registered": False, "record_count": 0})
        .withColumns({"age_seconds": age, "status": status.otherwise("fresh")})
        .drop("last_epoch")
    )
    return open_lake(spark, lake_dir).write_report("station_status", stations)


def reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = 3.0,
    min_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Find gaps exceeding both ``min_seconds`` and ``factor`` times a station's median interval."""
    raw = filter_readings_with_epoch(read_as_stored(spark, data_dir, WEATHER_RAW))
    lagged = with_previous(
        raw["station_id", "epoch"].distinct(), "station_id", "epoch", "epoch"
    )
    seconds = F.col("epoch") - F.col("previous")
    # Keep the start time only for candidate gaps, so all other intervals aggregate into counts.
    start = F.when(seconds > min_seconds, F.col("previous")).alias("start")
    intervals = checkpoint(
        lagged.groupBy("station_id", seconds.alias("seconds"), start).count()
    )
    medians = values_at_ranks(
        intervals, ["station_id"], "seconds", {"usual": lower_middle}, "count"
    )
    return (
        lookup_join(
            intervals.dropna(subset="start"), medians.drop("count"), ["station_id"]
        )
        .filter(F.col("seconds") > factor * F.col("usual"))
        .select(
            "station_id",
            from_epoch(F.col("start")).alias("gap_start_utc"),
            from_epoch(F.col("start") + F.col("seconds")).alias("gap_end_utc"),
            F.col("seconds").alias("gap_seconds"),
            F.col("usual").cast("bigint").alias("usual_seconds"),
        )
    )
