"""Summary and coverage reports for buoy and airport observations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import DEFAULT_AS_OF, timestamp_lit, is_near_minute
from stationlake.operators.merges import union_batches
from stationlake.operators.observations import (
    SensorSet,
    count_populated_rows,
    station_metrics,
)
from stationlake.plans.marine.buoy_tables import OCEAN_MINUTE
from stationlake.schemas import BUOY_AIR_MEASURES, BUOY_OCEAN_MEASURES
from stationlake.sources.buoys import combine_feeds, read_buoy_readings
from stationlake.sources.networks import SOURCE_BY_KIND, read_metric_observations
from stationlake.sources.registry import (
    AIRPORT,
    BUOY,
    filter_stations_by_kind,
    read_registry,
)
from stationlake.storage.exports import export_json
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import open_lake


def recent_si_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 6,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return buoy and airport observations from the last ``hours`` hours, in metric units."""
    is_recent = F.col("time_utc") >= timestamp_lit(as_of - timedelta(hours=hours))
    observations_df = read_metric_observations(spark, data_dir, BUOY, AIRPORT)
    return observations_df.filter(is_recent & F.isnotnull("station_id"))


def buoy_airport_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 6,
    units: str = "us",
    as_of: datetime = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Summarise recent observations per registered buoy and airport, and export them as JSON.

    ``units`` is ``us`` (°F, mph, inHg) or ``si`` (°C, m/s, hPa). Neither network measures humidity,
    so it is derived from temperature and dew point.
    """
    registry_df = read_registry(spark, data_dir)
    stations_df = union_batches(
        filter_stations_by_kind(registry_df, kind).select(
            F.lit(SOURCE_BY_KIND[kind]).alias("source"), "station_id"
        )
        for kind in (BUOY, AIRPORT)
    )
    observations_df = recent_si_observations(spark, data_dir, hours=hours, as_of=as_of)
    summary_df = checkpoint(station_metrics(observations_df, stations_df, hours, units))
    lake = open_lake(spark, lake_dir)
    export_json(summary_df, lake.new_report_path("buoy_airport_summary"))
    return summary_df


def buoy_coverage_report(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.3,
    tolerance_minutes: int = 3,
) -> DataFrame:
    """Count each registered buoy's air and ocean rows that meet the completeness threshold.

    Completeness is measured against the sensors that the buoy actually has. Ocean measures are
    only expected within ``tolerance_minutes`` of ten past the hour.
    """
    measures = BUOY_AIR_MEASURES + BUOY_OCEAN_MEASURES
    is_ocean_minute = is_near_minute(F.col("time_utc"), OCEAN_MINUTE, tolerance_minutes)
    sensor_sets = {
        "air_populated": SensorSet(BUOY_AIR_MEASURES, F.lit(True)),
        "ocean_10_populated": SensorSet(BUOY_OCEAN_MEASURES, is_ocean_minute),
    }
    records_df = combine_feeds(read_buoy_readings(spark, data_dir, measures), measures)
    counts_df = count_populated_rows(records_df, sensor_sets, threshold)
    buoys_df = filter_stations_by_kind(read_registry(spark, data_dir), BUOY).select(
        "station_id"
    )
    return buoys_df.join(counts_df, "station_id", "left").fillna(0)
