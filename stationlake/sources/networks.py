"""Normalize the three networks (personal stations, buoys and airports) to common schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import from_epoch
from stationlake.functions.units import convert
from stationlake.operators.merges import union_batches
from stationlake.schemas import BUOY_READINGS, WEATHER_RAW
from stationlake.sources.airports import read_airport_reports
from stationlake.sources.buoys import STANDARD_FEED, with_numeric_measures
from stationlake.sources.registry import AIRPORT, BUOY, PERSONAL, station_key
from stationlake.sources.tables import read_as_stored, read_table

# Value of the ``source`` column for each network.
SOURCE_BY_KIND = {PERSONAL: "PWS", BUOY: "BUOY", AIRPORT: "METAR"}

# Buoys already report in metric units, so their measures only need renaming.
BUOY_COLUMN_MAPPING = {
    "atmp": "temp_c",
    "dewp": "dewpoint_c",
    "wspd": "wind_mps",
    "gst": "gust_mps",
    "pres": "pressure_hpa",
    "wtmp": "sea_temp_c",
}


def _read_pws_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_RAW).select(
        F.col("load_seq").alias("row_id"),
        "station_id",
        from_epoch(F.col("epoch")).alias("time_utc"),
        convert(F.col("avg_temp"), "F", "C").alias("temp_c"),
        convert(F.col("avg_dewpt"), "F", "C").alias("dewpoint_c"),
        convert(F.col("avg_wnd_spd"), "mph", "m/s").alias("wind_mps"),
        convert(F.col("avg_wnd_gust"), "mph", "m/s").alias("gust_mps"),
        convert(F.col("pressure_max"), "inHg", "hPa").alias("pressure_hpa"),
    )


def _read_buoy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_as_stored(spark, data_dir, BUOY_READINGS)
    numeric_df = with_numeric_measures(readings, list(BUOY_COLUMN_MAPPING))
    standard_feed_df = numeric_df.filter(F.col("feed") == STANDARD_FEED).drop("feed")
    return standard_feed_df.withColumnsRenamed(
        {"reading_id": "row_id", **BUOY_COLUMN_MAPPING}
    )


def _read_airport_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_airport_reports(spark, data_dir)
    return reports.withColumnRenamed("report_id", "row_id").drop("payload", "reason")


def read_metric_observations(
    spark: SparkSession, data_dir: str, *kinds: str
) -> DataFrame:
    """Union the given networks as ``source``, ``row_id``, station, time and metric measures.

    Only the standard feed is read for buoys. Rows with a null station or time are included.
    """
    readers = {
        PERSONAL: _read_pws_rows,
        BUOY: _read_buoy_rows,
        AIRPORT: _read_airport_rows,
    }
    return union_batches(
        readers[kind](spark, data_dir).select(
            F.lit(SOURCE_BY_KIND[kind]).alias("source"), "*"
        )
        for kind in kinds
    )


def read_observation_times(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the ``row_id``, ``station_id`` and ``time_utc`` of every row, keyed by network."""
    raw_df = read_as_stored(spark, data_dir, WEATHER_RAW)
    buoys_df = read_as_stored(spark, data_dir, BUOY_READINGS)
    airports_df = read_airport_reports(spark, data_dir, measures=())
    dfs_by_kind = {
        PERSONAL: raw_df.select("load_seq", "station_id", from_epoch(F.col("epoch"))),
        BUOY: buoys_df.select("reading_id", "station_id", "time_utc"),
        AIRPORT: airports_df.select("report_id", "station_id", "time_utc"),
    }
    return {
        kind: df.toDF("row_id", "station_id", "time_utc")
        for kind, df in dfs_by_kind.items()
    }


def read_station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``record_count`` and ``last_obs_utc`` per ``station_key``, over timestamped rows.

    Personal stations also get ``last_epoch``. If it is outside the valid timestamp range (e.g. an
    epoch in milliseconds), the rows are still counted but ``last_obs_utc`` is null.
    """

    def aggregate_activity(
        kind: str, df: DataFrame, time_col: str, max_alias: str
    ) -> DataFrame:
        return (
            df.dropna(subset=["station_id", time_col])
            .groupBy(station_key(kind, "station_id").alias("station_key"))
            .agg(F.count("*").alias("record_count"), F.max(time_col).alias(max_alias))
        )

    times_by_kind = read_observation_times(spark, data_dir)
    official_dfs = [
        aggregate_activity(kind, times_by_kind[kind], "time_utc", "last_obs_utc")
        for kind in (BUOY, AIRPORT)
    ]
    raw_df = read_as_stored(spark, data_dir, WEATHER_RAW)
    personal_df = aggregate_activity(PERSONAL, raw_df, "epoch", "last_epoch")
    personal_df = personal_df.withColumn(
        "last_obs_utc", from_epoch(F.col("last_epoch"))
    )
    return union_batches([*official_dfs, personal_df])
