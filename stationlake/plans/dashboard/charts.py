"""Time series for line charts: per station, network mean, station comparison and downsampled."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.times import DEFAULT_AS_OF
from stationlake.operators.joins import lookup_join
from stationlake.operators.periods import (
    CHART_PERIODS,
    chart_points,
    chart_start,
    chart_starts,
    mean_across_stations,
    pack_series,
    pivot_by_station,
)
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.readings import (
    filter_keyed_readings,
    build_measure_series,
    filter_readings_with_epoch,
)
from stationlake.sources.rollups import SOURCE_RAW, read_rollup
from stationlake.sources.tables import StationFilter, read_table
from stationlake.storage.exports import export_json
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import open_lake

ALL_PERIODS = tuple(CHART_PERIODS)


def _read_chart_points(
    spark: SparkSession,
    data_dir: str,
    stations: StationFilter,
    periods: Sequence[str],
    metric: str,
    as_of: datetime,
    source: str,
) -> DataFrame:
    """Read chart points, scanning each grain only from the earliest start of its periods."""
    rollups = {
        grain: read_rollup(
            spark, data_dir, grain, source, stations, since=min(starts.values())
        )
        for grain, starts in chart_starts(periods, as_of).items()
    }
    return chart_points(rollups, [metric], periods, as_of)


def metric_series(
    spark: SparkSession,
    data_dir: str,
    *,
    stations: StationFilter = None,
    periods: Sequence[str] = ALL_PERIODS,
    metric: str = "temp_avg",
    as_of: datetime = DEFAULT_AS_OF,
    source: str = SOURCE_RAW,
) -> DataFrame:
    """Return each station's time series for a metric: hourly for ``1d`` and ``7d``, otherwise daily.

    Raises ``ValueError`` for an unknown period or a metric missing from the period's rollup.
    """
    series_window = Window.partitionBy("station_id", "period").orderBy("ts")
    position = F.row_number().over(series_window).alias("position")
    points_df = _read_chart_points(
        spark, data_dir, stations, periods, metric, as_of, source
    )
    return points_df.select(
        "station_id", "period", "ts", position, F.col(metric).alias("value")
    )


def packed_series(
    spark: SparkSession,
    data_dir: str,
    *,
    stations: StationFilter = None,
    periods: Sequence[str] = ALL_PERIODS,
    metric: str = "wind_gust_max",
    as_of: datetime = DEFAULT_AS_OF,
    source: str = SOURCE_RAW,
    lake_dir: str | None = None,
) -> DataFrame:
    """Pack each series into parallel arrays for charting and export them as JSON."""
    points_df = _read_chart_points(
        spark, data_dir, stations, periods, metric, as_of, source
    )
    known_stations_df = read_rollup(spark, data_dir, "daily", source, stations)
    packed_df = pack_series(points_df, [metric], known_stations_df, periods)
    series_df = checkpoint(packed_df.withColumnRenamed(metric, "metric_values"))
    export_json(series_df, open_lake(spark, lake_dir).new_report_path("packed_series"))
    return series_df


def network_mean_series(
    spark: SparkSession,
    data_dir: str,
    *,
    stations: StationFilter = None,
    periods: Sequence[str] = ALL_PERIODS,
    metric: str = "temp_avg",
    as_of: datetime = DEFAULT_AS_OF,
    source: str = SOURCE_RAW,
) -> DataFrame:
    """Average a metric per timestamp, weighting stations equally regardless of reporting rate."""
    points_df = _read_chart_points(
        spark, data_dir, stations, periods, metric, as_of, source
    )
    return mean_across_stations(points_df, metric)


def get_most_active_stations(raw_df: DataFrame, limit: int) -> list[str | None]:
    """Return the station IDs with the most readings, padded with ``None`` to length ``limit``."""
    counts_df = filter_keyed_readings(raw_df).groupBy("station_id").count()
    top_stations = counts_df.orderBy(F.desc("count"), "station_id").take(limit)
    return [row.station_id for row in top_stations] + [None] * (
        limit - len(top_stations)
    )


def compare_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    stations: Sequence[str] | None = None,
    period: str = "7d",
    metric: str = "temp_avg",
    as_of: datetime = DEFAULT_AS_OF,
    source: str = SOURCE_RAW,
) -> DataFrame:
    """Pivot the series to one column per station, aligned to the first station's timestamps.

    Defaults to the three stations with the most readings in the period.
    """
    recent_df = read_table(
        spark, data_dir, WEATHER_RAW, since=chart_start(period, as_of)
    )
    selected_ids = stations or get_most_active_stations(recent_df, 3)
    non_null_ids = [station for station in selected_ids if station is not None]
    points_df = _read_chart_points(
        spark, data_dir, non_null_ids, [period], metric, as_of, source
    )
    return pivot_by_station(points_df, metric, selected_ids)


def series_decimation(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "avg_wnd_spd",
    buckets: int = 100,
) -> DataFrame:
    """Downsample each station's series to the first, last, min and max point of each time bucket.

    With one bucket per pixel column, the rendered line looks the same as that of the full series
    (Jugel et al., "M4: a visualization-oriented time series data aggregation", VLDB 2014).
    """
    raw_df = read_table(spark, data_dir, WEATHER_RAW)
    time_ranges_df = (
        filter_readings_with_epoch(raw_df.filter(F.isnotnull(measure)))
        .groupBy("station_id")
        .agg(F.min("epoch").alias("first"), F.max("epoch").alias("last"))
    )
    first_epoch = F.col("first").cast("decimal(20, 0)")
    elapsed = F.col("epoch") - first_epoch
    duration = F.col("last") - first_epoch + 1
    bucket = (
        F.call_function("div", buckets * elapsed, duration).cast("int").alias("bucket")
    )
    point = F.struct("epoch", measure)
    m4_points = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct(measure, "epoch")),
        F.min_by(point, F.struct(-F.col(measure), "epoch")),
    )
    return (
        lookup_join(
            build_measure_series(raw_df, measure), time_ranges_df, ["station_id"]
        )
        .groupBy("station_id", bucket)
        .agg(F.array_distinct(m4_points).alias("points"))
        .select("station_id", "bucket", F.inline("points"))
        .select("station_id", "epoch", "bucket", measure)
    )
