"""Precomputed JSON responses for the dashboard, so that a web process only has to look them up."""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.times import (
    DAY_SECONDS,
    DEFAULT_AS_OF,
    HOUR_SECONDS,
    timestamp_ntz_lit,
)
from stationlake.operators import periods
from stationlake.operators.joins import Lookup
from stationlake.operators.merges import filter_new_rows, union_batches
from stationlake.plans.ingest.history import loaded_history
from stationlake.plans.rollups.refresh import read_loaded_after, refresh_rollups
from stationlake.schemas import (
    CACHE_KEY,
    RESPONSE_CACHE,
    WEATHER_HOURLY,
    WEATHER_RAW,
    TableSpec,
)
from stationlake.sources.rollups import SOURCE_ROLLUPS, read_rollup, read_summary_hours
from stationlake.sources.tables import lake_copy
from stationlake.storage.exports import JSON_OPTIONS
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.places import keep_row_positions, with_row_positions

# One row per completed refresh, with its as-of time.
CACHE_GENERATIONS = TableSpec(
    "response_cache_generations",
    {"generation": "bigint", "as_of": "timestamp_ntz"},
    key=("generation",),
)

# The table view shows a window of hours, or by default a station's latest rows.
TABLE_PERIODS = {"24h": 24, "48h": 48}
NEWEST, NEWEST_ROWS = "last100", 100
# Placeholder metric for responses that cover all metrics.
ALL_METRICS = "all"
GRAIN_SECONDS = {"hourly": HOUR_SECONDS, "daily": DAY_SECONDS}


class CacheView(NamedTuple):
    """An endpoint and period to cache, covering the rollup rows from ``start`` onward."""

    endpoint: str
    period: str
    grain: str
    start: datetime | None


def get_cache_views(as_of: datetime) -> list[CacheView]:
    """Return all views, with starts rounded up to the grain so views of the same rows are equal."""

    def make_view(
        endpoint: str, period: str, grain: str, start: datetime | None
    ) -> CacheView:
        if start is not None:
            grain_seconds = GRAIN_SECONDS[grain]
            bucket_index = math.ceil(
                start.replace(tzinfo=UTC).timestamp() / grain_seconds
            )
            start = datetime.fromtimestamp(bucket_index * grain_seconds, UTC)
        return CacheView(endpoint, period, grain, start)

    summary_views = [
        make_view("summary", name, "hourly", periods.summary_start([name], as_of))
        for name in periods.SUMMARY_PERIODS
    ]
    chart_views = [
        make_view("chart", name, chart.grain, periods.chart_start(name, as_of))
        for name, chart in periods.CHART_PERIODS.items()
    ]
    table_views = [
        make_view("table", name, "hourly", as_of - timedelta(hours=hours))
        for name, hours in TABLE_PERIODS.items()
    ]
    return [
        *summary_views,
        *chart_views,
        *table_views,
        make_view("table", NEWEST, "hourly", None),
    ]


def _to_json_object(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def _build_summary_responses(
    hourly: DataFrame, stations: DataFrame, names: list[str], as_of: datetime
) -> DataFrame:
    summaries = periods.summarise_periods(
        union_batches([hourly, stations]), names, as_of
    )
    metric_columns = summaries.drop("station_id", "period").columns
    return summaries.select(
        "station_id", "period", _to_json_object(*metric_columns).alias("body")
    )


def _build_chart_responses(
    rollup: DataFrame, stations: DataFrame, names: list[str], as_of: datetime
) -> DataFrame:
    grain = periods.CHART_PERIODS[names[0]].grain
    metrics = periods.CHART_METRICS[grain]
    points = periods.chart_points({grain: rollup}, metrics, names, as_of)
    series = periods.pack_series(points, metrics, stations, names)
    by_metric = series.unpivot(
        ["station_id", "period", "timestamps"], metrics, "metric", "values"
    )
    body = _to_json_object("timestamps", "values").alias("body")
    return by_metric.select("station_id", "period", "metric", body)


def _build_table_responses(
    hourly: DataFrame, stations: DataFrame, names: list[str], as_of: datetime
) -> DataFrame:
    display_df = periods.select_display_columns(hourly)
    rows = display_df.select(
        "station_id", "local_time", F.struct(*display_df.columns).alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("station_id").orderBy(F.desc("local_time"))
    )

    def filter_to_period(name: str) -> DataFrame:
        if name == NEWEST:
            return rows.withColumn("position", row_number).filter(
                F.col("position") <= NEWEST_ROWS
            )
        return periods.filter_recent_rows(rows, TABLE_PERIODS[name], as_of)

    period_dfs = [
        filter_to_period(name).withColumn("period", F.lit(name)) for name in names
    ]
    return (
        union_batches([*period_dfs, periods.cross_join_periods(stations, names)])
        .groupBy("station_id", "period")
        .agg(
            _to_json_object(
                F.sort_array(F.collect_list("row"), asc=False).alias("rows")
            ).alias("body")
        )
    )


ENDPOINT_BUILDERS = {
    "summary": _build_summary_responses,
    "chart": _build_chart_responses,
    "table": _build_table_responses,
}


def build_responses(
    lake: Lake,
    views: Sequence[CacheView],
    as_of: datetime,
    filter_stations: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield the views' responses for the filtered stations, reading from the view starts onward."""
    spark = lake.spark
    stations = filter_stations(
        read_rollup(spark, lake.root, "hourly", SOURCE_ROLLUPS)
        .select("station_id")
        .distinct()
    )
    for endpoint, grain in dict.fromkeys((view.endpoint, view.grain) for view in views):
        starts = {
            v.period: v.start
            for v in views
            if (v.endpoint, v.grain) == (endpoint, grain)
        }
        since = min(starts.values()) if all(starts.values()) else None
        if endpoint == "summary":
            rollup = read_summary_hours(spark, lake.root, SOURCE_ROLLUPS, since=since)
        else:
            rollup = read_rollup(spark, lake.root, grain, SOURCE_ROLLUPS, since=since)
        responses = ENDPOINT_BUILDERS[endpoint](
            filter_stations(rollup), stations, list(starts), as_of
        )
        yield responses.withColumn("endpoint", F.lit(endpoint))


def refresh_cache(lake: Lake, as_of: datetime) -> int:
    """Refresh the rollups and then the cache, and return the cache's generation.

    All responses are recomputed for stations with raw rows loaded since the last refresh. For other
    stations, only views whose start shifted with ``as_of`` are. Only changed responses are written.
    """
    refresh_rollups(lake)
    cache = lake.table(RESPONSE_CACHE)
    generations = lake.table(CACHE_GENERATIONS)
    cache_watermark = cache.progress()
    rollup_watermark = lake.table(WEATHER_HOURLY).progress()
    last_refresh = generations.read().orderBy(F.desc("generation")).first()
    views = get_cache_views(as_of)
    if cache_watermark is None:
        response_dfs = list(build_responses(lake, views, as_of, lambda df: df))
    else:
        updated_stations = Lookup(
            read_loaded_after(lake.table(WEATHER_RAW), cache_watermark)
            .select("station_id")
            .distinct()
        )
        stale_views_by_join_type = {
            "left_semi": views if updated_stations.count else [],
            "left_anti": [
                view
                for view in views
                if view not in get_cache_views(last_refresh.as_of)
            ],
        }
        response_dfs = []
        for how, stale_views in stale_views_by_join_type.items():
            filter_stations = partial(updated_stations.join, on=["station_id"], how=how)
            response_dfs += build_responses(lake, stale_views, as_of, filter_stations)
        if not response_dfs:
            return last_refresh.generation

    generation = last_refresh.generation + 1 if last_refresh else 1
    responses = union_batches([cache.no_rows(), *response_dfs]).fillna(
        {"metric": ALL_METRICS}
    )
    versioned = responses.withColumns(
        {"etag": F.md5("body"), "generation": F.lit(generation)}
    )
    with cache.staged(versioned) as batch:
        # Detect changes by ETag to avoid shuffling the response bodies.
        with_positions = with_row_positions(batch.rows)
        changed = keep_row_positions(
            with_positions,
            filter_new_rows(cache.read(), with_positions, [*CACHE_KEY, "etag"]),
        )
        cache.upsert_batch(cache.as_batch(changed))
    record = lake.spark.range(1, numPartitions=1).select(
        F.lit(generation), timestamp_ntz_lit(as_of)
    )
    generations.append(record.toDF(*CACHE_GENERATIONS.columns))
    cache.record_progress(rollup_watermark)
    return generation


def response_cache_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Cache every dashboard response, load new history, and refresh the affected responses.

    The cache is warmed from the stored readings first, so the dashboard can be served even if the
    load fails. Returns the whole cache; ``renewed`` flags the responses that this load changed.
    """
    lake = open_lake(spark, lake_dir)
    lake_copy(lake, data_dir, WEATHER_RAW)
    generation_before_load = refresh_cache(lake, as_of)
    with loaded_history(lake, data_dir):
        refresh_cache(lake, as_of)
    renewed = (F.col("generation") > generation_before_load).alias("renewed")
    return lake.table(RESPONSE_CACHE).read().select(*CACHE_KEY, "body", "etag", renewed)
