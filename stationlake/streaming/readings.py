"""Streaming jobs that load personal weather station readings into raw and rollup tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.rollups import (
    ROLLUP_INPUTS,
    union_grains,
    daily_rollup,
    hourly_rollup,
)
from stationlake.plans.rollups.refresh import read_affected_station_days, upsert_rollups
from stationlake.schemas import (
    HISTORY_RESPONSES,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    WEATHER_RAW,
)
from stationlake.session import run_concurrently
from stationlake.sources.field_maps import HISTORY_FIELDS
from stationlake.sources.payloads import parse_observations
from stationlake.sources.readings import filter_keyed_readings
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.quarantine import accepted, quarantine_rows
from stationlake.streaming.inbox import NUM_INBOX_BATCHES, Feed, StreamingJob

ARRIVAL_ORDER_COLUMNS = {"response_id": "bigint", "position": "int"}

HISTORY_FEED = Feed(HISTORY_RESPONSES, "response_id", "json")
STREAMED_RAW = replace(
    WEATHER_RAW,
    name="streamed_raw",
    columns=HISTORY_FIELDS.columns | ARRIVAL_ORDER_COLUMNS,
)

READING_FEED = Feed(
    WEATHER_RAW.only("load_seq", *WEATHER_RAW.key, *ROLLUP_INPUTS), "load_seq"
)
COUNTED_READINGS = READING_FEED.spec.extended("counted_readings")
STREAMED_HOURLY = WEATHER_HOURLY.extended("streamed_hourly", readings="bigint")
STREAMED_DAILY = WEATHER_DAILY.extended("streamed_daily", readings="bigint")


def merge_history_responses(lake: Lake, responses: DataFrame) -> None:
    """Merge a batch of responses into the raw table, keeping the earliest copy of each reading."""
    table = lake.table(STREAMED_RAW)
    with table.staged(
        parse_observations(responses, HISTORY_FIELDS, "response_id")
    ) as batch:
        run_concurrently(
            lake.spark,
            lambda: table.keep_first(
                batch.transform(accepted), list(ARRIVAL_ORDER_COLUMNS)
            ),
            lambda: quarantine_rows(
                lake, "history_quarantine", batch.rows, list(ARRIVAL_ORDER_COLUMNS)
            ),
        )


def stream_history_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    deliveries: int = NUM_INBOX_BATCHES,
    lake_dir: str | None = None,
) -> DataFrame:
    """Stream history responses from JSON files into a raw table.

    Returns each stored reading's key, source response ID, epoch and main measures.
    """
    lake = open_lake(spark, lake_dir)
    stream = StreamingJob(
        "history", HISTORY_FEED, lake, lambda df, _: merge_history_responses(lake, df)
    )
    stream.run(data_dir, inbox_dir, deliveries)
    measures = (
        "avg_temp",
        "avg_humidity",
        "avg_wnd_spd",
        "pressure_max",
        "total_precip",
    )
    readings = lake.table(STREAMED_RAW).read()
    return readings.select(*WEATHER_RAW.key, "response_id", "epoch", *measures)


def update_rollups(lake: Lake, readings: DataFrame) -> None:
    """Deduplicate and store a batch of readings, then fully recompute the affected station-days."""
    readings_table = lake.table(COUNTED_READINGS)
    rollups = {
        lake.table(STREAMED_HOURLY): lambda df: hourly_rollup(df, "readings"),
        lake.table(STREAMED_DAILY): lambda df: daily_rollup(df, "readings"),
    }
    batch = readings_table.as_batch(filter_keyed_readings(readings))
    readings_table.keep_first(batch, ["load_seq"])
    upsert_rollups(rollups, read_affected_station_days(readings_table, batch))


def stream_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    deliveries: int = NUM_INBOX_BATCHES,
    lake_dir: str | None = None,
) -> DataFrame:
    """Maintain hourly and daily rollups as readings arrive, recomputing days with late data."""
    lake = open_lake(spark, lake_dir)
    stream = StreamingJob(
        "rollups", READING_FEED, lake, lambda df, _: update_rollups(lake, df)
    )
    stream.run(data_dir, inbox_dir, deliveries)
    hourly, daily = (
        lake.table(spec).read() for spec in (STREAMED_HOURLY, STREAMED_DAILY)
    )
    return union_grains(hourly, daily, "readings")
