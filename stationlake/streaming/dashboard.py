"""Streaming ingestion of history files into the dashboard's serving tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.times import DEFAULT_AS_OF
from stationlake.operators.periods import SUMMARY_PERIODS, summarise_periods
from stationlake.operators.rollups import HEADLINE_MEASURES
from stationlake.plans.ingest.history import store_observations
from stationlake.plans.rollups.refresh import refresh_rollups
from stationlake.plans.rollups.upserts import seed_weather_tables
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.field_maps import HISTORY_FIELDS
from stationlake.sources.payloads import parse_observations
from stationlake.sources.rollups import SOURCE_ROLLUPS, read_rollup
from stationlake.storage.lake import Lake, open_lake
from stationlake.streaming.inbox import NUM_INBOX_BATCHES, StreamingJob
from stationlake.streaming.readings import HISTORY_FEED


def ingest_and_refresh_rollups(lake: Lake, responses: DataFrame) -> None:
    """Insert new readings into the raw table and refresh the affected hourly and daily rollups."""
    observations = parse_observations(responses, HISTORY_FIELDS, "response_id")
    with lake.table(WEATHER_RAW).staged(observations) as batch:
        store_observations(lake, batch)
    refresh_rollups(lake)


def stream_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    inbox_dir: str | None = None,
    deliveries: int = NUM_INBOX_BATCHES,
    lake_dir: str | None = None,
) -> DataFrame:
    """Stream history files into the lake's main raw, hourly and daily tables.

    These are the same tables that the batch loads write and the dashboard jobs read with
    ``source="rollups"``. Returns each station's period summaries after the last batch.
    """
    lake = open_lake(spark, lake_dir)
    seed_weather_tables(lake, data_dir)
    stream = StreamingJob(
        "dashboard",
        HISTORY_FEED,
        lake,
        lambda df, _: ingest_and_refresh_rollups(lake, df),
    )
    if not stream.run(data_dir, inbox_dir, deliveries):
        refresh_rollups(lake)
    hourly = read_rollup(spark, lake.root, "hourly", SOURCE_ROLLUPS)
    summaries = summarise_periods(hourly, SUMMARY_PERIODS, as_of, with_coverage=True)
    return summaries.select(
        "station_id", "period", "hours", "last_hour", *HEADLINE_MEASURES
    )
