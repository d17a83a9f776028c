"""Streaming jobs for buoy files and airport reports, where later records correct earlier ones."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.plans.marine.airport_table import (
    AIRPORT_OBSERVATIONS,
    upsert_reports,
    keep_rejected_payloads,
)
from stationlake.schemas import (
    AIRPORT_REPORTS,
    BUOY_FILES,
    TableSpec,
    double_columns,
    string_columns,
)
from stationlake.session import run_concurrently
from stationlake.sources.airports import normalize_reports
from stationlake.sources.buoy_text import TEXT_MEASURES, parse_buoy_files
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.quarantine import accepted, quarantine_rows
from stationlake.streaming.inbox import NUM_INBOX_BATCHES, Feed, StreamingJob

BUOY_FILE_FEED = Feed(
    BUOY_FILES.only("file_id", "station_id", "feed", "content"), "file_id"
)
BUOY_RECORDS = TableSpec(
    "buoy_records",
    {
        **string_columns("station_id", "feed"),
        "time_utc": "timestamp",
        "file_id": "bigint",
        "line_no": "int",
        **double_columns(*TEXT_MEASURES),
    },
    key=("station_id", "feed", "time_utc"),
    dated_by="time_utc",
)
MAIN_BUOY_MEASURES = (
    *("wdir", "wspd", "gst"),
    *("wvht", "dpd", "apd", "mwd"),
    *("pres", "atmp", "wtmp", "dewp"),
)

WINDOW_HOURS = 6
WINDOW_AGGREGATES = {
    "temp_avg": "avg(temp_c)",
    "temp_low": "min(temp_c)",
    "temp_high": "max(temp_c)",
    "wind_speed_avg": "avg(wind_mps)",
    "wind_gust_max": "max(gust_mps)",
    "pressure_avg": "avg(pressure_hpa)",
}
AIRPORT_FEED = Feed(AIRPORT_REPORTS.only("report_id", "payload"), "report_id")
STREAMED_REPORTS = AIRPORT_OBSERVATIONS.extended("streamed_airport_observations")
AIRPORT_WINDOWS = TableSpec(
    "airport_windows",
    {
        "station_id": "string",
        "window_start": "timestamp",
        "window_end": "timestamp",
        "reports": "bigint",
        **double_columns(*WINDOW_AGGREGATES),
    },
    key=("station_id", "window_start"),
    dated_by="window_start",
)


def upsert_buoy_records(lake: Lake, files: DataFrame) -> None:
    """Upsert a batch of buoy files, keeping the last line of the latest file for each key."""
    table = lake.table(BUOY_RECORDS)
    lineage_cols = ["file_id", "line_no"]
    with table.staged(parse_buoy_files(files)) as batch:
        run_concurrently(
            lake.spark,
            lambda: table.keep_last(batch.transform(accepted), lineage_cols),
            lambda: quarantine_rows(
                lake, "buoy_line_quarantine", batch.rows, lineage_cols
            ),
        )


def stream_buoy_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    deliveries: int = NUM_INBOX_BATCHES,
    lake_dir: str | None = None,
) -> DataFrame:
    """Merge overlapping buoy text files into one table as they arrive; return its main measures."""
    lake = open_lake(spark, lake_dir)
    stream = StreamingJob(
        "buoys", BUOY_FILE_FEED, lake, lambda df, _: upsert_buoy_records(lake, df)
    )
    stream.run(data_dir, inbox_dir, deliveries)
    return (
        lake.table(BUOY_RECORDS)
        .read()
        .select(*BUOY_RECORDS.key, "file_id", *MAIN_BUOY_MEASURES)
    )


def _explode_window_hours(start: Column, direction: int) -> Column:
    """Explode into ``WINDOW_HOURS`` hourly timestamps, forwards or backwards from ``start``."""
    step = timedelta(hours=direction)
    return F.explode(
        F.sequence(start, start + F.lit(step * (WINDOW_HOURS - 1)), F.lit(step))
    )


def update_airport_windows(lake: Lake, reports: DataFrame) -> None:
    """Upsert a batch of reports and recompute the affected sliding windows.

    A correction can lower a maximum, so windows are recomputed from the stored reports rather than
    updated incrementally. Only partitions overlapping the affected windows are read. Reports and
    affected windows both grow with input volume, so neither side of the join is broadcast.
    """
    reports_table = lake.table(STREAMED_REPORTS)
    windows_table = lake.table(AIRPORT_WINDOWS)
    window_start = _explode_window_hours(F.date_trunc("hour", "time_utc"), -1).alias(
        "window_start"
    )
    window_end = F.col("window_start") + F.lit(timedelta(hours=WINDOW_HOURS))
    window_hour = _explode_window_hours(F.col("window_start"), 1).alias("time_utc")
    with reports_table.staged(
        keep_rejected_payloads(normalize_reports(reports))
    ) as batch:
        affected_windows = accepted(batch.rows).select("station_id", window_start)
        hours = affected_windows.select("window_start").distinct().select(window_hour)
        partitions, _ = run_concurrently(
            lake.spark,
            lambda: reports_table.partitions_of(hours),
            lambda: upsert_reports(lake, reports_table, batch),
        )
        windowed_reports = reports_table.read(partitions).select("*", window_start)
        window_stats = windowed_reports.groupBy(*windows_table.key).agg(
            F.count("*").alias("reports"),
            *[
                F.expr(aggregate).alias(name)
                for name, aggregate in WINDOW_AGGREGATES.items()
            ],
        )
        updates_df = window_stats.join(
            affected_windows.distinct().hint("merge"), windows_table.key
        )
        windows_table.upsert(updates_df.withColumn("window_end", window_end))


def stream_airport_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    deliveries: int = NUM_INBOX_BATCHES,
    lake_dir: str | None = None,
) -> DataFrame:
    """Maintain per-airport aggregates over six-hour windows that slide by one hour."""
    lake = open_lake(spark, lake_dir)
    stream = StreamingJob(
        "airports", AIRPORT_FEED, lake, lambda df, _: update_airport_windows(lake, df)
    )
    stream.run(data_dir, inbox_dir, deliveries)
    return lake.table(AIRPORT_WINDOWS).read()
