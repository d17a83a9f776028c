"""Load the flat files ``<alias>/<yyyyMMdd>.json``, each holding one day of a station's readings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import DEFAULT_AS_OF
from stationlake.operators.merges import union_batches
from stationlake.schemas import DAY_FILES, TableSpec, double_columns, string_columns
from stationlake.session import run_concurrently
from stationlake.sources.field_maps import FLAT_READING_FIELDS
from stationlake.sources.json_text import disambiguate_json_elements, parse_documents
from stationlake.sources.payloads import flatten_element
from stationlake.sources.tables import (
    StationFilter,
    filter_by_stations,
    read_repartitioned,
    read_text_files,
)
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.quarantine import accepted, quarantine_rows

DAY_FILE_PATTERN = r"^([^/]+)/(\d{8})\.json\z"

SUMMARY_AGGREGATES = {
    **{
        f"{measure}_{label}": f"{function}({measure})"
        for measure in ("temp", "humidity", "wind_speed")
        for label, function in (("mean", "avg"), ("min", "min"), ("max", "max"))
    },
    "precip_rate_sum": "coalesce(sum(precip_rate), 0)",
}
BUCKET_FORMATS = {"hour": "yyyy-MM-dd HH:00:00", "day": "yyyy-MM-dd"}

RECENT_READINGS = TableSpec(
    "recent_readings",
    {"station_id": "string", **FLAT_READING_FIELDS.columns},
    dated_by="local_time",
)
SUMMARY_COLUMNS = string_columns(
    "file_path", "grain", "bucket", "station_id"
) | double_columns(*SUMMARY_AGGREGATES)
SUMMARY_TABLES = {
    "hour": TableSpec("recent_hourly", SUMMARY_COLUMNS, dated_by="bucket"),
    "day": TableSpec("recent_daily", SUMMARY_COLUMNS, dated_by="bucket"),
}


def select_day_files(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    days: int = 3,
    stations: StationFilter = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Select files for the last ``days`` dates, today included; the folder is ``station_id``."""
    date_strings = [
        f"{as_of - timedelta(days=days_ago):%Y%m%d}" for days_ago in range(days)
    ]
    if files_dir is None:
        files = read_repartitioned(spark, data_dir, DAY_FILES)
    else:
        files = read_text_files(spark, files_dir, f"{{{','.join(date_strings)}}}.json")
    folder, file_date = (
        F.regexp_extract("file_path", DAY_FILE_PATTERN, group) for group in (1, 2)
    )
    return filter_by_stations(
        files.filter(file_date.isin(date_strings)).withColumn("station_id", folder),
        stations,
    )


def parse_day_files(files: DataFrame) -> DataFrame:
    """Parse files into one row per JSON object, and one row with a ``reason`` per corrupt file."""
    documents = parse_documents(files, F.col("content"), "array<string>")
    elements = disambiguate_json_elements(F.col("document"), F.col("content"), "$")
    unreadable = F.isnull("document")
    rows = documents.withColumns(
        {
            "reason": F.when(unreadable, "unreadable_file"),
            "evidence": F.when(unreadable, F.col("content")),
            "elements": elements,
        }
    ).select(
        "file_path", "station_id", "reason", "evidence", F.explode_outer("elements")
    )
    return (
        flatten_element(rows.withColumnRenamed("col", "element"), FLAT_READING_FIELDS)
        .filter(F.col("is_object") | F.isnotnull("reason"))
        .select("file_path", *RECENT_READINGS.columns, "reason", "evidence")
    )


def summarize_day_files(readings: DataFrame, grain: str) -> DataFrame:
    """Aggregate each file's readings separately, by local ``hour`` or ``day``."""
    bucket = F.date_format("local_time", BUCKET_FORMATS[grain]).alias("bucket")
    return (
        readings.filter(F.isnotnull("local_time"))
        .groupBy("file_path", F.lit(grain).alias("grain"), bucket, "station_id")
        .agg(
            *[
                F.expr(aggregate).alias(name)
                for name, aggregate in SUMMARY_AGGREGATES.items()
            ]
        )
    )


def append_day_files(lake: Lake, files: DataFrame) -> int:
    """Append the files' readings and summaries to their tables; return the number of readings."""
    table = lake.table(RECENT_READINGS)
    with table.staged(parse_day_files(files)) as batch:
        readings = accepted(batch.rows)
        appended_count, *_ = run_concurrently(
            lake.spark,
            lambda: table.append(readings),
            lambda: lake.table(SUMMARY_TABLES["hour"]).append(
                summarize_day_files(readings, "hour")
            ),
            lambda: lake.table(SUMMARY_TABLES["day"]).append(
                summarize_day_files(readings, "day")
            ),
            lambda: quarantine_rows(
                lake, "day_file_quarantine", batch.rows, ["file_path"]
            ),
        )
    return appended_count


def recent_files_load(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 3,
    stations: StationFilter = None,
    as_of: datetime = DEFAULT_AS_OF,
    files_dir: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Append recent day files with compact hourly and daily summaries; return the summaries.

    The append is not idempotent: reloading a file duplicates its rows. If ``files_dir`` is set,
    files are read from that directory instead of the day files table.
    """
    lake = open_lake(spark, lake_dir)
    append_day_files(
        lake, select_day_files(spark, data_dir, as_of, days, stations, files_dir)
    )
    return union_batches(lake.table(spec).read() for spec in SUMMARY_TABLES.values())
