"""Maintain the buoy tables: the parsed text archive, the air table and the water table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import DEFAULT_AS_OF, is_near_minute
from stationlake.operators.columns import INGESTED_AT, conform_to_table
from stationlake.operators.merges import merge_columns
from stationlake.schemas import (
    BUOY_AIR_MEASURES,
    BUOY_FILES,
    BUOY_OCEAN_MEASURES,
    TableSpec,
    double_columns,
    string_columns,
)
from stationlake.session import run_concurrently
from stationlake.sources.buoy_text import TEXT_MEASURES, parse_buoy_files
from stationlake.sources.buoys import (
    ARCHIVE_COLUMN_MAPPING,
    BUOY_KEY,
    CONTINUOUS_WIND_FEED,
    combine_feeds,
    read_buoy_archive,
    read_buoy_feed,
    read_buoy_readings,
)
from stationlake.sources.tables import StationFilter, read_repartitioned
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.quarantine import accepted, quarantine_rows

# Buoys take their wave and water measurements at this minute of the hour.
OCEAN_MINUTE = 10
WIND_MEASURES = ("wdir", "wspd", "gst")


def _buoy_table_spec(
    name: str, measures: Sequence[str], **extra_columns: str
) -> TableSpec:
    columns = {
        "station_id": "string",
        "time_utc": "timestamp",
        **double_columns(*measures),
        **extra_columns,
    }
    return TableSpec(name, columns, key=BUOY_KEY, dated_by="time_utc")


BUOY_AIR = _buoy_table_spec("buoy_air", BUOY_AIR_MEASURES, **{INGESTED_AT: "timestamp"})
BUOY_WATER = _buoy_table_spec(
    "buoy_water", BUOY_OCEAN_MEASURES, **{INGESTED_AT: "timestamp"}
)
BUOY_WIND_UPDATED = _buoy_table_spec("buoy_wind_updated", BUOY_AIR_MEASURES)
BUOY_HISTORY = _buoy_table_spec(
    "buoy_history",
    (),
    record_id="bigint",
    time_source="string",
    **double_columns(*ARCHIVE_COLUMN_MAPPING.values()),
)
BUOY_LINES = TableSpec(
    "buoy_lines",
    {
        "file_id": "bigint",
        "line_no": "int",
        **string_columns("station_id", "feed"),
        "time_utc": "timestamp",
        **double_columns(*TEXT_MEASURES),
    },
    key=("file_id", "line_no"),
    dated_by="time_utc",
)


def buoy_text_load(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    stations: StationFilter = None,
    first_date: date | None = None,
    last_date: date | None = None,
    measures: Sequence[str] = TEXT_MEASURES,
    lake_dir: str | None = None,
) -> DataFrame:
    """Parse buoy text files of any layout into one typed table with a row per data line.

    ``feed`` and ``stations`` select the files to load. The inclusive date range and ``measures``
    only filter the result; the table always stores whole files. Malformed lines are quarantined.
    """
    predicate = F.lit(True) if feed is None else F.col("feed") == feed
    if stations is not None:
        predicate &= F.col("station_id").isin(list(stations))
    files_df = (
        read_repartitioned(spark, data_dir, BUOY_FILES)
        .filter(predicate)
        .drop("fetched_at")
    )
    lake = open_lake(spark, lake_dir)
    table = lake.table(BUOY_LINES)
    with table.staged(parse_buoy_files(files_df)) as batch:
        run_concurrently(
            spark,
            lambda: table.insert_absent(accepted(batch.rows)),
            lambda: quarantine_rows(
                lake, "buoy_line_quarantine", batch.rows, table.key
            ),
        )
    if first_date is not None:
        predicate &= F.to_date("time_utc") >= first_date
    if last_date is not None:
        predicate &= F.to_date("time_utc") <= last_date
    lines_df = table.read().filter(predicate)
    return lines_df.select(
        "file_id", "line_no", "station_id", "feed", "time_utc", *measures
    )


def merge_batch(
    lake: Lake, spec: TableSpec, batch_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Conform a batch to the table schema, merge the columns it contains, and return the table."""
    table = lake.table(spec)
    table.merge_columns(conform_to_table(batch_df, spec, as_of))
    return table.read()


def buoy_air_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Merge the air measures of the standard and continuous-wind feeds into the air table."""
    readings_df = read_buoy_readings(spark, data_dir, BUOY_AIR_MEASURES)
    batch_df = combine_feeds(readings_df, BUOY_AIR_MEASURES)
    return merge_batch(open_lake(spark, lake_dir), BUOY_AIR, batch_df, as_of)


def buoy_water_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Merge the ocean measures taken at exactly ten past the hour into the water table."""
    readings_df = read_buoy_readings(spark, data_dir, BUOY_OCEAN_MEASURES)
    ocean_readings_df = readings_df.filter(
        is_near_minute(F.col("time_utc"), OCEAN_MINUTE)
    )
    batch_df = combine_feeds(ocean_readings_df, BUOY_OCEAN_MEASURES)
    return merge_batch(open_lake(spark, lake_dir), BUOY_WATER, batch_df, as_of)


def buoy_column_merge(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Upsert only the wind columns of the stored standard records from the continuous-wind feed.

    ``outcome`` indicates whether this run ``updated``, ``inserted`` or ``kept`` each row.
    """
    table = open_lake(spark, lake_dir).seeded_table(
        BUOY_WIND_UPDATED, lambda: read_buoy_feed(spark, data_dir, BUOY_AIR_MEASURES)
    )
    wind_df = read_buoy_feed(spark, data_dir, WIND_MEASURES, CONTINUOUS_WIND_FEED)
    with table.staged(wind_df) as batch:
        existing_keys_df = table.read(batch.partitions).select(
            *BUOY_KEY, F.lit("updated").alias("outcome")
        )
        outcomes_df = batch.rows.select(*BUOY_KEY).join(
            existing_keys_df, table.key, "left"
        )
        outcomes_df = checkpoint(outcomes_df.fillna({"outcome": "inserted"}))
        table.replace_partitions(
            merge_columns(table.read(batch.partitions), batch.rows, BUOY_KEY)
        )
    return table.read().join(outcomes_df, table.key, "left").fillna({"outcome": "kept"})


def buoy_archive_load(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Load archived buoy downloads with varying time formats into one table in metric units and UTC.

    The latest record per station and timestamp replaces the entire row. Records without a valid
    timestamp are quarantined. Any time or measure column may be missing from a download.
    """
    lake = open_lake(spark, lake_dir)
    table = lake.table(BUOY_HISTORY)
    with table.staged(read_buoy_archive(spark, data_dir)) as batch:
        run_concurrently(
            spark,
            lambda: table.keep_last(batch.transform(accepted), ["record_id"]),
            lambda: quarantine_rows(
                lake, "buoy_archive_quarantine", batch.rows, ["record_id"]
            ),
        )
    return table.read()
