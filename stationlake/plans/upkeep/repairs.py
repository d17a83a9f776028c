"""Repair jobs that purge a station, deduplicate rows, or reset and rebuild stored tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.dedupe import first_per_key
from stationlake.operators.merges import union_batches
from stationlake.plans.ingest.history import loaded_history
from stationlake.plans.rollups.refresh import get_last_load_seq, refresh_rollups
from stationlake.plans.rollups.upserts import get_or_seed_hourly_table
from stationlake.schemas import (
    HOURLY_SOLAR,
    LOAD_MARKS,
    RESPONSE_CACHE,
    STORED_HOURLY,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    WEATHER_RAW,
    TableSpec,
)
from stationlake.session import run_concurrently
from stationlake.sources.readings import filter_keyed_readings
from stationlake.sources.tables import table_exists, lake_copy, read_table
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import Lake, ScratchLake, open_lake
from stationlake.storage.table import Table

log = logging.getLogger(__name__)

# Default station to purge in a dry run.
RETIRED_STATION = "XHUBAA01"

CONFLICT_CHECK_COLUMNS = ("epoch", "avg_temp", "avg_humidity", "avg_wnd_spd")
RAW_DEDUPLICATED = WEATHER_RAW.extended(
    "weather_raw_deduplicated", copies="bigint", conflicting="boolean"
)


def prepare_purge(lake: Lake, station_id: str) -> None:
    """Record the last ``load_seq`` to prevent reuse, and delete the station from auxiliary tables."""
    raw = lake.table(WEATHER_RAW)
    raw.record_progress(get_last_load_seq(raw))
    for table in map(lake.table, (HOURLY_SOLAR, LOAD_MARKS, RESPONSE_CACHE)):
        delete_station(table, station_id)


def purge_station(lake: Lake, specs: Sequence[TableSpec], station_id: str) -> DataFrame:
    """Delete a station's rows from the tables, and count each station's rows before and after.

    Only partitions that contain the station are rewritten. A missing table is logged and skipped.
    """
    tables = []
    for table in map(lake.table, specs):
        if table.exists():
            tables.append(table)
        else:
            log.warning("%s does not exist and is skipped", table.spec.name)
    if not tables:
        raise FileNotFoundError("none of the tables to purge exists")

    def count_rows(count_column: str) -> DataFrame:
        ids = union_batches(
            table.read().select(
                F.lit(table.spec.name).alias("table_name"), "station_id"
            )
            for table in tables
        )
        return ids.groupBy(*ids.columns).agg(F.count("*").alias(count_column))

    counts_before = checkpoint(count_rows("rows_before"))
    run_concurrently(
        lake.spark, *[partial(delete_station, table, station_id) for table in tables]
    )
    counts = union_batches([counts_before, count_rows("rows_after")]).fillna(0)
    totals = [F.sum(name).alias(name) for name in ("rows_before", "rows_after")]
    return counts.groupBy("table_name", "station_id").agg(*totals)


def delete_station(table: Table, station_id: str) -> None:
    should_delete = F.col("station_id").eqNullSafe(station_id)
    table.rewrite(
        table.partitions_of(table.read().filter(should_delete)),
        lambda df: df.filter(~should_delete),
    )


def resolve_station_to_purge(station_id: str | None, lake_dir: str | None) -> str:
    """Return the station to purge. The default is only allowed in a dry run (no ``lake_dir``)."""
    if station_id is None and lake_dir is not None:
        raise ValueError("name the station that is to be deleted from the lake")
    return RETIRED_STATION if station_id is None else station_id


def station_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    station_id: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Delete one station from the weather tables, and return row counts before and after.

    Without ``lake_dir`` this is a dry run on copies in a scratch lake. With ``lake_dir``,
    ``station_id`` is required.
    """
    station_id = resolve_station_to_purge(station_id, lake_dir)
    lake = open_lake(spark, lake_dir)
    specs = (WEATHER_RAW, STORED_HOURLY, WEATHER_HOURLY, WEATHER_DAILY)
    existing_specs = [spec for spec in specs if table_exists(spark, data_dir, spec)]
    run_concurrently(
        spark, *[partial(lake_copy, lake, data_dir, spec) for spec in existing_specs]
    )
    prepare_purge(lake, station_id)
    return purge_station(lake, specs, station_id)


def reset_tables(lake: ScratchLake, specs: Sequence[TableSpec]) -> None:
    """Drop each table if it exists, and create it empty with its declared schema."""
    for spec in specs:
        lake.drop_table(spec)
    run_concurrently(lake.spark, *[lake.table(spec).create for spec in specs])


def tables_reset_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a recovery: reset copies of the weather tables and rebuild them from history alone.

    Returns each station's row counts in the rebuilt tables and the time range that they cover.
    """
    lake = ScratchLake(spark)
    run_concurrently(
        spark,
        lambda: lake_copy(lake, data_dir, WEATHER_RAW),
        lambda: get_or_seed_hourly_table(lake, data_dir),
    )
    specs = {
        "raw_rows": WEATHER_RAW,
        "hourly_rows": WEATHER_HOURLY,
        "daily_rows": WEATHER_DAILY,
    }
    reset_tables(lake, list(specs.values()))
    with loaded_history(lake, data_dir):
        refresh_rollups(lake)
    timestamps = union_batches(
        lake.table(spec).read().select("station_id", F.col("local_time").alias(name))
        for name, spec in specs.items()
    )
    return timestamps.groupBy("station_id").agg(
        *[F.count(name).alias(name) for name in specs],
        F.min("raw_rows").alias("first_time"),
        F.max("raw_rows").alias("last_time"),
    )


def raw_deduplicate(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Store the first-loaded row per station and time, and flag duplicates with conflicting values.

    Rows with a null station or time are written to a separate report.
    """
    lake = open_lake(spark, lake_dir)
    table = lake.table(RAW_DEDUPLICATED)
    raw = read_table(spark, data_dir, WEATHER_RAW)
    compared_values = F.struct(*CONFLICT_CHECK_COLUMNS)
    deduplicated_df = first_per_key(
        filter_keyed_readings(raw),
        table.key,
        ["load_seq"],
        copies=F.count("*"),
        conflicting=F.min(compared_values) != F.max(compared_values),
    )
    null_key_df = raw.filter(F.isnull("station_id") | F.isnull("local_time"))
    run_concurrently(
        spark,
        lambda: table.replace_partitions(deduplicated_df),
        lambda: lake.write_report("raw_without_key", null_key_df),
    )
    return table.read().select(
        *table.key, "load_seq", *CONFLICT_CHECK_COLUMNS, "copies", "conflicting"
    )
