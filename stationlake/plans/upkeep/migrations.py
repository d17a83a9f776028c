"""Schema migrations for stored tables.

A migration writes a new table alongside the old one and publishes it only when it is complete, so
a failure leaves the old table unchanged.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.columns import (
    add_missing_columns,
    backfill_time_columns,
    drop_columns,
    cast_columns,
    replace_nan_with_null,
)
from stationlake.schemas import STORED_HOURLY, WEATHER_HOURLY, WEATHER_RAW
from stationlake.sources.tables import lake_copy, read_as_stored
from stationlake.storage.lake import open_lake
from stationlake.storage.table import Table

RAW_WITH_BUCKETS = WEATHER_RAW.extended(
    "weather_raw_bucketed", hour="timestamp_ntz", day="date"
)


def migrate_hourly(hourly: DataFrame) -> DataFrame:
    """Migrate hourly rows from any earlier schema to the current one; current rows are unchanged."""
    typed_df = cast_columns(replace_nan_with_null(hourly), {"hour": "timestamp_ntz"})
    extended_df = add_missing_columns(typed_df, WEATHER_HOURLY.columns)
    return drop_columns(
        backfill_time_columns(extended_df, "hourly"), ["solar_rad_max", "uv_max"]
    )


def _migrate_pending_partitions(
    table: Table, is_pending: Column, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``transform`` to the partitions that contain rows matching ``is_pending``."""
    table.rewrite(table.partitions_of(table.read().filter(is_pending)), transform)


def hourly_schema_migration(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Migrate the stored hourly table: cast ``hour``, backfill time columns, drop solar and UV.

    Hours already in the lake's hourly table, such as recent rollups, keep their measures.
    """
    lake = open_lake(spark, lake_dir)
    legacy_table = lake_copy(lake, data_dir, STORED_HOURLY)
    table = lake.table(WEATHER_HOURLY)
    if table.exists():
        table.insert_absent(migrate_hourly(legacy_table.read()))
        _migrate_pending_partitions(table, F.isnull("local_time"), migrate_hourly)
    else:
        table.create(migrate_hourly(legacy_table.read()))
    return table.read()


def raw_time_backfill(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write the raw table with ``hour`` and ``day`` columns, and return each row's time columns.

    If the target table exists, newly loaded rows are appended and null time columns are backfilled.
    """
    table = open_lake(spark, lake_dir).table(RAW_WITH_BUCKETS)
    raw = read_as_stored(spark, data_dir, WEATHER_RAW)
    backfill = partial(backfill_time_columns, grain="raw")
    if table.exists():
        max_load_seq = table.greatest("load_seq")
        table.append(
            backfill(
                raw
                if max_load_seq is None
                else raw.filter(F.col("load_seq") > max_load_seq)
            )
        )
        _migrate_pending_partitions(
            table,
            F.isnotnull("local_time") & (F.isnull("hour") | F.isnull("day")),
            backfill,
        )
    else:
        table.create(backfill(raw))
    return table.read().select("load_seq", "station_id", "local_time", "hour", "day")
