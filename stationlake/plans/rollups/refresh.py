"""Incrementally refresh the hourly and daily tables from the raw table.

Each derived table records the last ``load_seq`` it processed as a watermark. A refresh therefore
works regardless of which job loaded the newer rows, or whether that job was interrupted before
updating the rollups.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.columns import replace_nan_with_null
from stationlake.operators.joins import Lookup
from stationlake.operators.rollups import daily_rollup, hourly_rollup
from stationlake.schemas import (
    HOURLY_SOLAR,
    RESPONSE_CACHE,
    SOLAR_MEASURES,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    WEATHER_RAW,
    TableSpec,
)
from stationlake.session import run_concurrently
from stationlake.storage.lake import Lake
from stationlake.storage.table import Batch, Table

RollupFunction = Callable[[DataFrame], DataFrame]


def get_last_load_seq(raw: Table) -> int | None:
    """Return the highest ``load_seq`` assigned, even if maintenance has since deleted that row."""
    return max({raw.greatest("load_seq"), raw.progress()} - {None}, default=None)


def read_loaded_after(raw: Table, load_seq: int | None) -> DataFrame:
    return (
        raw.read()
        if load_seq is None
        else raw.read().filter(F.col("load_seq") > load_seq)
    )


def read_affected_station_days(raw: Table, batch: Batch) -> DataFrame:
    """Return the stored readings for every station-day present in the batch."""
    day = F.to_date("local_time").alias("touched_day")
    affected_days = Lookup(batch.rows.select("station_id", day).distinct())
    stored = replace_nan_with_null(raw.read(batch.partitions))
    return affected_days.join(
        stored.select("*", day), affected_days.rows.columns, "left_semi"
    )


def upsert_rollups(
    rollups: Mapping[Table, RollupFunction], readings: DataFrame
) -> dict[Table, int]:
    """Upsert rollups of complete station-days of readings, and return the row count per table."""

    def upsert_rollup(table: Table) -> int:
        return table.upsert(rollups[table](readings))

    counts = run_concurrently(
        readings.sparkSession, *[partial(upsert_rollup, table) for table in rollups]
    )
    return dict(zip(rollups, counts, strict=True))


def catch_up(raw: Table, rollups: Mapping[Table, RollupFunction]) -> dict[Table, int]:
    """Recompute days with raw rows past each table's watermark; return row counts per table."""
    latest_seq = get_last_load_seq(raw)
    rows_written = dict.fromkeys(rollups, 0)
    watermarks = {table: table.progress() for table in rollups}
    for watermark in set(watermarks.values()):
        if watermark is None:
            readings = replace_nan_with_null(raw.read())
        elif watermark != latest_seq:
            readings = read_affected_station_days(
                raw, raw.as_batch(read_loaded_after(raw, watermark))
            )
        else:
            continue
        stale_rollups = {
            table: rollup
            for table, rollup in rollups.items()
            if watermarks[table] == watermark
        }
        rows_written |= upsert_rollups(stale_rollups, readings)
        for table in stale_rollups:
            table.record_progress(latest_seq)
    return rows_written


def get_hourly_rollup_functions(lake: Lake) -> dict[Table, RollupFunction]:
    def solar_rollup(readings: DataFrame) -> DataFrame:
        return hourly_rollup(readings, *SOLAR_MEASURES).select(*HOURLY_SOLAR.columns)

    return {
        lake.table(WEATHER_HOURLY): hourly_rollup,
        lake.table(HOURLY_SOLAR): solar_rollup,
    }


def refresh_rollups(lake: Lake) -> None:
    """Ensure the lake's hourly and daily tables exist and are up to date with its raw table."""
    rollups = get_hourly_rollup_functions(lake) | {
        lake.table(WEATHER_DAILY): daily_rollup
    }
    catch_up(lake.table(WEATHER_RAW), rollups)


def invalidate_rollups(lake: Lake, *specs: TableSpec) -> None:
    """Reset watermarks so the next refresh fully recomputes these rollups and cached responses."""
    for spec in (*specs, RESPONSE_CACHE):
        lake.table(spec).record_progress(None)
