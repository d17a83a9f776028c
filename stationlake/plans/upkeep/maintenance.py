"""In-place maintenance of a lake's raw, hourly and daily tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.columns import backfill_time_columns, replace_nan_with_null
from stationlake.operators.dedupe import first_per_key
from stationlake.operators.merges import union_batches
from stationlake.plans.rollups.refresh import invalidate_rollups, refresh_rollups
from stationlake.plans.rollups.upserts import seed_weather_tables
from stationlake.plans.upkeep.migrations import RAW_WITH_BUCKETS
from stationlake.plans.upkeep.repairs import prepare_purge, resolve_station_to_purge
from stationlake.schemas import (
    HOURLY_SOLAR,
    STORED_DAILY,
    STORED_HOURLY,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    WEATHER_RAW,
    TableSpec,
)
from stationlake.session import run_concurrently
from stationlake.sources.readings import filter_keyed_readings
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.places import (
    ROW_POSITION_COLUMNS,
    keep_row_positions,
    with_row_positions,
)
from stationlake.storage.table import Table

RAW_WITHOUT_KEY = TableSpec("raw_without_key", WEATHER_RAW.columns, key=("load_seq",))

# Lake tables, keyed by the name of the source table that seeds each one.
REPORTED_TABLES = {
    WEATHER_RAW.name: WEATHER_RAW,
    STORED_HOURLY.name: WEATHER_HOURLY,
    STORED_DAILY.name: WEATHER_DAILY,
}


def _clean_rollup_table(table: Table, grain: str, doomed: Column) -> None:
    needs_backfill = F.isnull("local_time") | F.isnull("day")
    dirty_partitions = table.partitions_of(table.read().filter(doomed | needs_backfill))
    table.rewrite(
        dirty_partitions, lambda df: backfill_time_columns(df.filter(~doomed), grain)
    )


def _clean_raw_table(lake: Lake, doomed: Column) -> None:
    """Purge, deduplicate and backfill the raw table, rewriting each affected partition once."""
    raw = lake.table(RAW_WITH_BUCKETS.extended(WEATHER_RAW.name))
    has_null_key = F.isnull("station_id") | F.isnull("local_time")
    needs_backfill = F.isnull("hour") | F.isnull("day")
    key_counts = (
        filter_keyed_readings(raw.read()).filter(~doomed).groupBy(*raw.key).count()
    )
    dirty_partitions, partitions_with_duplicates, _ = run_concurrently(
        lake.spark,
        lambda: raw.partitions_of(
            raw.read().filter(doomed | has_null_key | needs_backfill)
        ),
        lambda: raw.partitions_of(key_counts.filter(F.col("count") > 1)),
        lambda: lake.table(RAW_WITHOUT_KEY).insert_absent(
            raw.read().filter(has_null_key & ~doomed)
        ),
    )
    if partitions_with_duplicates:
        invalidate_rollups(lake, WEATHER_HOURLY, HOURLY_SOLAR, WEATHER_DAILY)

    def clean_rows(df: DataFrame) -> DataFrame:
        valid_df = filter_keyed_readings(with_row_positions(df)).filter(~doomed)
        first_positions = first_per_key(
            valid_df.select(*raw.key, "load_seq", *ROW_POSITION_COLUMNS),
            raw.key,
            ["load_seq"],
        )
        return backfill_time_columns(
            keep_row_positions(valid_df, first_positions), "raw"
        )

    raw.rewrite(dirty_partitions | partitions_with_duplicates, clean_rows)


def _compute_station_stats(lake: Lake, **aggregates: Column) -> DataFrame:
    column_renames = {"avg_temp": "temp_avg", "total_precip": "precip_total"}
    df = union_batches(
        lake.table(spec)
        .read()
        .withColumnsRenamed(column_renames)
        .select(
            F.lit(name).alias("table_name"),
            "station_id",
            "local_time",
            *column_renames.values(),
        )
        for name, spec in REPORTED_TABLES.items()
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return replace_nan_with_null(df).groupBy("table_name", "station_id").agg(*agg_exprs)


def lake_upkeep_run(
    spark: SparkSession,
    data_dir: str,
    *,
    station_id: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Backfill time columns, purge a station, deduplicate and refresh the rollups, all in place.

    Tables missing from the lake are seeded from ``data_dir``. Raw rows with a null key are moved to
    ``raw_without_key``. Returns row counts and freshness per station and table.
    """
    station_id = resolve_station_to_purge(station_id, lake_dir)
    lake = open_lake(spark, lake_dir)
    seed_weather_tables(lake, data_dir)
    counts_before = checkpoint(_compute_station_stats(lake, rows_before=F.count("*")))

    should_delete = F.col("station_id").eqNullSafe(station_id)
    prepare_purge(lake, station_id)
    run_concurrently(
        spark,
        partial(_clean_raw_table, lake, should_delete),
        partial(
            _clean_rollup_table, lake.table(WEATHER_HOURLY), "hourly", should_delete
        ),
        partial(_clean_rollup_table, lake.table(WEATHER_DAILY), "daily", should_delete),
    )
    refresh_rollups(lake)

    metrics = {
        "rows_after": F.count("*"),
        "latest_time": F.max("local_time"),
        "temp_avg": F.avg("temp_avg"),
        "precip_total": F.sum("precip_total"),
    }
    return (
        union_batches([counts_before, _compute_station_stats(lake, **metrics)])
        .groupBy("table_name", "station_id")
        .agg(*[F.max(name).alias(name) for name in ("rows_before", *metrics)])
        .fillna(0, ["rows_before", "rows_after", "precip_total"])
    )
