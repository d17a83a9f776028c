"""Inspection jobs for stored tables: station ids, freshness and column profiles."""

import logging
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.columns import replace_nan_with_null
from stationlake.operators.joins import Lookup
from stationlake.operators.merges import union_batches
from stationlake.schemas import BUOY_READINGS, STORED_HOURLY, WEATHER_RAW, TableSpec
from stationlake.session import run_concurrently
from stationlake.sources.readings import get_latest_readings
from stationlake.sources.tables import (
    StationFilter,
    read_as_stored,
    read_table,
    read_with_inferred_schema,
)
from stationlake.storage.exports import export_csv
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import open_lake

log = logging.getLogger(__name__)

COLUMNS_PER_PASS = 10


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's distinct station ids without normalising them, including null."""
    return read_as_stored(spark, data_dir, WEATHER_RAW).select("station_id").distinct()


def latest_observation(
    spark: SparkSession, data_dir: str, *, stations: StationFilter = None
) -> DataFrame:
    """Return the latest raw row for each station, with all columns.

    The latest rows are identified from three columns, then fetched with a semi join. If their keys
    are too large to broadcast, full rows are aggregated instead, to one per station in each task.
    """
    raw = read_table(spark, data_dir, WEATHER_RAW, stations).filter(
        F.isnotnull("station_id")
    )
    latest_keys = Lookup(
        get_latest_readings(raw["station_id", "local_time", "load_seq"]).select(
            "load_seq"
        )
    )
    if not latest_keys.fits_in_memory:
        return get_latest_readings(raw)
    return latest_keys.join(raw, ["load_seq"], "left_semi")


def get_latest_timestamps(
    spark: SparkSession, data_dir: str, tables: Sequence[tuple[TableSpec, str]]
) -> DataFrame:
    """Return the maximum of the given time column per station for each readable table."""

    def try_read_latest(spec: TableSpec, time_column: str) -> DataFrame | None:
        latest_time = F.max(F.col(time_column).try_cast("timestamp_ntz")).alias(
            "latest_time"
        )
        try:
            df = read_as_stored(spark, data_dir, spec).withColumn(
                "table_name", F.lit(spec.name)
            )
            return checkpoint(df.groupBy("table_name", "station_id").agg(latest_time))
        except (PySparkException, Py4JJavaError):
            log.exception("%s cannot be read and is left out", spec.name)
            return None

    results = run_concurrently(
        spark, *[partial(try_read_latest, *table) for table in tables]
    )
    if all(result is None for result in results):
        raise OSError(f"none of the tables in {data_dir} can be read")
    return union_batches(result for result in results if result is not None)


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamp per station and table, logging and skipping unreadable tables."""
    tables = [
        (WEATHER_RAW, "local_time"),
        (STORED_HOURLY, "hour"),
        (BUOY_READINGS, "time_utc"),
    ]
    return get_latest_timestamps(spark, data_dir, tables)


def _profile(df: DataFrame, position: int, sort_key: Column) -> Column:
    """Build an aggregate expression that profiles the column at a 1-based position."""
    name, data_type = df.dtypes[position - 1]
    value = F.col(f"`{name}`")
    example = F.min_by(value, F.when(value.isNotNull(), sort_key))
    if data_type.startswith("timestamp"):
        example = F.date_format(example, "yyyy-MM-dd HH:mm:ss")
    number, text = (
        (example, F.lit(None)) if data_type == "double" else (F.lit(None), example)
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(position).alias("position"),
        F.lit(data_type).alias("data_type"),
        F.count(value).alias("filled_rows"),
        (F.count("*") - F.count(value)).alias("missing_rows"),
        number.cast("double").alias("example_number"),
        text.cast("string").alias("example_text"),
    )


def profile_columns(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each column's type, non-null and null counts, and first non-null value by ``order_by``.

    Columns are aggregated in batches. With columnar files this reads little more than a single
    scan would, and keeps each aggregation's generated code small enough to compile.
    """
    df = replace_nan_with_null(df)
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    profiles = [_profile(df, i + 1, sort_key) for i in range(len(df.columns))]
    profile_batches = union_batches(
        df.agg(F.array(*profiles[start : start + COLUMNS_PER_PASS]).alias("profiles"))
        for start in range(0, len(profiles), COLUMNS_PER_PASS)
    )
    return profile_batches.select(F.inline("profiles"))


def column_profile_report(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Profile every column of the raw and hourly tables, and write a CSV report for each table."""
    lake = open_lake(spark, lake_dir)

    def export_profile(spec: TableSpec, order_by: Sequence[str]) -> DataFrame:
        profile = checkpoint(
            profile_columns(read_with_inferred_schema(spark, data_dir, spec), order_by)
        )
        export_csv(profile, lake.new_report_path(f"{spec.name}_profile"))
        return profile.select(F.lit(spec.name).alias("table_name"), "*")

    reports = run_concurrently(
        spark,
        lambda: export_profile(WEATHER_RAW, ["load_seq"]),
        lambda: export_profile(STORED_HOURLY, STORED_HOURLY.key),
    )
    return union_batches(reports)
