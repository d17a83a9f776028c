"""Readers for the Parquet tables in a data directory and for directories of text files."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import timestamp_ntz_lit
from stationlake.operators.columns import replace_nan_with_null
from stationlake.schemas import TableSpec
from stationlake.session import prepare_session
from stationlake.storage.folders import glob_exists, size_in_bytes
from stationlake.storage.lake import Lake, table_folder
from stationlake.storage.layout import LAYOUTS
from stationlake.storage.table import Table

StationFilter = Collection[str] | None

ROW_GROUP_BYTES = 128 * 2**20


def filter_by_stations(df: DataFrame, stations: StationFilter) -> DataFrame:
    """Filter to the given stations, or return all rows if ``stations`` is None."""
    return (
        df if stations is None else df.filter(F.col("station_id").isin(list(stations)))
    )


def _drop_partition_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.drop(*[layout.partition_name(spec) for layout in LAYOUTS])


def _table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{table_folder(spec)}"


def table_exists(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    return glob_exists(spark, _table_path(data_dir, spec))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a table with the schema inferred from its Parquet files."""
    prepare_session(spark)
    return _drop_partition_columns(
        spark.read.parquet(_table_path(data_dir, spec)), spec
    )


def read_as_stored(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    stations: StationFilter = None,
    since: datetime | None = None,
) -> DataFrame:
    """Read a table's values unmodified, optionally filtered by station and start time.

    If the table is partitioned by date, partitions before ``since`` are pruned.
    """
    prepare_session(spark)
    df = spark.read.schema(spec.ddl).parquet(_table_path(data_dir, spec))
    if since is not None:
        start = timestamp_ntz_lit(since)
        df = df.filter(F.col(spec.dated_by) >= start)
        for layout in LAYOUTS:
            if layout.partition_name(spec) in df.columns:
                df = df.filter(
                    F.col(layout.partition_name(spec)) >= layout.period_number(start)
                )
    return _drop_partition_columns(filter_by_stations(df, stations), spec)


def read_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    stations: StationFilter = None,
    since: datetime | None = None,
) -> DataFrame:
    """Read a table like ``read_as_stored``, replacing NaN with null for use in calculations."""
    return replace_nan_with_null(read_as_stored(spark, data_dir, spec, stations, since))


def lake_copy(lake: Lake, data_dir: str, spec: TableSpec) -> Table:
    """Return the lake's copy of a table, seeding it from ``data_dir`` if it does not exist."""
    return lake.seeded_table(spec, lambda: read_as_stored(lake.spark, data_dir, spec))


def read_repartitioned(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning it across all cores.

    Payloads compress so well that one row group can take minutes to process. The shuffle is
    skipped if the table is large enough to have a row group per core.
    """
    df = read_as_stored(spark, data_dir, spec)
    num_cores = spark.sparkContext.defaultParallelism
    if size_in_bytes(spark, _table_path(data_dir, spec)) >= num_cores * ROW_GROUP_BYTES:
        return df
    return df.repartition(num_cores, df.columns[0])


def read_text_files(
    spark: SparkSession, root: str, name_pattern: str = "*"
) -> DataFrame:
    """Read each file in ``root``'s subdirectories as ``file_path`` (dir/name) and ``content``."""
    prepare_session(spark)
    files_df = spark.read.text(f"{root}/*", wholetext=True, pathGlobFilter=name_pattern)
    encoded_path = F.substring_index("_metadata.file_path", "/", -2)
    file_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return files_df.select(
        file_path.alias("file_path"), F.col("value").alias("content")
    )
