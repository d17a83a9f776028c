"""Load history payloads into the raw table and refresh the hourly and daily rollups."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.dedupe import first_per_key
from stationlake.operators.joins import Lookup
from stationlake.operators.merges import filter_new_rows, filter_existing_rows
from stationlake.operators.rollups import union_grains
from stationlake.operators.sequences import with_prefix_sums
from stationlake.plans.rollups.refresh import (
    get_last_load_seq,
    read_affected_station_days,
    refresh_rollups,
)
from stationlake.schemas import (
    HISTORY_RESPONSES,
    HOURLY_SOLAR,
    WEATHER_DAILY,
    WEATHER_HOURLY,
    WEATHER_RAW,
)
from stationlake.session import alongside
from stationlake.sources.field_maps import HISTORY_FIELDS
from stationlake.sources.payloads import (
    as_json_files,
    parse_observations,
    read_payload_folder,
)
from stationlake.sources.tables import lake_copy, read_as_stored
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.quarantine import accepted, quarantine_rows
from stationlake.storage.table import Batch, Table

# Quarantine table names, keyed by the column that identifies an observation's source payload.
QUARANTINE_TABLES = {
    "response_id": "history_quarantine",
    "file_path": "history_file_quarantine",
}


class LoadResult(NamedTuple):
    """The number of rows a load inserted, all with ``load_seq >= first_load_seq``."""

    first_load_seq: int
    rows: int


def compute_arrival_offsets(batch: Batch, source_column: str = "response_id") -> Lookup:
    """Return each payload's offset in the batch: the element count of all preceding payloads."""
    sizes = batch.rows.groupBy(source_column).agg(
        (F.max("position") + 1).alias("elements")
    )
    return Lookup(
        with_prefix_sums(sizes, [source_column], offset=F.col("elements")).select(
            source_column, "offset"
        )
    )


def append_readings(raw: Table, readings: DataFrame, offsets: Lookup) -> LoadResult:
    """Append observations, assigning ``load_seq`` in arrival order without sorting them.

    Elements that are not stored leave gaps in the sequence.
    """
    first_load_seq = (get_last_load_seq(raw) or 0) + 1
    with_offsets = offsets.join(readings, offsets.rows.columns[:1])
    load_seq = first_load_seq + F.col("offset") + F.col("position")
    return LoadResult(
        first_load_seq, raw.append(with_offsets.withColumn("load_seq", load_seq))
    )


def store_observations(
    lake: Lake, batch: Batch, source_column: str = "response_id"
) -> LoadResult:
    """Quarantine a batch's rejected rows and append the rows with new keys to the raw table.

    Existing rows are never updated. New rows are deduplicated by key, keeping the first to arrive.
    """
    raw = lake.table(WEATHER_RAW)
    arrival_order = [source_column, "position"]
    with (
        alongside(
            lake.spark, lambda: compute_arrival_offsets(batch, source_column)
        ) as offsets_future,
        alongside(
            lake.spark,
            lambda: quarantine_rows(
                lake, QUARANTINE_TABLES[source_column], batch.rows, arrival_order
            ),
        ),
    ):
        deduplicated = first_per_key(accepted(batch.rows), raw.key, arrival_order)
        new_rows = filter_new_rows(
            read_affected_station_days(raw, batch), deduplicated, raw.key
        )
        return append_readings(raw, new_rows, offsets_future.result())


@contextmanager
def loaded_history(
    lake: Lake, data_dir: str, payload_dir: str | None = None
) -> Iterator[tuple[Batch, LoadResult]]:
    """Load the history payloads and yield the staged batch and the load result."""
    spark = lake.spark
    if payload_dir is None:
        responses = read_as_stored(spark, data_dir, HISTORY_RESPONSES)
        source_column = "response_id"
        payload_files = as_json_files(responses)
    else:
        source_column = "file_path"
        payload_files = nullcontext(read_payload_folder(spark, payload_dir))
    with (
        alongside(spark, lambda: lake_copy(lake, data_dir, WEATHER_RAW)) as copy_future,
        payload_files as payloads,
        lake.table(WEATHER_RAW).staged(
            parse_observations(payloads, HISTORY_FIELDS, source_column)
        ) as batch,
    ):
        copy_future.result()
        yield batch, store_observations(lake, batch, source_column)


def history_load(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    payload_dir: str | None = None,
) -> DataFrame:
    """Load history payloads into the raw table and return the inserted rows.

    If ``payload_dir`` is set, its ``<alias>/<name>.json`` files are loaded in path order instead
    of the responses table.
    """
    lake = open_lake(spark, lake_dir)
    with loaded_history(lake, data_dir, payload_dir) as (batch, load_result):
        stored = lake.table(WEATHER_RAW).read(batch.partitions)
    return stored.filter(F.col("load_seq") >= load_result.first_load_seq).drop(
        "load_seq"
    )


def history_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    payload_dir: str | None = None,
) -> DataFrame:
    """Load history payloads, refresh the hourly and daily tables, and return their union.

    Rollup rows whose raw rows no longer exist stay in the tables, but are not returned.
    """
    lake = open_lake(spark, lake_dir)
    with loaded_history(lake, data_dir, payload_dir):
        refresh_rollups(lake)
    hours_with_raw_data = (
        lake.table(HOURLY_SOLAR).read().withColumn("date", F.to_date("hour"))
    )
    hourly, daily = (
        filter_existing_rows(hours_with_raw_data, table.read(), table.key)
        for table in map(lake.table, (WEATHER_HOURLY, WEATHER_DAILY))
    )
    return union_grains(hourly, daily)
