"""Incremental loading based on each station's high-water mark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.dedupe import first_per_key
from stationlake.operators.joins import Lookup
from stationlake.operators.merges import filter_new_rows, union_batches
from stationlake.plans.ingest.history import append_readings, compute_arrival_offsets
from stationlake.plans.rollups.refresh import get_last_load_seq, read_loaded_after
from stationlake.schemas import HISTORY_RESPONSES, LOAD_MARKS, WEATHER_RAW
from stationlake.session import alongside
from stationlake.sources.field_maps import HISTORY_FIELDS
from stationlake.sources.payloads import parse_observations
from stationlake.sources.readings import filter_readings_with_epoch
from stationlake.sources.tables import lake_copy, read_repartitioned
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import open_lake
from stationlake.storage.table import Batch, Table

DELTA_KEY = ["station_id", "epoch"]


def _compute_high_water_marks(watermark_table: Table, raw: Table) -> DataFrame:
    """Return the stored high-water marks, advanced by the raw rows any job has loaded since."""
    new_readings = filter_readings_with_epoch(
        read_loaded_after(raw, watermark_table.progress())
    ).select("station_id", "epoch")
    return (
        watermark_table.read()
        .union(new_readings)
        .groupBy("station_id")
        .agg(F.max("mark").alias("mark"))
    )


def _build_load_report(
    watermarks: DataFrame, incoming: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Report each station's old and new high-water mark, and its delta and inserted row counts."""
    events = union_batches(
        [
            watermarks,
            incoming.select(
                "station_id", F.when(F.col("in_delta"), F.col("epoch")).alias("delta")
            ),
            inserted.select("station_id", F.col("epoch").alias("inserted")),
        ]
    )
    return events.groupBy("station_id").agg(
        F.max("mark").alias("mark_before"),
        F.count("delta").alias("delta_rows"),
        F.count("inserted").alias("inserted_rows"),
        F.greatest(F.max("mark"), F.max("delta")).alias("mark_after"),
    )


def load_delta(
    raw: Table, batch: Batch, watermarks: Lookup, overlap_seconds: int
) -> DataFrame:
    """Append new readings from each high-water mark minus the overlap, and report per station."""

    def with_delta_flag(readings: DataFrame) -> DataFrame:
        in_delta = F.isnull("mark") | (
            F.col("epoch") >= F.col("mark") - overlap_seconds
        )
        with_watermarks = watermarks.join(
            filter_readings_with_epoch(readings), ["station_id"], "left"
        )
        return with_watermarks.withColumn("in_delta", in_delta)

    incoming = with_delta_flag(batch.rows)
    delta = first_per_key(
        incoming.filter("in_delta"), DELTA_KEY, ["response_id", "position"]
    )
    # Filter on the delta's epoch range so Parquet statistics can prune row groups outside it.
    epoch_range = (
        incoming.filter("in_delta").agg(F.min("epoch"), F.max("epoch")).first()
    )
    existing = raw.read().filter(F.col("epoch").between(*epoch_range))
    overlap = with_delta_flag(existing.select(*DELTA_KEY)).filter("in_delta")
    load_result = append_readings(
        raw, filter_new_rows(overlap, delta, DELTA_KEY), compute_arrival_offsets(batch)
    )
    inserted = raw.read(batch.partitions).filter(
        F.col("load_seq") >= load_result.first_load_seq
    )
    return checkpoint(_build_load_report(watermarks.rows, incoming, inserted))


def incremental_delta_load(
    spark: SparkSession,
    data_dir: str,
    *,
    overlap_seconds: int = 900,
    lake_dir: str | None = None,
) -> DataFrame:
    """Load observations from each station's high-water mark minus the overlap, then advance it.

    The first run derives the marks from the raw table. Rows are written before marks, and only if
    their station and epoch are new, so a run that fails between the two writes is safe to retry.
    """
    lake = open_lake(spark, lake_dir)
    responses = read_repartitioned(spark, data_dir, HISTORY_RESPONSES)
    parsed = parse_observations(responses, HISTORY_FIELDS, "response_id")
    # This load is keyed on epoch, so observations without a local time are still usable.
    usable = parsed.filter(F.isnull("reason") | (F.col("reason") == "no_valid_time"))
    watermark_table = lake.table(LOAD_MARKS)
    with (
        alongside(spark, lambda: lake_copy(lake, data_dir, WEATHER_RAW)) as copy_future,
        lake.table(WEATHER_RAW).staged(usable.drop("reason", "evidence")) as batch,
    ):
        raw = copy_future.result()
        report = load_delta(
            raw,
            batch,
            Lookup(_compute_high_water_marks(watermark_table, raw)),
            overlap_seconds,
        )
    watermark_table.upsert(
        report.select("station_id", F.col("mark_after").alias("mark"))
    )
    watermark_table.record_progress(get_last_load_seq(raw))
    return report
