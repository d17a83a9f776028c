"""Audit trail of history loads, with response counts, row counts and a status per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import HOUR_SECONDS, floor_timestamp
from stationlake.operators.merges import filter_new_rows
from stationlake.schemas import HISTORY_RESPONSES, WEATHER_RAW, TableSpec
from stationlake.sources.field_maps import HISTORY_FIELDS
from stationlake.sources.payloads import (
    explode_elements,
    parse_response_bodies,
    rejection_reason,
)
from stationlake.sources.tables import read_as_stored, read_repartitioned
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import open_lake

HTTP_NO_CONTENT = 204

COUNT_COLUMNS = (
    "responses",
    "errors",
    "rows_read",
    "rows_rejected",
    "rows_inserted",
    "rows_duplicate",
)
LOAD_RUNS = TableSpec(
    "load_runs",
    {
        "run_start": "timestamp",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
        "status": "string",
    },
    key=("run_start",),
    dated_by="run_start",
)


def audit_runs(responses: DataFrame, raw: DataFrame, run_hours: int) -> DataFrame:
    """Compute, in one pass, the counts that loading the runs sequentially would produce.

    A key missing from the raw table counts as inserted by the earliest run with a valid row for it.
    """
    key = list(WEATHER_RAW.key)
    no_content = F.col("status").eqNullSafe(HTTP_NO_CONTENT)
    parsed_responses = parse_response_bodies(responses).withColumns(
        {
            "run_start": floor_timestamp(F.col("fetched_at"), run_hours * HOUR_SECONDS),
            "failed": ~(F.col("valid_json") | no_content),
        }
    )
    rows = checkpoint(
        explode_elements(
            parsed_responses, HISTORY_FIELDS.only(*key), "run_start", "failed"
        ).select(
            "run_start",
            "failed",
            "position",
            *key,
            rejection_reason().isNull().alias("loadable")
        )
    )
    first_run_per_key = (
        rows.filter("loadable").groupBy(*key).agg(F.min("run_start").alias("run_start"))
    )
    insert_counts = (
        filter_new_rows(raw, first_run_per_key, key).groupBy("run_start").count()
    )
    runs = rows.groupBy("run_start").agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("responses"),
        F.count_if("failed").alias("errors"),
        F.count("position").alias("rows_read"),
        F.count_if("loadable").alias("rows_loadable"),
    )
    inserted = F.coalesce("count", F.lit(0))
    errors = F.col("errors")
    status = F.when(errors == 0, "ok").when(errors == F.col("responses"), "failed")
    return runs.join(insert_counts, "run_start", "left").withColumns(
        {
            "rows_rejected": F.col("rows_read") - F.col("rows_loadable"),
            "rows_inserted": inserted,
            "rows_duplicate": F.col("rows_loadable") - inserted,
            "status": status.otherwise("partial"),
        }
    )[list(LOAD_RUNS.columns)]


def load_run_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_hours: int = 3,
    lake_dir: str | None = None
) -> DataFrame:
    """Upsert an audit row per load run, i.e. per ``run_hours`` window with history responses."""
    responses = read_repartitioned(spark, data_dir, HISTORY_RESPONSES)
    table = open_lake(spark, lake_dir).table(LOAD_RUNS)
    table.upsert(
        audit_runs(responses, read_as_stored(spark, data_dir, WEATHER_RAW), run_hours)
    )
    return table.read()
