"""Maintain the airport table: one report per airport and timestamp, in metric units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.joins import lookup_join
from stationlake.schemas import TableSpec, double_columns
from stationlake.session import run_concurrently
from stationlake.sources.airports import AIRPORT_MEASURES, read_airport_reports
from stationlake.sources.registry import AIRPORT, filter_stations_by_kind, read_registry
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.quarantine import accepted, quarantine_rows
from stationlake.storage.table import Batch, Table

AIRPORT_OBSERVATIONS = TableSpec(
    "airport_observations",
    {
        "station_id": "string",
        "time_utc": "timestamp",
        **double_columns(*AIRPORT_MEASURES),
        "report_id": "bigint",
    },
    key=("station_id", "time_utc"),
    dated_by="time_utc",
)


def keep_rejected_payloads(reports_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``evidence``, which holds the payload of rejected reports only."""
    rejected_payload = F.when(F.isnotnull("reason"), F.col("payload"))
    return reports_df.withColumn("evidence", rejected_payload).drop("payload")


def upsert_reports(lake: Lake, table: Table, batch: Batch) -> None:
    """Upsert normalised reports into a table and quarantine the invalid ones.

    The table stores each row's ``report_id``, so an older report never overwrites a correction.
    """
    run_concurrently(
        lake.spark,
        lambda: table.keep_last(batch.transform(accepted), ["report_id"]),
        lambda: quarantine_rows(lake, "airport_quarantine", batch.rows, ["report_id"]),
    )


def airport_table_merge(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Upsert reports from registered airports into the airport table, keeping the latest per key."""
    lake = open_lake(spark, lake_dir)
    table = lake.table(AIRPORT_OBSERVATIONS)
    airports_df = filter_stations_by_kind(read_registry(spark, data_dir), AIRPORT)
    registered_df = airports_df.select("station_id", F.lit(True).alias("listed"))

    def filter_registered_or_rejected(reports_df: DataFrame) -> DataFrame:
        flagged_df = lookup_join(reports_df, registered_df, ["station_id"], "left")
        return flagged_df.filter(F.col("listed") | F.isnotnull("reason")).drop("listed")

    with table.staged(
        keep_rejected_payloads(read_airport_reports(spark, data_dir))
    ) as batch:
        upsert_reports(lake, table, batch.transform(filter_registered_or_rejected))
    return table.read().drop("report_id")
