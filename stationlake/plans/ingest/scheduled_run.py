"""Scheduled job that runs every few hours to bring all tables up to date."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import DEFAULT_AS_OF
from stationlake.operators.rollups import daily_rollup
from stationlake.plans.ingest.history import store_observations
from stationlake.plans.ingest.landing import LandingZone, classify_responses
from stationlake.plans.ingest.recent_files import append_day_files, select_day_files
from stationlake.plans.rollups.refresh import (
    RollupFunction,
    catch_up,
    get_hourly_rollup_functions,
)
from stationlake.plans.rollups.upserts import get_or_seed_hourly_table
from stationlake.plans.sales.booking import book_new_entries
from stationlake.schemas import (
    HISTORY_RESPONSES,
    SALE_ENTRIES,
    WEATHER_DAILY,
    WEATHER_RAW,
    TableSpec,
    string_columns,
)
from stationlake.sources.field_maps import HISTORY_FIELDS
from stationlake.sources.payloads import parse_observations
from stationlake.sources.tables import lake_copy, read_as_stored, read_repartitioned
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.table import Table

log = logging.getLogger(__name__)

RUN_LOG = TableSpec(
    "run_log",
    {
        "run_started_at": "timestamp",
        "step_no": "int",
        **string_columns("step", "status", "error"),
        "rows_written": "bigint",
        "done_through": "bigint",
        "started_at": "timestamp",
        "finished_at": "timestamp",
    },
    key=("run_started_at", "step_no"),
    dated_by="run_started_at",
)


class Progress(NamedTuple):
    """A step's written row count and high-water mark (the last delivery or entry processed)."""

    rows_written: int
    done_through: int | None = None


# A step receives its high-water mark from previous runs.
Step = Callable[[int | None], Progress]


def run_steps_with_logging(lake: Lake, steps: Mapping[str, Step]) -> DataFrame:
    """Run the steps in order, continuing after failures, and log each start and outcome."""
    run_log = lake.table(RUN_LOG)
    watermarks = dict(run_log.read().groupBy("step").max("done_through").collect())
    run_started_at = datetime.now(UTC)

    def append_log_entry(**entry: object) -> None:
        entry["run_started_at"] = run_started_at
        values = [F.lit(entry.get(column)).alias(column) for column in RUN_LOG.columns]
        run_log.append(lake.spark.range(1, numPartitions=1).select(*values))

    for step_no, (name, step) in enumerate(steps.items(), start=1):
        log.info("step %d, %s, starts", step_no, name)
        step_fields = {
            "step_no": step_no,
            "step": name,
            "started_at": datetime.now(UTC),
        }
        append_log_entry(**step_fields, status="started")
        try:
            outcome = {**step(watermarks.get(name))._asdict(), "status": "ok"}
        except Exception as error:
            log.exception("step %d, %s, failed", step_no, name)
            outcome = {"error": f"{type(error).__name__}: {error}", "status": "failed"}
        append_log_entry(**step_fields, **outcome, finished_at=datetime.now(UTC))
    current_run = run_log.read().filter(F.col("run_started_at") == run_started_at)
    return current_run.filter(F.isnotnull("finished_at"))


@dataclass(frozen=True)
class _PipelineSteps:
    lake: Lake
    data_dir: str
    as_of: datetime

    def land(self, _: int | None) -> Progress:
        zone = LandingZone(self.lake)
        responses = zone.not_landed(
            read_repartitioned(self.lake.spark, self.data_dir, HISTORY_RESPONSES)
        )
        return Progress(zone.land(responses, classify_responses(responses)))

    def load_raw(self, last_loaded_delivery: int | None) -> Progress:
        raw = lake_copy(self.lake, self.data_dir, WEATHER_RAW)
        zone = LandingZone(self.lake)
        deliveries = range((last_loaded_delivery or 0) + 1, zone.last_delivery() + 1)
        if not deliveries:
            return Progress(0)
        parsed = parse_observations(
            zone.read(deliveries), HISTORY_FIELDS, "response_id"
        )
        with raw.staged(parsed) as batch:
            return Progress(store_observations(self.lake, batch).rows, deliveries[-1])

    def load_recent(self, _: int | None) -> Progress:
        files = select_day_files(self.lake.spark, self.data_dir, self.as_of)
        return Progress(append_day_files(self.lake, files))

    def _roll_up(self, rollups: dict[Table, RollupFunction]) -> Progress:
        rows_written, *_ = catch_up(
            lake_copy(self.lake, self.data_dir, WEATHER_RAW), rollups
        ).values()
        return Progress(rows_written)

    def daily(self, _: int | None) -> Progress:
        return self._roll_up({self.lake.table(WEATHER_DAILY): daily_rollup})

    def hourly(self, _: int | None) -> Progress:
        get_or_seed_hourly_table(self.lake, self.data_dir)
        return self._roll_up(get_hourly_rollup_functions(self.lake))

    def sales(self, last_booked_entry: int | None) -> Progress:
        entries = read_as_stored(self.lake.spark, self.data_dir, SALE_ENTRIES)
        return Progress(
            *book_new_entries(self.lake, self.data_dir, entries, last_booked_entry)
        )


def scheduled_run_all(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Land and load history, load recent files, refresh the rollups, and book new sales.

    Returns each step's status and the number of rows it wrote. The first run is a full load.
    Later runs skip stored payloads, readings and sales, and roll up only the days with new rows.
    """
    lake = open_lake(spark, lake_dir)
    pipeline = _PipelineSteps(lake, data_dir, as_of)
    steps = (
        pipeline.land,
        pipeline.load_raw,
        pipeline.load_recent,
        pipeline.daily,
        pipeline.hourly,
        pipeline.sales,
    )
    results = run_steps_with_logging(lake, {step.__name__: step for step in steps})
    return results.select("step_no", "step", "status", "rows_written").orderBy(
        "step_no"
    )
