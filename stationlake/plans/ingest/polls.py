"""Load polls of the ``day`` endpoint. Polls overlap, so most observations are duplicates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.dedupe import first_per_key
from stationlake.schemas import LIVE_RESPONSES, TableSpec
from stationlake.session import run_concurrently
from stationlake.sources.field_maps import FIVE_MINUTE_FIELDS, ONE_DAY_FIELDS
from stationlake.sources.payloads import as_json_files, parse_observations
from stationlake.sources.tables import read_repartitioned
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.quarantine import accepted, quarantine_rows

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ("response_id", "position")

WEATHER_FIVE_MINUTE = TableSpec(
    "weather_five_minute",
    {"station_id": "string", **FIVE_MINUTE_FIELDS.columns},
    key=("station_id", "local_time"),
    dated_by="local_time",
)
WEATHER_ONE_DAY = TableSpec(
    "weather_one_day",
    ONE_DAY_FIELDS.columns,
    key=("station_id", "local_time"),
    dated_by="local_time",
)


def _read_day_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, LIVE_RESPONSES).filter(
        F.col("endpoint") == "day"
    )


def _load_new_observations(lake: Lake, spec: TableSpec, parsed: DataFrame) -> DataFrame:
    """Insert the first observation per new key, quarantine rejected rows, and return the table."""
    table = lake.table(spec)
    with table.staged(parsed) as batch:
        inserted_count, quarantined_count = run_concurrently(
            lake.spark,
            lambda: table.insert_absent(
                first_per_key(accepted(batch.rows), spec.key, ARRIVAL_ORDER)
            ),
            lambda: quarantine_rows(
                lake, f"{spec.name}_quarantine", batch.rows, ARRIVAL_ORDER
            ),
        )
    log.info(
        "%s: %d rows inserted, %d newly quarantined",
        spec.name,
        inserted_count,
        quarantined_count,
    )
    return table.read()


def five_minute_load(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Load five-minute observations, deduplicated by station alias and time; return the table."""
    polls = _read_day_polls(spark, data_dir).withColumn("station_id", F.col("alias"))
    parsed = parse_observations(polls, FIVE_MINUTE_FIELDS, "response_id", "station_id")
    return _load_new_observations(
        open_lake(spark, lake_dir), WEATHER_FIVE_MINUTE, parsed
    )


def one_day_load(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Load one-day payloads using each observation's own station id, and return the table.

    The ``imperial`` field is optional, but an observation where it is present and not an object
    is quarantined as malformed.
    """
    has_imperial_key = F.array_contains(F.json_object_keys("element"), "imperial")
    malformed_imperial = F.isnull("parsed.imperial") & has_imperial_key
    with as_json_files(_read_day_polls(spark, data_dir)) as files:
        parsed = parse_observations(
            files, ONE_DAY_FIELDS, "response_id", broken_imperial=malformed_imperial
        )
        return _load_new_observations(
            open_lake(spark, lake_dir), WEATHER_ONE_DAY, parsed
        )
