"""Plan pending history backfill requests and store their responses in the landing zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.paths import safe_partition_name
from stationlake.functions.times import DEFAULT_AS_OF
from stationlake.operators.joins import lookup_join
from stationlake.operators.merges import filter_new_rows
from stationlake.schemas import HISTORY_RESPONSES, TableSpec, string_columns
from stationlake.sources.payloads import parse_response_bodies
from stationlake.sources.registry import (
    PERSONAL,
    filter_stations_by_kind,
    read_registry,
)
from stationlake.sources.tables import read_as_stored, read_repartitioned
from stationlake.storage.folders import checkpoint, glob_exists
from stationlake.storage.lake import Lake, open_lake
from stationlake.storage.table import with_isolated_attempt_dir

# The provider returns at most this many days per request.
CHUNK_DAYS = 31

STATUS_OUTCOMES = {204: "no_content", 401: "unauthorized", 403: "forbidden"}

PAYLOAD_KEY = ("file_name", "alias")
PAYLOADS = HISTORY_RESPONSES.only("response_id", *PAYLOAD_KEY, "status", "body")

# Index of the landed payloads, so later runs can check what exists without reading the files.
LANDING_INDEX = TableSpec(
    "landed_payloads",
    {
        **string_columns(*PAYLOAD_KEY),
        "response_id": "bigint",
        "observation_count": "int",
        "delivery": "int",
    },
    key=PAYLOAD_KEY,
)


def _has_observations() -> Column:
    return F.coalesce(F.array_size("elements") > 0, F.lit(False))


class LandingZone:
    """Payloads stored as JSON files, partitioned by delivery number (one per run) and alias."""

    def __init__(self, lake: Lake) -> None:
        self.spark = lake.spark
        self.path = f"{lake.root}/landing"
        self.index = lake.table(LANDING_INDEX)

    def _folder(self, delivery: int) -> str:
        return f"{self.path}/delivery={delivery}"

    def last_delivery(self) -> int:
        return self.index.greatest("delivery") or 0

    def read(self, deliveries: Iterable[int]) -> DataFrame:
        """Read the payloads of the given deliveries as loadable responses."""
        paths = [self._folder(delivery) for delivery in deliveries]
        reader = self.spark.read.schema(PAYLOADS.ddl)
        return reader.json(paths, mode="FAILFAST", recursiveFileLookup=True)

    def not_landed(self, responses: DataFrame) -> DataFrame:
        """Return the responses whose files have not landed yet, without parsing their bodies."""
        if not self.index.exists():
            return responses
        new_keys = filter_new_rows(
            self.index.read(),
            responses.select("response_id", *PAYLOAD_KEY),
            PAYLOAD_KEY,
        )
        return lookup_join(
            responses, new_keys.select("response_id"), ["response_id"], "left_semi"
        )

    def _add_to_index(self, delivery: int) -> int:
        """Index a delivery's payloads, if the delivery exists, and return their count."""
        if not glob_exists(self.spark, self._folder(delivery)):
            return 0
        metadata = {
            "observation_count": F.array_size("elements"),
            "delivery": F.lit(delivery),
        }
        return self.index.append(
            parse_response_bodies(self.read([delivery])).withColumns(metadata)
        )

    def land(self, responses: DataFrame, classified: DataFrame) -> int:
        """Store the first savable response for each new alias and file name; return the count.

        Deduplication uses only the ids, so each body is shuffled just once, to its partition.
        """
        delivery = self.last_delivery() + 1
        # A previous run may have failed between writing its payloads and indexing them.
        if self._add_to_index(delivery):
            delivery += 1
        savable = classified.filter(F.col("outcome") == "savable")
        first_ids = savable.groupBy(*PAYLOAD_KEY).agg(
            F.min("response_id").alias("response_id")
        )
        new_ids = filter_new_rows(self.index.read(), first_ids, PAYLOAD_KEY).select(
            "response_id"
        )
        payloads = lookup_join(responses, new_ids, ["response_id"], "left_semi")
        partition_columns = {
            "delivery": F.lit(delivery),
            "station": safe_partition_name("alias"),
        }
        output_df = payloads.select(*PAYLOADS.columns).withColumns(partition_columns)
        writer = with_isolated_attempt_dir(output_df.hint("rebalance", "station").write)
        writer.partitionBy(*partition_columns).json(self.path, mode="append")
        return self._add_to_index(delivery)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Assign each response an ``outcome`` (``savable`` if it has observations); drop the body."""
    outcome = F.when(_has_observations(), "savable").when(F.col("well_formed"), "empty")
    for status, name in STATUS_OUTCOMES.items():
        outcome = outcome.when(F.col("status") == status, name)
    outcome = outcome.otherwise("error").alias("outcome")
    return parse_response_bodies(responses).select("response_id", *PAYLOAD_KEY, outcome)


def history_land(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Land the history responses that contain observations, and return every response's outcome.

    The first such response per alias and file name is ``saved`` and later ones are ``skipped``.
    The others are ``empty``, ``no_content``, ``unauthorized``, ``forbidden`` or ``error``.
    """
    zone = LandingZone(open_lake(spark, lake_dir))
    classified = checkpoint(
        classify_responses(read_repartitioned(spark, data_dir, HISTORY_RESPONSES))
    )
    zone.land(read_as_stored(spark, data_dir, HISTORY_RESPONSES), classified)
    file_path = F.concat_ws("/", "alias", "file_name").alias("file_path")
    landed = zone.index.read().select("response_id", file_path, "observation_count")
    outcome = (
        F.when(F.isnotnull("file_path"), "saved")
        .when(F.col("outcome") == "savable", "skipped")
        .otherwise(F.col("outcome"))
    )
    return classified.join(landed, "response_id", "left").select(
        "response_id", outcome.alias("outcome"), "file_path", "observation_count"
    )


def plan_backfill(
    stations: DataFrame, start_date: date, end_date: date, chunk_days: int = CHUNK_DAYS
) -> DataFrame:
    """Split a date range into requests for each ``station_id``. No chunk starts on ``end_date``."""
    offsets = F.lit(list(range(0, (end_date - start_date).days, chunk_days))).cast(
        "array<int>"
    )
    chunk_end = F.least(F.date_add("chunk_start", chunk_days - 1), F.lit(end_date))
    date_strings = [
        F.date_format(column, "yyyyMMdd") for column in ("chunk_start", "chunk_end")
    ]
    return (
        stations.select("station_id", F.explode(offsets).alias("offset"))
        .select(
            "station_id", F.date_add(F.lit(start_date), "offset").alias("chunk_start")
        )
        .withColumn("chunk_end", chunk_end)
        .withColumn(
            "file_name",
            F.concat(F.concat_ws("_", "station_id", *date_strings), F.lit(".json")),
        )
    )


def find_pending_chunks(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the planned chunks that have no observations yet, with their ``attempts`` count."""
    attempt_stats = (
        parse_response_bodies(responses)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(_has_observations()).alias("landed"),
        )
    )
    return (
        plan.join(attempt_stats, "file_name", "left")
        .fillna({"attempts": 0, "landed": False})
        .filter(~F.col("landed"))
        .select(*plan.columns, "attempts")
    )


def history_backfill_pending(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 365,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """List the pending history requests for every personal station, to resume a backfill."""
    stations = filter_stations_by_kind(read_registry(spark, data_dir), PERSONAL)
    plan = plan_backfill(stations, as_of.date() - timedelta(days=days), as_of.date())
    return find_pending_chunks(
        plan, read_repartitioned(spark, data_dir, HISTORY_RESPONSES)
    )
