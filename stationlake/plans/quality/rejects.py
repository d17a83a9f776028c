"""Reject rates and reject reasons for each feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators.merges import union_batches
from stationlake.schemas import (
    BUOY_FILES,
    HISTORY_RESPONSES,
    LIVE_RESPONSES,
    WEATHER_RAW,
    TableSpec,
)
from stationlake.sources.airports import read_airport_reports
from stationlake.sources.buoy_text import parse_buoy_files
from stationlake.sources.field_maps import HISTORY_FIELDS
from stationlake.sources.payloads import parse_observations
from stationlake.sources.tables import read_repartitioned


def feed_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's records by load outcome (accepted or reject reason) to spot format changes.

    ``example_id`` is the smallest response, file or report id with that outcome. Only the key
    fields are parsed, and nothing is written.
    """

    def read_feed(spec: TableSpec) -> DataFrame:
        return read_repartitioned(spark, data_dir, spec).withColumnRenamed(
            spec.key[0], "id"
        )

    key_fields = HISTORY_FIELDS.only(*WEATHER_RAW.key)
    feeds = {
        "history": parse_observations(read_feed(HISTORY_RESPONSES), key_fields, "id"),
        "live": parse_observations(read_feed(LIVE_RESPONSES), key_fields, "id"),
        "buoy": parse_buoy_files(
            read_feed(BUOY_FILES).select("id", "content"), measures=()
        ),
        "airport": read_airport_reports(spark, data_dir, ()).withColumnRenamed(
            "report_id", "id"
        ),
    }
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    records = union_batches(
        df.select(F.lit(feed).alias("feed"), outcome, "id")
        for feed, df in feeds.items()
    )
    return (
        records.groupBy("feed", "outcome")
        .agg(F.count("*").alias("records"), F.min("id").alias("example_id"))
        .withColumn(
            "share",
            F.col("records") / F.sum("records").over(Window.partitionBy("feed")),
        )
    )
