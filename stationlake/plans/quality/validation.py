"""Validation rules for raw readings, and the split into valid and quarantined rows."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.joins import lookup_join
from stationlake.operators.merges import union_batches
from stationlake.operators.sequences import with_previous
from stationlake.schemas import WEATHER_RAW
from stationlake.session import run_concurrently
from stationlake.sources.readings import PLAUSIBLE_RANGES, filter_keyed_readings
from stationlake.sources.registry import (
    PERSONAL,
    filter_stations_by_kind,
    read_registry,
)
from stationlake.sources.tables import read_as_stored, read_table
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import open_lake

# Late-arriving rows are normal during a backfill, so this rule logs them without quarantining.
WARNING_RULE = "out_of_order"

MIN_LOAD_BLOCK_WIDTH = 4096


def _with_previous_time(readings: DataFrame) -> DataFrame:
    """Add the local time of the station's ``previous`` row in load order."""
    seq_span = readings.agg(F.max("load_seq") - F.min("load_seq")).first()[0] or 0
    # The square root roughly balances rows per block against blocks per station.
    block_width = max(math.isqrt(seq_span), MIN_LOAD_BLOCK_WIDTH)
    return with_previous(readings, "station_id", "load_seq", "local_time", block_width)


def find_rule_violations(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows that violate any rule, with their ``reasons`` and a ``quarantined`` flag."""
    key_cols = list(WEATHER_RAW.key)
    out_of_bounds = [
        ~F.col(name).between(*bounds) for name, bounds in PLAUSIBLE_RANGES.items()
    ]
    df = raw.select(
        "load_seq",
        *key_cols,
        (F.isnull("station_id") | F.isnull("local_time")).alias("missing_key"),
        reduce(or_, out_of_bounds).alias("out_of_bounds"),
        F.coalesce(*PLAUSIBLE_RANGES).isNull().alias("no_values"),
    )
    duplicate_keys = checkpoint(
        filter_keyed_readings(raw)
        .groupBy(*key_cols)
        .agg(F.min("load_seq").alias("original"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    known_stations = filter_stations_by_kind(registry, PERSONAL).select(
        "station_id", F.lit(True).alias("listed")
    )
    df = union_batches(
        [_with_previous_time(filter_keyed_readings(df)), df.filter("missing_key")]
    )
    df = lookup_join(df, duplicate_keys, key_cols, "left", key_counts=duplicate_keys)
    df = lookup_join(
        df, known_stations, ["station_id"], "left", raw.groupBy("station_id").count()
    )
    rules = {
        "missing_key": F.col("missing_key"),
        "unknown_station": F.isnotnull("station_id") & F.isnull("listed"),
        "duplicate": F.col("load_seq") > F.col("original"),
        WARNING_RULE: F.col("local_time") < F.col("previous"),
        "out_of_bounds": F.col("out_of_bounds"),
        "no_values": F.col("no_values"),
    }
    reasons = F.array_compact(
        F.array(*[F.when(violated, rule) for rule, violated in rules.items()])
    )
    return (
        df.filter(reduce(or_, rules.values()))
        .select("load_seq", "station_id", reasons.alias("reasons"))
        .withColumn(
            "quarantined", F.array_size(F.array_remove("reasons", WARNING_RULE)) > 0
        )
    )


def raw_validation_quarantine(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Validate every raw reading against the rules, and return the violation log.

    All rows are also written with all their columns, in one pass, to the ``verdict=valid``
    partition or, with their reasons, to the ``verdict=quarantined`` partition.
    """
    lake = open_lake(spark, lake_dir)
    registry = read_registry(spark, data_dir)
    flagged = checkpoint(
        find_rule_violations(read_table(spark, data_dir, WEATHER_RAW), registry)
    )

    def write_violations() -> DataFrame:
        rule = F.explode("reasons").alias("rule")
        violations = flagged.select("load_seq", rule, "station_id", "quarantined")
        return lake.write_report("raw_violations", violations)

    def write_validated_rows() -> DataFrame:
        quarantined = flagged.filter("quarantined").select("load_seq", "reasons")
        raw = read_as_stored(spark, data_dir, WEATHER_RAW)
        verdict = F.when(F.isnull("reasons"), "valid").otherwise("quarantined")
        validated = raw.join(quarantined, "load_seq", "left").withColumn(
            "verdict", verdict
        )
        return lake.write_report("raw_validated", validated, partition_by="verdict")

    violations, _ = run_concurrently(spark, write_violations, write_validated_rows)
    return violations
