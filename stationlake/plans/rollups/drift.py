"""Reconcile the stored hourly table against a rollup recomputed from the raw readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.numbers import SUM_TOLERANCE
from stationlake.operators.columns import cast_columns
from stationlake.operators.rollups import hourly_rollup
from stationlake.schemas import STORED_HOURLY, WEATHER_RAW
from stationlake.sources.tables import read_table
from stationlake.storage.exports import export_json
from stationlake.storage.lake import open_lake

CHECKED_MEASURES = ("temp_avg", "humidity_avg", "wind_speed_avg")
FINDING_TYPES = ("orphan", "null_mismatch", "drift")


def find_drift(stored: DataFrame, recomputed: DataFrame, tolerance: float) -> DataFrame:
    """Return one row per stored hour and measure that does not match the recomputed rollup."""
    join_keys = ["station_id", "hour"]
    value_pairs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).alias("stored_value"),
            F.col("fresh")[measure].alias("fresh_value"),
        )
        for measure in CHECKED_MEASURES
    ]
    old = F.col("stored_value")
    new = F.col("fresh_value")
    finding = (
        F.when(F.isnull("fresh"), "orphan")
        .when(old.isNull() != new.isNull(), "null_mismatch")
        .when(F.abs(new - old) > tolerance * F.abs(old) + SUM_TOLERANCE, "drift")
    )
    return (
        stored.join(
            recomputed.select(*join_keys, F.struct(*CHECKED_MEASURES).alias("fresh")),
            join_keys,
            "left",
        )
        .select(*join_keys, "fresh", F.inline(F.array(*value_pairs)))
        .select(*join_keys, "measure", finding.alias("finding"), old, new)
        .dropna(subset="finding")
    )


def rollup_drift_check(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.005,
    lake_dir: str | None = None
) -> DataFrame:
    """Report stored hourly values that differ from a recomputed rollup; export a pass/fail result.

    An ``orphan`` has no remaining raw rows, a ``null_mismatch`` is null on one side only, and
    ``drift`` is a difference of more than ``tolerance`` times the stored value.
    """
    lake = open_lake(spark, lake_dir)
    stored = cast_columns(
        read_table(spark, data_dir, STORED_HOURLY), {"hour": "timestamp_ntz"}
    )
    recomputed = hourly_rollup(read_table(spark, data_dir, WEATHER_RAW))
    findings = lake.write_report(
        "rollup_drift", find_drift(stored, recomputed, tolerance)
    )
    summary = findings.agg(
        F.when(F.count("*") == 0, "pass").otherwise("fail").alias("verdict"),
        *[
            F.count_if(F.col("finding") == finding).alias(finding)
            for finding in FINDING_TYPES
        ],
    )
    export_json(summary, lake.new_report_path("rollup_drift_verdict"))
    return findings
