"""Build one cleaned table of all three networks, in metric units, for downstream analyses."""

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.dedupe import last_per_key
from stationlake.schemas import TableSpec, double_columns, string_columns
from stationlake.session import run_concurrently
from stationlake.sources.networks import SOURCE_BY_KIND, read_metric_observations
from stationlake.storage.lake import open_lake

CLAMP_RANGES = {
    "temp_c": (-60, 60),
    "dewpoint_c": (-60, 60),
    "wind_mps": (0, 90),
    "pressure_hpa": (850, 1100),
}
MIN_MEASURES = 2

CLEAN_OBSERVATIONS = TableSpec(
    "clean_observations",
    {
        **string_columns("source", "station_id"),
        "time_utc": "timestamp",
        **double_columns(*CLAMP_RANGES),
        "clamped": "boolean",
    },
    key=("source", "station_id", "time_utc"),
    dated_by="time_utc",
)


def clean_metric_observations(observations_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest valid row per key and clamp its measures to ``CLAMP_RANGES``.

    ``copies`` is the number of input rows per key. Each source's invalid rows are grouped into
    one row with a null ``station_id``, so they are counted in the same pass.
    """
    non_null_count = reduce(
        add, [F.isnotnull(name).cast("int") for name in CLAMP_RANGES]
    )
    is_valid = (
        F.isnotnull("station_id")
        & F.isnotnull("time_utc")
        & (non_null_count >= MIN_MEASURES)
    )
    key_cols = [
        F.when(is_valid, F.col(name)).alias(name) for name in ("station_id", "time_utc")
    ]
    keyed_df = observations_df.select("source", *key_cols, "row_id", *CLAMP_RANGES)
    deduped_df = last_per_key(
        keyed_df, CLEAN_OBSERVATIONS.key, ["row_id"], copies=F.count("*")
    )
    out_of_range_flags = {
        name: ~F.col(name).between(*bounds) for name, bounds in CLAMP_RANGES.items()
    }
    clamped_cols = {
        name: F.when(F.col(name) < low, low)
        .when(F.col(name) > high, high)
        .otherwise(F.col(name))
        for name, (low, high) in CLAMP_RANGES.items()
    }
    any_out_of_range = F.coalesce(
        reduce(or_, out_of_range_flags.values()), F.lit(False)
    )
    return deduped_df.withColumns({**clamped_cols, "clamped": any_out_of_range})


def cleaning_counts(cleaned_df: DataFrame) -> DataFrame:
    """Count the rows ``clean_metric_observations`` read, dropped, replaced and clamped per source.

    A row counts as replaced when a later duplicate supersedes it.
    """
    is_valid = F.isnotnull("station_id")
    return cleaned_df.groupBy("source").agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.when(is_valid, 0).otherwise(F.col("copies"))).alias("rows_dropped"),
        F.sum(F.when(is_valid, F.col("copies") - 1).otherwise(0)).alias(
            "rows_replaced"
        ),
        F.count_if(is_valid & F.col("clamped")).alias("rows_clamped"),
    )


def clean_observations(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned observations of all networks, report the counts, and return the table."""
    lake = open_lake(spark, lake_dir)
    table = lake.table(CLEAN_OBSERVATIONS)
    with table.staged(
        clean_metric_observations(
            read_metric_observations(spark, data_dir, *SOURCE_BY_KIND)
        )
    ) as batch:
        run_concurrently(
            spark,
            lambda: table.upsert(batch.rows.filter(F.isnotnull("station_id"))),
            lambda: lake.write_report("cleaning_counts", cleaning_counts(batch.rows)),
        )
    return table.read()
