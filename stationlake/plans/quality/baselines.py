"""Per-station baseline statistics, used as validation bounds and chart scales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.numbers import is_finite
from stationlake.operators.clipping import sigma_clip
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.readings import filter_keyed_readings
from stationlake.sources.tables import read_table

PROFILED_MEASURES = ("avg_temp", "avg_humidity", "avg_wnd_spd", "avg_wnd_gust")
PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 1000


def sensor_baseline_clipping(
    spark: SparkSession, data_dir: str, *, sigmas: float = 3.0
) -> DataFrame:
    """Compute each station's monthly temperature mean and spread after sigma-clipping outliers."""
    readings_df = (
        filter_keyed_readings(read_table(spark, data_dir, WEATHER_RAW))
        .filter(is_finite(F.col("avg_temp")))
        .withColumn("month_start", F.trunc("local_time", "month"))
    )
    column_mapping = {name: f"temp_{name}" for name in ("mean", "std", "low", "high")}
    stats_df = sigma_clip(
        readings_df, ["station_id", "month_start"], "avg_temp", sigmas
    )
    return stats_df.withColumnsRenamed(
        {"count": "readings", "passes": "rounds", **column_mapping}
    )


def approx_station_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's percentiles of four measures with mergeable, bounded sketches."""
    quantiles = list(PERCENTILES.values())
    measure_aggs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("readings"),
            F.percentile_approx(measure, quantiles, PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure in PROFILED_MEASURES
    ]
    percentile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return (
        read_table(spark, data_dir, WEATHER_RAW)
        .filter(F.isnotnull("station_id"))
        .groupBy("station_id")
        .agg(F.array(*measure_aggs).alias("measures"))
        .select("station_id", F.inline("measures"))
        .filter(F.col("readings") > 0)
        .select("station_id", "measure", "readings", *percentile_cols)
    )
