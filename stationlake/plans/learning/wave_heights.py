"""Estimate wave height from wind and pressure for buoys with missing or offline wave sensors."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import HOUR_SECONDS, timestamp_lit
from stationlake.operators.joins import lookup_join
from stationlake.plans.learning.models import (
    build_examples,
    clamp,
    fit_ridge_regression,
    rolling_mean,
    null_if_out_of_range,
)
from stationlake.sources.buoys import BUOY_KEY, read_buoy_feed
from stationlake.storage.folders import checkpoint

DEFAULT_TEST_FROM = datetime(2024, 3, 11, 12)

BASELINE_PRESSURE_HPA = 1013.25

# Shrinkage prior: a buoy's offset gets half weight when based on this many measurements.
OFFSET_PRIOR = 10


def wave_height_estimate(
    spark: SparkSession, data_dir: str, *, test_from: datetime = DEFAULT_TEST_FROM
) -> DataFrame:
    """Estimate the wave height of records from ``test_from`` on, training on earlier records.

    Wave height grows with the square of wind speed and lags it by hours. One global model is
    fitted for all buoys; those with wave measurements also get an offset for site exposure.
    """
    records_df = checkpoint(
        read_buoy_feed(spark, data_dir, ["wspd", "gst", "pres", "wvht"])
        .dropna(subset="wspd")
        .withColumn("wind", clamp(F.col("wspd"), 0, 40))
        .withColumn("step", F.floor(F.unix_seconds("time_utc") / HOUR_SECONDS))
    )
    window_starts = {"wind_3h": -3, "wind_12h": -12}
    rolling_wind_df = (
        records_df.groupBy("station_id", "step")
        .agg(F.avg("wind").alias("wind"))
        .withColumns(
            {
                n: rolling_mean("wind", ["station_id"], "step", s, 0)
                for n, s in window_starts.items()
            }
        )
        .drop("wind")
    )
    features = [
        F.col(wind_col) ** power
        for wind_col in ("wind", *window_starts)
        for power in (1, 2)
    ]
    features.append(null_if_out_of_range(F.col("gst") - F.col("wind"), 0, 20))
    features.append(null_if_out_of_range("pres", 900, 1080) - BASELINE_PRESSURE_HPA)
    label = F.when(
        F.col("time_utc") < timestamp_lit(test_from),
        null_if_out_of_range("wvht", 0, 30),
    )
    enriched_df = records_df.join(rolling_wind_df, ["station_id", "step"])
    examples_df = checkpoint(
        build_examples(enriched_df, features, label, [*BUOY_KEY, "wvht"])
    )
    predictions_df = examples_df.withColumn(
        "prediction", fit_ridge_regression(examples_df)
    )

    residual = label - F.col("prediction")
    offset = (F.sum(residual) / (F.count(residual) + OFFSET_PRIOR)).alias("offset")
    test_df = predictions_df.filter(F.col("time_utc") >= timestamp_lit(test_from))
    with_offset_df = lookup_join(
        test_df, predictions_df.groupBy("station_id").agg(offset), ["station_id"]
    )
    estimate = F.greatest(
        F.col("prediction") + F.coalesce("offset", F.lit(0.0)), F.lit(0.0)
    )
    return with_offset_df.select(*BUOY_KEY, "wvht", estimate.alias("estimate"))
