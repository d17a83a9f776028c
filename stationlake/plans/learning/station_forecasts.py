"""Forecasts for a few hours ahead from a station's own readings.

Each example pairs a station's *origin* hour with the *target* hour one lead time later.
Features use no data after the origin hour. Models are trained on examples whose target is before
``test_from`` and predictions are returned for the rest, so the result is a backtest.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import HOUR_SECONDS, floor_hour, timestamp_ntz_lit
from stationlake.plans.learning.models import (
    build_examples,
    clamp,
    daily_harmonics,
    fit_logistic_regression,
    fit_ridge_regression,
    rolling_mean,
    null_if_out_of_range,
)
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.readings import PLAUSIBLE_RANGES, filter_keyed_readings
from stationlake.sources.tables import read_table
from stationlake.storage.folders import checkpoint

DEFAULT_TEST_FROM = datetime(2024, 3, 1)

# Features are centred on these baselines, so a missing value imputed as 0 means typical weather.
BASELINE_HUMIDITY = 70
BASELINE_PRESSURE_INHG = 29.92


def aggregate_station_hours(raw_df: DataFrame, lead_hours: int) -> DataFrame:
    """Aggregate readings by station and local hour, ignoring out-of-range values.

    ``step`` is the hour index. Windows over it hold one row per hour, regardless of the
    reporting rate.
    """
    wind_direction = F.radians(null_if_out_of_range("avg_wnd_dir", 0, 360))
    measures = {
        "temp": null_if_out_of_range("avg_temp", *PLAUSIBLE_RANGES["avg_temp"]),
        "felt_temp": null_if_out_of_range(
            "avg_heat_indx", *PLAUSIBLE_RANGES["avg_temp"]
        ),
        "humidity": null_if_out_of_range(
            "avg_humidity", *PLAUSIBLE_RANGES["avg_humidity"]
        )
        - BASELINE_HUMIDITY,
        "pressure": null_if_out_of_range("pressure_max", 27, 32)
        - BASELINE_PRESSURE_INHG,
        "pressure_trend": null_if_out_of_range("pressure_trend", -0.3, 0.3),
        "from_east": F.sin(wind_direction),
        "from_north": F.cos(wind_direction),
    }
    hour = F.col("hour")
    return (
        filter_keyed_readings(raw_df)
        .groupBy("station_id", floor_hour("local_time").alias("hour"))
        .agg(
            *[F.avg(value).alias(name) for name, value in measures.items()],
            F.max((F.col("precip_rate") > 0).cast("int")).alias("wet"),
        )
        .withColumn(
            "step", F.floor(F.unix_seconds(hour.cast("timestamp")) / HOUR_SECONDS)
        )
        .withColumn("target_hour", hour + F.lit(timedelta(hours=lead_hours)))
    )


def _mean_at_hour_offset(column: str, start: int, end: int | None = None) -> Column:
    return rolling_mean(
        column, ["station_id"], "step", start, start if end is None else end
    )


def _weather_features() -> list[Column]:
    """Return time-of-day and atmospheric features, with their interaction terms.

    The interactions let the model damp the daily cycle in humid weather.
    """
    harmonics = daily_harmonics(F.hour("hour"))
    air_features = [
        F.col(n)
        for n in ("humidity", "pressure", "pressure_trend", "from_east", "from_north")
    ]
    pressure_change = F.col("pressure") - _mean_at_hour_offset("pressure", -6, -3)
    interactions = [
        harmonic * F.col(name)
        for harmonic in harmonics
        for name in ("humidity", "pressure")
    ]
    return [*harmonics, *air_features, pressure_change, *interactions]


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    lead_hours: int = 6,
    test_from: datetime = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Return each station's temperature forecast with the actual value and persistence baseline.

    The model predicts the change from the time of day, atmospheric conditions and recent trends.
    """
    temp = F.col("temp")
    temp_trends = [
        temp - _mean_at_hour_offset("temp", *offsets)
        for offsets in ((-2, -1), (-7, -5), (-24, -1))
    ]
    # A temperature that disagrees with its own heat index indicates a transient sensor error.
    heat_index_diff = temp - F.col("felt_temp")
    temp_change = F.when(
        F.col("target_hour") < timestamp_ntz_lit(test_from), F.col("actual") - temp
    )
    hourly_df = aggregate_station_hours(
        read_table(spark, data_dir, WEATHER_RAW), lead_hours
    )
    origins_df = hourly_df.dropna(subset="temp").withColumn(
        "actual", _mean_at_hour_offset("temp", lead_hours)
    )
    features = [*_weather_features(), *temp_trends, heat_index_diff]
    passthrough_cols = ["station_id", "target_hour", "actual", "temp"]
    examples_df = checkpoint(
        build_examples(
            origins_df, features, clamp(temp_change, -40, 40), passthrough_cols
        )
    )
    test_df = examples_df.filter(
        F.isnotnull("actual") & (F.col("target_hour") >= timestamp_ntz_lit(test_from))
    )
    forecast = (temp + fit_ridge_regression(examples_df)).alias("forecast")
    return test_df.select(
        "station_id", "target_hour", "actual", temp.alias("persistence"), forecast
    )


def rain_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    lead_hours: int = 6,
    test_from: datetime = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Return the rain probability and observed outcome for each station with a rain gauge."""
    rain_features = [
        F.col("wet"),
        _mean_at_hour_offset("wet", -3, -1),
        _mean_at_hour_offset("wet", -12, -4),
    ]
    hourly_df = aggregate_station_hours(
        read_table(spark, data_dir, WEATHER_RAW), lead_hours
    )
    origins_df = hourly_df.dropna(subset="wet").withColumn(
        "rained", _mean_at_hour_offset("wet", lead_hours) > 0
    )
    label = F.when(F.col("target_hour") < timestamp_ntz_lit(test_from), F.col("rained"))
    passthrough_cols = ["station_id", "target_hour", "rained"]
    examples_df = checkpoint(
        build_examples(
            origins_df, [*_weather_features(), *rain_features], label, passthrough_cols
        )
    )
    test_df = examples_df.filter(
        F.isnotnull("rained") & (F.col("target_hour") >= timestamp_ntz_lit(test_from))
    )
    return test_df.select(
        *passthrough_cols, fit_logistic_regression(examples_df).alias("probability")
    )
