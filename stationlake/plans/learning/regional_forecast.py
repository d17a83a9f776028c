"""Multi-day temperature forecasts from upwind buoy and airport observations.

Mid-latitude weather moves from west to east. Buoy and airport data is aggregated by grid cell and
day, and each aggregate is replicated to a fixed number of cells to the east. Stations then join
on their own cell and day, which avoids a pairwise join between stations and sources.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.times import DEFAULT_AS_OF
from stationlake.functions.units import convert
from stationlake.operators.joins import lookup_join
from stationlake.operators.merges import union_batches
from stationlake.plans.learning.models import (
    build_examples,
    clamp,
    fit_ridge_regression,
    rolling_mean,
    null_if_out_of_range,
)
from stationlake.plans.learning.wave_heights import BASELINE_PRESSURE_HPA
from stationlake.plans.quality.cleaning import CLAMP_RANGES
from stationlake.schemas import AIRPORT_ARCHIVE, STORED_DAILY
from stationlake.sources.airports import read_airport_reports
from stationlake.sources.buoys import read_buoy_archive
from stationlake.sources.networks import SOURCE_BY_KIND, read_metric_observations
from stationlake.sources.registry import (
    AIRPORT,
    BUOY,
    PERSONAL,
    filter_stations_by_kind,
    filter_with_coordinates,
    read_registry,
)
from stationlake.sources.tables import read_table
from stationlake.storage.folders import checkpoint

CELL_DEGREES = 5

# Westward offsets, in grid cells, of each band of sources. A band spans three cells of latitude.
UPWIND_BANDS = {"near": (0, 1), "middle": (2, 3), "far": (4, 5, 6)}
SIGNALS = ("temp_change", "pressure", "pressure_change")

STATION_KEY_COLUMNS = ["source", "station_id"]
CELL_DAY_KEY = ["cell_x", "cell_y", "day"]


def _mean_at_day_offset(column: str, start: int, end: int | None = None) -> Column:
    return rolling_mean(
        column, STATION_KEY_COLUMNS, "step", start, start if end is None else end
    )


def aggregate_station_days(
    observations_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Compute means per station and UTC day, with day-over-day changes and the grid cell.

    Stations without coordinates are excluded.
    """
    station_cells_df = union_batches(
        filter_with_coordinates(filter_stations_by_kind(registry_df, kind)).select(
            F.lit(source).alias("source"),
            "station_id",
            F.floor(F.pmod("lon", F.lit(360)) / CELL_DEGREES).alias("cell_x"),
            F.floor(F.col("lat") / CELL_DEGREES).alias("cell_y"),
        )
        for kind, source in SOURCE_BY_KIND.items()
    )
    temp = convert(null_if_out_of_range("temp_c", *CLAMP_RANGES["temp_c"]), "C", "F")
    pressure = (
        null_if_out_of_range("pressure_hpa", *CLAMP_RANGES["pressure_hpa"])
        - BASELINE_PRESSURE_HPA
    )
    return (
        observations_df.dropna(subset=["station_id", "time_utc"])
        .groupBy(*STATION_KEY_COLUMNS, F.to_date("time_utc").alias("day"))
        .agg(F.avg(temp).alias("temp"), F.avg(pressure).alias("pressure"))
        .join(station_cells_df, STATION_KEY_COLUMNS)
        .withColumn("step", F.unix_date("day"))
        .withColumns(
            {
                f"{m}_change": F.col(m) - _mean_at_day_offset(m, -1)
                for m in ("temp", "pressure")
            }
        )
    )


def build_upwind_features(source_daily_df: DataFrame) -> DataFrame:
    """Compute the ``upwind_sources`` count and each band's mean signals per grid cell and day."""
    offsets = [
        f"struct('{band}' as band, {east} as east, {north} as north)"
        for band, distances in UPWIND_BANDS.items()
        for east in distances
        for north in (-1, 0, 1)
    ]
    downwind_cell = {
        "cell_x": (F.col("cell_x") + F.col("east")) % (360 // CELL_DEGREES),
        "cell_y": F.col("cell_y") + F.col("north"),
    }
    band_signals = [
        F.avg(F.when(F.col("band") == band, F.col(signal))).alias(f"{band}_{signal}")
        for band in UPWIND_BANDS
        for signal in SIGNALS
    ]
    return (
        source_daily_df.groupBy(*CELL_DAY_KEY)
        .agg(
            F.count("*").alias("sources"),
            *[F.avg(signal).alias(signal) for signal in SIGNALS],
        )
        .selectExpr("*", f"inline(array({', '.join(offsets)}))")
        .withColumns(downwind_cell)
        .groupBy(*CELL_DAY_KEY)
        .agg(F.sum("sources").alias("upwind_sources"), *band_signals)
    )


def forecast_from_upwind(
    observations_df: DataFrame,
    registry_df: DataFrame,
    days_ahead: int,
    first_issue_date: date,
) -> DataFrame:
    """Train on the days before ``first_issue_date`` and issue daily forecasts from that date on."""
    daily_df = checkpoint(aggregate_station_days(observations_df, registry_df))
    is_personal = F.col("source") == SOURCE_BY_KIND[PERSONAL]
    lead_times = range(1, days_ahead + 1)
    origins_df = daily_df.filter(is_personal & F.isnotnull("temp")).withColumns(
        {
            "temp_anomaly": F.col("temp") - _mean_at_day_offset("temp", -6, 0),
            "outcomes": F.array(
                *[_mean_at_day_offset("temp", lead) for lead in lead_times]
            ),
        }
    )
    targets_df = (
        lookup_join(
            origins_df,
            build_upwind_features(daily_df.filter(~is_personal)),
            CELL_DAY_KEY,
            "left",
        )
        .withColumn("lead_days", F.explode(F.lit(list(lead_times))))
        .withColumn("target_day", F.date_add("day", "lead_days"))
        .withColumn("actual", F.element_at("outcomes", F.col("lead_days")))
    )
    upwind_cols = [f"{band}_{signal}" for band in UPWIND_BANDS for signal in SIGNALS]
    # Cross the features with lead time to fit separate coefficients per lead time in one pass.
    features = [
        F.when(F.col("lead_days") == lead, clamp(F.col(name), -30, 30))
        for lead in lead_times
        for name in ("temp_anomaly", *SIGNALS, *upwind_cols)
    ]
    temp_change = F.when(
        F.col("target_day") < first_issue_date, F.col("actual") - F.col("temp")
    )
    passthrough_cols = [
        "station_id",
        "day",
        "lead_days",
        "target_day",
        "upwind_sources",
        "actual",
        "temp",
    ]
    examples_df = checkpoint(
        build_examples(
            targets_df, features, clamp(temp_change, -30, 30), passthrough_cols
        )
    )
    # Weather is correlated across stations, so the effective sample size is the number of days.
    training_days_df = (
        examples_df.dropna(subset=["label", "upwind_sources"]).select("day").distinct()
    )
    forecast = F.col("temp") + fit_ridge_regression(
        examples_df, training_days_df.count()
    )
    return (
        examples_df.filter(F.col("day") >= first_issue_date)
        .select(*passthrough_cols, forecast.alias("forecast"))
        .fillna({"upwind_sources": 0})
        .withColumnsRenamed({"day": "issue_day", "temp": "persistence"})
    )


def offshore_regional_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    days_ahead: int = 3,
    test_days: int = 7,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast each personal station's daily mean temperature in °F, up to ``days_ahead`` days.

    The model is trained on data from before the last ``test_days`` days, and forecasts are
    issued on each of those days. ``persistence`` is the temperature on the issue day; ``actual``
    is null if the target day has no readings yet.
    """
    observations_df = read_metric_observations(spark, data_dir, *SOURCE_BY_KIND)
    first_issue_date = as_of.date() - timedelta(days=test_days - 1)
    registry_df = read_registry(spark, data_dir)
    return forecast_from_upwind(
        observations_df, registry_df, days_ahead, first_issue_date
    )


def archive_regional_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    days_ahead: int = 3,
    test_days: int = 60,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Backtest the regional forecast on the stored daily table and the buoy and airport archives.

    These span months, whereas the live feeds cover too few weather changes to evaluate the model.
    Personal stations use their local date here, as stored in the daily table. The output schema
    matches ``offshore_regional_forecast``.
    """
    measures = ["temp_c", "pressure_hpa"]
    archives_by_kind = {
        PERSONAL: read_table(spark, data_dir, STORED_DAILY).withColumns(
            {
                "time_utc": F.col("date").try_cast("timestamp"),
                "temp_c": convert(F.col("temp_avg"), "F", "C"),
                "pressure_hpa": convert(F.col("pressure_max"), "inHg", "hPa"),
            }
        ),
        BUOY: read_buoy_archive(spark, data_dir),
        AIRPORT: read_airport_reports(spark, data_dir, measures, AIRPORT_ARCHIVE),
    }
    observations_df = union_batches(
        df.select(
            F.lit(SOURCE_BY_KIND[kind]).alias("source"),
            "station_id",
            "time_utc",
            *measures,
        )
        for kind, df in archives_by_kind.items()
    )
    first_issue_date = as_of.date() - timedelta(days=test_days - 1)
    registry_df = read_registry(spark, data_dir)
    return forecast_from_upwind(
        observations_df, registry_df, days_ahead, first_issue_date
    )
