"""Temperature trends within each month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.rollups import daily_rollup
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.readings import filter_plausible_readings
from stationlake.sources.tables import read_table


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to the daily mean temperatures of each station and month."""
    daily_df = daily_rollup(
        filter_plausible_readings(read_table(spark, data_dir, WEATHER_RAW), "avg_temp")
    )
    return daily_df.groupBy(
        "station_id", F.trunc("date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("days"),
        F.avg("temp_avg").alias("temp_mean"),
        F.regr_slope("temp_avg", F.day("date")).alias("slope_per_day"),
    )
