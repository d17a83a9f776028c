"""Cluster station-days into weather types with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.quantiles import exact_median
from stationlake.plans.learning.models import clamp
from stationlake.schemas import WEATHER_RAW
from stationlake.sources.readings import filter_keyed_readings
from stationlake.sources.tables import read_table
from stationlake.storage.folders import checkpoint_with_metrics
from stationlake.storage.lake import open_lake

# Maps each feature to the raw column whose daily median it holds.
DAY_FEATURES = {
    "temp": "avg_temp",
    "humidity": "avg_humidity",
    "wind_speed": "avg_wnd_spd",
    "pressure": "pressure_max",
}
DAY_KEY = ["station_id", "day"]

# Far above any real reading; only prevents an infinite value from making every distance NaN.
MAX_FEATURE_MAGNITUDE = 1e12


def build_daily_features(raw_df: DataFrame) -> DataFrame:
    """Compute the median features per station-day, dropping days with a missing feature.

    Medians are used because they are robust to faulty readings.
    """
    unpivoted_df = filter_keyed_readings(raw_df).select(
        "station_id",
        F.to_date("local_time").alias("day"),
        F.posexplode(F.array(*DAY_FEATURES.values())).alias("feature", "value"),
    )
    feature_aggs = [
        F.max(F.when(F.col("feature") == index, F.col("median"))).alias(name)
        for index, name in enumerate(DAY_FEATURES)
    ]
    medians_df = exact_median(unpivoted_df, [*DAY_KEY, "feature"], "value")
    return medians_df.groupBy(*DAY_KEY).agg(*feature_aggs).dropna()


def cluster_days(daily_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add ``day_type``, the k-means cluster of each day's standardised features."""
    features = {
        name: clamp(F.col(name), -MAX_FEATURE_MAGNITUDE, MAX_FEATURE_MAGNITUDE)
        for name in DAY_FEATURES
    }
    stat_aggs = {f"{name}_mean": F.avg(value) for name, value in features.items()}
    stat_aggs |= {
        f"{name}_std": F.stddev_pop(value) for name, value in features.items()
    }
    daily_df, stats = checkpoint_with_metrics(daily_df, **stat_aggs)
    if not stats["rows"]:
        return daily_df.withColumn("day_type", F.lit(0))
    scaled_features = [
        (value - stats[f"{name}_mean"]) / (stats[f"{name}_std"] or 1.0)
        for name, value in features.items()
    ]
    features_df = daily_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="day_type").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def weather_day_types(
    spark: SparkSession,
    data_dir: str,
    *,
    types: int = 6,
    seed: int = 1,
    lake_dir: str | None = None,
) -> DataFrame:
    """Assign each station-day to a weather cluster and write a report of the centroids."""
    clustered_df = cluster_days(
        build_daily_features(read_table(spark, data_dir, WEATHER_RAW)), types, seed
    )
    centroids_df = clustered_df.groupBy("day_type").agg(
        F.count("*").alias("days"), *[F.avg(name).alias(name) for name in DAY_FEATURES]
    )
    open_lake(spark, lake_dir).write_report("day_type_centres", centroids_df)
    return clustered_df
