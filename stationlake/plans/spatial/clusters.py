"""Cluster registry entries by location into sites and map markers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.joins import lookup_join
from stationlake.operators.proximity import label_clusters
from stationlake.sources.networks import read_station_activity
from stationlake.sources.registry import filter_with_coordinates, read_registry
from stationlake.storage.exports import export_json
from stationlake.storage.folders import checkpoint
from stationlake.storage.lake import open_lake


def station_site_clusters(
    spark: SparkSession, data_dir: str, *, radius_km: float = 2.0
) -> DataFrame:
    """Group entries with coordinates into sites by single-linkage clustering at ``radius_km``."""
    entries = filter_with_coordinates(read_registry(spark, data_dir))
    points = entries.select(F.col("station_key").alias("id"), "lat", "lon")
    members = label_clusters(points, radius_km, "site_key")
    sites = members.groupBy("site_key").agg(
        F.count("*").alias("site_size"),
        F.avg("lat").alias("site_lat"),
        F.avg("lon").alias("site_lon"),
    )
    enriched = lookup_join(members, sites, ["site_key"])
    return enriched.select(F.col("id").alias("station_key"), *sites.columns)


def to_geojson_features(df: DataFrame) -> DataFrame:
    """Convert rows to GeoJSON Point features at ``lon``/``lat``; other columns are properties."""
    geometry = F.struct(
        F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")
    )
    return df.select(
        F.lit("Feature").alias("type"),
        geometry.alias("geometry"),
        F.struct(*df.drop("lat", "lon").columns).alias("properties"),
    )


def station_map_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    cell_sizes: Sequence[int] = (16, 4, 1),
    lake_dir: str | None = None,
) -> DataFrame:
    """Aggregate stations into one marker per kind and grid cell, for each zoom level's cell size.

    The markers are exported as newline-delimited GeoJSON, which tile builders read in parallel.
    """
    cell_columns = [
        F.floor(F.col(coordinate) / F.col("cell_degrees")).try_cast("int").alias(name)
        for name, coordinate in (("cell_x", "lon"), ("cell_y", "lat"))
    ]
    markers = checkpoint(
        filter_with_coordinates(read_registry(spark, data_dir))
        .join(read_station_activity(spark, data_dir), "station_key", "left")
        .withColumn("cell_degrees", F.explode(F.lit(list(cell_sizes))))
        .groupBy("cell_degrees", *cell_columns, "kind")
        .agg(
            F.count("*").alias("stations"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
            F.max("last_obs_utc").alias("last_obs_utc"),
        )
    )
    path = open_lake(spark, lake_dir).new_report_path("station_map_layer")
    export_json(to_geojson_features(markers), path)
    return markers
