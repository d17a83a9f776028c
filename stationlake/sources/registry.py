"""The station registry, whose keys have the form ``kind:CODE``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.numbers import is_finite, nan_to_null
from stationlake.schemas import STATION_REGISTRY
from stationlake.sources.tables import read_as_stored

PERSONAL = "pws"
BUOY = "ndbc"
AIRPORT = "icao"

# Data provider for each reporting network.
PROVIDERS = {PERSONAL: "twc", BUOY: "ndbc", AIRPORT: "awc"}


def station_key(kind: str, code: Column | str) -> Column:
    return F.concat(F.lit(f"{kind}:"), code)


def sorted_map_entries(map_column: str) -> Column:
    """Return a map's entries sorted by key, or an empty array if the map is null."""
    return F.sort_array(F.coalesce(F.map_entries(map_column), F.array()))


def with_coordinates(registry: DataFrame) -> DataFrame:
    """Extract ``location`` into top-level ``lat`` and ``lon`` columns."""
    return registry.withColumns(
        {c: nan_to_null(F.col("location")[c]) for c in ("lat", "lon")}
    )


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_coordinates(read_as_stored(spark, data_dir, STATION_REGISTRY))


def filter_stations_by_kind(registry: DataFrame, kind: str) -> DataFrame:
    """Return one network's stations, with the code from ``station_key`` as ``station_id``."""
    prefix = f"{kind}:"
    stations_df = registry.filter(F.col("station_key").startswith(prefix))
    return stations_df.withColumn(
        "station_id", F.substr("station_key", F.lit(len(prefix) + 1))
    )


def filter_with_coordinates(stations_df: DataFrame) -> DataFrame:
    """Return stations whose latitude and longitude are both finite."""
    return stations_df.filter(is_finite(F.col("lat")) & is_finite(F.col("lon")))
