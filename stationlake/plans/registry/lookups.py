"""Registry lookups by display name and provider id, and duplicate station detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.components import label_components
from stationlake.operators.joins import lookup_join
from stationlake.operators.merges import union_batches
from stationlake.schemas import TableSpec, double_columns, string_columns
from stationlake.sources.networks import read_observation_times
from stationlake.sources.registry import PROVIDERS, read_registry, sorted_map_entries
from stationlake.storage.lake import open_lake

PROVIDER_ID_KEY = ["provider", "code"]

STATION_DIRECTORY = TableSpec(
    "station_directory",
    {
        **string_columns("station_key", "kind", "display_name"),
        "ids": "array<struct<key:string,value:string>>",
        **double_columns("lat", "lon"),
    },
    key=("station_key",),
)


def display_name() -> Column:
    """Return an entry's first non-empty name in preferred order, falling back to provider order."""
    name_order = F.coalesce("preferred_name_order", F.array())
    preferred_names = F.transform(name_order, lambda provider: F.col("names")[provider])
    candidates = F.concat(preferred_names, sorted_map_entries("names")["value"])
    return F.get(F.filter(candidates, lambda name: name != ""), 0)


def station_directory(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Upsert each registered station's display name, ids and location, and return the directory."""
    entries = read_registry(spark, data_dir).withColumns(
        {"display_name": display_name(), "ids": sorted_map_entries("ids")}
    )
    table = open_lake(spark, lake_dir).table(STATION_DIRECTORY)
    table.upsert(entries.select(*STATION_DIRECTORY.columns))
    return table.read()


def normalize_provider_ids(registry: DataFrame) -> DataFrame:
    """Return each entry's distinct ids, with the provider lowercased and the code uppercased."""
    normalized_ids = F.transform(
        F.filter(F.map_entries("ids"), lambda entry: entry["value"] != ""),
        lambda e: F.struct(
            F.lower(e["key"]).alias("provider"), F.upper(e["value"]).alias("code")
        ),
    )
    return registry.select("station_key", F.inline(F.array_distinct(normalized_ids)))


def build_reverse_index(registry: DataFrame) -> DataFrame:
    """Return each provider id's smallest station key and its station count (``claimants``)."""
    grouped = normalize_provider_ids(registry).groupBy(*PROVIDER_ID_KEY)
    return grouped.agg(
        F.min("station_key").alias("station_key"), F.count("*").alias("claimants")
    )


def provider_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each provider id to its station; ``claimants`` above 1 indicates an id collision."""
    return build_reverse_index(read_registry(spark, data_dir))


def resolve_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the registry key to every row of the three networks, or null if its code is unknown."""
    code = F.nullif(F.upper("station_id"), F.lit("")).alias("code")
    observations = union_batches(
        df.select(F.lit(PROVIDERS[kind]).alias("provider"), "row_id", code)
        for kind, df in read_observation_times(spark, data_dir).items()
    )
    index = build_reverse_index(read_registry(spark, data_dir)).drop("claimants")
    network_index = index.filter(F.col("provider").isin(*PROVIDERS.values()))
    return lookup_join(observations, network_index, PROVIDER_ID_KEY, "left").select(
        *observations.columns, "station_key"
    )


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate entries by finding connected components over shared provider ids.

    Entries that share an id are linked only to the one with the smallest key, so the number of
    edges per id is linear rather than quadratic.
    """
    registry = read_registry(spark, data_dir)
    shared_ids = build_reverse_index(registry).filter(F.col("claimants") > 1)
    edges = lookup_join(
        normalize_provider_ids(registry).withColumnRenamed("station_key", "a"),
        shared_ids.select(*PROVIDER_ID_KEY, F.col("station_key").alias("b")),
        PROVIDER_ID_KEY,
    )
    groups = label_components(
        registry.select("station_key"), "station_key", edges, "group_key"
    )
    group_sizes = groups.groupBy("group_key").agg(F.count("*").alias("group_size"))
    return lookup_join(groups, group_sizes, ["group_key"]).select(
        *groups.columns, "group_size"
    )
