"""Apply upserts and id links to the registry.

Every change sets one field, so replaying updates in order is equivalent to last-write-wins per
field. This is computed as an aggregation, which scales to any number of updates per station.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.merges import union_batches
from stationlake.schemas import STATION_REGISTRY, STATION_UPDATES, STRING_MAP_TYPE
from stationlake.sources.registry import sorted_map_entries, with_coordinates
from stationlake.sources.tables import lake_copy, read_table
from stationlake.storage.lake import open_lake

# Name precedence for new stations: the personal-station provider, then aviation, then buoy.
DEFAULT_NAME_ORDER = ["twc", "awc", "ndbc"]

MAP_COLUMNS = ("ids", "names", "meta")


def _map_edit(map_name: str, key: Column, value: Column) -> Column:
    return F.struct(
        F.lit(map_name).alias("map"), key.alias("key"), value.alias("value")
    )


def _entries(map_column: str, skip_empty: bool) -> Column:
    entries = F.coalesce(F.map_entries(map_column), F.array())
    return (
        F.filter(entries, lambda entry: entry["value"] != "") if skip_empty else entries
    )


def parse_upsert_changes(updates: DataFrame) -> DataFrame:
    """Parse each upsert into map ``edits`` and an optional ``location`` and ``name_order``."""
    edits = F.concat(
        F.transform(
            _entries("ids_by_provider", skip_empty=True),
            lambda entry: _map_edit(
                "ids", F.lower(entry["key"]), F.upper(entry["value"])
            ),
        ),
        F.transform(
            _entries("name_by_provider", skip_empty=True),
            lambda entry: _map_edit("names", F.lower(entry["key"]), entry["value"]),
        ),
        F.transform(
            _entries("meta", skip_empty=False),
            lambda entry: _map_edit("meta", entry["key"], entry["value"]),
        ),
    )
    name_order = F.transform("preferred_name_order", lambda provider: F.lower(provider))
    return updates.filter(F.col("action") == "upsert").select(
        "seq",
        F.concat(F.lower("kind"), F.lit(":"), F.upper("code")).alias("station_key"),
        edits.alias("edits"),
        F.when(F.isnotnull("lat") & F.isnotnull("lon"), F.struct("lat", "lon")).alias(
            "location"
        ),
        F.when(F.array_size(name_order) > 0, name_order).alias("name_order"),
    )


def parse_link_changes(updates: DataFrame) -> DataFrame:
    """Parse each link into one ``ids`` edit, dropping links with a null provider or provider id."""
    links = updates.filter(F.col("action") == "link").dropna(
        subset=["provider", "provider_id"]
    )
    edits = F.array(_map_edit("ids", F.lower("provider"), F.upper("provider_id")))
    return links.select(
        "seq", F.col("canonical_key").alias("station_key"), edits.alias("edits")
    )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Return one row per updated station, with each field's latest value in a ``new_*`` column."""

    def last_non_null(column: str) -> Column:
        return F.max_by(column, F.when(F.isnotnull(column), F.col("seq"))).alias(
            f"new_{column}"
        )

    def collect_map(name: str) -> Column:
        entries = F.collect_list(F.when(F.col("map") == name, F.struct("key", "value")))
        return F.map_from_entries(F.sort_array(entries)).alias(f"new_{name}")

    map_changes = (
        changes.select(
            "station_key", "seq", F.posexplode("edits").alias("position", "edit")
        )
        .groupBy("station_key", "edit.map", "edit.key")
        .agg(F.max_by("edit.value", F.struct("seq", "position")).alias("value"))
        .groupBy("station_key")
        .agg(*[collect_map(name) for name in MAP_COLUMNS])
    )
    field_changes = changes.groupBy("station_key").agg(
        last_non_null("location"), last_non_null("name_order")
    )
    return field_changes.join(map_changes, "station_key", "left")


def _merge_map_column(name: str) -> Column:
    old, new = (
        F.coalesce(m, F.create_map().cast(STRING_MAP_TYPE))
        for m in (name, f"new_{name}")
    )
    return F.map_concat(
        F.map_filter(old, lambda key, _: ~F.map_contains_key(new, key)), new
    )


def apply_registry_updates(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the affected entries with the updates applied. Unknown keys create new entries."""
    changes = union_batches(
        [parse_upsert_changes(updates), parse_link_changes(updates)]
    ).dropna(subset="station_key")
    is_new = F.isnull("kind")
    name_order = F.when(is_new, F.lit(DEFAULT_NAME_ORDER)).otherwise(
        F.col("preferred_name_order")
    )
    return (
        _compute_net_changes(changes)
        .join(registry, "station_key", "left")
        .select(
            "station_key",
            F.coalesce("kind", F.substring_index("station_key", ":", 1)).alias("kind"),
            *[_merge_map_column(name).alias(name) for name in MAP_COLUMNS],
            F.coalesce("new_location", "location").alias("location"),
            F.coalesce("new_name_order", name_order).alias("preferred_name_order"),
        )
    )


def registry_apply_updates(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Apply the station updates in ``seq`` order, and return the updated registry."""
    table = lake_copy(open_lake(spark, lake_dir), data_dir, STATION_REGISTRY)
    table.upsert(
        apply_registry_updates(
            table.read(), read_table(spark, data_dir, STATION_UPDATES)
        )
    )
    array_columns = {name: sorted_map_entries(name) for name in MAP_COLUMNS}
    array_columns["preferred_name_order"] = F.coalesce(
        "preferred_name_order", F.array()
    )
    return (
        with_coordinates(table.read())
        .withColumns(array_columns)
        .select(
            "station_key",
            "kind",
            "ids",
            "names",
            "lat",
            "lon",
            "meta",
            "preferred_name_order",
        )
    )
