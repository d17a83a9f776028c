"""Joins between a large, possibly skewed fact table and a lookup table with one row per key."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from stationlake.storage.folders import (
    checkpoint,
    reduce_partitions,
    checkpoint_with_metrics,
    observe_metrics,
)

BROADCAST_LIMIT_CONF = "spark.stationlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per field, plus variable-length values."""
    size = F.lit(8 * (len(rows.columns) + 2))
    for field in rows.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


def _is_hashable(dtype: DataType) -> bool:
    """Return whether Spark can hash the type; it cannot hash maps or variants, even nested."""
    if isinstance(dtype, StructType):
        return all(_is_hashable(field.dataType) for field in dtype)
    if isinstance(dtype, ArrayType):
        return _is_hashable(dtype.elementType)
    return not isinstance(dtype, MapType | VariantType)


class Lookup:
    """A materialised lookup table that chooses its join strategy by size.

    It is broadcast if its measured size is within the broadcast limit. Otherwise both sides are
    shuffled, and each hot key is salted in proportion to its row count.
    """

    def __init__(self, rows: DataFrame) -> None:
        limit = rows.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.rows, metrics = checkpoint_with_metrics(
            reduce_partitions(rows), size=F.sum(_estimate_row_bytes(rows))
        )
        self.count = metrics["rows"]
        self.fits_in_memory = (metrics["size"] or 0) <= int(limit)

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: JoinType = "inner",
        **renames: str
    ) -> DataFrame:
        """Join ``facts`` to the lookup, first renaming lookup columns given as ``old="new"``."""
        lookup = self.rows.withColumnsRenamed(renames)
        if self.fits_in_memory:
            return facts.join(F.broadcast(lookup), list(on), how)
        return salted_join(facts, lookup, on, how)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a single-use lookup table. See ``salted_join`` for ``key_counts``."""
    materialised = Lookup(lookup)
    if materialised.fits_in_memory:
        return materialised.join(facts, on, how)
    return salted_join(facts, materialised.rows, on, how, key_counts)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``facts`` to spread them across partitions.

    ``key_counts`` holds a ``count`` per join key and must cover at least the frequent keys. If it
    is omitted, ``facts`` is evaluated a second time to count them.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*on).alias("_key_hash")
    if key_counts is None:
        key_counts = facts.select(*on, F.lit(1).alias("count"))
    counts, observation = observe_metrics(
        key_counts.groupBy(key_hash).agg(F.sum("count").alias("count")),
        total=F.sum("count"),
    )
    repeated_keys = checkpoint(reduce_partitions(counts.filter(F.col("count") > 1)))
    # Fewer than 2 * num_partitions keys can exceed this threshold, bounding the broadcast below.
    skew_threshold = max((observation.get["total"] or 0) / (2 * num_partitions), 1)
    hot_keys = checkpoint(
        repeated_keys.filter(F.col("count") > skew_threshold).select(
            "_key_hash", F.ceil(F.col("count") / skew_threshold).alias("_salts")
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        flagged = rows.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return flagged.withColumn("_salt", salt).drop("_key_hash", "_salts")

    hashable_columns = [
        field.name for field in facts.schema if _is_hashable(field.dataType)
    ]
    # The salt is deterministic, so a retried task sends each row to the same partition.
    fact_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_columns), num_salts)
    lookup_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    joined = add_salt(facts, fact_salt).join(
        add_salt(lookup, lookup_salt), [*on, "_salt"], how
    )
    return joined.drop("_salt")
