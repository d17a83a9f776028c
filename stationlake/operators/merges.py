"""Strategies for merging a batch into stored rows by key.

On a key conflict, keep the stored row (``filter_new_rows``), replace it (``upsert_rows``), or
update only the batch's columns (``merge_columns``). Batch keys must be unique; see ``dedupe``.

Keys are never broadcast here. Spark would estimate their size from the files, where sorted keys
compress to a hundredth of the memory they need on the driver.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct().hint("merge")


def filter_existing_rows(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key already exists in ``stored``."""
    return batch.join(_distinct_keys(stored, keys), list(keys), "left_semi")


def filter_new_rows(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key does not exist in ``stored``.

    Stored keys are deduplicated first, so a hot key cannot skew the join.
    """
    return batch.join(_distinct_keys(stored, keys), list(keys), "left_anti")


def _join_stored(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    batch_keys = batch.select(*[F.col(key).alias(f"_new_{key}") for key in keys])
    join_condition = [F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in keys]
    return stored.join(batch_keys.hint("merge"), join_condition, how)


def get_replaced_rows(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that upserting the batch would replace."""
    return _join_stored(stored, batch, keys, "left_semi")


def upsert_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matching stored rows in full and insert new ones. Key matching is null-safe."""
    return _join_stored(stored, batch, keys, "left_anti").union(
        batch.select(*stored.columns)
    )


def merge_columns(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update the batch's columns in matching rows, even with nulls, and insert new rows."""
    update_cols = [name for name in batch.columns if name not in keys]
    incoming = batch.select(*keys, F.struct(F.lit(True), *update_cols).alias("_new"))
    in_batch = F.col("_new").isNotNull()
    updates = {
        name: F.when(in_batch, F.col("_new")[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return (
        stored.join(incoming, list(keys), "full")
        .withColumns(updates)
        .select(*stored.columns)
    )
