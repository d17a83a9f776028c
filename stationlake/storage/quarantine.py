"""Quarantine rows rejected during a load so they can be inspected, fixed and reloaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.schemas import TableSpec
from stationlake.storage.lake import Lake


def accepted(rows: DataFrame) -> DataFrame:
    """Return the parsed rows that have no rejection ``reason``."""
    return rows.filter(F.isnull("reason")).drop("reason", "evidence")


def quarantine_rows(
    lake: Lake, table_name: str, rows: DataFrame, key_cols: Sequence[str]
) -> int:
    """Insert the key, ``reason`` and ``evidence`` of rejected rows, deduplicated by key."""
    rejected_df = rows.filter(F.isnotnull("reason")).select(
        *key_cols, "reason", "evidence"
    )
    spec = TableSpec(table_name, dict(rejected_df.dtypes), key=tuple(key_cols))
    return lake.table(spec).insert_absent(rejected_df.dropDuplicates(list(key_cols)))
