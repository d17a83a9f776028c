"""Column-level transformations: schema enforcement, schema migration and unit conversion."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.times import floor_hour, timestamp_lit
from stationlake.functions.units import convert
from stationlake.schemas import TableSpec

INGESTED_AT = "ingested_at"


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, because Spark aggregates do not skip NaN."""
    return rows.selectExpr(
        *[
            f"nanvl(`{name}`, null) as `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in rows.dtypes
        ]
    )


def conform_to_table(batch: DataFrame, target: TableSpec, as_of: datetime) -> DataFrame:
    """Select the columns in the target schema and cast them to its types; failed casts are null.

    If the target has ``ingested_at`` and the batch does not, it is set to ``as_of``.
    """
    batch_columns = {name.lower(): name for name in batch.columns}
    columns = [
        batch[f"`{batch_columns[name]}`"].try_cast(dtype).alias(name)
        for name, dtype in target.columns.items()
        if name in batch_columns
    ]
    if not columns:
        raise ValueError(
            f"the batch shares no column with {target.name}: {batch.columns}"
        )
    if INGESTED_AT in target.columns and INGESTED_AT not in batch_columns:
        columns.append(timestamp_lit(as_of).alias(INGESTED_AT))
    return replace_nan_with_null(batch.select(*columns))


def add_missing_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add each missing column as a typed null column."""
    missing = {name: dtype for name, dtype in types.items() if name not in rows.columns}
    return rows.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def drop_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    return rows.drop(*names)


def cast_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns strictly: a single non-null value that cannot be cast fails the job."""
    casts = {}
    for name, dtype in types.items():
        value = F.col(name)
        error_message = F.concat(
            F.lit(f"cannot read {name} as {dtype}: "), value.cast("string")
        )
        casts[name] = F.when(
            value.isNotNull(),
            F.coalesce(value.try_cast(dtype), F.raise_error(error_message)),
        )
    return rows.withColumns(casts)


def backfill_time_columns(rows: DataFrame, grain: str) -> DataFrame:
    """Backfill the derived time columns of a ``raw``, ``hourly`` or ``daily`` table.

    Missing columns are added and nulls are filled; existing values are preserved.
    """
    derivations = {
        "raw": {"hour": floor_hour("local_time"), "day": F.to_date("local_time")},
        "hourly": {"local_time": F.col("hour"), "day": F.to_date("hour")},
        "daily": {
            "local_time": F.col("date").cast("timestamp_ntz"),
            "day": F.col("date"),
        },
    }
    if grain not in derivations:
        raise ValueError(
            f"unknown grain {grain!r}; choose from {', '.join(derivations)}"
        )
    return rows.withColumns(
        {
            name: F.coalesce(F.col(name), derived) if name in rows.columns else derived
            for name, derived in derivations[grain].items()
        }
    )


def convert_units(rows: DataFrame, units: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Convert columns between units; ``units`` maps each column to its source and target unit."""
    return rows.withColumns(
        {name: convert(F.col(name), *pair) for name, pair in units.items()}
    )
