"""Helpers for building small input tables and for comparing results."""

import io
import json
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake import schemas
from stationlake.storage.lake import Lake

INPUT_TABLES = (
    schemas.WEATHER_RAW,
    schemas.STORED_HOURLY,
    schemas.STORED_DAILY,
    schemas.HISTORY_RESPONSES,
    schemas.LIVE_RESPONSES,
    schemas.DAY_FILES,
    schemas.BUOY_READINGS,
    schemas.BUOY_FILES,
    schemas.BUOY_ARCHIVE,
    schemas.AIRPORT_REPORTS,
    schemas.AIRPORT_ARCHIVE,
    schemas.STATION_REGISTRY,
    schemas.STATION_UPDATES,
    schemas.EQUIPMENT_SALES,
    schemas.SALE_ENTRIES,
)

Row = Mapping[str, Any]


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def wall(text: str) -> datetime:
    return datetime.fromisoformat(text)


def parse_utc(text: str) -> datetime:
    return wall(text).replace(tzinfo=UTC)


def to_epoch(text: str) -> int:
    return int(parse_utc(text).timestamp())


def make_response_body(*observations: Any) -> str:
    return json.dumps({"observations": observations})


def make_observation(
    station: str, local_time: str, temp: Any = None, **fields: Any
) -> dict:
    imperial = {"tempAvg": temp, "temp": temp}
    return {
        "stationID": station,
        "obsTimeLocal": local_time,
        "imperial": imperial,
        **fields,
    }


def make_history_response(*observations: Any) -> dict:
    """Build a history response row containing the given observations."""
    return {
        "alias": "a",
        "file_name": "f",
        "status": 200,
        "body": make_response_body(*observations),
    }


def make_reading(
    station: str | None, time: str | None, temp: Any = None, **fields: Any
) -> dict:
    return {
        "station_id": station,
        "local_time": time and wall(time),
        "avg_temp": temp,
        **fields,
    }


def _to_arrow_table(ddl: str, rows: Iterable[Row]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(ddl).names
    table = _to_arrow_table(
        ddl, [dict(zip(column_names, row, strict=True)) for row in rows]
    )
    return spark.createDataFrame(table, ddl)


def write_rows(path: Path, spec: schemas.TableSpec, rows: Iterable[Row]) -> None:
    """Write rows to a Parquet file. A leading bigint ID defaults to the 1-based row number."""
    first_column, first_type = next(iter(spec.columns.items()))
    if first_type == "bigint":
        rows = [
            {first_column: row_number, **row}
            for row_number, row in enumerate(rows, start=1)
        ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(spec.ddl, rows), path)


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def _sort_key(value: Any) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, dict) and isinstance(other, dict):
        return one.keys() == other.keys() and _values_match(
            list(one.values()), list(other.values())
        )
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, tolerating floating-point error in sums."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"expected {expected.column_names}"
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"found {actual_field}, expected {expected_field}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in INPUT_TABLES:
            path = Path(data_dir, f"{spec.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(spec.name)
        return connection.sql(sql).to_arrow_table()


def list_report_files(lake: Lake, name: str, extension: str) -> list[Path]:
    return sorted(Path(lake.root, "reports", name).rglob(f"part-*.{extension}"))


def read_json_report(lake: Lake, name: str) -> list[dict]:
    files = list_report_files(lake, name, "json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def read_lake_table(lake: Lake, table_name: str) -> DataFrame:
    """Read a lake table directly with Spark's Parquet reader."""
    return lake.spark.read.parquet(f"{lake.root}/{table_name}.parquet")


def read_parquet_report(lake: Lake, name: str) -> DataFrame:
    return lake.spark.read.parquet(f"{lake.root}/reports/{name}")


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def get_physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_: Any, **__: Any) -> None:
    raise Stopped
