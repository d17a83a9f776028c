"""Compare jobs with their DuckDB queries on sample data with synthetic edge cases injected.

The data includes very large and negative IDs, empty and special-character strings, timestamps
decades out of range, and coordinates on a pole and the antimeridian. A third of the raw readings
are duplicates of a single row.
"""

import random
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from stationlake import jobs, schemas
from stationlake.crosscheck import duckdb_sql
from tests.support import (
    INPUT_TABLES,
    assert_same_table,
    run_duckdb_query,
    sample_dir,
    parse_utc,
    wall,
)
from tests.test_results_match_sql import JOBS_WITH_SQL

EDGE_CASE_TIMES = ["1969-12-31 23:59:59.5", "2031-01-01", "2024-03-10 02:30:00.25"]
EDGE_CASES_BY_TYPE = {
    "double": [None, float("nan"), -0.0, 0.0, -5.0, 720.0],
    "timestamp": [parse_utc(time) for time in EDGE_CASE_TIMES],
    "timestamp_ntz": [None, *map(wall, EDGE_CASE_TIMES)],
    "date": [None, date(1900, 1, 1)],
    schemas.MONEY_TYPE: [None, Decimal("-0.05")],
}
EDGE_CASE_NAMES = ["", " ", "a/b=c%20*[x]", "é😀", "O'x\"", "_hidden"]
EDGE_CASES_BY_COLUMN = {
    **dict.fromkeys(
        ["station_id", "alias", "sales_rep", "region", "code"], EDGE_CASE_NAMES
    ),
    "epoch": [None, 0, -86_401, 4_000_000_000],
    "tz": ["UTC", "Asia/Kolkata", "utc", "+01:00", ""],
    "feed": ["ocean", "STDMET"],
    "location": [
        (90.0, 0.0),
        (90.0, 77.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (float("nan"), 0.0),
    ],
}


def make_rows_with_edge_cases(spec, rng):
    rows = pq.read_table(f"{sample_dir('sf0.001')}/{spec.name}.parquet").to_pylist()
    if spec is schemas.WEATHER_RAW:
        latest_row = max(rows, key=lambda row: row["load_seq"])
        rows += [
            latest_row | {"load_seq": latest_row["load_seq"] + n}
            for n in range(1, len(rows) // 2)
        ]
    first_column = next(iter(spec.columns))
    for row in rows:
        for column, data_type in spec.columns.items():
            edge_cases = EDGE_CASES_BY_COLUMN.get(column) or EDGE_CASES_BY_TYPE.get(
                data_type
            )
            must_stay_unique = spec.name.startswith("stored_") and column in spec.key
            if edge_cases and not must_stay_unique and rng.random() < 0.08:
                row[column] = rng.choice(edge_cases)
        if isinstance(row.get("location"), dict):
            row["location"] = tuple(row["location"].values())
        if isinstance(row[first_column], int):
            row[first_column] = (row[first_column] - 30) * (10**13 + 37)
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def data_dir(tables):
    rng = random.Random(1)
    return tables(
        **{spec.name: make_rows_with_edge_cases(spec, rng) for spec in INPUT_TABLES}
    )


@pytest.fixture(scope="module")
def results(spark, data_dir, start_jobs):
    return start_jobs(lambda name: getattr(jobs, name)(spark, data_dir).toArrow())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_sql(results, data_dir, name):
    expected = run_duckdb_query(duckdb_sql(getattr(jobs, name)), data_dir)
    assert_same_table(results[name].result(), expected)
