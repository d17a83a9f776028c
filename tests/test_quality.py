import bisect
import random
from datetime import date, timedelta

import pytest

from stationlake import jobs
from tests.support import (
    to_epoch,
    read_parquet_report,
    collect_dicts,
    tuples,
    parse_utc,
    wall,
)


def test_every_input_row_is_valid_or_quarantined(spark, tables, lake):
    valid_row = {"station_id": "S", "local_time": wall("2024-03-02"), "avg_temp": 140.0}
    rows = [
        valid_row,
        valid_row | {"local_time": None, "avg_temp": float("nan")},
        valid_row | {"local_time": wall("2024-03-01")},
        valid_row,
        valid_row | {"station_id": "s", "avg_humidity": 0.0},
    ]
    data_dir = tables(
        weather_raw=rows, station_registry=[{"station_key": "pws:S", "kind": "pws"}]
    )
    violations_df = jobs.raw_validation_quarantine(spark, data_dir, lake_dir=lake.root)
    assert tuples(violations_df, "load_seq", "rule", "quarantined") == [
        (2, "missing_key", True),
        (2, "no_values", True),
        (3, "out_of_order", False),
        (4, "duplicate", True),
        (5, "out_of_bounds", True),
        (5, "unknown_station", True),
    ]
    assert tuples(
        read_parquet_report(lake, "raw_validated"), "load_seq", "verdict", "reasons"
    ) == [
        (1, "valid", None),
        (2, "quarantined", ["missing_key", "no_values"]),
        (3, "valid", None),
        (4, "quarantined", ["duplicate"]),
        (5, "quarantined", ["unknown_station", "out_of_bounds"]),
    ]


def test_cleaning_is_idempotent_and_reports_counts_per_run(spark, tables, lake):
    record = {
        "station_id": "007",
        "feed": "stdmet",
        "time_utc": parse_utc("2024-03-01"),
        "atmp": "5",
    }
    rows = [record | {"wspd": "1"}, record | {"wspd": "95"}, record | {"wspd": "MM"}]
    data_dir = tables(buoy_readings=[*rows, rows[0] | {"time_utc": None}])
    for _ in range(2):
        cleaned_df = jobs.clean_observations(spark, data_dir, lake_dir=lake.root)
        assert tuples(cleaned_df, "wind_mps", "pressure_hpa", "clamped") == [
            (90, None, True)
        ]
    counts_df = read_parquet_report(lake, "cleaning_counts").drop("run")
    assert tuples(counts_df) == [("BUOY", 4, 2, 1, 1)] * 2


def test_repeated_dst_hour_counts_as_collision_not_clock_error(spark, tables):
    base_row = {
        "station_id": "S",
        "local_time": wall("2023-11-05 01:30"),
        "tz": "America/New_York",
    }
    edt_epoch = to_epoch("2023-11-05 05:30")
    est_epoch = to_epoch("2023-11-05 06:30")
    rows = [
        base_row | {"epoch": epoch}
        for epoch in (edt_epoch, est_epoch, est_epoch + 7, None)
    ]
    rows += [
        base_row | {"epoch": est_epoch, "tz": tz}
        for tz in ("EST", "PST", "-05:00", "utc", None)
    ]
    audit_df = jobs.clock_audit(spark, tables(weather_raw=rows))
    assert tuples(audit_df) == [("S", date(2023, 11, 5), 9, 5, 1, 7, 1)]


def test_approx_percentiles_are_within_rank_error_bound(spark, tables):
    rng = random.Random(1)
    groups = {
        "hot": sorted(rng.expovariate(1) for _ in range(60_000)),
        "tiny": [1.0, 2.0, 3.0],
    }
    rows = [
        {"station_id": station, "avg_temp": v}
        for station in groups
        for v in groups[station]
    ]
    rows += [{"station_id": "hot", "avg_temp": float("nan")}, {"avg_temp": 1.0}]
    rng.shuffle(rows)
    result_rows = collect_dicts(
        jobs.approx_station_percentiles(spark, tables(weather_raw=rows))
    )
    assert len(result_rows) == 2
    for row in result_rows:
        values = groups[row["station_id"]]
        assert (row["measure"], row["readings"]) == ("avg_temp", len(values))
        for column, quantile in {
            "p05": 0.05,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            rank = bisect.bisect_right(values, row[column])
            assert values[rank - 1] == row[column]
            assert abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1


def test_coverage_estimates_are_within_tolerance_and_ignore_duplicates(spark, tables):
    rng = random.Random(2)
    rows = [
        {
            "station_id": f"S{rng.randrange(9000)}",
            "local_time": wall("2024-02-28")
            + timedelta(minutes=rng.randrange(3 * 1440)),
        }
        for _ in range(40_000)
    ]
    coverage_df = jobs.approx_network_coverage(spark, tables(weather_raw=rows))
    with_duplicates_df = jobs.approx_network_coverage(
        spark, tables(weather_raw=rows[::-1] + rows)
    )
    assert tuples(coverage_df.drop("readings")) == tuples(
        with_duplicates_df.drop("readings")
    )
    assert coverage_df.count() == 5
    for grain, start, readings, stations, station_hours in tuples(coverage_df):
        period_prefix = start.isoformat()[: 10 if grain == "day" else 7]
        pairs = [
            (row["station_id"], row["local_time"].isoformat()[:13]) for row in rows
        ]
        period_pairs = [pair for pair in pairs if pair[1].startswith(period_prefix)]
        assert readings == len(period_pairs)
        assert stations == pytest.approx(
            len({station for station, _ in period_pairs}), rel=0.05
        )
        assert station_hours == pytest.approx(len(set(period_pairs)), rel=0.05)
