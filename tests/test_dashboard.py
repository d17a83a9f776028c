import json

import pytest

from stationlake import jobs
from stationlake.operators.rollups import DAILY_MEASURES, HOURLY_MEASURES
from tests.support import (
    assert_same_rows,
    make_response_body,
    read_json_report,
    make_observation,
    get_physical_plan,
    collect_dicts,
    sample_dir,
    tuples,
    parse_utc,
    wall,
)


def make_reading(time, temp=None, station="S", **measures):
    return {
        "station_id": station,
        "local_time": wall(time),
        "avg_temp": temp,
        **measures,
    }


def make_poll_response(station, body, status=200, at="2024-03-12 19:00"):
    row = {
        "endpoint": "current",
        "station_id": station,
        "alias": "a",
        "fetched_at": parse_utc(at),
    }
    return row | {"status": status, "body": body}


def test_summary_averages_hourly_means_and_daily_series_averages_readings(
    spark, tables
):
    rows = [make_reading(f"2024-03-01 10:{minute}0", 10.0) for minute in range(3)]
    rows += [
        make_reading("2024-03-01 11:00", 30.0),
        make_reading("2024-03-01 11:10", float("nan")),
    ]
    data_dir = tables(weather_raw=rows)
    summary_df = jobs.period_summary(spark, data_dir, periods=["1d", "30d", "whenever"])
    assert tuples(summary_df, "period", "temp_avg", "precip_total") == [
        ("1d", None, 0),
        ("30d", 20, 0),
        ("whenever", 20, 0),
    ]
    assert tuples(jobs.metric_series(spark, data_dir, periods=["30d"]), "value") == [
        (15,)
    ]


def test_ytd_is_the_calendar_year_in_summaries_and_365_days_in_charts(spark, tables):
    rows = [
        make_reading("2023-12-31", 1.0),
        make_reading("2024-01-01", 2.0),
        make_reading("2025-01-01", 4.0),
    ]
    data_dir = tables(weather_raw=[*rows, make_reading("2024-01-01", 8.0, "other")])
    options = {"stations": ["S"], "periods": ["ytd"]}
    assert tuples(jobs.period_summary(spark, data_dir, **options), "temp_avg") == [(2,)]
    series_df = jobs.metric_series(spark, data_dir, **options)
    assert tuples(series_df, "position", "value") == [(1, 1), (2, 2), (3, 4)]


@pytest.mark.parametrize(
    ("period", "metric"),
    [("2d", "temp_avg"), ("1d", "uv_max"), ("30d", "temp_min"), ("7d", "day")],
)
def test_unknown_periods_and_metrics_are_rejected(spark, tables, period, metric):
    with pytest.raises(ValueError, match=f"{period}|{metric}"):
        jobs.metric_series(spark, tables(), periods=[period], metric=metric)


def test_metric_series_pushes_down_station_filter_and_prunes_columns(spark):
    plan = get_physical_plan(
        jobs.metric_series(spark, sample_dir("sf0.001"), stations=["A", "B"])
    )
    assert "In(station_id, [A,B])" in plan
    assert "struct<station_id:string,local_time:timestamp_ntz,avg_temp:double>" in plan


def test_charts_preserve_gaps_and_nulls(spark, tables, lake):
    rows = [
        make_reading(f"2024-03-12 0{hour}:00", None if hour == 2 else 1.0)
        for hour in (1, 2, 3)
    ]
    rows += [
        make_reading(f"2024-03-12 0{hour}:00", float(hour), "T") for hour in (1, 3, 4)
    ]
    data_dir = tables(weather_raw=[*rows, make_reading("2020-01-01", station="gone")])
    comparison_df = jobs.compare_stations(spark, data_dir)
    assert [row[1:] for row in tuples(comparison_df)] == [
        ("S", "T", None, 1, 1, None),
        ("S", "T", None, None, None, None),
        ("S", "T", None, 1, 3, None),
    ]
    jobs.packed_series(
        spark, data_dir, periods=["1d"], metric="temp_avg", lake_dir=lake.root
    )
    exported = {
        r["station_id"]: r["metric_values"]
        for r in read_json_report(lake, "packed_series")
    }
    assert exported == {"S": [1, None, 1], "T": [1, 3, 4], "gone": []}


def test_recent_rows_are_exported_newest_first_with_nulls(spark, tables, lake):
    times = [
        "2024-03-10 19:59",
        "2024-03-10 20:00",
        "2024-04-01 00:30",
        "2024-03-12 08:00",
    ]
    recent_df = jobs.recent_hourly_rows(
        spark,
        tables(weather_raw=[make_reading(time) for time in times]),
        lake_dir=lake.root,
    )
    exported = read_json_report(lake, "recent_hourly_rows")
    hours = [row["local_time"][:13] for row in exported]
    assert hours == ["2024-04-01T00", "2024-03-12T08", "2024-03-10T20"]
    assert list(exported[0]) == recent_df.columns and exported[0]["temp_avg"] is None


def test_last_hourly_rows_extends_lookback_to_reach_limit(spark, tables):
    rows = [
        make_reading("2031-01-01", station="fast clock"),
        *[make_reading("2024-03-01 10:00")] * 3,
    ]
    rows += [make_reading("2019-01-01", station=station) for station in "CBA"]
    latest_df = jobs.last_hourly_rows(spark, tables(weather_raw=rows), limit=4)
    assert tuples(latest_df, "position", "station_id") == list(
        enumerate(["fast clock", *"SAB"], 1)
    )


def test_expired_stations_count_as_zero_or_fall_back(spark, tables):
    poll_responses = [
        make_poll_response(
            "A", make_response_body(make_observation("A", "2024-03-12 11:00:00", 60.1))
        ),
        make_poll_response("A", None, 503, at="2024-03-12 18:00"),
        make_poll_response(
            "B", make_response_body(make_observation("B", "2024-03-12 11:00:00", 99))
        ),
        make_poll_response("B", None, 204),
        make_poll_response("C", make_response_body()),
    ]
    registry = [
        {"station_key": f"pws:{s}", "kind": "pws", "meta": {"state": "ZZ"}}
        for s in "AB"
    ]
    raw_rows = [make_reading("2024-03-01", temp, "B") for temp in (5.0, 6.0)]
    data_dir = tables(
        live_responses=poll_responses, station_registry=registry, weather_raw=raw_rows
    )
    assert tuples(jobs.current_composite(spark, data_dir)) == [
        ("ZZ", 2, 30.1, 0, 0, 0, None)
    ]
    current_df = jobs.current_with_fallback(spark, data_dir)
    assert tuples(current_df, "station_id", "expired", "fallback", "temp") == [
        ("A", False, False, 60.1),
        ("B", True, True, 5),
        ("C", True, False, None),
    ]


def test_load_refreshes_only_affected_cache_entries(spark, tables, lake):
    raw_rows = [
        make_reading("2024-03-12 10:00", 50.0),
        make_reading("2024-03-12 10:00", 60.0, "T"),
    ]
    history = [
        {
            "status": 200,
            "body": make_response_body(
                make_observation("S", "2024-01-15 10:00:00", 30)
            ),
        }
    ]
    data_dir = tables(weather_raw=raw_rows, history_responses=history)

    def refresh(**options):
        rows = collect_dicts(
            jobs.response_cache_refresh(spark, data_dir, lake_dir=lake.root, **options)
        )
        cache_entries = {tuple(row.values())[:4]: row for row in rows}
        refreshed_keys = {key for key, row in cache_entries.items() if row["renewed"]}
        return {
            key: json.loads(row["body"]) for key, row in cache_entries.items()
        }, refreshed_keys

    bodies, refreshed_keys = refresh()
    assert len(bodies) == 2 * (
        5 + 2 * len(HOURLY_MEASURES) + 2 * len(DAILY_MEASURES) + 3
    )
    assert {key[:3] for key in refreshed_keys} == {
        ("S", "summary", "ytd"),
        ("S", "summary", "all"),
        ("S", "chart", "ytd"),
        ("S", "table", "last100"),
    }
    assert bodies["S", "summary", "ytd", "all"]["temp_avg"] == 40
    assert bodies["S", "chart", "ytd", "temp_avg"] == {
        "timestamps": ["2024-01-15 00:00", "2024-03-12 00:00"],
        "values": [30, 50],
    }
    assert [row["temp_avg"] for row in bodies["T", "table", "24h", "all"]["rows"]] == [
        60
    ]
    assert refresh() == (bodies, set())
    later_bodies, _ = refresh(as_of=wall("2024-03-14"))
    assert later_bodies["T", "table", "24h", "all"] == {"rows": []}


def test_rollup_and_raw_sources_return_same_results(spark, lake):
    jobs.history_refresh(spark, sample_dir("sf0.001"), lake_dir=lake.root)
    for job in (
        jobs.period_summary,
        jobs.packed_series,
        jobs.network_mean_series,
        jobs.recent_hourly_rows,
        jobs.last_hourly_rows,
    ):
        result_dfs = [
            job(spark, lake.root, source=source) for source in ("raw", "rollups")
        ]
        assert_same_rows(*map(tuples, result_dfs))
