"""Integration tests for multiple jobs, successive loads and failures in one persistent lake."""

import json
from datetime import date
from decimal import Decimal

import pytest

from stationlake import jobs
from stationlake.operators.joins import BROADCAST_LIMIT_CONF, DEFAULT_BROADCAST_LIMIT
from stationlake.plans.dashboard import response_cache
from stationlake.plans.upkeep import maintenance
from stationlake.schemas import EQUIPMENT_SALES
from stationlake.storage.lake import PARTITION_SETTING
from stationlake.storage.table import Table
from stationlake.streaming import dashboard
from tests.support import (
    Stopped,
    make_history_response,
    make_observation,
    make_reading,
    collect_dicts,
    stop,
    read_lake_table,
    tuples,
    parse_utc,
    wall,
)

NINE, TEN, ELEVEN = (f"2024-03-12 {hour:02}:00:00" for hour in (9, 10, 11))
LAST_YEAR = "2023-03-05 08:00:00"


@pytest.mark.parametrize(
    ("period", "limit"), [("day", -1), ("month", DEFAULT_BROADCAST_LIMIT), ("year", -1)]
)
def test_successive_loads_are_independent_of_partitioning_and_join_strategy(
    spark, tables, tmp_path, configure, period, limit
):
    configure(PARTITION_SETTING, period)
    configure(BROADCAST_LIMIT_CONF, str(limit))
    first_day = parse_utc("2024-03-01")
    second_day = parse_utc("2024-03-02")

    def make_buoy_reading(feed, time):
        return {"station_id": "1", "feed": feed, "time_utc": time}

    first_data_dir = tables(
        weather_raw=[make_reading("S", TEN, 1.0), make_reading("T", TEN, 2.0)],
        buoy_readings=[
            make_buoy_reading("stdmet", first_day),
            make_buoy_reading("cwind", first_day),
        ],
    )
    second_data_dir = tables(
        history_responses=[make_history_response(make_observation("S", ELEVEN, 3))],
        buoy_readings=[make_buoy_reading("cwind", second_day)],
    )
    jobs.history_refresh(spark, first_data_dir, lake_dir=str(tmp_path))
    steps_df = jobs.scheduled_run_all(spark, second_data_dir, lake_dir=str(tmp_path))
    assert [row[-1] for row in tuples(steps_df)] == [1, 1, 0, 1, 2, 0]
    for data_dir, outcomes in (
        (first_data_dir, ["updated"]),
        (second_data_dir, ["kept", "inserted"]),
    ):
        merged_df = jobs.buoy_column_merge(spark, data_dir, lake_dir=str(tmp_path))
        assert [row[-1] for row in tuples(merged_df)] == outcomes


@pytest.mark.parametrize(
    "order",
    [
        ("hourly_schema_migration", "history_refresh"),
        ("history_refresh", "hourly_rollup_upsert", "hourly_schema_migration"),
        ("incremental_delta_load", "hourly_schema_migration", "history_load"),
    ],
)
def test_loads_and_schema_migration_can_run_in_any_order(spark, tables, lake, order):
    data_dir = tables(
        weather_raw=[
            make_reading("S", TEN, 60.0, epoch=1000),
            make_reading("T", TEN, 5.0, epoch=1000),
        ],
        stored_hourly=[
            {"station_id": "T", "hour": hour, "temp_avg": 1.0} for hour in (NINE, TEN)
        ],
        history_responses=[
            make_history_response(
                make_observation("S", "2024-03-12 10:30:00", 70, epoch=2800)
            )
        ],
    )
    for job_name in order:
        getattr(jobs, job_name)(spark, data_dir, lake_dir=lake.root)
    hourly_df = jobs.history_refresh(spark, data_dir, lake_dir=lake.root).filter(
        "grain = 'hour'"
    )
    assert tuples(hourly_df, "station_id", "temp_avg") == [("S", 65), ("T", 5)]
    assert tuples(read_lake_table(lake, "weather_hourly"), "temp_avg") == [
        (1,),
        (5,),
        (65,),
    ]


def test_watermarks_reflect_rows_loaded_by_other_jobs(spark, tables, lake):
    jobs.incremental_delta_load(
        spark,
        tables(weather_raw=[make_reading("S", TEN, epoch=1000)]),
        lake_dir=lake.root,
    )
    new_data_dir = tables(
        history_responses=[
            make_history_response(make_observation("S", ELEVEN, epoch=900_000))
        ]
    )
    jobs.history_load(spark, new_data_dir, lake_dir=lake.root)
    report_df = jobs.incremental_delta_load(spark, tables(), lake_dir=lake.root)
    assert tuples(report_df) == [("S", 900_000, 0, 0, 900_000)]


def test_backfill_rerun_processes_new_rows(spark, tables, lake):
    for count in (1, 3, 3):
        data_dir = tables(weather_raw=[make_reading("S", TEN)] * count)
        assert (
            jobs.raw_time_backfill(spark, data_dir, lake_dir=lake.root).count() == count
        )


@pytest.mark.parametrize("after_writing", [False, True])
def test_run_killed_during_sales_append_logs_start_and_does_not_duplicate_orders(
    spark, tables, lake, after_writing
):
    entries = [{"units_sold": units, "unit_price": Decimal(1)} for units in (1, 2, 3)]
    original_append = Table.append

    def exit_on_sales_append(table, df):
        if table.spec is not EQUIPMENT_SALES:
            return original_append(table, df)
        raise SystemExit(after_writing and original_append(table, df))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Table, "append", exit_on_sales_append)
        jobs.scheduled_run_all(
            spark, tables(sale_entries=entries[:2]), lake_dir=lake.root
        )
    assert tuples(
        read_lake_table(lake, "run_log").filter("step = 'sales'"), "status"
    ) == [("started",)]
    jobs.scheduled_run_all(spark, tables(sale_entries=entries), lake_dir=lake.root)
    assert tuples(
        read_lake_table(lake, "equipment_sales"), "order_id", "units_sold"
    ) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_stream_replay_processes_new_rows_and_rejects_changed_history(
    spark, tables, lake
):
    sale = {"sale_date": date(2024, 3, 1)}
    for count in (3, 6):
        totals_df = jobs.stream_sales_totals(
            spark, tables(equipment_sales=[sale] * count), lake_dir=lake.root
        )
        assert tuples(totals_df, "transactions") == [(count,)]
    backdated_data_dir = tables(equipment_sales=[*[sale] * 6, sale | {"order_id": 2}])
    with pytest.raises(ValueError, match="has changed up to order_id 6"):
        jobs.stream_sales_totals(spark, backdated_data_dir, lake_dir=lake.root)


def test_cache_matches_summaries_after_history_load_and_as_time_advances(
    spark, tables, lake
):
    initial_data_dir = tables(
        weather_raw=[
            make_reading("S", TEN, 50.0, uv_max=3.0),
            make_reading("T", LAST_YEAR, 9.0),
        ]
    )
    jobs.response_cache_refresh(spark, initial_data_dir, lake_dir=lake.root)
    jobs.history_load(
        spark,
        tables(
            history_responses=[make_history_response(make_observation("S", ELEVEN, 30))]
        ),
        lake_dir=lake.root,
    )
    for as_of, daily_mean in (
        (wall("2024-03-12 20:00"), 40),
        (wall("2024-03-13 10:30"), 30),
    ):
        response_cache.refresh_cache(lake, as_of)
        cached = tuples(
            read_lake_table(lake, "response_cache").filter("endpoint = 'summary'"),
            "station_id",
            "period",
            "body",
        )
        cached = {
            (station, period): json.loads(body) for station, period, body in cached
        }
        summaries = collect_dicts(jobs.period_summary(spark, lake.root, as_of=as_of))
        assert cached == {
            (row.pop("station_id"), row.pop("period")): row for row in summaries
        }
        assert (cached["S", "1d"]["temp_avg"], cached["S", "all"]["uv_max"]) == (
            daily_mean,
            3,
        )


def test_cache_views_change_only_when_their_time_window_shifts():
    def get_changed_views(as_of):
        initial_views = response_cache.get_cache_views(wall("2024-03-12 10:10"))
        return {
            view[:2]
            for view in response_cache.get_cache_views(wall(as_of))
            if view not in initial_views
        }

    assert get_changed_views("2024-03-12 11:00") == set()
    assert get_changed_views("2024-03-13 00:01") - get_changed_views(
        "2024-03-12 11:01"
    ) == {
        ("chart", "30d"),
        ("chart", "ytd"),
    }
    assert get_changed_views("2025-01-01") - get_changed_views("2024-03-13 00:01") == {
        ("summary", "ytd")
    }


def test_streaming_dashboard_refresh_recovers_from_failure(spark, tables, lake):
    responses = [
        make_history_response(make_observation("S", time, temp))
        for time, temp in ((NINE, 10), (TEN, 99), (ELEVEN, 60))
    ]

    def run_stream(response_count):
        data_dir = tables(
            weather_raw=[make_reading("S", TEN, 20.0)],
            history_responses=responses[:response_count],
        )
        return jobs.stream_dashboard_refresh(spark, data_dir, lake_dir=lake.root)

    def get_daily_mean():
        return tuples(
            jobs.period_summary(spark, lake.root, source="rollups", periods=["1d"]),
            "temp_avg",
        )

    run_stream(1)
    assert get_daily_mean() == [(15,)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped"
    ):
        patch.setattr(dashboard, "refresh_rollups", stop)
        run_stream(3)
    assert set(tuples(run_stream(3), "hours", "last_hour", "temp_avg")) == {
        (3, wall(ELEVEN), 30)
    }
    assert (
        get_daily_mean()
        == tuples(read_lake_table(lake, "weather_daily"), "temp_avg")
        == [(30,)]
    )
    assert read_lake_table(lake, "weather_raw").count() == 3


def test_maintenance_updates_lake_in_place_and_recovers_from_failure(
    spark, tables, lake
):
    raw_rows = [
        make_reading("S", TEN, 10.0),
        make_reading("S", TEN, 30.0),
        make_reading(None, TEN),
        make_reading("gone", LAST_YEAR),
        make_reading("gone", None),
    ]
    data_dir = tables(weather_raw=raw_rows, history_responses=[])
    jobs.history_refresh(spark, data_dir, lake_dir=lake.root)
    with pytest.raises(ValueError, match="name the station"):
        jobs.lake_upkeep_run(spark, data_dir, lake_dir=lake.root)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(maintenance, "refresh_rollups", stop)
        jobs.lake_upkeep_run(spark, data_dir, station_id="gone", lake_dir=lake.root)

    report_df = jobs.lake_upkeep_run(
        spark, data_dir, station_id="gone", lake_dir=lake.root
    )
    assert tuples(report_df) == [
        ("stored_daily", "S", 1, 1, wall("2024-03-12"), 10, 0),
        ("stored_hourly", "S", 1, 1, wall(TEN), 10, 0),
        ("weather_raw", "S", 1, 1, wall(TEN), 10, 0),
    ]
    assert tuples(read_lake_table(lake, "weather_raw"), "hour", "day") == [
        (wall(TEN), date(2024, 3, 12))
    ]
    assert tuples(read_lake_table(lake, "raw_without_key"), "load_seq") == [(3,)]
    all_files_df = spark.read.schema("station_id string").parquet(
        lake.root, recursiveFileLookup=True
    )
    assert ("gone",) not in tuples(all_files_df)

    new_data_dir = tables(
        history_responses=[make_history_response(make_observation("S", ELEVEN, 20))]
    )
    daily_df = jobs.history_refresh(spark, new_data_dir, lake_dir=lake.root).filter(
        "grain = 'day'"
    )
    assert tuples(daily_df, "temp_avg") == [(15,)]
