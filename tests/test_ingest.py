"""Tests for incremental ingestion and failure recovery. The malformed payloads are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from stationlake import jobs
from stationlake.plans.ingest import history, scheduled_run
from stationlake.plans.ingest.landing import plan_backfill
from stationlake.storage.table import Table
from tests.support import (
    Stopped,
    make_response_body,
    list_data_files,
    create_df,
    make_observation,
    stop,
    read_lake_table,
    tuples,
    parse_utc,
    wall,
)

TEN = "2024-03-01 10:00:00"
ELEVEN = "2024-03-01 11:00:00"
LAST_YEAR = "2023-03-05 08:30:00"
STORED_READING = {
    "station_id": "S",
    "local_time": wall(TEN),
    "avg_temp": 1.0,
    "epoch": 10_000,
}


def make_response(body, status=200, file_name="f.json", **overrides):
    fetched_at = parse_utc("2024-03-12 10:00")
    row = {
        "station_id": "S",
        "alias": "roof",
        "file_name": file_name,
        "fetched_at": fetched_at,
    }
    return row | {"status": status, "body": body} | overrides


@pytest.fixture
def history_dir(tables):
    first_body = make_response_body(
        make_observation("S", TEN, 2),
        make_observation("S", ELEVEN, 3),
        make_observation("S", ELEVEN, 4),
    )
    second_body = make_response_body(
        make_observation("S", ELEVEN, 5), "offline", make_observation("s", TEN, 6)
    )
    responses = [
        make_response(first_body),
        make_response(second_body, file_name="g.json"),
        make_response(first_body[:40]),
    ]
    return tables(
        weather_raw=[STORED_READING],
        history_responses=responses,
        sale_entries=[{"units_sold": 1}],
    )


def test_landing_classifies_responses_and_is_idempotent(spark, tables, lake):
    valid_body = make_response_body(make_observation("S", TEN), None)
    responses = [
        make_response(make_response_body()),
        make_response(valid_body),
        make_response(valid_body),
        make_response(valid_body, alias="007/ x"),
    ]
    responses += [
        make_response(valid_body, status) for status in (204, 401, 403, 503, None)
    ]
    responses += [
        make_response(body)
        for body in (valid_body[:-2], "[]", "null", '{"observations": 5}')
    ]
    data_dir = tables(history_responses=responses)
    outcomes = [
        "empty",
        "saved",
        "skipped",
        "saved",
        "no_content",
        "unauthorized",
        "forbidden",
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "append", stop)
        jobs.history_land(spark, data_dir, lake_dir=lake.root)
    files = list_data_files(f"{lake.root}/landing")
    assert len({file.parent for file in files}) == 2

    retry_rows = tuples(jobs.history_land(spark, data_dir, lake_dir=lake.root))
    assert [row[1] for row in retry_rows] == outcomes + ["error"] * 6
    assert [row[2:] for row in retry_rows if row[2]] == [
        ("roof/f.json", 2),
        ("007/ x/f.json", 2),
    ]
    assert tuples(jobs.history_land(spark, data_dir, lake_dir=lake.root)) == retry_rows
    assert list_data_files(f"{lake.root}/landing") == files


@pytest.mark.parametrize(
    ("last", "chunks", "last_name"),
    [
        (date(2025, 6, 23), 12, ["S_20250530_20250623.json"]),
        (date(2024, 7, 24), 1, ["S_20240623_20240723.json"]),
        (date(2024, 6, 23), 0, []),
    ],
)
def test_no_backfill_chunk_starts_on_end_date(spark, last, chunks, last_name):
    plan_df = plan_backfill(
        create_df(spark, "station_id string", [("S",)]), date(2024, 6, 23), last
    )
    file_names = [name for (name,) in tuples(plan_df, "file_name")]
    assert (len(file_names), file_names[-1:]) == (chunks, last_name)


def test_history_load_is_idempotent_and_quarantines_invalid_records(
    spark, history_dir, lake
):
    inserted_df = jobs.history_load(spark, history_dir, lake_dir=lake.root)
    assert tuples(inserted_df, "station_id", "avg_temp") == [("S", 3), ("s", 6)]
    assert jobs.history_load(spark, history_dir, lake_dir=lake.root).isEmpty()
    assert tuples(read_lake_table(lake, "weather_raw"), "load_seq", "avg_temp") == [
        (1, 1),
        (3, 3),
        (7, 6),
    ]
    assert tuples(
        read_lake_table(lake, "history_quarantine"), "response_id", "position", "reason"
    ) == [
        (2, 1, "not_an_object"),
        (3, -1, "unreadable_file"),
    ]


def test_payload_files_are_loaded_in_path_order(spark, tables, tmp_path):
    temp_by_path = {"my roof/b.json": 2, "my roof/a.json": 1, "my roof/0.bak": 3}
    for path, temp in temp_by_path.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        payload = {"observations": [make_observation("S", TEN, temp)]}
        (tmp_path / path).write_text(json.dumps(payload, indent=2))
    inserted_df = jobs.history_load(spark, tables(), payload_dir=str(tmp_path))
    assert tuples(inserted_df, "avg_temp") == [(1,)]


def test_history_refresh_recovers_from_failure_before_rollups(
    spark, tables, history_dir, lake
):
    rows_before = tuples(jobs.history_refresh(spark, history_dir, lake_dir=lake.root))
    march_files = list_data_files(f"{lake.root}/weather_hourly.parquet")
    late_data_dir = tables(
        history_responses=[
            make_response(make_response_body(make_observation("S", LAST_YEAR, 9)))
        ]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(history, "refresh_rollups", stop)
        jobs.history_refresh(spark, late_data_dir, lake_dir=lake.root)

    rows_after = tuples(jobs.history_refresh(spark, late_data_dir, lake_dir=lake.root))
    assert [row[:4] for row in rows_after if row not in rows_before] == [
        ("day", "S", wall("2023-03-05"), 9),
        ("hour", "S", wall("2023-03-05 08:00"), 9),
    ]
    assert len(rows_after) == len(rows_before) + 2
    assert march_files <= list_data_files(f"{lake.root}/weather_hourly.parquet")


def test_delta_load_retry_after_failed_watermark_update_adds_no_duplicates(
    spark, tables, lake
):
    observations = [
        make_observation("S", TEN, epoch=epoch)
        for epoch in (9_099, 9_100, 10_000, 20_000, 20_000)
    ]
    observations.append(make_observation("new", "no time", epoch=5))
    data_dir = tables(
        weather_raw=[STORED_READING],
        history_responses=[make_response(make_response_body(*observations))],
    )
    assert tuples(jobs.incremental_delta_load(spark, data_dir)) == [
        ("S", 10_000, 4, 2, 20_000),
        ("new", None, 1, 1, 5),
    ]

    jobs.incremental_delta_load(
        spark, tables(weather_raw=[STORED_READING]), lake_dir=lake.root
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "upsert", stop)
        jobs.incremental_delta_load(spark, data_dir, lake_dir=lake.root)
    retry_df = jobs.incremental_delta_load(spark, data_dir, lake_dir=lake.root)
    assert tuples(retry_df, "inserted_rows") == [(0,), (0,)]
    assert tuples(read_lake_table(lake, "weather_raw"), "epoch") == [
        (5,),
        (9_100,),
        (10_000,),
        (20_000,),
    ]
    assert tuples(read_lake_table(lake, "load_marks"), "station_id", "mark") == [
        ("S", 20_000),
        ("new", 5),
    ]


def test_audit_attributes_row_to_earliest_run(spark, tables):
    valid_body = make_response_body(make_observation("S", TEN), None)
    responses = [
        make_response(valid_body, fetched_at=parse_utc("2024-03-12 03:00")),
        make_response(None, 204, fetched_at=parse_utc("2024-03-12 04:00")),
        make_response(valid_body, fetched_at=parse_utc("2024-03-12 02:59:59")),
        make_response("{", fetched_at=parse_utc("2024-03-12 00:00")),
        make_response(None, None, fetched_at=parse_utc("2024-03-12 06:00")),
    ]
    assert tuples(jobs.load_run_audit(spark, tables(history_responses=responses))) == [
        (parse_utc("2024-03-12 00:00"), 2, 1, 2, 1, 1, 0, "partial"),
        (parse_utc("2024-03-12 03:00"), 2, 0, 2, 1, 0, 1, "ok"),
        (parse_utc("2024-03-12 06:00"), 1, 1, 0, 0, 0, 0, "failed"),
    ]


def test_day_poll_loads_deduplicate_by_timestamp(spark, tables, lake):
    without_imperial = {"stationID": "S", "obsTimeLocal": ELEVEN}
    first_body = make_response_body(
        without_imperial | {"obsTimeLocal": TEN, "imperial": None}, without_imperial
    )
    second_body = make_response_body(
        make_observation("S", TEN, 7), make_observation("S", ELEVEN, 8)
    )
    polls = [
        make_response(body, endpoint="day")
        for body in ("<html>", first_body, second_body)
    ]
    data_dir = tables(live_responses=polls)
    for _ in range(2):
        by_alias_df = jobs.five_minute_load(spark, data_dir, lake_dir=lake.root)
        assert tuples(by_alias_df, "station_id", "temp_avg") == [("roof", None)] * 2
        by_id_df = jobs.one_day_load(spark, data_dir, lake_dir=lake.root)
        assert tuples(by_id_df, "local_time", "temp") == [
            (wall(TEN), 7),
            (wall(ELEVEN), None),
        ]
    quarantine_reasons = tuples(
        read_lake_table(lake, "weather_one_day_quarantine"), "reason"
    )
    assert quarantine_reasons == [("broken_imperial",), ("unreadable_file",)]


@pytest.mark.parametrize("from_folder", [False, True])
def test_recent_files_are_filtered_by_folder_and_date(
    spark, tables, lake, tmp_path, from_folder
):
    content = json.dumps(
        [{"obsTimeLocal": TEN, "imperial.temp": 4}, {"humidity": "--"}, 3]
    )
    paths = [
        "a/20240312.json",
        "a/20240309.json",
        "a/20240311.json.tmp",
        "b/20240312.json",
    ]
    files = dict.fromkeys(paths, content) | {
        "a/20240311.json": "[{",
        "a/20240310.json": "{}",
    }
    rows = [{"file_path": path, "content": text} for path, text in files.items()]
    for path, text in files.items():
        Path(tmp_path, "files", path).parent.mkdir(parents=True, exist_ok=True)
        Path(tmp_path, "files", path).write_text(text)
    summaries_df = jobs.recent_files_load(
        spark,
        tables(day_files=[] if from_folder else rows),
        files_dir=str(tmp_path / "files") if from_folder else None,
        stations=["a"],
        lake_dir=lake.root,
    )
    assert tuples(
        summaries_df, "file_path", "bucket", "temp_mean", "precip_rate_sum"
    ) == [
        ("a/20240312.json", "2024-03-01", 4, 0),
        ("a/20240312.json", TEN, 4, 0),
    ]
    assert read_lake_table(lake, "recent_readings").count() == 2
    quarantined_files = tuples(
        read_lake_table(lake, "day_file_quarantine"), "file_path"
    )
    assert quarantined_files == [("a/20240310.json",), ("a/20240311.json",)]


def test_scheduled_runs_recover_from_step_failure_and_are_incremental(
    spark, tables, history_dir, lake
):
    def run_steps(data_dir):
        steps = tuples(jobs.scheduled_run_all(spark, data_dir, lake_dir=lake.root))
        return [
            row_count if status == "ok" else status for _, _, status, row_count in steps
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scheduled_run, "daily_rollup", stop)
        assert run_steps(history_dir) == [2, 2, 0, "failed", 3, 1]
    failures_df = read_lake_table(lake, "run_log").filter(
        "error is not null and started_at <= finished_at"
    )
    assert tuples(failures_df, "step", "error") == [("daily", "Stopped: ")]
    assert run_steps(history_dir) == [0, 0, 0, 2, 0, 0]

    late_response = make_response(
        make_response_body(make_observation("S", LAST_YEAR)),
        file_name="late.json",
        response_id=9,
    )
    new_data_dir = tables(history_responses=[late_response], sale_entries=[{}, {}])
    assert run_steps(new_data_dir) == [1, 1, 0, 1, 1, 1]
