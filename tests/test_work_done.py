"""Test the shuffle, read and rewrite volume of jobs when broadcast joins are unavailable."""

from datetime import timedelta

from stationlake import jobs
from stationlake.schemas import WEATHER_RAW
from tests.event_log import EventLog
from tests.support import (
    make_history_response,
    list_data_files,
    to_epoch,
    make_observation,
    wall,
    write_rows,
)

START = "2023-01-01 00:00:00"
# Three stations report every six hours for a year.
FULL_YEAR_READINGS = [
    {
        "station_id": station,
        "local_time": wall(START) + timedelta(hours=hours),
        "epoch": to_epoch(START) + 3600 * hours,
    }
    for hours in range(0, 365 * 24, 6)
    for station in "STU"
]


def test_latest_observation_shuffles_few_rows_per_station(
    spark, tables, tmp_path, without_broadcasts
):
    with EventLog(spark, tmp_path) as log:
        assert (
            len(
                jobs.latest_observation(
                    spark, tables(weather_raw=FULL_YEAR_READINGS)
                ).collect()
            )
            == 3
        )
    assert log.task_total("Shuffle Write Metrics", "Shuffle Records Written") <= 6


def test_incremental_load_reads_and_writes_only_affected_partition(
    spark, tables, lake, tmp_path, without_broadcasts
):
    jobs.history_refresh(
        spark, tables(weather_raw=FULL_YEAR_READINGS), lake_dir=lake.root
    )
    files_before = list_data_files(lake.root)
    late_data_dir = tables(
        history_responses=[
            make_history_response(make_observation("S", "2023-06-15 01:00:00"))
        ]
    )
    with EventLog(spark, tmp_path) as log:
        jobs.history_refresh(spark, late_data_dir, lake_dir=lake.root)
    assert {file.parent.name for file in files_before ^ list_data_files(lake.root)} == {
        "part_month=202306"
    }
    # A single full scan of the raw or hourly table would exceed this limit.
    assert log.task_total("Input Metrics", "Records Read") < len(FULL_YEAR_READINGS)


def test_late_reading_rewrites_only_affected_alert_partition(
    spark, tables, lake, tmp_path
):
    def ingest_and_list_alert_files(file_name, rows):
        write_rows(tmp_path / "inbox" / file_name, WEATHER_RAW, rows)
        inbox = str(tmp_path / "inbox")
        jobs.stream_staleness_alerts(
            spark, tables(), inbox_dir=inbox, lake_dir=lake.root
        )
        return list_data_files(f"{lake.root}/staleness_alert_log.parquet")

    files_before = ingest_and_list_alert_files("year.parquet", FULL_YEAR_READINGS)
    files_after = ingest_and_list_alert_files(
        "late.parquet", [{"station_id": "S", "epoch": to_epoch("2023-06-15 03:00")}]
    )
    assert {file.parent.name for file in files_before ^ files_after} == {
        "part_month=202306"
    }
