"""Test the files that a stream replay writes to its input directory."""

from stationlake import jobs
from tests.support import (
    make_history_response,
    list_data_files,
    make_observation,
    tuples,
)


def test_replay_files_are_much_smaller_than_raw_response(spark, tables, lake):
    times = [
        f"2024-03-01 {hour:02}:{minute:02}:00"
        for hour in range(10)
        for minute in range(60)
    ]
    response = make_history_response(
        *[make_observation("S", time, 5) for time in times]
    )
    data_dir = tables(history_responses=[response])
    summaries_df = jobs.stream_dashboard_refresh(spark, data_dir, lake_dir=lake.root)
    assert tuples(summaries_df.filter("period = 'all'"), "hours", "temp_avg") == [
        (10, 5.0)
    ]
    bytes_written = sum(
        file.stat().st_size for file in list_data_files(f"{lake.root}/replays")
    )
    assert 0 < bytes_written < len(response["body"]) / 5
