"""Test that a full table's join keys are never collected for broadcast, even for small files."""

from stationlake import jobs
from tests.event_log import EventLog
from tests.support import make_history_response, make_observation, make_reading, tuples


def test_history_refresh_does_not_broadcast_raw_or_rollup_keys(
    spark, tables, lake, tmp_path
):
    initial_data_dir = tables(weather_raw=[make_reading("S", "2024-03-01 10:00", 1.0)])
    jobs.history_refresh(spark, initial_data_dir, lake_dir=lake.root)
    late_data_dir = tables(
        history_responses=[
            make_history_response(make_observation("S", "2024-03-01 10:30:00", 3))
        ]
    )
    with EventLog(spark, tmp_path) as log:
        rows = tuples(
            jobs.history_refresh(spark, late_data_dir, lake_dir=lake.root),
            "grain",
            "temp_avg",
        )
    assert rows == [("day", 2.0), ("hour", 2.0)]
    broadcast_columns = set().union(*log.exchanged("BroadcastExchange"))
    assert broadcast_columns and not broadcast_columns & {
        "local_time",
        "hour",
        "date",
        "_new_hour",
        "_new_date",
    }
