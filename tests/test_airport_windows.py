"""Test that airport windows are recomputed entirely on the executors."""

from stationlake import jobs
from tests.event_log import EventLog
from tests.support import tuples


def test_windows_spanning_months_are_corrected_without_broadcast(
    spark, tables, tmp_path
):
    # Synthetic reports; the last one is a correction of the second.
    reports = [
        {"payload": f'{{"icaoId": "QAAA", "obsTime": "{time}:00Z", "tempC": {temp}}}'}
        for time, temp in [
            ("2024-02-29T23:30", 1),
            *[("2024-03-01T00:30", t) for t in (9, 3)],
        ]
    ]
    with EventLog(spark, tmp_path) as log:
        windows_df = jobs.stream_airport_windows(spark, tables(airport_reports=reports))
    assert tuples(windows_df, "reports", "temp_high") == [
        (1, 1.0),
        (1, 3.0),
        *[(2, 3.0)] * 5,
    ]
    assert not log.exchanged("BroadcastExchange")
