"""Test that every job succeeds on empty input tables, as in a fresh installation."""

import pytest

from stationlake import jobs

EMPTY_INPUT_ROW_COUNTS = {
    "column_profile_report": 60,
    "sales_summary": 1,
    "sales_window_summary": 1,
    "scheduled_run_all": 6,
}


@pytest.fixture(scope="module")
def results(spark, tables, start_jobs):
    data_dir = tables()
    return start_jobs(lambda name: getattr(jobs, name)(spark, data_dir).collect())


@pytest.mark.parametrize("name", jobs.__all__)
def test_job_runs_on_empty_tables(results, name):
    rows = results[name].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert not any("failed" in tuple(row) for row in rows)
