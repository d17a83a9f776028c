"""Check that every job with a DuckDB reference query returns the same rows as that query."""

import re
from concurrent.futures import wait

import pytest

from stationlake import jobs
from stationlake.crosscheck import duckdb_sql
from tests.event_log import EventLog
from tests.support import assert_same_table, run_duckdb_query, sample_dir

JOBS_WITH_SQL = [name for name in jobs.__all__ if duckdb_sql(getattr(jobs, name))]


@pytest.fixture(scope="module")
def event_log(spark, tmp_path_factory):
    return EventLog(spark, tmp_path_factory.mktemp("events"))


@pytest.fixture(scope="module")
def results(spark, start_jobs, event_log):
    def run_job(name):
        spark.sparkContext.addJobTag(name)
        try:
            return getattr(jobs, name)(spark, sample_dir("sf0.01")).toArrow()
        finally:
            spark.sparkContext.removeJobTag(name)

    with event_log:
        futures = start_jobs(run_job)
        wait(futures.values())
    return futures


@pytest.fixture(scope="module")
def executed_nodes(results, event_log):
    """Return the physical plan nodes each job executed, including for writes and checkpoints."""
    nodes_by_job = {name: set() for name in results}
    for event in event_log.events("SQLExecutionStart"):
        for name in nodes_by_job.keys() & event["jobTags"]:
            nodes_by_job[name].update(
                re.findall(r"(?m)^\(\d+\) (\w+)", event["physicalPlanDescription"])
            )
    return nodes_by_job


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_sql_without_unscalable_plan_nodes(
    results, executed_nodes, name
):
    expected = run_duckdb_query(duckdb_sql(getattr(jobs, name)), sample_dir("sf0.01"))
    assert_same_table(results[name].result(), expected)
    assert "Scan" in executed_nodes[name]
    unscalable_nodes = {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }
    assert not executed_nodes[name] & unscalable_nodes
