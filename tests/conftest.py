from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stationlake.operators.joins import BROADCAST_LIMIT_CONF
from stationlake.session import build_session, prepare_session
from stationlake.storage.lake import Lake
from stationlake.storage.layout import MONTHLY
from tests.support import INPUT_TABLES, Row, write_rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    prepare_session(session)
    return session


@pytest.fixture(scope="module")
def start_jobs(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[Callable]:
    """Submit a task to a thread pool for each job ``name`` in the module's selected tests.

    Query planning dominates run time on small tables, so running jobs concurrently saves minutes.
    """
    items = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(4)
    yield lambda run_job: {name: pool.submit(run_job, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Build a data directory from rows keyed by table name; unspecified tables are empty."""

    def build(**rows_by_table: list[Row]) -> str:
        data_dir = tmp_path_factory.mktemp("tables")
        for spec in INPUT_TABLES:
            write_rows(
                data_dir / f"{spec.name}.parquet",
                spec,
                rows_by_table.pop(spec.name, []),
            )
        assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
        return str(data_dir)

    return build


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), MONTHLY)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(configure: Callable[[str, str], None]) -> None:
    """Disable broadcast joins by treating every lookup as too large to broadcast."""
    configure(BROADCAST_LIMIT_CONF, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
