"""A data lake directory that holds a job's tables and reports."""

import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.schemas import TableSpec
from stationlake.session import prepare_session
from stationlake.storage.folders import ScratchFolder
from stationlake.storage.layout import PartitionLayout, get_layout_for_period
from stationlake.storage.table import Table

log = logging.getLogger(__name__)

# Partition granularity for new tables: day, month (default) or year. Does not affect results.
PARTITION_SETTING = "spark.stationlake.partitionBy"


def table_folder(spec: TableSpec) -> str:
    return f"{spec.name}.parquet"


class Lake:
    """Tables under ``root`` that persist across runs.

    They are named like input tables, so ``root`` can be the ``data_dir`` of a downstream job.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: PartitionLayout | None = None
    ) -> None:
        prepare_session(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._layout = layout or get_layout_for_period(
            spark.conf.get(PARTITION_SETTING, "month")
        )

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, f"{self.root}/{table_folder(spec)}", spec, self._layout
        )

    def seeded_table(
        self, spec: TableSpec, read_seed: Callable[[], DataFrame]
    ) -> Table:
        """Return the table, creating it from ``read_seed()`` if it does not exist."""
        table = self.table(spec)
        if not table.exists():
            table.copy_from(read_seed())
        return table

    def new_report_path(self, name: str) -> str:
        """Return a unique path for this run's report, so earlier reports are not overwritten."""
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/reports/{name}/run={run_id}"
        log.info("writing %s to %s", name, path)
        return path

    def write_report(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write this run's report as Parquet and return the reloaded DataFrame."""
        path = self.new_report_path(name)
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)


class ScratchLake(Lake):
    """A lake in a new scratch directory. This run owns all its tables, so they can be dropped."""

    def __init__(self, spark: SparkSession) -> None:
        self._scratch = ScratchFolder(spark)
        super().__init__(spark, self._scratch.path)
        log.info("working in %s", self.root)

    def drop_table(self, spec: TableSpec) -> None:
        """Drop a table if it exists."""
        self._scratch.discard(table_folder(spec))


def open_lake(spark: SparkSession, lake_dir: str | None) -> Lake:
    """Open the output lake at ``lake_dir``, or a new scratch lake if it is None."""
    return ScratchLake(spark) if lake_dir is None else Lake(spark, lake_dir)
