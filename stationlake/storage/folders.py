"""Helpers for the shared checkpoint directory and Hadoop file system operations."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

NARROW_PARTITION_RATIO = 32

# JSON payloads compress about 10:1. Gzip is not splittable, so limit the records per file.
COMPRESSED_JSON_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 200}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stationlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _get_hadoop_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    # Format the array in the JVM as {parent/a,parent/b} to avoid several Py4J calls per entry.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def published_when_complete(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden sibling staging path and rename it to ``path`` on success.

    ``path`` must not already exist.
    """
    parent, _, name = path.rpartition("/")
    staging_path = f"{parent}/.{name}-{uuid.uuid4().hex}"
    yield staging_path
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], target_path
    ):
        raise OSError(f"could not publish {staging_path} as {path}")


class ScratchFolder:
    """A new, uniquely named scratch directory under the shared checkpoint directory.

    This is the only location the library deletes from, and it cannot be pointed at an existing
    directory.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None) -> None:
        self._spark = spark
        self._compression = compression
        self._path = f"{get_checkpoint_dir(spark)}/stationlake-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def keep(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` as Parquet; return the reloaded DataFrame, row count and metrics.

        Unlike a checkpoint, which inherits Spark's estimates, files give accurate size statistics.
        """
        path = f"{self._path}/{uuid.uuid4().hex}"
        rows, observation = observe_metrics(rows, **metrics)
        rows.write.parquet(path, compression=self._compression)
        return self._spark.read.schema(rows.schema).parquet(path), observation.get

    def keep_file(self, content: bytes, suffix: str) -> str:
        """Write a small file to this directory and return its fully qualified URI."""
        fs, hadoop_path = _get_fs_and_path(
            self._spark, f"{self._path}/{uuid.uuid4().hex}{suffix}"
        )
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(content)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def discard(self, *path_parts: str) -> None:
        """Recursively delete this directory, or only the subdirectory at ``path_parts``."""
        if any(name in ("", ".", "..") or "/" in name for name in path_parts):
            raise ValueError(f"not plain folder names: {path_parts}")
        fs, hadoop_path = _get_fs_and_path(
            self._spark, "/".join([self._path, *path_parts])
        )
        fs.delete(hadoop_path, True)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *error: object) -> None:
        self.discard()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that reports ``metrics`` and a ``rows`` count on the next action."""
    observation = Observation()
    metric_cols = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *metric_cols), observation


def reduce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce a narrow DataFrame, such as keys and counts, into fewer partitions for writing.

    The session's shuffle partition count is tuned for the main data and would produce tiny files.
    """
    spark = rows.sparkSession
    num_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // NARROW_PARTITION_RATIO
    )
    return rows.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect the row count and given aggregates in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get
