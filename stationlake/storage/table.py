"""A partitioned Parquet table with append, overwrite and upsert operations.

Parquet has no MERGE, so a keyed write computes the new contents of the partitions affected by the
batch and writes them with Spark's dynamic partition overwrite. Other partitions are neither read
nor written. Every keyed write is idempotent, so an interrupted job recovers by rerunning it.
Concurrent writers to the same table are not supported.
"""

import secrets
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import merges
from stationlake.operators.dedupe import first_per_key, last_per_key
from stationlake.schemas import TableSpec
from stationlake.storage import folders, places
from stationlake.storage.layout import LAYOUTS, PartitionLayout

# Shuffle by partition column if output files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 10_000

# Unshuffled rows are sorted by key unless a task exceeds this many rows and risks spilling.
MAX_SORTED_ROWS = 1_000_000

# Rewrites of up to this many stored bytes use a full shuffle, which also compacts small files.
SMALL_REWRITE_BYTES = 3 * 2**20


def with_isolated_attempt_dir(writer: DataFrameWriter) -> DataFrameWriter:
    """Use a unique attempt directory so the write cannot commit files left by a killed job."""
    return writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))


@dataclass(frozen=True)
class Batch:
    """A DataFrame that is cheap to re-read, and the table partitions its rows may belong to."""

    rows: DataFrame
    partitions: frozenset[int]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Batch":
        """Apply a transformation, such as a filter, that keeps rows in their table partitions."""
        return Batch(func(self.rows), self.partitions)


class Table:
    """The table at ``path``. An existing table keeps its layout; a new one uses ``layout``."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, layout: PartitionLayout
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self.key = list(spec.key)
        self.layout = self._stored_layout() or layout
        self.partition_name = self.layout.partition_name(spec)
        self.partition = self.layout.partition(spec)

    def _stored_layout(self) -> PartitionLayout | None:
        names = {
            entry.partition("=")[0]
            for entry in folders.list_directory(self.spark, self.path)
        }
        return next(
            (layout for layout in LAYOUTS if layout.partition_name(self.spec) in names),
            None,
        )

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{self.partition_name}={partition:d}"

    def partitions(self) -> frozenset[int]:
        """Return the values of the existing partitions."""
        entries = [
            name.partition("=")
            for name in folders.list_directory(self.spark, self.path)
        ]
        return frozenset(
            int(value) for name, _, value in entries if name == self.partition_name
        )

    def exists(self) -> bool:
        return bool(self.partitions())

    def _progress_marks(self) -> list[str]:
        return sorted(folders.list_directory(self.spark, f"{self.path}/_progress"))

    def progress(self) -> int | None:
        """Return the high-water mark: the raw table ``load_seq`` this table is known to reflect."""
        markers = self._progress_marks()
        load_seq = markers[-1].partition("_")[2] if markers else ""
        return int(load_seq) if load_seq else None

    def record_progress(self, load_seq: int | None) -> None:
        """Record the high-water mark. None forces a full recompute on the next refresh."""
        if load_seq != self.progress():
            marker = f"{len(self._progress_marks()):09d}_{'' if load_seq is None else load_seq}"
            folders.create_marker(self.spark, f"{self.path}/_progress/{marker}")

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        columns = [
            f"cast(null as {dtype}) as `{name}`"
            for name, dtype in self.spec.columns.items()
        ]
        return self.spark.range(1).selectExpr(*columns).limit(0)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or list and read only the directories of the given partitions.

        Returns an empty DataFrame if the table does not exist.
        """
        existing = self.partitions()
        selected = existing if partitions is None else existing.intersection(partitions)
        if not selected:
            return self.no_rows()
        paths = (
            [self.path] if selected == existing else map(self._folder, sorted(selected))
        )
        return (
            self.spark.read.schema(self.spec.ddl)
            .parquet(*paths)
            .drop(self.partition_name)
        )

    def greatest(self, column: str) -> int | None:
        """Return the maximum of a non-null integer column, or None if the table is empty.

        Uses aggregate pushdown to read only the Parquet footers. This requires the DataSource V2
        reader, so the query runs in a separate session whose settings affect no other query.
        """
        if not self.exists():
            return None
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return (
            session.read.schema(self.spec.ddl)
            .parquet(self.path)
            .agg(F.max(column))
            .first()[0]
        )

    def partitions_of(self, rows: DataFrame) -> frozenset[int]:
        """Return the distinct partition values of ``rows``."""
        return frozenset(
            row[0] for row in rows.select(self.partition).distinct().collect()
        )

    def as_batch(self, rows: DataFrame) -> Batch:
        """Build a batch from rows that are read directly from files and so need no staging."""
        return Batch(rows, self.partitions_of(rows))

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[Batch]:
        """Materialize ``rows`` in a temporary directory that is removed when the block exits."""
        with folders.ScratchFolder(self.spark, self.spec.compression) as scratch:
            staged_df, metrics = scratch.keep(
                rows, partitions=F.collect_set(self.partition)
            )
            yield Batch(staged_df, frozenset(metrics["partitions"]))

    def _typed(self, rows: DataFrame) -> DataFrame:
        """Cast rows to the table's schema and add the partition column, without a shuffle."""
        columns = [
            f"cast(`{name}` as {dtype}) `{name}`"
            for name, dtype in self.spec.columns.items()
        ]
        return rows.selectExpr(*columns).withColumn(self.partition_name, self.partition)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Cast, rebalance and sort rows so that no task writes a small file to every partition.

        Unlike repartitioning, rebalancing splits a large partition across many tasks.
        """
        rebalanced_df = self._typed(rows).hint("rebalance", self.partition_name)
        return rebalanced_df.sortWithinPartitions(self.partition_name, *self.key)

    def _gathered_if_scattered(self, rows: DataFrame) -> DataFrame:
        """Cast rows read directly from files, shuffling only if needed to avoid small files."""
        assignments = rows.select(
            F.spark_partition_id().alias("task"), self.partition.alias("folder")
        )
        task_stats = assignments.groupBy("task").agg(
            F.count("*").alias("rows"), F.count_distinct("folder").alias("files")
        )
        num_rows, num_files, max_task_rows = task_stats.agg(
            F.sum("rows"), F.sum("files"), F.max("rows")
        ).first()
        if not num_rows or num_rows < num_files * MIN_ROWS_PER_FILE:
            return self._gathered(rows)
        if max_task_rows > MAX_SORTED_ROWS:
            return self._typed(rows)
        return self._typed(rows).sortWithinPartitions(self.partition_name, *self.key)

    def _is_small(self, partitions: Collection[int]) -> bool:
        paths = map(self._folder, self.partitions().intersection(partitions))
        cumulative_sizes = accumulate(
            folders.size_in_bytes(self.spark, path) for path in paths
        )
        return all(size <= SMALL_REWRITE_BYTES for size in cumulative_sizes)

    def _write(self, typed_df: DataFrame, mode: str, path: str) -> int:
        typed_df, observation = folders.observe_metrics(typed_df)
        writer = with_isolated_attempt_dir(typed_df.write).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(path, mode, self.partition_name, self.spec.compression)
        return observation.get["rows"]

    def _create(self, typed_df: DataFrame | None) -> int:
        with folders.published_when_complete(self.spark, self.path) as staging_dir:
            count = (
                0
                if typed_df is None
                else self._write(typed_df, "errorifexists", staging_dir)
            )
            if not count:
                self.no_rows().write.parquet(f"{staging_dir}/{self.partition_name}=0")
        return count

    def create(self, rows: DataFrame | None = None) -> int:
        """Atomically create the table, either empty or populated with ``rows``."""
        return self._create(None if rows is None else self._gathered(rows))

    def copy_from(self, rows: DataFrame) -> int:
        """Like ``create``, for rows that are read directly from files and may need no shuffle."""
        return self._create(self._gathered_if_scattered(rows))

    def append(self, rows: DataFrame) -> int:
        """Append rows without deduplicating and return the row count."""
        return self._write(self._gathered(rows), "append", self.path)

    def replace_partitions(self, rows: DataFrame) -> int:
        """Overwrite the partitions present in ``rows`` with those rows."""
        return self._write(self._gathered(rows), "overwrite", self.path)

    def rewrite(
        self, partitions: frozenset[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite partitions with a transform that may drop rows but not change their partition.

        Large rewrites skip the shuffle, since stored rows are already clustered by partition.
        """
        if partitions:
            transformed_df = transform(self.read(partitions))
            nonempty_partitions = self.partitions_of(transformed_df)
            prepare = self._gathered if self._is_small(partitions) else self._typed
            self._write(prepare(transformed_df), "overwrite", self.path)
            for empty_partition in partitions - nonempty_partitions:
                self.no_rows().write.parquet(self._folder(empty_partition), "overwrite")

    def insert_absent(self, rows: DataFrame) -> int:
        """Insert rows with new keys and return their count. Keys must be unique in ``rows``."""
        if not self.exists():
            return self.append(rows)
        with self.staged(rows) as batch:
            if not batch.partitions:
                return 0
            existing_df = self.read(batch.partitions)
            return self.append(
                merges.filter_new_rows(existing_df, batch.rows, self.key)
            )

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> int:
        """Stage ``rows`` and overwrite the affected partitions with ``merge_fn(existing, staged)``.

        Returns the number of staged rows. If there are none, nothing is written.
        """
        rows, observation = folders.observe_metrics(rows)
        with self.staged(rows) as batch:
            if batch.partitions:
                self.replace_partitions(
                    merge_fn(self.read(batch.partitions), batch.rows)
                )
        return observation.get["rows"]

    def upsert(self, rows: DataFrame) -> int:
        """Replace rows with matching keys and insert the rest. Keys must be unique in ``rows``."""
        if not folders.glob_exists(self.spark, self.path):
            return self.create(rows)
        rows, observation = folders.observe_metrics(rows)
        with self.staged(rows) as batch:
            self.upsert_batch(batch)
        return observation.get["rows"]

    def upsert_batch(self, batch: Batch) -> None:
        """Upsert rows that need no staging."""
        if not folders.glob_exists(self.spark, self.path):
            self.copy_from(batch.rows)
        elif batch.partitions:
            self._write(self._upserted(batch), "overwrite", self.path)

    def _upserted(self, batch: Batch) -> DataFrame:
        """Return the upserted partitions. For large ones, shuffle only keys, not retained rows."""
        existing_df = self.read(batch.partitions)
        if self._is_small(batch.partitions):
            return self._gathered(merges.upsert_rows(existing_df, batch.rows, self.key))
        indexed_df = places.with_row_positions(existing_df)
        retained_df = places.exclude_row_positions(
            indexed_df, merges.get_replaced_rows(indexed_df, batch.rows, self.key)
        )
        return self._typed(retained_df).union(self._gathered_if_scattered(batch.rows))

    def merge_columns(self, rows: DataFrame) -> int:
        """Upsert only the columns present in ``rows``; append if there is no key to merge on."""
        if not self.key or not set(self.key) <= set(rows.columns):
            return self.append(merges.union_batches([self.no_rows(), rows]))
        return self.merge(rows, partial(merges.merge_columns, keys=self.key))

    def keep_first(self, batch: Batch, order_by: Sequence[str]) -> None:
        """Keep the earliest version of each key across the table and the batch.

        In-order batches are append-only; an out-of-order batch may require a partition rewrite.
        """
        deduped_df = first_per_key(batch.rows, self.key, order_by)
        if not self.exists():
            self.append(deduped_df)
            return
        version = F.struct(*order_by)
        existing_df = self.read(batch.partitions).select(
            *self.key, version.alias("_stored")
        )
        is_new_or_earlier = F.isnull("_stored") | (version < F.col("_stored"))
        updates_df = deduped_df.join(
            existing_df.hint("merge"), self.key, "left"
        ).filter(is_new_or_earlier)
        checkpointed_df, metrics = folders.checkpoint_with_metrics(
            updates_df, overtaking=F.count("_stored")
        )
        write = self.upsert if metrics["overtaking"] else self.append
        write(checkpointed_df)

    def keep_last(self, batch: Batch, order_by: Sequence[str]) -> None:
        """Keep the latest version of each key across the table and the batch."""
        versions = self.read(batch.partitions).unionByName(batch.rows)
        self.replace_partitions(last_per_key(versions, self.key, order_by))
