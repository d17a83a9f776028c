"""Stream files from an inbox directory, or replay a stored table through one."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.schemas import TableSpec
from stationlake.sources.tables import read_repartitioned
from stationlake.storage.folders import (
    COMPRESSED_JSON_OPTIONS,
    glob_exists,
    list_directory,
    published_when_complete,
)
from stationlake.storage.lake import Lake

NUM_INBOX_BATCHES = 3

INBOX_OPTIONS = {
    "recursiveFileLookup": True,
    "mode": "FAILFAST",
    # Process a backlog in micro-batches of at most this size, each committed separately.
    "maxBytesPerTrigger": 256 * 2**30,
    # By default Spark ignores files a week older than the newest, which would skip restored files.
    "maxFileAge": "36500d",
}


@dataclass(frozen=True)
class Feed:
    """A streaming file source: its table spec, arrival-order column and file format."""

    spec: TableSpec
    arrival_order: str
    file_format: str = "parquet"


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job: ``prepare`` transforms the stream and ``store`` writes each micro-batch."""

    name: str
    feed: Feed
    lake: Lake
    store: Callable[[DataFrame, int], None]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def catch_up(self, inbox_dir: str) -> bool:
        """Process files added since the last checkpoint and return whether any rows were read."""
        reader = self.lake.spark.readStream.schema(self.feed.spec.ddl).options(
            **INBOX_OPTIONS
        )
        query = (
            self.prepare(reader.load(inbox_dir, self.feed.file_format))
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.lake.root}/checkpoints/{self.name}")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return any(progress.numInputRows for progress in query.recentProgress)

    def run(self, data_dir: str, inbox_dir: str | None, num_batches: int) -> bool:
        """Process ``inbox_dir`` if given; otherwise replay the feed's table from ``data_dir``.

        A replay stops the query after each batch and restarts it for the next, simulating
        scheduled runs.
        """
        if inbox_dir is not None:
            return self.catch_up(inbox_dir)
        source_df = read_repartitioned(self.lake.spark, data_dir, self.feed.spec)
        replay_dir = f"{self.lake.root}/replays/{self.name}"
        results = [
            self.catch_up(replay_dir)
            for _ in write_inbox_batches(source_df, self.feed, replay_dir, num_batches)
        ]
        if not results and glob_exists(self.lake.spark, replay_dir):
            return self.catch_up(replay_dir)
        return any(results)


def write_inbox_batches(
    df: DataFrame, feed: Feed, inbox_dir: str, num_batches: int
) -> Iterator[str]:
    """Write rows not yet in the inbox as consecutive batches, yielding each batch's directory.

    Each directory is named after the last arrival offset it covers, so a later or resumed replay
    continues from there. Raises ValueError if the source row count up to that offset is nonzero
    and differs from the inbox's.
    """
    spark = df.sparkSession
    offset_col = F.col(feed.arrival_order)
    entries = [name.partition("_") for name in list_directory(spark, inbox_dir)]
    if end_offsets := [int(end) for prefix, _, end in entries if prefix == "through"]:
        reader = spark.read.schema(feed.spec.ddl).option("recursiveFileLookup", True)
        inbox_count = reader.load(inbox_dir, feed.file_format).count()
        if df.filter(offset_col <= max(end_offsets)).count() not in (0, inbox_count):
            raise ValueError(
                f"{feed.spec.name} has changed up to {feed.arrival_order} {max(end_offsets)}, which was"
                " replayed already; send such rows through an inbox"
            )
        df = df.filter(offset_col > max(end_offsets))
    min_offset, max_offset = df.agg(F.min(offset_col), F.max(offset_col)).first()
    if min_offset is None:
        return
    boundaries = {
        min_offset + (max_offset - min_offset + 1) * i // num_batches
        for i in range(num_batches + 1)
    }
    options = COMPRESSED_JSON_OPTIONS if feed.file_format == "json" else {}
    for start, stop in pairwise(sorted(boundaries)):
        batch_dir = f"{inbox_dir}/through_{stop - 1}"
        with published_when_complete(spark, batch_dir) as staging_dir:
            writer = df.filter(offset_col.between(start, stop - 1)).write.options(
                **options
            )
            writer.save(staging_dir, feed.file_format)
        yield batch_dir
