"""Spark session configuration and helpers for running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The longer jobs generate more classes than the default codegen cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column slows down query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Runtime settings that the jobs apply unless the session already sets them.
TUNING_SETTINGS = {
    # The JIT skips larger methods, and whole-stage codegen on the wide raw table generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed joins even if that adds a shuffle for the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # History response bodies reach 650 KB, so the default 4096 rows can overflow a column batch.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Readings compress to a few bytes each, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Tasks that write to at most this many partitions avoid sorting and spilling their rows.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Unlike the INT96 default, this encoding has statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults; ``settings`` take precedence."""
    builder = SparkSession.builder.appName("stationlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Set the session time zone to UTC and apply any tuning settings that are not already set.

    Spark truncates and formats wall-clock times using the session time zone. A zone with daylight
    saving time would shift a station's 02:30 to 03:30 on the day of the spring transition.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Cap listing parallelism: the overhead of one task per directory outweighs the listing itself.
    listing_parallelism = str(max(2 * spark.sparkContext.defaultParallelism, 16))
    settings = TUNING_SETTINGS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
    }
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def alongside(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run a Spark action in a background thread, and wait for it when the ``with`` block exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
    future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and return their results."""
    with ExitStack() as stack:
        futures = [stack.enter_context(alongside(spark, action)) for action in actions]
    return [future.result() for future in futures]
