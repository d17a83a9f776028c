"""Capture the Spark event log to inspect executed plans and task metrics."""

import io
import json
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession


class EventLog:
    """Context manager that logs a running session's events to a directory."""

    def __init__(self, spark: SparkSession, log_dir: Path) -> None:
        jvm = spark._jvm
        self._context = spark._jsc.sc()
        self._folder = log_dir
        conf = self._context.getConf().set("spark.eventLog.rolling.enabled", "false")
        self._listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf.set("spark.eventLog.compress", "true"),
            self._context.hadoopConfiguration(),
        )

    def __enter__(self) -> "EventLog":
        self._listener.start()
        self._context.addSparkListener(self._listener)
        return self

    def __exit__(self, *error: object) -> None:
        self._context.listenerBus().waitUntilEmpty(120_000)
        self._context.removeSparkListener(self._listener)
        self._listener.stop()

    def events(self, event_type: str) -> Iterator[dict]:
        (log_file,) = self._folder.glob("test*")
        with io.BufferedReader(pa.input_stream(log_file, "zstd")) as lines:
            for line in lines:
                if f'{event_type}"'.encode() in line[:120]:
                    yield json.loads(line)

    def exchanged(self, exchange_type: str) -> list[set[str]]:
        """Return the input columns of each planned ``Exchange`` or ``BroadcastExchange`` node."""
        plans = [
            *self.events("SQLExecutionStart"),
            *self.events("SQLAdaptiveExecutionUpdate"),
        ]
        node_pattern = re.compile(rf"\(\d+\) {exchange_type}\nInput \[\d+\]: (.*)")
        inputs = node_pattern.findall(
            "\n".join(plan["physicalPlanDescription"] for plan in plans)
        )
        return [set(re.findall(r"(\w+)#\d+", columns)) for columns in inputs]

    def task_total(self, group: str, metric: str) -> int:
        return sum(
            event["Task Metrics"][group][metric] for event in self.events("TaskEnd")
        )
