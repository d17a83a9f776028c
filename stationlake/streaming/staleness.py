"""Staleness alerts for stations that have stopped reporting.

All state is kept in two tables. The alert log has one row per closed reporting gap, partitioned by
recovery time. A small open-alerts table has each station's first and last reading, and the time
its next alert is due. A batch reads only the gaps that ended after its earliest reading, and
upserts only those that it changes. Processing is idempotent and independent of batch order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.times import DEFAULT_AS_OF, to_epoch_seconds, from_epoch
from stationlake.operators.merges import union_batches
from stationlake.plans.quality.reporting import STALE_AFTER_SECONDS
from stationlake.schemas import WEATHER_RAW, TableSpec
from stationlake.sources.readings import filter_readings_with_epoch
from stationlake.storage.folders import checkpoint, checkpoint_with_metrics
from stationlake.storage.lake import Lake, open_lake
from stationlake.streaming.inbox import NUM_INBOX_BATCHES, Feed, StreamingJob

HEARTBEAT_FEED = Feed(WEATHER_RAW.only("load_seq", "station_id", "epoch"), "load_seq")

# An alert retracted by a late reading is soft-deleted: its row remains with a null ``last_epoch``.
ALERT_LOG = TableSpec(
    "staleness_alert_log",
    {
        "station_id": "string",
        **dict.fromkeys(("last_epoch", "recovered_epoch"), "bigint"),
        **dict.fromkeys(("last_seen_utc", "alert_utc", "recovered_utc"), "timestamp"),
    },
    key=("station_id", "recovered_epoch"),
    dated_by="recovered_utc",
)
OPEN_ALERTS = TableSpec(
    "staleness_open_alerts",
    {
        "station_id": "string",
        **dict.fromkeys(("first_epoch", "last_epoch"), "bigint"),
        **dict.fromkeys(("last_seen_utc", "alert_utc"), "timestamp"),
    },
    key=("station_id",),
)


def _alert_time_columns() -> dict[str, Column]:
    last_epoch = F.col("last_epoch")
    alert_epoch = F.try_add(last_epoch, F.lit(STALE_AFTER_SECONDS))
    return {
        "last_seen_utc": from_epoch(last_epoch),
        "alert_utc": from_epoch(alert_epoch),
    }


def aggregate_activity_intervals(readings: DataFrame) -> DataFrame:
    """Return each station's first and last epoch per time bucket too short to contain a gap."""
    return (
        filter_readings_with_epoch(readings)
        .groupBy(
            "station_id", F.floor(F.col("epoch") / STALE_AFTER_SECONDS).alias("slot")
        )
        .agg(F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"))
        .drop("slot")
    )


def _subtract_gaps(spans: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the activity intervals left after subtracting gaps from each station's time span."""
    boundaries = union_batches(
        [
            spans.select("station_id", "first_epoch"),
            gaps.withColumnRenamed("recovered_epoch", "first_epoch"),
            spans.select("station_id", "last_epoch"),
        ]
    )
    window = Window.partitionBy("station_id").orderBy(F.asc_nulls_last("first_epoch"))
    return boundaries.withColumn(
        "last_epoch", F.lead("last_epoch").over(window)
    ).dropna()


def _find_gaps(intervals: DataFrame) -> DataFrame:
    """Find gaps between activity intervals that exceed the staleness threshold.

    A station has only a few intervals per day, regardless of its reporting rate.
    """
    window = Window.partitionBy("station_id").orderBy("first_epoch")
    prev_max_epoch = F.max("last_epoch").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.select(
        "station_id",
        prev_max_epoch.alias("last_epoch"),
        F.col("first_epoch").alias("recovered_epoch"),
    ).filter(F.col("recovered_epoch") - F.col("last_epoch") > STALE_AFTER_SECONDS)


def update_alerts(lake: Lake, readings: DataFrame) -> None:
    """Merge a batch of readings into the alert log, then update each station's time span."""
    alert_log = lake.table(ALERT_LOG)
    open_alerts = lake.table(OPEN_ALERTS)
    partition = alert_log.layout.period_number(from_epoch(F.col("first_epoch")))
    new_intervals, metrics = checkpoint_with_metrics(
        aggregate_activity_intervals(readings), earliest=F.min(partition)
    )
    if not metrics["rows"]:
        return
    spans = checkpoint(
        open_alerts.read()
        .join(new_intervals, "station_id", "left_semi")
        .select(*new_intervals.columns)
    )
    recent_partitions = [
        value for value in alert_log.partitions() if not 0 < value < metrics["earliest"]
    ]
    # Ignore gaps outside the station's span: they come from an interrupted attempt at this batch.
    existing_gaps = (
        alert_log.read(recent_partitions)
        .join(spans.toDF("station_id", "span_start", "span_end"), "station_id")
        .filter("span_start <= last_epoch AND recovered_epoch <= span_end")
        .select("station_id", "last_epoch", "recovered_epoch")
    )
    changed_gaps = (
        _find_gaps(new_intervals.unionByName(_subtract_gaps(spans, existing_gaps)))
        .join(
            existing_gaps.withColumnRenamed("last_epoch", "before"),
            alert_log.key,
            "full",
        )
        .filter(~F.col("last_epoch").eqNullSafe(F.col("before")))
    )
    time_cols = _alert_time_columns() | {
        "recovered_utc": from_epoch(F.col("recovered_epoch"))
    }
    alert_log.upsert(changed_gaps.withColumns(time_cols))
    span_bounds = F.min("first_epoch").alias("first_epoch"), F.max("last_epoch").alias(
        "last_epoch"
    )
    open_alerts.upsert(
        spans.union(new_intervals)
        .groupBy("station_id")
        .agg(*span_bounds)
        .withColumns(_alert_time_columns())
    )


def stream_staleness_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    inbox_dir: str | None = None,
    deliveries: int = NUM_INBOX_BATCHES,
    lake_dir: str | None = None,
) -> DataFrame:
    """Raise one alert per reporting gap over four hours, and close it when the station recovers.

    Late readings shorten, split or retract alerts. Returns the alerts triggered by ``as_of``;
    readings after that time do not close them.
    """
    lake = open_lake(spark, lake_dir)
    as_of_epoch = to_epoch_seconds(as_of)
    stream = StreamingJob(
        "alerts", HEARTBEAT_FEED, lake, lambda df, _: update_alerts(lake, df)
    )
    stream.run(data_dir, inbox_dir, deliveries)
    alerts = union_batches(lake.table(spec).read() for spec in (ALERT_LOG, OPEN_ALERTS))
    recovered_utc = F.when(
        F.col("recovered_epoch") <= as_of_epoch, F.col("recovered_utc")
    )
    return alerts.filter(
        F.col("last_epoch") < as_of_epoch - STALE_AFTER_SECONDS
    ).select("station_id", *_alert_time_columns(), recovered_utc.alias("recovered_utc"))
