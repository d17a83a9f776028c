"""A live status board of each station's last successful poll and its failure count since then.

The board is updated incrementally rather than recomputed from all polls. Failed polls are also
logged, because a late-arriving successful poll may fall between them. Each board row stores the ID
of the last batch applied to it, so a replayed batch is not counted twice.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.joins import Lookup
from stationlake.plans.dashboard.current import (
    CARD_MEASURES,
    POLL_ORDER,
    filter_current_polls,
)
from stationlake.schemas import LIVE_RESPONSES, TableSpec, ddl, double_columns
from stationlake.session import run_concurrently
from stationlake.sources.field_maps import CURRENT_FIELDS
from stationlake.sources.payloads import parse_first_observations
from stationlake.storage.folders import checkpoint_with_metrics
from stationlake.storage.lake import Lake, open_lake
from stationlake.streaming.inbox import NUM_INBOX_BATCHES, Feed, StreamingJob

POLL_FEED = Feed(LIVE_RESPONSES, "response_id")

POLL_COLUMNS = {"fetched_at": "timestamp", "response_id": "bigint"}
CURRENT_BOARD = TableSpec(
    "current_board",
    {
        "station_id": "string",
        "polls": "bigint",
        "failed_since": "bigint",
        "last_good": f"struct<{ddl(POLL_COLUMNS | double_columns(*CARD_MEASURES))}>",
        "batch_id": "bigint",
    },
    key=("station_id",),
)
FAILED_POLLS = TableSpec(
    "failed_polls",
    {"station_id": "string", **POLL_COLUMNS, "batch_id": "bigint"},
    key=POLL_ORDER,
    dated_by="fetched_at",
)


def _compute_board_updates(
    board: DataFrame, polls: DataFrame, batch_id: int
) -> DataFrame:
    """Return the updated poll count and last successful poll for each station in the batch.

    If that poll changed, ``recounted`` is true and failures must be recounted from zero.
    """
    good_poll = F.when(~F.col("expired"), F.struct(*POLL_ORDER, *CARD_MEASURES))
    batch_stats = polls.groupBy("station_id").agg(
        F.count("*").alias("new"), F.max(good_poll).alias("new_good")
    )
    last_good = F.greatest("last_good", "new_good")
    needs_recount = ~last_good.eqNullSafe(F.col("last_good"))
    return (
        batch_stats.join(board, "station_id", "left")
        .fillna({"polls": 0, "failed_since": 0, "batch_id": -1})
        .filter(F.col("batch_id") < batch_id)
        .select(
            "station_id",
            (F.col("polls") + F.col("new")).alias("polls"),
            F.when(needs_recount, 0)
            .otherwise(F.col("failed_since"))
            .alias("failed_since"),
            last_good.alias("last_good"),
            needs_recount.alias("recounted"),
        )
    )


def store_polls(lake: Lake, responses: DataFrame, batch_id: int) -> None:
    """Update the board and the failure log from one batch of responses."""
    board = lake.table(CURRENT_BOARD)
    failure_log = lake.table(FAILED_POLLS)
    polls, metrics = checkpoint_with_metrics(
        parse_first_observations(
            filter_current_polls(responses), CURRENT_FIELDS.only(*CARD_MEASURES)
        ),
        first_partition=F.min(failure_log.partition),
    )
    if not metrics["rows"]:
        return
    failures = polls.filter("expired").withColumn("batch_id", F.lit(batch_id))
    failures = failures.select(*FAILED_POLLS.columns)
    min_partition = metrics["first_partition"]
    recent_partitions = [
        partition
        for partition in failure_log.partitions()
        if min_partition is None or partition >= min_partition
    ]
    logged_failures = failure_log.read(recent_partitions).filter(
        F.col("batch_id") < batch_id
    )
    station_updates = Lookup(_compute_board_updates(board.read(), polls, batch_id))

    last_good = F.struct(*[F.col("last_good")[name].alias(name) for name in POLL_ORDER])
    failure_increments = (
        station_updates.join(failures.unionByName(logged_failures), ["station_id"])
        .filter(F.col("recounted") | (F.col("batch_id") == batch_id))
        .filter(F.isnull("last_good") | (F.struct(*POLL_ORDER) > last_good))
        .groupBy("station_id")
        .count()
    )
    failed_since = F.col("failed_since") + F.coalesce("count", F.lit(0))
    updates_df = station_updates.rows.join(
        failure_increments, "station_id", "left"
    ).withColumns({"failed_since": failed_since, "batch_id": F.lit(batch_id)})
    run_concurrently(
        lake.spark,
        lambda: failure_log.insert_absent(failures),
        lambda: board.upsert(updates_df),
    )


def stream_current_board(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    deliveries: int = NUM_INBOX_BATCHES,
    lake_dir: str | None = None,
) -> DataFrame:
    """Maintain each station's latest valid observation and its failed poll count since then."""
    lake = open_lake(spark, lake_dir)
    stream = StreamingJob("board", POLL_FEED, lake, partial(store_polls, lake))
    stream.run(data_dir, inbox_dir, deliveries)
    return (
        lake.table(CURRENT_BOARD)
        .read()
        .select("station_id", "polls", "failed_since", "last_good.*")
        .withColumnRenamed("fetched_at", "last_good_at")
        .drop("response_id")
    )
