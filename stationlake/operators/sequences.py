"""Skew-resistant operators over ordered rows that never process a key's full history in one task.

Rows are ordered by an integer column, such as an epoch, that is unique within a key. Splitting it
into fixed-width blocks therefore bounds the size of every window partition, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.times import DAY_SECONDS
from stationlake.storage.folders import checkpoint, reduce_partitions


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive global row numbers in the given order.

    Each range-sorted partition numbers its rows locally. The numbers are then offset by the row
    count of all preceding partitions, computed from one summary row per partition.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_slice": F.spark_partition_id(), "_tick": F.monotonically_increasing_id()}
        )
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_count = F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
    offsets_df = (
        sorted_df.groupBy("_slice")
        .agg(F.count("*").alias("size"), F.min("_tick").alias("first_tick"))
        .select("_slice", (preceding_count - F.col("first_tick")).alias("_shift"))
    )
    row_number = F.col("_tick") + F.col("_shift") + start
    return sorted_df.join(F.broadcast(offsets_df), "_slice").select(
        row_number.alias(output_col), *df.columns
    )


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str],
    group_cols: Sequence[str] = (),
    **values: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each value within each ``group_cols`` group.

    Rows are range-partitioned to spread a large group over many tasks. Each partition computes
    local prefix sums and adds the totals of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by)
    partitioned_df = checkpoint(
        reduce_partitions(partitioned_df.withColumn("_range", F.spark_partition_id()))
    )
    range_keys = [*group_cols, "_range"]

    def prefix_sum(
        value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    totals_df = partitioned_df.groupBy(*range_keys).agg(
        *[F.sum(v).alias(name) for name, v in values.items()]
    )
    offsets = [
        prefix_sum(F.col(name), group_cols, ["_range"]).alias(name) for name in values
    ]
    sums = {
        name: F.col(name) + prefix_sum(value, range_keys, order_by)
        for name, value in values.items()
    }
    return (
        partitioned_df.join(totals_df.select(*range_keys, *offsets), range_keys)
        .withColumns(sums)
        .drop("_range")
    )


def _block(position: Column, width: int) -> Column:
    return F.floor(position / width)


def with_previous(
    df: DataFrame,
    key: str,
    order_by: str,
    value_col: str,
    block_width: int = DAY_SECONDS,
) -> DataFrame:
    """Add ``previous``, the value from the key's preceding row, with no lookback limit.

    The last value of each block is carried over to the key's next block as an extra leading row.
    """
    blocked_df = df.withColumn("_block", _block(F.col(order_by), block_width))
    carryover_df = (
        blocked_df.groupBy(key, "_block")
        .agg(F.max_by(value_col, order_by).alias("_value"))
        .withColumn(
            "_block", F.lead("_block").over(Window.partitionBy(key).orderBy("_block"))
        )
        .dropna(subset="_block")
    )
    block_window = Window.partitionBy(key, "_block").orderBy(
        F.asc_nulls_first(order_by)
    )
    return (
        blocked_df.withColumn("_value", F.col(value_col))
        .unionByName(carryover_df, allowMissingColumns=True)
        .select(*df.columns, F.lag("_value").over(block_window).alias("previous"))
        .filter(F.col(order_by).isNotNull())
    )


def with_previous_and_next(
    df: DataFrame,
    key: str,
    order_by: str,
    value_col: str,
    max_gap: int,
    block_width: int = DAY_SECONDS,
) -> DataFrame:
    """Add ``previous`` and ``next``, the values of the adjacent rows if within ``max_gap``.

    Rows near a block boundary are replicated to the adjacent block, so only one shuffle is needed.
    """
    if max_gap > block_width:
        raise ValueError("blocks must be at least as wide as the reach")
    position = F.col(order_by)
    blocks = F.sequence(
        *[_block(position + offset, block_width) for offset in (-max_gap, max_gap)]
    )
    block_window = Window.partitionBy(key, "_block").orderBy(order_by)

    def adjacent_value(row_offset: int) -> Column:
        gap = F.abs(F.lead(order_by, row_offset).over(block_window) - position)
        return F.when(gap <= max_gap, F.lead(value_col, row_offset).over(block_window))

    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumns({"previous": adjacent_value(-1), "next": adjacent_value(1)})
        .filter(F.col("_block") == _block(position, block_width))
        .drop("_block")
    )


def asof_join(
    timestamps_df: DataFrame,
    series_df: DataFrame,
    key: str,
    order_by: str,
    value_col: str,
    max_age: int,
    block_width: int = DAY_SECONDS,
) -> DataFrame:
    """Return the latest series value as of each distinct timestamp, if at most ``max_age`` old.

    Both inputs are unioned and sorted together, so the work is linear regardless of their density.
    Values near the end of a block are replicated to the next block.
    """
    position = F.col(order_by)
    blocks = F.sequence(
        _block(position, block_width), _block(position + max_age, block_width)
    )
    entry = F.struct(position.alias("position"), F.col(value_col).alias("value"))
    entries_df = series_df.select(
        key, order_by, entry.alias("_entry"), F.explode(blocks).alias("_block")
    )
    probes_df = timestamps_df.select(
        key, order_by, _block(position, block_width).alias("_block")
    ).distinct()
    block_window = Window.partitionBy(key, "_block").orderBy(order_by)
    return (
        entries_df.unionByName(probes_df, allowMissingColumns=True)
        .withColumn("_latest", F.last("_entry", ignorenulls=True).over(block_window))
        .filter(F.isnull("_entry") & (position - F.col("_latest.position") <= max_age))
        .select(key, order_by, F.col("_latest.value").alias(value_col))
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, group_cols: Sequence[str], value_col: str, max_gap: int
) -> DataFrame:
    """Merge consecutive runs that have the same value and are at most ``max_gap`` apart.

    ``opens`` and ``closes`` flag the runs that can be extended backward and forward, respectively.
    """
    window = Window.partitionBy(*group_cols).orderBy("first")
    extends_previous = (
        F.col("opens")
        & F.lag("closes").over(window)
        & (F.lag(value_col).over(window) == F.col(value_col))
        & (F.col("first") - F.lag("last").over(window) <= max_gap)
    )
    flagged_df = runs_df.withColumns(
        {
            "_starts": ~F.coalesce(extends_previous, F.lit(False)),
            "_leads": F.lag("first").over(window).isNull(),
            "_trails": F.lead("first").over(window).isNull(),
        }
    )
    return (
        flagged_df.withColumn("_run", F.count_if("_starts").over(window))
        .groupBy(*group_cols, "_run")
        .agg(
            F.min(value_col).alias(value_col),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
            F.bool_or("_leads").alias("opens"),
            F.bool_or("_trails").alias("closes"),
        )
    )


def find_constant_runs(
    df: DataFrame,
    key: str,
    order_by: str,
    value_col: str,
    max_gap: int,
    min_span: int,
    block_width: int = DAY_SECONDS,
) -> DataFrame:
    """Find maximal constant-value runs spanning at least ``min_span``, with gaps up to ``max_gap``.

    Returns the key, the value, the ``first`` and ``last`` position and the number of ``rows``.
    Runs are detected per block first. Only those that meet ``min_span`` or touch a block boundary,
    a few per block, are then merged across blocks.
    """
    meets_min_span = F.col("last") - F.col("first") >= min_span
    single_row_runs_df = df.select(
        key,
        value_col,
        _block(F.col(order_by), block_width).alias("_block"),
        F.col(order_by).alias("first"),
        F.col(order_by).alias("last"),
        F.lit(1).alias("rows"),
        F.lit(True).alias("opens"),
        F.lit(True).alias("closes"),
    )
    block_runs_df = _merge_adjacent_runs(
        single_row_runs_df, [key, "_block"], value_col, max_gap
    )
    candidates_df = block_runs_df.filter(
        meets_min_span | F.col("opens") | F.col("closes")
    )
    runs_df = _merge_adjacent_runs(candidates_df, [key], value_col, max_gap)
    return runs_df.filter(meets_min_span).select(
        key, value_col, "first", "last", "rows"
    )
