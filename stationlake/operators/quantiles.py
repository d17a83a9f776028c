"""Exact order statistics for groups of any size.

Spark's exact percentile collects each group's distinct values in one task. This module builds a
histogram instead, which allows map-side aggregation, and uses cumulative counts to locate the bin
containing the target rank. Sensor values are coarsely quantized, so that bin nearly always holds a
single distinct value. Otherwise, only that bin is iteratively refined until the rank is resolved.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.joins import lookup_join
from stationlake.operators.merges import union_batches
from stationlake.storage.folders import checkpoint_with_metrics

NUM_BINS = 4096

# Maps a group size to the 1-based target rank in ascending order.
RankFunction = Callable[[Column], Column]


def lower_middle(size: Column) -> Column:
    return F.floor((size + 1) / 2)


def upper_middle(size: Column) -> Column:
    return F.floor(size / 2) + 1


def _build_histogram(
    values_df: DataFrame, group_cols: Sequence[str], bin_expr: Column
) -> DataFrame:
    """Return the min, max, count and cumulative count of lower bins for each group and bin."""
    bin_window = Window.partitionBy(*group_cols).orderBy("_bin")
    return (
        values_df.groupBy(*group_cols, bin_expr.alias("_bin"))
        .agg(
            F.sum("_weight").alias("_inside"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .withColumn("_below", F.sum("_inside").over(bin_window) - F.col("_inside"))
    )


def _locate_rank_bins(
    histogram_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the bin containing each target rank and the number of unresolved ranks."""
    rank = F.col("_rank")
    is_bin_min = (rank == 1) | (F.col("_low") == F.col("_high"))
    rank_value = F.when(is_bin_min, F.col("_low")).when(
        rank == F.col("_inside"), F.col("_high")
    )
    rank_bins_df = (
        histogram_df.withColumn("_rank", rank - F.col("_below"))
        .filter(rank.between(1, F.col("_inside")))
        .select(
            *keys,
            "count",
            "_name",
            "_rank",
            "_low",
            "_high",
            rank_value.alias("_answer"),
        )
    )
    rank_bins_df, metrics = checkpoint_with_metrics(
        rank_bins_df, open=F.count_if(F.isnull("_answer"))
    )
    return rank_bins_df, metrics["open"]


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
    weight: str | None = None,
) -> DataFrame:
    """Return the value ``count`` and the value at each named rank for each group of non-null keys.

    Null values are ignored. ``weight`` names an optional frequency column; without it, each row
    counts once.
    """
    value = F.col("_value")
    values_df = df.filter(F.col(value_col).isNotNull()).select(
        *keys,
        F.col(value_col).cast("double").alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
    )
    target_ranks = [
        F.struct(
            F.lit(name).alias("_name"),
            rank_fn(F.col("count")).cast("bigint").alias("_rank"),
        )
        for name, rank_fn in ranks.items()
    ]
    log_bin = F.rint(F.signum(value) * F.log1p(F.abs(value)) * NUM_BINS)
    histogram_df = (
        _build_histogram(values_df, keys, log_bin)
        .withColumn("count", F.sum("_inside").over(Window.partitionBy(*keys)))
        .select("*", F.inline(F.array(*target_ranks)))
    )
    rank_bins_df, unresolved_count = _locate_rank_bins(histogram_df, keys)
    result_dfs = [rank_bins_df]
    while unresolved_count:
        low, high = F.col("_low"), F.col("_high")
        candidates_df = lookup_join(
            values_df, rank_bins_df.filter(F.isnull("_answer")), keys
        )
        histogram_df = _build_histogram(
            candidates_df.filter(value.between(low, high)),
            [*keys, "count", "_name", "_rank"],
            F.floor((value - low) / (high - low) * NUM_BINS),
        )
        rank_bins_df, unresolved_count = _locate_rank_bins(histogram_df, keys)
        result_dfs.append(rank_bins_df)
    rank_aggs = [
        F.max(F.when(F.col("_name") == name, F.col("_answer"))).alias(name)
        for name in ranks
    ]
    return (
        union_batches(result_dfs)
        .groupBy(*keys)
        .agg(F.max("count").alias("count"), *rank_aggs)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, **extra_ranks: RankFunction
) -> DataFrame:
    """Return each group's ``count``, ``median`` (mean of the middle two values) and extra ranks."""
    ranks = {"_lower": lower_middle, "_upper": upper_middle, **extra_ranks}
    median = (F.col("_lower") + F.col("_upper")) / 2
    rank_values_df = values_at_ranks(df, keys, value_col, ranks)
    return rank_values_df.select(*keys, "count", median.alias("median"), *extra_ranks)
