"""Sigma clipping: iteratively remove each group's outliers until convergence.

Rows are first aggregated into a histogram per group. The retained values always form a contiguous
range, so a group's statistics fully describe its state. A typical histogram is packed into an
array and clipped to convergence in a single expression. Only groups with too many distinct values
for that are clipped one pass at a time, with their histograms distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.operators.joins import Lookup
from stationlake.operators.merges import union_batches
from stationlake.storage.folders import checkpoint

MAX_PACKED_BINS = 20_000

# Retains values that fall outside the band only due to rounding error, as in a constant series.
BAND_TOLERANCE = 1e-6


def _in_band(value: Column, stats: Column, sigmas: float) -> Column:
    return F.abs(value - stats["mean"]) <= sigmas * stats["std"] + BAND_TOLERANCE


def _is_retained(value: Column, stats: Column, sigmas: float) -> Column:
    return value.between(stats["low"], stats["high"]) & _in_band(value, stats, sigmas)


def _has_converged(stats: Column, sigmas: float) -> Column:
    return _in_band(stats["low"], stats, sigmas) & _in_band(
        stats["high"], stats, sigmas
    )


def _stats_struct(
    count: Column, mean: Column, m2: Column, low: Column, high: Column, passes: Column
) -> Column:
    """Build a group's statistics struct; ``m2`` is the sum of squared deviations from the mean."""
    fields = {"kept": count, "passes": passes, "mean": mean, "std": F.sqrt(m2 / count)}
    return F.struct(
        *[v.alias(name) for name, v in (fields | {"low": low, "high": high}).items()]
    )


def _packed_stats(bins: Column, passes: Column) -> Column:
    """Compute statistics for ascending bins using West's weighted running mean and variance."""

    def add_bin(acc: Column, entry: Column) -> Column:
        count = acc["kept"] + entry["count"]
        delta = entry["value"] - acc["mean"]
        mean_shift = delta * (entry["count"] / count)
        return F.struct(
            count.alias("kept"),
            (acc["mean"] + mean_shift).alias("mean"),
            (acc["squares"] + acc["kept"] * delta * mean_shift).alias("squares"),
            F.coalesce(acc["low"], entry["value"]).alias("low"),
            entry["value"].alias("high"),
        )

    def finalize(acc: Column) -> Column:
        return _stats_struct(
            *[acc[name] for name in ("kept", "mean", "squares", "low", "high")], passes
        )

    initial = F.expr(
        "struct(0L kept, 0D mean, 0D squares, double(null) low, double(null) high)"
    )
    return F.aggregate(bins, initial, add_bin, finalize)


def _clip_packed(histogram: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    def clip_once(stats: Column, _: Column) -> Column:
        retained = F.filter(
            "bins", lambda entry: _is_retained(entry["value"], stats, sigmas)
        )
        clipped = _packed_stats(retained, stats["passes"] + 1)
        return F.when(_has_converged(stats, sigmas), stats).otherwise(clipped)

    bins = F.sort_array(F.collect_list(F.struct("value", "count"))).alias("bins")
    # Every pass before convergence drops at least one bin, so one iteration per bin is enough.
    final_stats = F.aggregate("bins", _packed_stats(F.col("bins"), F.lit(0)), clip_once)
    packed = histogram.groupBy(*keys).agg(F.sum("count").alias("count"), bins)
    return packed.select(*keys, "count", final_stats.alias("stats"))


def _distributed_stats(bins: DataFrame, keys: Sequence[str], passes: int) -> DataFrame:
    """Compute per-group statistics, centering sums on the previous mean for numerical stability."""
    delta = F.col("value") - F.col("centre")
    count = F.sum("count")
    mean_shift = F.sum(F.col("count") * delta) / F.sum("count")
    m2 = F.greatest(
        F.sum(F.col("count") * delta**2) - count * mean_shift**2, F.lit(0.0)
    )
    mean = F.max("centre") + mean_shift
    stats = _stats_struct(
        count, mean, m2, F.min("value"), F.max("value"), F.lit(passes)
    )
    return checkpoint(bins.groupBy(*keys, "total").agg(stats.alias("stats")))


def _clip_distributed(bins: DataFrame, keys: Sequence[str], sigmas: float) -> DataFrame:
    stats = F.col("stats")
    histogram = checkpoint(bins).drop("centre", "total")
    converged = []
    while True:
        groups = _distributed_stats(bins, keys, passes=len(converged))
        converged.append(groups.filter(_has_converged(stats, sigmas)))
        unconverged = Lookup(groups.filter(~_has_converged(stats, sigmas)))
        if not unconverged.count:
            return union_batches(converged).withColumnRenamed("total", "count")
        retained = unconverged.join(histogram, keys).filter(
            _is_retained(F.col("value"), stats, sigmas)
        )
        bins = retained.withColumn("centre", stats["mean"])


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float,
    max_packed_bins: int = MAX_PACKED_BINS,
) -> DataFrame:
    """Clip each group's finite values at ``sigmas`` population standard deviations.

    Returns one row per group: the ``count`` of input values, the number ``kept``, the number of
    ``passes`` that dropped values, and the ``mean``, ``std``, ``low`` and ``high`` of those kept.
    """
    histogram = checkpoint(df.groupBy(*keys, F.col(value_col).alias("value")).count())
    group_sizes = histogram.groupBy(*keys).agg(
        F.count("*").alias("bins"),
        F.sum("count").alias("total"),
        (F.sum(F.col("count") * F.col("value")) / F.sum("count")).alias("centre"),
    )
    large_groups = Lookup(
        group_sizes.filter(F.col("bins") > max_packed_bins).drop("bins")
    )
    results = [
        _clip_packed(large_groups.join(histogram, keys, "left_anti"), keys, sigmas)
    ]
    if large_groups.count:
        results.append(
            _clip_distributed(large_groups.join(histogram, keys), keys, sigmas)
        )
    return union_batches(results).select(*keys, "count", "stats.*")
