"""Set similarity join and clustering using the posting lists of an inverted index.

Each input row represents a set and has these columns:

``node``     the set's identifier
``size``     its total number of tokens
``tokens``   the subset of its tokens that may also occur in another set
``keys``     the keys of the posting lists it appears in
``matches``  its minimum number of shared keys; a candidate pair must reach the lower of the two
``rarity``   a score that is low for sets likely to be similar to many others

Clustering does not need edges between sets that are already connected. In the first iteration, and
for as long as the posting lists remain dense, each set is compared only with one leader per list,
which merges large near-duplicate clusters in linear time. A final pass checks all candidate pairs
that are still in different components, so the connected components are exactly those of the full
join.
"""

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.runtime import CheckpointStore
from stationlake.operators.components import label_components
from stationlake.operators.joins import lookup_join, salted_join
from stationlake.storage.folders import reduce_partitions

BITMAP_WORDS = 8
# Posting lists are dense if checking all pairs would take more comparisons than this per posting.
STEPS_PER_POSTING = 8
# Long posting lists are salted into slices of about this length to spread them across tasks.
SLICE_LENGTH = 1024


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to an exact fraction so that float rounding cannot affect a match."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold is above 0 and at most 1: {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _bitmap() -> Column:
    """Build an XOR bitmap of ``tokens``.

    Each token flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    number of tokens in which the sets differ.
    """
    word_expr = f"""aggregate(
        filter(tokens, token -> pmod(token >> 6, {BITMAP_WORDS}) = word),
        0L, (bits, token) -> bits ^ shiftleft(1L, int(token & 63)))"""
    return F.expr(f"transform(sequence(0, {BITMAP_WORDS - 1}), word -> {word_expr})")


class SetSimilarityJoin:
    """Self-join that matches sets whose Jaccard similarity is at least ``threshold``."""

    def __init__(
        self, sets_df: DataFrame, threshold: Fraction, checkpoints: CheckpointStore
    ) -> None:
        self._threshold = threshold
        self._steps = checkpoints
        sketch = F.struct(
            "size",
            F.size("tokens").alias("listed"),
            "matches",
            "rarity",
            _bitmap().alias("bitmap"),
        )
        self._sets, _ = checkpoints.keep(
            sets_df.select("node", "tokens", "keys", sketch.alias("sketch"))
        )

    def _postings(self) -> DataFrame:
        component = F.col("node").alias("component")
        return self._sets.select(
            F.explode("keys").alias("key"), "node", component, "sketch"
        )

    def _open_lists(
        self, postings_df: DataFrame, priority: Column
    ) -> tuple[DataFrame, int, int]:
        """Return the postings of multi-component lists, their count, and the comparison count.

        Each posting is annotated with its list's ``length``, the list's largest component
        (``main``), and that component's ``leader``.
        """
        leader = F.min_by(F.struct("node", "sketch"), F.struct(priority, "node")).alias(
            "leader"
        )
        rank = F.struct("count", -F.col("priority"), "component")
        list_stats_df = (
            postings_df.groupBy("key", "component")
            .agg(F.count("*").alias("count"), F.min(priority).alias("priority"), leader)
            .groupBy("key")
            .agg(
                F.count("*").alias("components"),
                F.sum("count").alias("length"),
                F.max_by("component", rank).alias("main"),
                F.max_by("leader", rank).alias("leader"),
            )
            .filter("components > 1")
        )
        list_stats_df, _ = self._steps.keep(
            reduce_partitions(list_stats_df.drop("components"))
        )
        lengths_df = list_stats_df.select("key", F.col("length").alias("count"))
        n_comparisons = F.when(
            F.col("component") != F.col("main"), F.col("length").cast("double")
        )
        active_df, metrics = self._steps.keep(
            reduce_partitions(
                salted_join(
                    postings_df,
                    list_stats_df.hint("merge"),
                    ["key"],
                    key_counts=lengths_df,
                )
            ),
            pairs=F.sum(n_comparisons),
        )
        return active_df, metrics["rows"], metrics["pairs"]

    def _slack(self, left: Column, right: Column) -> Column:
        """Return a margin that is negative if two sketches rule out reaching the threshold."""
        hamming_distance = sum(
            F.bit_count(left["bitmap"][word].bitwiseXOR(right["bitmap"][word]))
            for word in range(BITMAP_WORDS)
        )
        total_size = left["size"] + right["size"]
        n_unshared = total_size - left["listed"] - right["listed"]
        min_difference = n_unshared + F.greatest(
            hamming_distance, F.abs(left["listed"] - right["listed"])
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        return total_size * (denominator - numerator) - min_difference * (
            denominator + numerator
        )

    def _pairs_with_leaders(self, active_df: DataFrame) -> DataFrame:
        """Pair each set with the leader that has the most slack in each other component."""
        slack = self._slack(F.col("sketch"), F.col("leader.sketch"))
        return (
            active_df.filter((F.col("component") != F.col("main")) & (slack >= 0))
            .groupBy(F.col("node").alias("a"), "main")
            .agg(F.max_by("leader.node", F.struct(slack, "leader.node")).alias("b"))
        )

    def _remaining_pairs(self, active_df: DataFrame) -> DataFrame:
        """Return candidate pairs from different components that share enough posting lists."""
        n_slices = F.ceil(F.col("length") / SLICE_LENGTH)
        non_main_df = active_df.filter(F.col("component") != F.col("main"))
        non_main_df = non_main_df.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
        )
        salted_df = active_df.withColumn(
            "slice", F.pmod(F.xxhash64("node"), n_slices)
        ).hint("merge")
        is_canonical_pair = F.expr("y.component = y.main OR x.component < y.component")
        return (
            non_main_df.alias("x")
            .join(salted_df.alias("y"), ["key", "slice"])
            .filter(
                is_canonical_pair
                & (self._slack(F.col("x.sketch"), F.col("y.sketch")) >= 0)
            )
            .groupBy(
                F.least("x.node", "y.node").alias("a"),
                F.greatest("x.node", "y.node").alias("b"),
                F.least("x.sketch.matches", "y.sketch.matches").alias("required"),
            )
            .count()
            .filter("count >= required")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their ``similarity``.

        ``b`` may be skewed towards a single leader. It is joined last, when the rows are large
        enough for Spark to detect and split the skewed partition.
        """
        for side in "ab":
            side_df = self._sets.select(
                F.col("node").alias(side), F.struct("*").alias(f"{side}_set")
            )
            pairs = pairs.join(side_df.hint("merge"), side)
        min_shared_keys = F.least("a_set.sketch.matches", "b_set.sketch.matches")
        overlap = F.when(
            F.size(F.array_intersect("a_set.keys", "b_set.keys")) >= min_shared_keys,
            F.size(F.array_intersect("a_set.tokens", "b_set.tokens")).cast("long"),
        )
        total_size = F.col("a_set.sketch.size") + F.col("b_set.sketch.size")
        numerator, denominator = self._threshold.as_integer_ratio()
        return pairs.filter(
            overlap * (denominator + numerator) >= total_size * numerator
        ).select("a", "b", (overlap / (total_size - overlap)).alias("similarity"))

    def links(self) -> DataFrame:
        """Return every matching pair as ``a``, ``b`` and ``similarity``, with ``a < b``."""
        active_df, _, _ = self._open_lists(self._postings(), F.col("sketch.rarity"))
        return self._verified(self._remaining_pairs(active_df))

    def components(self) -> DataFrame:
        """Label each ``node`` with the smallest node in its connected ``component``."""
        nodes_df = self._sets.select("node")
        labels_df = nodes_df.withColumn("component", F.col("node"))
        postings_df = self._postings()
        priority = F.col("sketch.rarity")
        prev_n_pairs = math.inf
        for iteration in itertools.count():
            active_df, n_postings, n_pairs = self._open_lists(postings_df, priority)
            if not n_postings:
                break
            use_leaders = (
                not iteration
                or STEPS_PER_POSTING * n_postings < n_pairs <= prev_n_pairs / 2
            )
            candidates_df = (
                self._pairs_with_leaders(active_df)
                if use_leaders
                else self._remaining_pairs(active_df)
            )
            edges_df = self._verified(candidates_df).select("a", "b").union(labels_df)
            labels_df = label_components(nodes_df, "node", edges_df, "component")
            if not use_leaders:
                break
            postings_df = lookup_join(
                active_df.select("key", "node", "sketch"), labels_df, ["node"]
            )
            priority = F.hash("key", "node", F.lit(iteration)).cast("double")
            prev_n_pairs = n_pairs
        return labels_df
