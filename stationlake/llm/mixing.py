"""Mix data sources to target weights using a low-discrepancy schedule.

The training stream is a sequence of slots, each holding one block of words. Slot ``i`` is assigned
to the source whose segment of the unit interval contains the golden-ratio point
``frac(i * 0.618...)``. These points are distributed evenly enough that any contiguous range of
slots approximates the target proportions. Each source's documents are reshuffled every epoch and
split into fixed-size blocks, and the source's n-th slot receives its n-th block.
"""

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.corpus import WHITESPACE_CHARS, deduplicate_by_key, text_or_empty
from stationlake.operators.joins import Lookup, lookup_join
from stationlake.operators.sequences import number_rows, with_prefix_sums
from stationlake.storage.folders import (
    checkpoint,
    reduce_partitions,
    checkpoint_with_metrics,
)

# The fractional part of the golden ratio. Decimal keeps its multiples exact for any slot.
GOLDEN_FRACTION = Decimal("0.61803398874989485")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a training stream.

    ``documents`` has ``doc_id``, ``size``, ``source_size`` and the source's ``target``.

    ``stream`` has one row per document chunk: ``n_words`` words of ``doc_id`` starting at
    ``first_word``, for a given ``epoch``. Stream order is by ``slot``, then ``offset`` in the slot.
    """

    documents: DataFrame
    stream: DataFrame

    def words_taken(self) -> DataFrame:
        """Return ``documents`` with ``taken`` (words sampled, with repeats) and ``first_slot``."""
        usage = self.stream.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return reduce_partitions(
            self.documents.join(usage, "doc_id", "left").fillna(0, "taken")
        )


def cyclic_weights(*weights: float) -> Column:
    """Return an expression that assigns ``weights`` to sources in round-robin order."""
    return F.lit(list(weights))[F.col("source_number") % len(weights)]


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, rounded ``quota`` and sum of prior quotas (``before``).

    Uses water-filling: sources saturate in ascending order of limit / weight. For each source,
    assume all earlier ones are saturated and compute the level (words per unit weight) at which the
    rest would split the remaining budget. Redistributing the excess converges to the highest level.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = number_rows(
        sources, [F.asc_nulls_last("source")], "source_number", start=0
    )
    sources, totals = checkpoint_with_metrics(
        sources.withColumns(
            {
                "weight": F.greatest(weight.cast("double"), F.lit(0.0)),
                "limit": F.col("source_size") * max_epochs,
            }
        ),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    by_saturation = with_prefix_sums(
        sources.filter("weight > 0").withColumn(
            "saturation", F.col("limit") / F.col("weight")
        ),
        ["saturation", "source_number"],
        limits_before=F.col("limit"),
        weights_before=F.col("weight"),
    )
    remaining_words = share * (totals["size"] or 0) - F.col("limits_before")
    candidate_levels = F.try_divide(
        remaining_words, F.lit(totals["weight"]) - F.col("weights_before")
    )
    fill_level = by_saturation.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least(F.col("limit").cast("double"), F.col("weight") * fill_level)
    quotas = sources.withColumns(
        {"target": target, "quota": F.round(target).cast("long")}
    )
    return with_prefix_sums(quotas, ["source_number"], before=F.col("quota"))


def _schedule_slots(targets: Lookup, total_words: int, n_slots: int) -> DataFrame:
    """Assign each ``slot`` a ``source_number`` and its index within that source (``block``)."""
    fraction = (F.col("slot") + 1).cast("decimal(19, 0)") * F.lit(GOLDEN_FRACTION) % 1
    point = F.floor(fraction * F.lit(total_words).cast("decimal(19, 0)")).cast("long")
    points = (
        targets.rows.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    )
    # Range-join points to source intervals by binning, with one source per bin on average.
    bin_width = total_words // max(targets.count, 1) + 1
    lower = F.col("before")
    upper = F.col("before") + F.col("quota") - 1
    bins = F.explode(
        F.sequence(_int_div(lower, bin_width), _int_div(upper, bin_width))
    ).alias("cell")
    intervals = targets.rows.filter("quota > 0").select(
        "source_number", "before", "quota", bins
    )
    assigned_slots = lookup_join(
        points.withColumn("cell", _int_div(F.col("point"), bin_width)),
        intervals,
        ["cell"],
    ).filter(F.col("point").between(lower, upper))
    return with_prefix_sums(
        assigned_slots.select("slot", "source_number"),
        ["slot"],
        ["source_number"],
        block=F.lit(1),
    )


def _build_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and split them into per-block chunks, up to its quota."""
    last_epoch = _int_div(F.col("quota") - 1, F.col("source_size"))
    shuffled = with_prefix_sums(
        documents.filter("size > 0 AND quota > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
        .select("source_number", "quota", "before", "doc_id", "size", "epoch")
        .withColumn("lot", F.xxhash64("doc_id", "epoch", F.lit(seed))),
        ["epoch", "lot", "doc_id"],
        ["source_number"],
        start=F.col("size"),
    )
    start = F.col("start")
    stop = F.least(F.col("start") + F.col("size"), "quota")
    blocks = F.sequence(_int_div(start, block_words), _int_div(stop - 1, block_words))
    block_start = F.col("block") * block_words
    chunk_start = F.greatest(start, block_start)
    return (
        shuffled.filter(start < F.col("quota"))
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "offset": chunk_start - block_start,
                "first_word": chunk_start - start,
                "n_words": F.least(stop, block_start + block_words) - chunk_start,
            }
        )
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of ``share`` times the corpus word count, split across sources by weight.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_number`` (the
    zero-based source index in code point order, nulls last). Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. Targets are
    met to the nearest word: blocks without a scheduled slot are appended after the last slot, and
    slots without a block stay empty. The stream is deterministic for a given input and seed.

    A null source is treated as its own source. Null or negative weights are treated as 0. Texts
    with no words are never sampled. Rows with a null id are dropped, and ids are deduplicated.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )
    doc_sizes = checkpoint(
        deduplicate_by_key(docs).select("doc_id", "source", word_count.alias("size"))
    )
    # Wrap the join key in a struct to make it null-safe: structs of nulls compare equal.
    null_safe_key = {"source": F.struct("source")}
    targets = Lookup(
        _compute_source_targets(doc_sizes, weight, share, max_epochs).withColumns(
            null_safe_key
        )
    )
    documents = targets.join(doc_sizes.withColumns(null_safe_key), ["source"])

    total_words = targets.rows.agg(F.sum("quota")).first()[0] or 0
    n_slots = math.ceil(total_words / block_words)
    block_offset = _int_div(F.col("before"), block_words) + F.col("source_number")
    overflow_slot = n_slots + block_offset + F.col("block")
    stream = (
        _build_blocks(documents, block_words, seed)
        .join(
            _schedule_slots(targets, total_words, n_slots),
            ["source_number", "block"],
            "left",
        )
        .withColumn("slot", F.coalesce("slot", overflow_slot))
        .select("slot", "offset", "doc_id", "epoch", "first_word", "n_words")
    )
    return MixPlan(documents.select("doc_id", "size", "source_size", "target"), stream)


def resample_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Repeat each row of ``docs`` as often as ``mix`` samples it, to the nearest integer."""
    repeat_count = F.round(F.try_divide("taken", "size")).cast("int").alias("times")
    sampled = mix.words_taken().select("doc_id", repeat_count).filter("times > 0")
    rows = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    return rows.join(sampled, "doc_id").select(F.inline(F.array_repeat("row", "times")))
