"""Quality filters with thresholds calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). A third of the labelled documents are used
to propose an ordered list of cutoffs, each adding to the rejections of the previous ones. The rest
are held out to determine, per stratum, how many of those cutoffs can be applied: an exact binomial
test must show that at most ``risk`` of the good documents are rejected. The hypotheses within a
stratum are nested, so they can be tested in a fixed sequence at a single significance level. That
level is divided by the number of strata (Bonferroni correction).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    RollingHash,
    range_mask,
    from_binary,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    splitmix64,
)
from stationlake.llm.corpus import select_texts
from stationlake.llm.runtime import Columns, map_batches, map_texts
from stationlake.llm.words import Words, byte_lookup_table
from stationlake.operators.joins import lookup_join
from stationlake.storage.folders import (
    checkpoint,
    reduce_partitions,
    checkpoint_with_metrics,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
IS_SYMBOL = byte_lookup_table(b"#*$%&|<>")

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)


class QualityRule(NamedTuple):
    """A ratio of two counts that is high for low-quality text. Cutoffs range from 0 to ``top``."""

    numerator: str
    denominator: str
    top: float = 1.0

    def level(self) -> Column:
        ratio = F.col(self.numerator) / F.greatest(self.denominator, F.lit(1))
        return F.least(F.floor(ratio / self.top * CUTOFF_LEVELS), F.lit(CUTOFF_LEVELS))


CUTOFF_LEVELS = 100
RULES = {
    "symbols": QualityRule("n_symbols", "n_words"),
    "shouting": QualityRule("n_upper_words", "n_words"),
    "no_letters": QualityRule("n_letterless_words", "n_words"),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines"),
    "repetition": QualityRule("n_repeat_words", "n_words"),
    "long_words": QualityRule("word_chars", "n_words", top=25),
    "short_words": QualityRule("n_words", "word_chars"),
}
# A candidate cutoff must reject this many bad documents for each good document it rejects.
FALSE_REJECTION_COST = 10


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    rows = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    keys = np.sort(rows << 32 | line_ids)
    distinct_rows = keys[run_offsets(keys)[:-1]] >> 32
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct_rows, minlength=len(texts)
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by n-grams that occur more than once within each text.

    Candidates are found by rolling hash, then verified by word id to rule out hash collisions.
    """
    keys = (offsets_to_row_indices(words.offsets) << 32 | words.ids).view(np.uint64)
    starts, _ = words.windows(REPEAT_WINDOW)
    starts = starts[
        _duplicate_mask(RollingHash(splitmix64(keys)).of(starts, REPEAT_WINDOW))
    ]
    candidates = np.flatnonzero(range_mask(starts, REPEAT_WINDOW, len(keys)))
    # Prefix doubling: ranking the distinct 1-, 2- and 4-grams gives each 8-gram an exact id.
    ngram_ids, width = keys[candidates], 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        ranks = np.unique(ngram_ids, return_inverse=True)[1]
        ngram_ids = ranks[:-step] << 32 | ranks[step:]
        width = width + step
    starts = starts[_duplicate_mask(ngram_ids[candidates.searchsorted(starts)])]
    is_repeated = range_mask(starts, REPEAT_WINDOW, len(keys))
    return row_sums(is_repeated, words.offsets)


def _compute_text_stats(block: pa.RecordBatch) -> Columns:
    words = Words(block["text"])
    data, offsets = from_binary(block["text"])
    n_lines, n_distinct_lines = _line_counts(block["text"])

    def sum_over_words(values: pa.Array) -> np.ndarray:
        return row_sums(values.to_numpy(zero_copy_only=False)[words.ids], words.offsets)

    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_symbols": np.diff(np.flatnonzero(IS_SYMBOL[data]).searchsorted(offsets)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_upper_words": sum_over_words(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": sum_over_words(pc.invert(has_letter)),
    }


def _fingerprint(stratum: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of the inputs to the quality decision.

    The hash distinguishes rows with null or duplicate ids.
    """
    return F.struct(
        "doc_id", F.xxhash64("text", F.isnull("text"), stratum).alias("content")
    )


def measure_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the ``COUNT_COLUMNS`` and ``base_failed`` for every row.

    The base rules need no labels. They reject texts that are too short or too repetitive.
    """
    texts_df = select_texts(
        docs,
        F.col(stratum).cast("string").alias("stratum"),
        _fingerprint(stratum)["content"].alias("content"),
    )
    ddl = ", ".join(
        [
            "doc_id long, stratum string, content long",
            *[f"{n} long" for n in COUNT_COLUMNS],
        ]
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return checkpoint(
        map_texts(texts_df, _compute_text_stats, ddl).withColumn(
            "base_failed", base_failed
        )
    )


class Cutoff(NamedTuple):
    rule: str
    level: int

    def rejects(self) -> Column:
        return RULES[self.rule].level() >= self.level


def _first_rejecting_cutoff(cutoffs: list[Cutoff]) -> Column:
    """Return the 1-based index of the first cutoff that rejects a document, or null if none do."""
    indices = [F.when(cutoff.rejects(), n) for n, cutoff in enumerate(cutoffs, start=1)]
    return F.coalesce(*indices, F.lit(None).cast("int"))


def _propose_cutoffs(labelled_df: DataFrame) -> list[Cutoff]:
    """Greedily select cutoffs, each maximizing the gain on the documents not yet rejected."""
    cutoffs: list[Cutoff] = []
    levels = F.posexplode(F.array(*[rule.level() for rule in RULES.values()]))
    gain = F.when(F.col("good"), -FALSE_REJECTION_COST).otherwise(1).alias("gain")
    while len(cutoffs) < len(RULES):
        remaining_df = labelled_df.filter(_first_rejecting_cutoff(cutoffs).isNull())
        gains = np.zeros((len(RULES), CUTOFF_LEVELS + 1))
        histogram = remaining_df.select(levels.alias("rule", "level"), gain).groupBy(
            "rule", "level"
        )
        for rule, level, total in histogram.sum("gain").collect():
            gains[rule, : level + 1] += total
        if gains.max() <= 1:
            break
        rule = gains.max(axis=1).argmax()
        best_levels = np.flatnonzero(gains[rule] == gains.max())
        cutoffs.append(
            Cutoff(list(RULES)[rule], int(best_levels[len(best_levels) // 2]))
        )
    return cutoffs


def binomial_tail(events: int, trials: int, rate: float) -> float:
    """Return the exact binomial CDF: the probability of at most ``events`` in ``trials``."""
    k = np.arange(events)
    log_ratios = np.log((trials - k) / (k + 1) * rate / (1 - rate))
    log_terms = trials * math.log1p(-rate) + np.append(0, np.cumsum(log_ratios))
    return min(float(np.exp(np.logaddexp.reduce(log_terms))), 1.0)


def _certify_cutoffs(
    good_df: DataFrame, cutoffs: list[Cutoff], risk: float, confidence: float
) -> DataFrame:
    n_rejected = [
        F.count_if(_first_rejecting_cutoff(cutoffs) <= n + 1)
        for n in range(len(cutoffs))
    ]
    counts_df = good_df.groupBy("stratum").agg(
        F.count("*").alias("n_good"),
        F.array(*n_rejected).cast("array<long>").alias("n_rejected"),
    )
    counts_df, metrics = checkpoint_with_metrics(reduce_partitions(counts_df))
    alpha = (1 - confidence) / max(metrics["rows"], 1)

    def certify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        columns = batch.to_pydict()
        p_values = [
            [binomial_tail(count, trials, risk) for count in counts]
            for trials, counts in zip(
                columns["n_good"], columns["n_rejected"], strict=True
            )
        ]
        certified = [
            sum(p <= alpha for p in sorted_p_values) for sorted_p_values in p_values
        ]
        yield columns | {"p_values": p_values, "certified": certified}

    ddl = f"{counts_df.schema.toDDL()}, p_values array<double>, certified int"
    return map_batches(counts_df, certify_batch, ddl)


@dataclass(frozen=True)
class Calibration:
    """Ordered cutoffs, with test statistics and the number ``certified`` for each ``stratum``."""

    cutoffs: list[Cutoff]
    strata: DataFrame

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add the ``kept`` flag and ``rejected_by``, which is ``base``, a rule name, or null."""
        join_key = F.struct("stratum").alias("key")
        strata_df = self.strata.select(join_key, "certified")
        joined_df = lookup_join(
            stats_df.select("*", join_key), strata_df, ["key"], "left"
        )
        cutoff_index = _first_rejecting_cutoff(self.cutoffs)
        rule_names = F.lit([cutoff.rule for cutoff in self.cutoffs]).cast(
            "array<string>"
        )
        rule = F.when(
            cutoff_index <= F.col("certified"), F.element_at(rule_names, cutoff_index)
        )
        reason = F.when(F.col("base_failed"), "base").otherwise(rule)
        return joined_df.select(
            *stats_df.columns,
            reason.isNull().alias("kept"),
            reason.alias("rejected_by"),
        )


def calibrate(
    stats_df: DataFrame, labels: DataFrame, risk: float = 0.05, confidence: float = 0.95
) -> Calibration:
    """Calibrate cutoffs on ``labels``, where ``quality`` is 1 for good documents and 0 for bad.

    If the labelled documents are a random sample, then with probability ``confidence`` there is no
    stratum in which the cutoffs reject more than ``risk`` of the good documents that pass the base
    rules. A stratum with too few labels to certify this falls back to the base rules. Null is
    treated as its own stratum. Null labels are ignored, and a document with conflicting labels
    counts as good.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence lie between 0 and 1")
    doc_labels_df = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    labelled_df = checkpoint(
        reduce_partitions(
            stats_df.filter(~F.col("base_failed")).join(doc_labels_df, "doc_id")
        )
    )
    is_train = F.pmod(F.xxhash64("doc_id"), 3) == 0
    cutoffs = _propose_cutoffs(labelled_df.filter(is_train))
    held_out_df = labelled_df.filter(~is_train & F.col("good")).dropDuplicates(
        ["doc_id", "content"]
    )
    return Calibration(
        cutoffs, _certify_cutoffs(held_out_df, cutoffs, risk, confidence)
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **bounds: float
) -> DataFrame:
    """Compute text statistics, calibrate cutoffs within ``bounds`` and apply them to every row.

    Duplicate rows and null ids are included. A null or empty text has counts of 0 and fails the
    base rules.
    """
    stats_df = measure_documents(docs, stratum)
    return calibrate(stats_df, labels, **bounds).judge(stats_df)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", **bounds: float
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``."""
    results_df = evaluate_quality(docs, labels, stratum, **bounds)
    rejected_df = results_df.filter(~F.col("kept")).select(
        F.struct("doc_id", "content").alias("key")
    )
    keyed_df = docs.select(
        _fingerprint(stratum).alias("key"), F.struct("*").alias("row")
    )
    return lookup_join(keyed_df, rejected_df.distinct(), ["key"], "left_anti").select(
        "row.*"
    )
