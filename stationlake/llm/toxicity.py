"""Toxicity scoring with a string-kernel SVM that is robust to gaps and inserted characters.

Training uses multiple-instance learning: each labelled sentence is represented by its most
offensive word, or witness (Andrews, Tsochantaridis and Hofmann, NIPS 2002). Labels may also cover
longer texts: all sentences of a clean text are clean, while in a toxic text the sentences whose
words are rarest in clean texts are treated as toxic. A text's score is a logistic function of its
highest word margins and its length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    distinct_per_row,
    from_binary,
    offsets_to_row_indices,
    run_offsets,
    to_binary,
)
from stationlake.llm.corpus import deduplicate_by_key, select_texts
from stationlake.llm.runtime import map_texts
from stationlake.llm.string_kernel import KernelSvm, fit_kernel_svm
from stationlake.llm.words import split_words
from stationlake.operators.dedupe import first_per_key
from stationlake.operators.sequences import with_prefix_sums
from stationlake.storage.folders import reduce_partitions, checkpoint_with_metrics

# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
STEM_LENGTHS = (4, 5, 6, 7, 8)
POOLING_TOP_K = 3
MIN_MARGIN = -1.0
MINING_ROUNDS = 3
EXAMPLES_PER_ROUND = 1500
# Longer words are still scored, but are not used as training examples.
MAX_EXAMPLE_LENGTH = 64
ERROR_COST = 4.0
OBFUSCATED_FRACTION = 0.02
TOP_WORD_ONLY_FRACTION = 0.25
BYTES_PER_ROW = 64
SENTENCE_BATCH_SIZE = 2**14


class _NormalizedWords:
    """Dictionary-encoded words, reduced to lowercase letters, with ``s p a c e d`` words joined."""

    def __init__(self, texts: pa.Array) -> None:
        words, offsets = split_words(texts)
        data, byte_offsets = from_binary(words)
        is_single_char = pc.utf8_length(pc.ascii_rtrim(words, ".,;:!?")).to_numpy() == 1
        is_boundary = np.ones(len(byte_offsets), bool)
        is_boundary[1:-1] = ~(is_single_char[:-1] & is_single_char[1:])
        is_boundary[offsets] = True
        raw_words = (
            to_binary(data, byte_offsets[is_boundary])
            .view(pa.string())
            .dictionary_encode()
        )
        normalized = pc.utf8_lower(raw_words.dictionary)
        for symbol, letter in LEETSPEAK_MAP.items():
            normalized = pc.replace_substring(normalized, symbol, letter)
        normalized = pc.replace_substring_regex(
            normalized, r"\PL+", ""
        ).dictionary_encode()
        self.vocabulary = normalized.dictionary
        self.ids = normalized.indices.take(raw_words.indices).to_numpy()
        self.offsets = np.flatnonzero(is_boundary).searchsorted(offsets)


def _top_k_per_row(
    values: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest values, and their zero-based ranks."""
    order = np.lexsort((-values, rows))
    row_offsets = run_offsets(rows[order])
    ranks = np.arange(len(order)) - np.repeat(row_offsets[:-1], np.diff(row_offsets))
    return order[ranks < k], ranks[ranks < k]


def _pool_features(
    margins: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build each text's features: its top-k word margins, its log length and an intercept."""
    candidates = np.flatnonzero((margins > MIN_MARGIN)[ids])
    values = margins[ids[candidates]]
    rows = offsets.searchsorted(candidates, "right") - 1
    top_k, ranks = _top_k_per_row(values, rows, POOLING_TOP_K)
    pooled = np.zeros((len(offsets) - 1, POOLING_TOP_K))
    pooled[rows[top_k], ranks] = values[top_k] - MIN_MARGIN
    return np.column_stack([pooled, np.log1p(np.diff(offsets)), np.ones(len(pooled))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Fit a ridge logistic regression and correct its intercept to the true prior, ``toxic_share``.

    One insult is enough to make a text toxic, so each toxic text is also added as a down-weighted
    example that keeps only its highest word margin.
    """
    top_word_only = features[is_toxic]
    top_word_only[:, 1:POOLING_TOP_K] = 0
    examples = np.vstack([features, top_word_only])
    labels = np.append(is_toxic, np.ones(len(top_word_only)))
    sample_weights = np.repeat(
        [1, TOP_WORD_ONLY_FRACTION], [len(features), len(top_word_only)]
    )
    ridge = np.diag([0.1] * (features.shape[1] - 1) + [1e-6])
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(examples @ weights)
        hessian = examples.T * (sample_weights * probs * (1 - probs)) @ examples + ridge
        step = np.linalg.solve(
            hessian, examples.T @ (sample_weights * (labels - probs)) - ridge @ weights
        )
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    weights[-1] += np.log(
        toxic_share / (1 - toxic_share) * (~is_toxic).sum() / is_toxic.sum()
    )
    return weights


def _likelihood_ratios(
    words: _NormalizedWords, text_offsets: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each word's toxic-to-clean likelihood ratio, maximized over the word and its stems."""
    ids, offsets = distinct_per_row(words.ids, text_offsets)

    def compute_ratios(terms: pa.Array) -> np.ndarray:
        word_to_term = terms.dictionary_encode().indices.to_numpy()
        term_ids, term_offsets = distinct_per_row(word_to_term[ids], offsets)
        toxic_counts = np.bincount(
            term_ids, is_toxic[offsets_to_row_indices(term_offsets)]
        )
        clean_counts = np.bincount(term_ids) - toxic_counts
        return (toxic_counts / (clean_counts * is_toxic.sum() / (~is_toxic).sum() + 1))[
            word_to_term
        ]

    stems = [
        pc.utf8_slice_codeunits(words.vocabulary, 0, length) for length in STEM_LENGTHS
    ]
    return np.maximum.reduce(
        [compute_ratios(terms) for terms in [words.vocabulary, *stems]]
    )


def _top_word_per_sentence(
    words: _NormalizedWords, scores: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentences with a word scoring above ``threshold``, and the top word id of each."""
    eligible, results = scores > threshold, []
    for start, stop in pairwise(
        [*words.offsets[::SENTENCE_BATCH_SIZE], len(words.ids)]
    ):
        positions = start + np.flatnonzero(eligible[words.ids[start:stop]])
        sentences = words.offsets.searchsorted(positions, "right") - 1
        best, _ = _top_k_per_row(scores[words.ids[positions]], sentences, 1)
        results.append((sentences[best], words.ids[positions[best]]))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (``machine``) and its calibration weights.

    Without examples of both classes there is no SVM, and any text with words scores ``toxic_share``.
    """

    toxic_share: float
    machine: KernelSvm | None = None
    calibration: np.ndarray | None = None

    def score(self, texts: pa.Array) -> np.ndarray:
        words = _NormalizedWords(texts)
        has_words = np.diff(words.offsets) > 0
        if self.machine is None:
            return has_words * self.toxic_share
        pooled = _pool_features(
            self.machine.margins(words.vocabulary), words.ids, words.offsets
        )
        return has_words * _sigmoid(pooled @ self.calibration)


def fit_model(
    texts: pa.Array, is_toxic: np.ndarray, toxic_share: float, num_landmarks: int
) -> ToxicityModel:
    """Fit the model to an in-memory sample, mining hard negatives from clean texts each round."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(toxic_share)
    sentences = pc.split_pattern_regex(texts, r"[.!?]\s|\n")
    sentence_to_text = pc.list_parent_indices(sentences).to_numpy()
    words = _NormalizedWords(sentences.flatten())
    text_offsets = words.offsets[sentences.offsets]
    # Arrow's pool would retain the memory used for splitting, but the rest of the fit uses NumPy.
    del sentences
    pa.default_memory_pool().release_unused()

    ratios = _likelihood_ratios(words, text_offsets, is_toxic)
    sentence_ids, witnesses = _top_word_per_sentence(words, ratios, 1)
    text_ids = sentence_to_text[sentence_ids]
    max_ratios = np.zeros(len(texts))
    np.maximum.at(max_ratios, text_ids, ratios[witnesses])
    is_positive = is_toxic[text_ids] & (ratios[witnesses] >= max_ratios[text_ids] / 2)
    vocab_size = len(words.vocabulary)
    toxic_counts = np.bincount(witnesses[is_positive], minlength=vocab_size)
    clean_counts = np.bincount(
        words.ids[np.repeat(~is_toxic, np.diff(text_offsets))], minlength=vocab_size
    )
    lengths = pc.utf8_length(words.vocabulary).to_numpy()

    def select_top_words(priorities: np.ndarray) -> np.ndarray:
        eligible = np.flatnonzero((priorities > 0) & (lengths <= MAX_EXAMPLE_LENGTH))
        return eligible[
            np.argsort(-priorities[eligible], kind="stable")[:EXAMPLES_PER_ROUND]
        ]

    positives = select_top_words(toxic_counts * ratios)
    if not len(positives):
        return ToxicityModel(toxic_share)
    negatives = select_top_words(clean_counts * (ratios + 0.1))
    # Augment the data with a lower-cost copy of each offensive word that has a character inserted.
    offensive = words.vocabulary.take(positives).to_pylist()
    obfuscated = pa.array([f"{w[: len(w) // 2]}_{w[len(w) // 2 :]}" for w in offensive])
    hardness = ratios
    for _ in range(MINING_ROUNDS):
        negatives = negatives[np.argsort(-hardness[negatives], kind="stable")]
        counts = [
            toxic_counts[positives],
            clean_counts[negatives],
            toxic_counts[positives] * OBFUSCATED_FRACTION,
        ]
        ranks = np.append(np.arange(len(positives)), np.arange(len(negatives)))
        svm = fit_kernel_svm(
            pa.concat_arrays(
                [words.vocabulary.take(np.append(positives, negatives)), obfuscated]
            ),
            signs=np.repeat([1.0, -1.0, 1.0], list(map(len, counts))),
            costs=ERROR_COST * np.sqrt(np.concatenate(counts)),
            landmarks=np.argsort(ranks, kind="stable")[:num_landmarks],
        )
        hardness = margins = svm.margins(words.vocabulary)
        negatives = np.union1d(
            negatives, select_top_words((margins - MIN_MARGIN) * (clean_counts > 0))
        )
    calibration = _calibrate(
        _pool_features(margins, words.ids, text_offsets), is_toxic, toxic_share
    )
    return ToxicityModel(toxic_share, svm, calibration)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = 24 * 2**20,
    num_landmarks: int = 768,
) -> ToxicityModel:
    """Train on sentences or longer texts that ``labels`` marks as ``toxic`` (1) or clean (0).

    Training uses a deterministic, stratified sample of distinct texts of at most ``sample_bytes``,
    with a third of that budget for toxic texts. Null labels are ignored, and a document with
    conflicting labels is treated as toxic.
    """
    texts = deduplicate_by_key(select_texts(docs))
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna()
    )
    size = (F.octet_length("text") + BYTES_PER_ROW).cast("long").alias("size")
    labelled, metrics = checkpoint_with_metrics(
        reduce_partitions(
            texts.select("doc_id", size, F.xxhash64("text").alias("lot")).join(
                doc_labels, "doc_id"
            )
        ),
        toxic_share=F.avg(F.col("toxic").cast("int")),
    )
    budget = F.when(F.col("toxic"), sample_bytes // 3).otherwise(2 * sample_bytes // 3)
    deduplicated = first_per_key(
        labelled.filter(F.col("size") <= budget), ["toxic", "lot"], ["doc_id"]
    )
    cumulative = with_prefix_sums(
        deduplicated, ["lot"], ["toxic"], before=F.col("size")
    )
    sampled_labels = cumulative.filter(
        F.col("before") + F.col("size") <= budget
    ).select("doc_id", "toxic")
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id").toArrow().sort_by("doc_id")
    )
    return fit_model(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        metrics["toxic_share"] or 0.0,
        num_landmarks,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, based only on that row's text.

    A null or empty text scores 0. Duplicate rows and null ids are preserved.
    """
    return map_texts(
        select_texts(docs),
        lambda block: {"score": model.score(block["text"])},
        "doc_id long, score double",
    )
