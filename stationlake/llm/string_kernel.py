"""A gap-weighted subsequence kernel (Lodhi et al., JMLR 2002), and an SVM on its Nyström features.

Word similarity is measured by shared subsequences, including the start and end markers. Each
character that a subsequence skips multiplies its weight by ``DECAY``, and subsequences that skip
more than ``MAX_GAPS`` are pruned. Subsequences are feature-hashed to ``FEATURE_HASH_BITS`` bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationlake.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    splitmix64,
)

NGRAM_ORDERS = (3, 4, 5)
MAX_GAPS = 2
DECAY = 0.6
FEATURE_HASH_BITS = 21
WORD_BATCH_SIZE = 8192
GRAM_BATCH_ROWS = 128
MAX_NEWTON_STEPS = 50

# Each pattern lists the character positions of a subsequence, relative to its first character.
GAP_PATTERNS = [
    (0, *rest)
    for n in NGRAM_ORDERS
    for rest in combinations(range(1, n + MAX_GAPS), n - 1)
]


class _SubsequenceFeatures:
    """Hashed subsequence features for a batch of words, each scaled to approximately unit norm."""

    def __init__(self, words: pa.Array) -> None:
        delimited = pc.binary_join_element_wise("^", words.cast(pa.string()), "$", "")
        text = from_binary(delimited)[0].tobytes().decode()
        padded = np.frombuffer(
            (text + " " * GAP_PATTERNS[-1][-1]).encode("utf-32-le"), "<u4"
        )
        self._hashes = [
            (
                splitmix64(padded + np.uint64(position << 32))
                >> (64 - FEATURE_HASH_BITS)
            ).astype(np.int32)
            for position in range(max(NGRAM_ORDERS))
        ]
        lengths = pc.utf8_length(delimited).to_numpy()
        self._offsets = lengths_to_offsets(lengths)
        self._rows = offsets_to_row_indices(self._offsets)
        self._room = (self._offsets[1:][self._rows] - np.arange(len(text))).astype(
            np.int32
        )
        self._scales = sum(
            self._decay(p) ** 2 * np.maximum(lengths - p[-1], 0) for p in GAP_PATTERNS
        )
        self._scales = np.maximum(self._scales, 1) ** -0.5

    @staticmethod
    def _decay(pattern: tuple[int, ...]) -> float:
        return DECAY ** (pattern[-1] + 1 - len(pattern))

    def _by_shape(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield each gap pattern's hash slot per character, within-word mask and decay weight."""
        num_chars = len(self._rows)
        for pattern in GAP_PATTERNS:
            slots = self._hashes[0][:num_chars].copy()
            for hashes, position in zip(self._hashes[1:], pattern[1:], strict=False):
                slots ^= hashes[position : position + num_chars]
            yield slots, self._room > pattern[-1], self._decay(pattern)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, hash slot and weight of every subsequence (COO format)."""
        parts = [
            (self._rows[mask], slots[mask], decay * self._scales[self._rows[mask]])
            for slots, mask, decay in self._by_shape()
        ]
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def dot(self, slot_weights: np.ndarray) -> np.ndarray:
        char_scores = sum(
            slot_weights.take(slots) * mask * decay
            for slots, mask, decay in self._by_shape()
        )
        return np.add.reduceat(char_scores, self._offsets[:-1]) * self._scales


def kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the word-by-landmark kernel matrix by joining subsequences on their hash slot."""
    columns, slots, weights = _SubsequenceFeatures(landmarks).entries()
    cells, inverse = np.unique(
        slots.astype(np.int64) << 32 | columns, return_inverse=True
    )
    columns = cells & 0xFFFFFFFF
    weights = np.bincount(inverse, weights)
    slot_offsets = lengths_to_offsets(
        np.bincount(cells >> 32, minlength=2**FEATURE_HASH_BITS)
    )
    matrix = np.empty((len(words), len(landmarks)))
    for start in range(0, len(words), GRAM_BATCH_ROWS):
        block = matrix[start : start + GRAM_BATCH_ROWS]
        rows, word_slots, word_weights = _SubsequenceFeatures(
            words.slice(start, len(block))
        ).entries()
        counts = slot_offsets[word_slots + 1] - slot_offsets[word_slots]
        matches = concat_ranges(slot_offsets[word_slots], counts)
        cells = np.repeat(rows * len(landmarks), counts) + columns[matches]
        block.flat = np.bincount(
            cells, np.repeat(word_weights, counts) * weights[matches], block.size
        )
    return matrix


@dataclass(frozen=True)
class KernelSvm:
    """A fitted SVM, with landmark weights summed per hash slot so that scoring takes one pass."""

    slot_weights: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        batches = (
            words.slice(start, WORD_BATCH_SIZE)
            for start in range(0, len(words), WORD_BATCH_SIZE)
        )
        scores = [
            _SubsequenceFeatures(batch).dot(self.slot_weights) for batch in batches
        ]
        return np.concatenate([np.empty(0), *scores]) + self.bias


def _fit_squared_hinge(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize the squared hinge loss by Newton's method, until the active set stops changing."""
    active = np.ones(len(signs), bool)
    for _ in range(MAX_NEWTON_STEPS):
        sqrt_costs = np.sqrt(costs[active])
        scaled = features[active] * sqrt_costs[:, None]
        hessian = scaled.T @ scaled + np.eye(features.shape[1])
        weights = np.linalg.solve(hessian, scaled.T @ (sqrt_costs * signs[active]))
        active, prev_active = signs * (features @ weights) < 1, active
        if (active == prev_active).all():
            break
    return weights


def fit_kernel_svm(
    words: pa.Array, signs: np.ndarray, costs: np.ndarray, landmarks: np.ndarray
) -> KernelSvm:
    """Fit an SVM to words labelled by ``signs`` (+1 or -1); ``landmarks`` index into ``words``."""
    kernel = kernel_matrix(words, words.take(landmarks))
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[landmarks])
    stable = eigenvalues > 1e-6
    whitening = eigenvectors[:, stable] / np.sqrt(eigenvalues[stable])
    features = np.column_stack([kernel @ whitening, np.ones(len(words))])
    weights = _fit_squared_hinge(features, signs, costs)
    rows, slots, values = _SubsequenceFeatures(words.take(landmarks)).entries()
    slot_weights = np.bincount(
        slots, values * (whitening @ weights[:-1])[rows], 2**FEATURE_HASH_BITS
    )
    return KernelSvm(slot_weights.astype(np.float32), weights[-1])
