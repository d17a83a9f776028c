"""Re-Pair compression of a sequence of token ids (Larsson and Moffat, DCC 1999).

Repeatedly replaces the most frequent pairs of adjacent symbols with new symbols. This variant
replaces many pairs per pass; where two occurrences overlap, the more frequent pair takes priority.
"""

from dataclasses import dataclass

import numpy as np

from stationlake.llm.arrays import (
    SPLITMIX_GAMMA,
    alternating_mask,
    lengths_to_offsets,
    run_offsets,
)

# A rule costs three integers to store and saves one per use, so it needs four uses to save space.
MIN_PAIR_COUNT = 4
# Stop after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.02
# Small enough for the intermediate arrays to fit in the CPU cache.
LOOKUP_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and its compressed sequence.

    Symbol ``first_rule + i`` produces ``left[i], right[i]`` and expands to ``lengths[i]`` ids.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only the symbols that cover them."""
        lengths = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], "<u4")
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            rules = symbols[nonterminals] - self.first_rule
            positions = positions[nonterminals]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[start - offsets[first] : stop - offsets[first]]


def _frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    repeated_pairs = sorted_pairs[MIN_PAIR_COUNT - 1 :]
    repeated_pairs = repeated_pairs[
        repeated_pairs == sorted_pairs[: len(repeated_pairs)]
    ]
    offsets = run_offsets(repeated_pairs)
    return repeated_pairs[offsets[np.argsort(-np.diff(offsets), kind="stable")]]


def _ranks(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``frequent_pairs``, or ``len(frequent_pairs)`` if not found.

    Lookups use a hash table without chaining. On a collision, the more frequent pair keeps the
    slot and the other is deferred to the next pass.
    """
    hash_bits = (8 * len(frequent_pairs)).bit_length()

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(SPLITMIX_GAMMA) >> (64 - hash_bits)).view(np.int64)

    hash_table = np.zeros(2**hash_bits, np.int32)
    occupied_slots, first_indices = np.unique(
        hash_to_slots(frequent_pairs), return_index=True
    )
    hash_table[occupied_slots] = first_indices
    ranks = np.empty(len(pairs), np.int32)
    for start in range(0, len(pairs), LOOKUP_BATCH_SIZE):
        batch = slice(start, start + LOOKUP_BATCH_SIZE)
        keys = pairs[batch].copy()
        candidates = hash_table.take(hash_to_slots(keys))
        ranks[batch] = np.maximum(
            candidates,
            (frequent_pairs.take(candidates) != keys) * np.int32(len(frequent_pairs)),
        )
    return ranks


def _select_replacement_positions(ranks: np.ndarray, sentinel_rank: int) -> np.ndarray:
    """Return the start positions of frequent pairs that no higher-priority pair overlaps.

    Within a run of identical symbols, every other position is selected.
    """
    selected = ranks < sentinel_rank
    selected[1:] &= ranks[1:] <= ranks[:-1]
    selected[:-1] &= ranks[:-1] <= ranks[1:]
    overlapping = np.flatnonzero(selected[1:] & selected[:-1]) + 1
    selected[overlapping[alternating_mask(np.diff(overlapping, prepend=-1) == 1)]] = (
        False
    )
    return np.flatnonzero(selected)


def compress(ids: np.ndarray) -> Grammar:
    sequence = ids.astype("<u4")
    first_rule = int(sequence.max(initial=0)) + 1
    rules = np.empty(0, np.uint64)
    lengths = np.ones(first_rule, "<u4")
    while len(sequence) > MIN_PAIR_COUNT:
        # View adjacent symbols as overlapping uint64 values, with the second in the upper 32 bits.
        pairs = np.ndarray(len(sequence) - 1, "<u8", sequence, strides=sequence.strides)
        frequent_pairs = _frequent_pairs(pairs)
        if not len(frequent_pairs):
            break
        ranks = _ranks(pairs, frequent_pairs)
        positions = _select_replacement_positions(ranks, len(frequent_pairs))
        candidate_ranks = ranks.take(positions).astype(np.intp)
        meets_min_count = (
            np.bincount(candidate_ranks, minlength=len(frequent_pairs))
            >= MIN_PAIR_COUNT
        )
        symbols = (len(lengths) - 1 + np.cumsum(meets_min_count)).astype("<u4")
        replace_mask = meets_min_count.take(candidate_ranks)
        positions = positions[replace_mask]
        sequence[positions] = symbols.take(candidate_ranks[replace_mask])
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][positions] = False
        sequence = sequence.compress(keep_mask)

        new_rules = frequent_pairs[meets_min_count]
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules >> 32] + lengths[new_rules.astype("<u4")]]
        )
        if len(positions) < MIN_GAIN * len(sequence):
            break
    left = rules.astype("<u4")
    right = (rules >> 32).astype("<u4")
    return Grammar(first_rule, left, right, lengths[first_rule:], sequence)
