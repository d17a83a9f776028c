"""Vectorized byte-pair encoding (BPE) that applies merges to a batch of words in rank order.

All words are stored in a single linked list of tokens. An inverted index maps each token pair,
keyed by the rank of the merged token, to the positions where it occurs. Each merge visits only
those positions and indexes only the new pairs it forms with neighbouring tokens.
"""

import base64
import heapq

import numpy as np
import pyarrow as pa

from stationlake.llm.arrays import (
    alternating_mask,
    from_binary,
    run_offsets,
    to_list_array,
)

NO_RANK = np.iinfo(np.int32).max
TOMBSTONE = -1


class MergeRanks:
    """BPE merge ranks parsed from a file with one base64-encoded token and its rank per line."""

    def __init__(self, file_contents: bytes) -> None:
        lines = map(bytes.split, filter(None, file_contents.splitlines()))
        token_to_rank = {base64.b64decode(token): int(rank) for token, rank in lines}
        rank_to_token = {rank: token for token, rank in token_to_rank.items()}
        self.word_border = max(rank_to_token) + 1
        self.tokens = pa.array(
            map(rank_to_token.get, range(self.word_border)), pa.binary()
        )
        self.of_byte = np.array(
            [token_to_rank[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            token_to_rank[token[:split]] << 32 | token_to_rank[token[split:]]: rank
            for token, rank in token_to_rank.items()
            for split in range(1, len(token))
            if token[:split] in token_to_rank and token[split:] in token_to_rank
        }
        table = np.array([*sorted(merges.items()), (2**63 - 1, NO_RANK)])
        self._pairs = table[:, 0].copy()
        self._merged = table[:, 1].astype(np.int32)

    def of_pairs(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], NO_RANK)


class _BpeMerger:
    def __init__(self, words: pa.Array, ranks: MergeRanks) -> None:
        data, offsets = from_binary(words)
        self._ranks = ranks
        self._tokens = np.insert(ranks.of_byte[data], offsets, ranks.word_border)
        self._borders = offsets + np.arange(len(offsets))
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._pair_rank = np.full(len(positions), NO_RANK, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._waiting_ranks: list[int] = []
        self._index(positions[:-1], ranks.of_pairs(self._tokens[:-1], self._tokens[1:]))

    def _index(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._pair_rank[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        offsets = run_offsets(ranks).tolist()
        for rank, start, stop in zip(
            ranks[offsets[:-1]].tolist(), offsets, offsets[1:], strict=False
        ):
            if rank in self._postings:
                self._postings[rank].append(positions[start:stop])
            elif rank != NO_RANK:
                self._postings[rank] = [positions[start:stop]]
                heapq.heappush(self._waiting_ranks, rank)

    def _occurrences(self, rank: int) -> np.ndarray:
        """Pop the pair's sorted, still-valid positions, keeping every other one if they overlap."""
        postings = np.concatenate(self._postings.pop(rank))
        positions = np.sort(postings[self._pair_rank[postings] == rank])
        overlaps = self._next[positions[:-1]] == positions[1:]
        return (
            positions[alternating_mask(np.append(False, overlaps))]
            if overlaps.any()
            else positions
        )

    def _held_back(
        self, positions: np.ndarray, creates_lower_rank: np.ndarray
    ) -> np.ndarray:
        """Flag positions to defer: an earlier merge in their word creates a lower-ranked pair."""
        word_indices = self._borders.searchsorted(positions)
        return np.append(
            False,
            np.maximum.accumulate(word_indices * creates_lower_rank)[:-1]
            == word_indices[1:],
        )

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        is_adjacent = next_positions[:-1] == positions[1:]
        left_tokens = self._tokens[self._previous[positions]]
        left_tokens[1:][is_adjacent] = rank
        left_ranks = self._ranks.of_pairs(left_tokens, rank)
        right_ranks = self._ranks.of_pairs(rank, self._tokens[next_positions])

        # A merge can create a lower-ranked pair, which must be merged before the rest of its word.
        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if (
            creates_lower_rank.any()
            and (is_deferred := self._held_back(positions, creates_lower_rank)).any()
        ):
            deferred = np.concatenate(
                [positions[is_deferred], right_positions[is_deferred]]
            )
            deferred = deferred[self._pair_rank[deferred] == rank]
            self._index(deferred, self._pair_rank[deferred])
            return self._merge(rank, positions[~is_deferred])

        self._tokens[positions], self._tokens[right_positions] = rank, TOMBSTONE
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        self._pair_rank[right_positions] = NO_RANK
        not_adjacent = np.append(~is_adjacent, True)
        self._index(
            np.concatenate([self._previous[positions], positions[not_adjacent]]),
            np.concatenate([left_ranks, right_ranks[not_adjacent]]),
        )

    def run(self) -> pa.ListArray:
        while self._waiting_ranks:
            rank = heapq.heappop(self._waiting_ranks)
            positions = self._occurrences(rank)
            if len(positions):
                self._merge(rank, positions)
        self._tokens[self._borders] = TOMBSTONE
        remaining = np.flatnonzero(self._tokens != TOMBSTONE)
        return to_list_array(
            self._tokens[remaining], remaining.searchsorted(self._borders)
        )


def apply_bpe_merges(words: pa.Array, ranks: MergeRanks) -> pa.ListArray:
    """Return each word's token ids, as if repeatedly merging its lowest-ranked, leftmost pair."""
    return _BpeMerger(words, ranks).run()
