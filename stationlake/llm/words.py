"""Split a block of texts into words and word shingles."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationlake.llm.arrays import (
    RollingHash,
    distinct_per_row,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


IS_SPACE = byte_lookup_table(b" \t\n\v\f\r")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), lengths_to_offsets(
        words.value_lengths().fill_null(0).to_numpy()
    )


class Words:
    """Words dictionary-encoded as ``ids`` into ``vocabulary``; text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array) -> None:
        words, self.offsets = split_words(texts)
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.ids = encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> RollingHash:
        """Rolling hashes of word sequences, consistent across blocks."""
        return RollingHash(hash_strings(self.vocabulary)[self.ids])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` words, and per-text offsets."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and per-text offsets.

        A text with fewer than ``width`` words has a single shingle; a text with no words has none.
        """
        lengths = np.diff(self.offsets)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        widths = np.repeat(np.minimum(lengths, width), counts)
        shingles = self.hashes.of(concat_ranges(self.offsets[:-1], counts), widths)
        return distinct_per_row(shingles, lengths_to_offsets(counts))
