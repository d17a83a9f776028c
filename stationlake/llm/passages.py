"""Deduplicate passages across documents using MinHash LSH on paragraphs.

A paragraph is a line of at least ``min_words`` words. Paragraphs whose signatures collide in a band
are compared exactly, similar ones are clustered, and each cluster is kept only in the document with
the smallest id.

Line-level matching misses passages that are embedded in a line or span several lines, so every
sliding window of ``min_words`` words is also treated as a paragraph. Windows must match exactly, so
one band is enough. The band key rarely changes between consecutive windows, which yields about one
posting per twelve words, and only windows with colliding keys are compared.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    range_mask,
    distinct_per_row,
    from_binary,
    from_list_array,
    lengths_to_offsets,
    lookup_sorted,
    concat_ranges,
    row_digests,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    splitmix64,
    to_list_array,
)
from stationlake.llm.corpus import deduplicate_by_key, select_texts, replace_spans
from stationlake.llm.runtime import Columns, CheckpointStore, map_texts
from stationlake.llm.set_join import SetSimilarityJoin, threshold_to_fraction
from stationlake.llm.shared_keys import find_shared_keys
from stationlake.llm.words import IS_SPACE, Words
from stationlake.operators.joins import Lookup, lookup_join
from stationlake.storage.folders import reduce_partitions

MAX_MINHASHES = 64
SLIDING_BAND_ROWS = 2
# Estimates used only to choose the number of partitions for the postings.
BYTES_PER_WORD = 6
WORDS_PER_BAND_KEY = 6

PARAGRAPHS_SCHEMA = "doc_id long, first int, length int, node binary, tokens array<long>, keys array<long>"
REPEATS_SCHEMA = """doc_id long, n_repeated_words long, n_removed_words long,
    spans array<struct<start: int, end: int>>"""


def tune_bands(threshold: float, recall: float) -> tuple[int, int]:
    """Return the LSH band count and rows per band that reach ``recall`` at ``threshold``.

    More rows per band give fewer false positives, so use as many as the signature size allows.
    """

    def count_bands(rows: int) -> int:
        miss_prob = 1 - threshold**rows
        return math.ceil(math.log1p(-recall) / math.log(miss_prob)) if miss_prob else 1

    feasible_rows = [
        rows for rows in range(1, 9) if rows * count_bands(rows) <= MAX_MINHASHES
    ]
    return count_bands(max(feasible_rows, default=1)), max(feasible_rows, default=1)


@dataclass(frozen=True)
class _PassageConfig:
    min_words: int
    shingle_words: int
    bands: int
    rows: int


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _band_key(
    shingles: np.ndarray,
    hash_indices: range,
    reduce_min: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Combine each paragraph's MinHash values for ``hash_indices`` into one LSH band key."""
    key = np.uint64(hash_indices.start)
    for multiplier in (
        splitmix64(np.array(hash_indices, np.uint64) + 1).astype(np.uint32) | 1
    ):
        key = splitmix64(key ^ reduce_min(shingles * multiplier).astype(np.uint64))
    return key


class _Paragraphs:
    """The paragraphs in a batch of texts, addressed by word offset within the batch."""

    def __init__(self, block: pa.RecordBatch, config: _PassageConfig) -> None:
        self._block, self._settings = block, config
        lines = pc.split_pattern(pc.ascii_lower(block["text"]), "\n")
        self._words = Words(lines.flatten())
        self._text_offsets = self._words.offsets[lines.offsets]
        starts = np.arange(len(self._words.ids) - config.shingle_words + 1)
        self._shingles = self._words.hashes.of(starts, config.shingle_words)

    def _text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return self._text_offsets.searchsorted(word_indices, "right") - 1

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, lengths, shingles and shingle offsets of lines of at least ``min_words``."""
        lengths = np.diff(self._words.offsets)
        is_long = lengths >= self._settings.min_words
        starts = self._words.offsets[:-1][is_long]
        counts = lengths[is_long] - self._settings.shingle_words + 1
        return (
            starts,
            lengths[is_long],
            self._shingles[concat_ranges(starts, counts)],
            lengths_to_offsets(counts),
        )

    def _line_keys(self) -> np.ndarray:
        _, _, shingles, offsets = self._lines
        shingles32 = shingles.astype(np.uint32)
        rows = self._settings.rows
        bands = [
            range(band * rows, (band + 1) * rows)
            for band in range(self._settings.bands)
        ]
        reduce_min = partial(np.minimum.reduceat, indices=offsets[:-1])
        return np.column_stack(
            [_band_key(shingles32, band, reduce_min) for band in bands]
        )

    def _sliding_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run-length encode sliding windows by band key, returning starts, counts and keys."""
        counts = np.maximum(
            np.diff(self._text_offsets) - self._settings.min_words + 1, 0
        )
        starts = concat_ranges(self._text_offsets[:-1], counts)
        width = self._settings.min_words - self._settings.shingle_words + 1
        band = range(MAX_MINHASHES, MAX_MINHASHES + SLIDING_BAND_ROWS)
        keys = _band_key(self._shingles, band, lambda v: _sliding_minimum(v, width))[
            starts
        ]
        runs = run_offsets(keys, starts - np.arange(len(starts)))
        return starts[runs[:-1]], np.diff(runs), keys[runs[:-1]]

    def band_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct band keys of all lines and windows, with per-text offsets."""
        window_starts, _, window_keys = self._sliding_runs()
        starts = np.append(
            np.repeat(self._lines[0], self._settings.bands), window_starts
        )
        order = np.argsort(starts)
        keys = np.append(self._line_keys(), window_keys)[order]
        return distinct_per_row(keys, starts[order].searchsorted(self._text_offsets))

    def _colliding(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of ``keys`` that the batch lists as shared with another document."""
        colliding_keys, _ = from_list_array(self._block["band_keys"])
        return lookup_sorted(np.sort(colliding_keys), keys.view(np.int64))[0]

    def _colliding_sliding(self) -> tuple[np.ndarray, np.ndarray]:
        starts, counts, keys = self._sliding_runs()
        runs = self._colliding(keys)
        starts = concat_ranges(starts[runs], counts[runs])
        return starts, self._words.hashes.of(starts, self._settings.min_words)

    def sliding_digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct digests of colliding sliding windows, with per-text offsets."""
        starts, digests = self._colliding_sliding()
        return distinct_per_row(digests, starts.searchsorted(self._text_offsets))

    def colliding_lines(self) -> Columns:
        starts, lengths, shingles, offsets = self._lines
        keys = self._line_keys().ravel()
        hits = self._colliding(keys)
        key_offsets = run_offsets(hits // self._settings.bands)
        line_indices = hits[key_offsets[:-1]] // self._settings.bands
        counts = np.diff(offsets)[line_indices]
        tokens, offsets = distinct_per_row(
            shingles[concat_ranges(offsets[line_indices], counts)],
            lengths_to_offsets(counts),
        )
        text_indices = self._text_of(starts[line_indices])
        return {
            "doc_id": self._block["doc_id"].take(text_indices),
            "first": starts[line_indices] - self._text_offsets[text_indices],
            "length": lengths[line_indices],
            "node": row_digests(tokens, offsets),
            "tokens": to_list_array(tokens.view(np.int64), offsets),
            "keys": to_list_array(keys[hits].view(np.int64), key_offsets),
        }

    def _repeated(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, length and first ``doc_id`` of each duplicated paragraph."""
        starts, digests = self._colliding_sliding()
        shared_digests, first_doc_ids = (
            from_list_array(self._block[name])[0] for name in ("keys", "values")
        )
        order = np.argsort(shared_digests)
        window_indices, shared_indices = lookup_sorted(
            shared_digests[order], digests.view(np.int64)
        )
        lines = self._block["lines"]
        line_starts, line_lengths, line_first_doc_ids = map(
            np.asarray, lines.flatten().flatten()
        )
        return (
            np.append(
                starts[window_indices],
                line_starts + self._text_offsets[pc.list_parent_indices(lines)],
            ),
            np.append(
                np.full(len(window_indices), self._settings.min_words), line_lengths
            ),
            np.append(first_doc_ids[order[shared_indices]], line_first_doc_ids),
        )

    def repeats(self) -> Columns:
        starts, lengths, first_doc_ids = self._repeated()
        is_duplicate = (
            first_doc_ids < self._block["doc_id"].to_numpy()[self._text_of(starts)]
        )
        n_words = len(self._words.ids)
        removal_mask = range_mask(starts[is_duplicate], lengths[is_duplicate], n_words)
        return {
            "n_repeated_words": row_sums(
                range_mask(starts, lengths, n_words), self._text_offsets
            ),
            "n_removed_words": row_sums(removal_mask, self._text_offsets),
            "spans": _marked_word_spans(
                self._block["text"], removal_mask, self._text_offsets
            ),
        }


def _marked_word_spans(
    texts: pa.Array, word_mask: np.ndarray, word_offsets: np.ndarray
) -> pa.ListArray:
    """Return each text's runs of flagged words as ``start`` and ``end`` code point offsets."""
    data, offsets = from_binary(texts)
    in_word = ~IS_SPACE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return (byte_offsets - continuation_bytes.searchsorted(byte_offsets)).astype(
            np.int32
        )

    word_to_text = offsets_to_row_indices(word_offsets)
    runs = run_offsets(word_mask, word_to_text)
    first_words = runs[:-1][word_mask[runs[:-1]]]
    last_words = runs[1:][word_mask[runs[:-1]]] - 1
    text_starts = to_code_points(offsets[word_to_text[first_words]])
    spans = pc.make_struct(
        to_code_points(starts[first_words]) - text_starts,
        to_code_points(ends[last_words]) - text_starts,
        field_names=["start", "end"],
    )
    return to_list_array(spans, first_words.searchsorted(word_offsets))


def _find_repeated_lines(
    paragraphs: DataFrame, threshold: float, checkpoints: CheckpointStore
) -> DataFrame:
    """Collect each document's ``lines`` that belong to a cluster spanning multiple documents.

    Each line's ``owner`` is the smallest ``doc_id`` in its cluster.
    """
    distinct_lines, _ = checkpoints.keep(
        paragraphs.groupBy("node").agg(
            F.first("tokens").alias("tokens"),
            F.first("keys").alias("keys"),
            (1 / F.count("*")).alias("rarity"),
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("last"),
        )
    )
    shingle_sets = distinct_lines.withColumns(
        {"size": F.size("tokens").cast("long"), "matches": F.lit(1)}
    )
    components = Lookup(
        SetSimilarityJoin(
            shingle_sets, threshold_to_fraction(threshold), checkpoints
        ).components()
    )
    clusters = (
        components.join(distinct_lines.select("node", "owner", "last"), ["node"])
        .groupBy("component")
        .agg(F.min("owner").alias("owner"), F.max("last").alias("last"))
        .filter("owner != last")
    )
    occurrences = components.join(
        paragraphs.select("doc_id", "first", "length", "node"), ["node"]
    )
    lines = F.collect_list(F.struct("first", "length", "owner")).alias("lines")
    return (
        lookup_join(occurrences, clusters, ["component"]).groupBy("doc_id").agg(lines)
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
) -> DataFrame:
    """Remove from each document the paragraphs that also occur in a document with a smaller id.

    Every exact match of ``min_words`` consecutive words, after ASCII lowercasing, is detected. Two
    lines of at least that length whose shingles have Jaccard similarity ``threshold`` are detected
    with probability ``recall``, which increases with similarity. Repeats within a single document
    are kept.

    The result has ``doc_id``; ``n_repeated_words`` (words in duplicated paragraphs, including
    retained copies); ``n_removed_words``; the removed ``spans`` in code points; and the remaining
    ``text``. Null texts become empty strings. Rows with a null id are dropped, and ids are
    deduplicated.
    """
    if min_words < shingle_words:
        raise ValueError("a paragraph needs the words for at least one shingle")
    config = _PassageConfig(min_words, shingle_words, *tune_bands(threshold, recall))

    def make_batch_fn(method: Callable) -> Callable:
        return lambda block: method(_Paragraphs(block, config))

    texts = deduplicate_by_key(select_texts(docs))
    estimated_words = F.coalesce(
        F.ceil(F.sum(F.octet_length("text")) / BYTES_PER_WORD), F.lit(0)
    )
    with CheckpointStore(docs.sparkSession) as checkpoints:
        estimated_postings = texts.agg(estimated_words).first()[0] // WORDS_PER_BAND_KEY
        collisions = find_shared_keys(
            texts, make_batch_fn(_Paragraphs.band_keys), estimated_postings
        )
        candidates, metrics = checkpoints.keep(
            texts.join(
                collisions.select("doc_id", F.col("keys").alias("band_keys")), "doc_id"
            ),
            words=estimated_words,
        )
        with CheckpointStore(docs.sparkSession) as line_checkpoints:
            paragraphs, _ = line_checkpoints.keep(
                map_texts(
                    candidates,
                    make_batch_fn(_Paragraphs.colliding_lines),
                    PARAGRAPHS_SCHEMA,
                )
            )
            lines, _ = checkpoints.keep(
                reduce_partitions(
                    _find_repeated_lines(paragraphs, threshold, line_checkpoints)
                )
            )
        shared_windows = find_shared_keys(
            candidates,
            make_batch_fn(_Paragraphs.sliding_digests),
            metrics["words"],
            "first_doc_id",
        )
        matches = candidates.join(shared_windows, "doc_id", "left").join(
            lines, "doc_id", "left"
        )
        repeats, _ = checkpoints.keep(
            map_texts(matches, make_batch_fn(_Paragraphs.repeats), REPEATS_SCHEMA)
        )
        joined = lookup_join(
            texts, repeats.filter("n_repeated_words > 0"), ["doc_id"], "left"
        )
    return joined.fillna(0).select(
        "doc_id",
        "n_repeated_words",
        "n_removed_words",
        F.coalesce("spans", F.array()).alias("spans"),
        replace_spans(F.col("text"), F.col("spans"), "").alias("text"),
    )
