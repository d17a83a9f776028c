"""Find the 64-bit keys that occur in more than one document.

There are about as many keys as words, so postings are packed for the shuffle: each row holds all
postings from one block of documents for one partition of the key space. Each partition counts its
keys, and the shared ones are shuffled back by document in the same packed format. To avoid
partition skew, hot keys are pre-aggregated per block and their postings are then spread across all
partitions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    byte_unshuffle,
    lookup_sorted,
    offsets_to_row_indices,
    run_offsets,
    byte_shuffle,
    to_list_array,
)
from stationlake.llm.runtime import Columns, arrow_schema, map_texts

# Returns the distinct keys of each row in a block, and their row offsets.
KeyFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
Statistic = Literal["count", "first_doc_id"]

POSTINGS_PER_PARTITION = 500_000
# A key is hot if it occurs in at least this many documents, counting only blocks in which it
# occurs at least HOT_KEY_MIN_COUNT times.
HOT_DOCUMENTS = 1000
HOT_KEY_MIN_COUNT = 4
# Only the hottest keys are sent to every task. The rest are counted in their own partitions.
MAX_HOT_KEYS = 2**18

POSTINGS_SCHEMA = "part long, doc_ids binary, keys binary"
KEY_STATS_SCHEMA = f"{POSTINGS_SCHEMA}, values binary"
DOCUMENT_KEYS_SCHEMA = "doc_id long, size long, keys array<long>, values array<long>"


@dataclass(frozen=True)
class _HotKeys:
    keys: np.ndarray
    values: np.ndarray


def _postings(
    block: pa.RecordBatch, key_func: KeyFunction
) -> tuple[np.ndarray, np.ndarray]:
    keys, offsets = key_func(block)
    return block["doc_id"].to_numpy()[offsets_to_row_indices(offsets)], keys.view(
        np.int64
    )


def _compute_key_stats(
    doc_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Return the indices that sort the postings by key, and the statistics for each key."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    first_doc_ids = np.minimum.reduceat(doc_ids[order], offsets[:-1])
    return order, {
        "key": keys[order[offsets[:-1]]],
        "count": np.diff(offsets),
        "first_doc_id": first_doc_ids,
    }


def _find_hot_keys(
    docs: DataFrame, key_func: KeyFunction, statistic: Statistic | None
) -> _HotKeys:
    def count_frequent_keys(block: pa.RecordBatch) -> Columns:
        keys, counts = np.unique(key_func(block)[0].view(np.int64), return_counts=True)
        return {
            "key": keys[counts >= HOT_KEY_MIN_COUNT],
            "count": counts[counts >= HOT_KEY_MIN_COUNT],
        }

    hot_keys_df = (
        map_texts(docs, count_frequent_keys, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= HOT_DOCUMENTS)
        .orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = np.array(
        hot_keys_df.agg(F.sort_array(F.collect_list("key"))).first()[0], np.int64
    )
    if not statistic or not len(hot_keys):
        return _HotKeys(hot_keys, np.zeros_like(hot_keys))

    def aggregate_hot_keys(block: pa.RecordBatch) -> Columns:
        doc_ids, keys = _postings(block, key_func)
        is_hot, _ = lookup_sorted(hot_keys, keys)
        return _compute_key_stats(doc_ids[is_hot], keys[is_hot])[1]

    exact_stats_df = (
        map_texts(docs, aggregate_hot_keys, "key long, count long, first_doc_id long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"), F.min("first_doc_id").alias("first_doc_id"))
    )
    return _HotKeys(
        hot_keys, exact_stats_df.toArrow().sort_by("key")[statistic].to_numpy()
    )


def _pack_partitions(parts: np.ndarray, **arrays: np.ndarray) -> Columns:
    order = np.argsort(
        parts.astype(np.min_scalar_type(parts.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(parts[order])
    group_indices = [
        order[start:stop] for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    packed = {
        name: [byte_shuffle(array[idx]) for idx in group_indices]
        for name, array in arrays.items()
    }
    return {"part": parts[order[offsets[:-1]]], **packed}


def _unpack_column(rows: pa.Table, name: str) -> np.ndarray:
    return np.concatenate(
        [byte_unshuffle(p, "<i8") for p in [b"", *rows[name].to_pylist()]]
    )


def _next_prime(n: int) -> int:
    """Round ``n`` up to a prime, so that modulo partitioning spreads strided ids evenly."""
    while any(n % factor == 0 for factor in range(2, math.isqrt(n) + 1)):
        n += 1
    return n


def find_shared_keys(
    docs: DataFrame,
    key_func: KeyFunction,
    expected_postings: int,
    statistic: Statistic | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``keys`` and ``values`` for each document with shared keys.

    ``values`` holds ``statistic`` for each key, computed over all documents that contain it.
    ``size`` is looked up in ``sizes``, if provided, which avoids shuffling the keys again for a
    separate join.
    """
    spark = docs.sparkSession
    parts = _next_prime(
        max(
            expected_postings // POSTINGS_PER_PARTITION,
            spark.sparkContext.defaultParallelism,
        )
    )
    hot = _find_hot_keys(docs, key_func, statistic)
    key_stats_schema = arrow_schema(KEY_STATS_SCHEMA)
    document_keys_schema = arrow_schema(DOCUMENT_KEYS_SCHEMA)

    def partition_postings(block: pa.RecordBatch) -> Columns:
        doc_ids, keys = _postings(block, key_func)
        partition_ids = keys % parts
        is_hot, _ = lookup_sorted(hot.keys, keys)
        partition_ids[is_hot] = doc_ids[is_hot] % parts
        return _pack_partitions(partition_ids, doc_ids=doc_ids, keys=keys)

    def select_shared_postings(postings: pa.Table) -> pa.Table:
        doc_ids = _unpack_column(postings, "doc_ids")
        keys = _unpack_column(postings, "keys")
        order, stats = _compute_key_stats(doc_ids, keys)
        counts = stats["count"]
        is_shared = counts > 1
        values = stats[statistic].copy() if statistic else np.zeros_like(counts)
        is_hot, hot_indices = lookup_sorted(hot.keys, stats["key"])
        is_shared[is_hot], values[is_hot] = True, hot.values[hot_indices]
        shared_indices = order[np.repeat(is_shared, counts)]
        packed = _pack_partitions(
            doc_ids[shared_indices] % parts,
            doc_ids=doc_ids[shared_indices],
            keys=keys[shared_indices],
            values=np.repeat(values[is_shared], counts[is_shared]),
        )
        return pa.table(packed, schema=key_stats_schema)

    def group_by_document(key_stats: pa.Table, sizes: pa.Table) -> pa.Table:
        doc_ids = _unpack_column(key_stats, "doc_ids")
        order = np.argsort(doc_ids)
        offsets = run_offsets(doc_ids[order])
        distinct_ids = doc_ids[order[offsets[:-1]]].tolist()
        size_by_id = dict(
            zip(sizes["doc_id"].to_pylist(), sizes["size"].to_pylist(), strict=True)
        )
        list_columns = {
            name: to_list_array(_unpack_column(key_stats, name)[order], offsets)
            for name in ("keys", "values")
        }
        columns = {
            "doc_id": distinct_ids,
            "size": list(map(size_by_id.get, distinct_ids)),
            **list_columns,
        }
        return pa.table(columns, schema=document_keys_schema)

    if sizes is None:
        sizes = spark.range(0).selectExpr("id AS doc_id", "id AS size")
    key_stats_df = (
        map_texts(docs, partition_postings, POSTINGS_SCHEMA)
        .groupBy("part")
        .applyInArrow(select_shared_postings, KEY_STATS_SCHEMA)
    )
    sizes = sizes.select(F.pmod("doc_id", parts).alias("part"), "doc_id", "size")
    return (
        key_stats_df.groupBy("part")
        .cogroup(sizes.groupBy("part"))
        .applyInArrow(group_by_document, DOCUMENT_KEYS_SCHEMA)
    )
