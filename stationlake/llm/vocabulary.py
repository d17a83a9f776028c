"""Encode each distinct word of a corpus once, then reassemble the texts from the results.

Each block of documents is dictionary-encoded into its distinct words and a layout, which lists
each text as indices into those words. The first shuffle hash-partitions the words, so all copies
of a word reach the same vocabulary partition, where it is encoded. The second shuffle returns the
token ids to their blocks. Words and ids are compressed into one message row per block and
partition, so both shuffles together are about the size of the compressed corpus.

Every block sends its own copy of a common word. To keep partition size bounded, the blocks of a
large corpus are hashed into shards of tens of gigabytes, each with its own vocabulary.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    from_binary,
    byte_unshuffle,
    from_list_array,
    hash_strings,
    gather_lists,
    lengths_to_offsets,
    run_offsets,
    to_binary,
    byte_shuffle,
    to_list_array,
)
from stationlake.llm.corpus import select_texts
from stationlake.llm.runtime import (
    BLOCK_BYTES,
    Columns,
    arrow_schema,
    map_batches,
    split_text_blocks,
)

# Returns the distinct words of a batch of texts, and each text as a list of indices into them.
Splitter = Callable[[pa.Array], tuple[pa.Array, pa.ListArray]]
# Returns the token ids of each word.
Encoder = Callable[[pa.Array], pa.ListArray]

# Words longer than this are salted to spread their copies across partitions and avoid skew.
LONG_WORD_BYTES = 256

# Blocks have non-negative addresses, and vocabulary partitions have negative ones.
MESSAGE_SCHEMA = "recipient long, sender long, values binary, lengths binary"
MESSAGE_AND_LAYOUT_SCHEMA = f"{MESSAGE_SCHEMA}, doc_ids array<long>, parts binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Bytes of text per block and per partition ("part"), and max partitions per shard ("volume").

    These settings do not affect the results.
    """

    block_bytes: int = 2 * BLOCK_BYTES
    part_bytes: int = 8 * BLOCK_BYTES
    volume_parts: int = 1024

    def volumes_and_parts(self, texts: DataFrame) -> tuple[int, int]:
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        total_partitions = max(math.ceil(total_bytes / self.part_bytes), parallelism)
        num_shards = math.ceil(total_partitions / self.volume_parts)
        return num_shards, math.ceil(total_partitions / num_shards)


def _compress(values: np.ndarray, dtype: str = "<i4") -> bytes:
    return zstandard.compress(byte_shuffle(values.astype(dtype, copy=False)), 1)


def _decompress(compressed: pa.ChunkedArray, dtype: str = "<i4") -> np.ndarray:
    buffers = [b"", *map(zstandard.decompress, compressed.to_pylist())]
    return np.concatenate([byte_unshuffle(buffer, dtype) for buffer in buffers])


def _pack_messages(
    values: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, dtype: str
) -> Columns:
    """Compress a ragged array into one message per range of rows between consecutive ``bounds``."""
    return {
        "values": [
            _compress(values[start:stop], dtype)
            for start, stop in pairwise(offsets[bounds])
        ],
        "lengths": [
            _compress(np.diff(offsets[start : stop + 1]))
            for start, stop in pairwise(bounds)
        ],
    }


def _scatter_block(
    block: pa.RecordBatch, split: Splitter, num_shards: int, partitions_per_shard: int
) -> Iterator[Columns]:
    """Yield the block's layout, addressed to itself, then one request of words per partition."""
    words, layout = split(block["text"])
    hashes = hash_strings(words)
    address = xxhash.xxh3_64_intdigest(hashes, seed=block["row_number"][0].as_py()) >> 1
    hashes[np.diff(from_binary(words)[1]) > LONG_WORD_BYTES] ^= np.uint64(address)
    partition_ids = (hashes % partitions_per_shard).astype(np.int64)
    yield {
        "recipient": [address],
        "sender": [address],
        **_pack_messages(*from_list_array(layout), np.array([0, len(layout)]), "<i4"),
        "doc_ids": to_list_array(block["doc_id"], np.array([0, len(block)])),
        "parts": [_compress(partition_ids)],
    }
    order = np.argsort(partition_ids, kind="stable")
    bounds = run_offsets(partition_ids[order])
    recipients = -1 - (
        address % num_shards * partitions_per_shard + partition_ids[order[bounds[:-1]]]
    )
    yield {
        "recipient": recipients,
        "sender": np.full(len(recipients), address),
        **_pack_messages(*from_binary(words.take(order)), bounds, "u1"),
        **dict.fromkeys(["doc_ids", "parts"], [None] * len(recipients)),
    }


def _encode_partition(requests: pa.Table, encode: Encoder) -> Columns:
    """Encode a partition's distinct words and return one response of token ids per request."""
    lengths = [
        _decompress(requests["lengths"][i : i + 1]) for i in range(len(requests))
    ]
    words = to_binary(
        _decompress(requests["values"], "u1"),
        lengths_to_offsets(np.concatenate(lengths)),
    )
    distinct = words.dictionary_encode()
    batches = split_text_blocks(pa.record_batch({"text": distinct.dictionary}))
    ids = pa.concat_arrays([encode(batch["text"]) for batch in batches]).take(
        distinct.indices
    )
    return {
        "recipient": requests["sender"],
        "sender": requests["recipient"],
        **_pack_messages(
            *from_list_array(ids), lengths_to_offsets(list(map(len, lengths))), "<i4"
        ),
    }


def _unpack_lists(messages: pa.Table) -> pa.ListArray:
    return to_list_array(
        _decompress(messages["values"]),
        lengths_to_offsets(_decompress(messages["lengths"])),
    )


def _reassemble_block(layout: pa.Table, responses: pa.Table) -> pa.ListArray:
    """Rebuild the token ids of each text in a block from its layout and the partition responses."""
    ids_by_partition = _unpack_lists(responses.sort_by([("sender", "descending")]))
    order = np.argsort(_decompress(layout["parts"]), kind="stable")
    if len(layout) != 1 or len(ids_by_partition) != len(order):
        raise RuntimeError("the documents changed while they were being encoded")
    return gather_lists(ids_by_partition.take(np.argsort(order)), _unpack_lists(layout))


def encode_by_vocabulary(
    docs: DataFrame,
    split: Splitter,
    encode: Encoder,
    finalize: Callable[[pa.ListArray], Columns],
    schema: str,
    sharding: ShardingConfig,
) -> DataFrame:
    """Return ``doc_id`` and the columns ``finalize`` builds from the token ids, for every row."""
    texts = select_texts(docs)
    num_shards, partitions_per_shard = sharding.volumes_and_parts(texts)
    response_schema = arrow_schema(MESSAGE_SCHEMA)
    result_schema = arrow_schema(schema)

    def scatter(batch: pa.RecordBatch) -> Iterator[Columns]:
        for block in split_text_blocks(batch, sharding.block_bytes):
            yield from _scatter_block(block, split, num_shards, partitions_per_shard)

    def encode_requests(
        recipient: tuple[pa.Scalar, ...], requests: pa.Table
    ) -> pa.Table:
        if recipient[0].as_py() >= 0:
            return response_schema.empty_table()
        return pa.table(_encode_partition(requests, encode), schema=response_schema)

    def gather(
        recipient: tuple[pa.Scalar, ...], layout: pa.Table, responses: pa.Table
    ) -> pa.Table:
        if recipient[0].as_py() < 0:
            return result_schema.empty_table()
        columns = finalize(_reassemble_block(layout, responses))
        return pa.table(
            {"doc_id": layout["doc_ids"][0].values, **columns}, schema=result_schema
        )

    # Sort so that a retried task produces the same blocks.
    ordered = texts.sortWithinPartitions("doc_id", "text")
    numbered = ordered.withColumn("row_number", F.monotonically_increasing_id())
    # Both consumers read the unfiltered messages, so Spark computes and shuffles them only once.
    messages = map_batches(numbered, scatter, MESSAGE_AND_LAYOUT_SCHEMA).groupBy(
        "recipient"
    )
    responses = messages.applyInArrow(encode_requests, MESSAGE_SCHEMA).groupBy(
        "recipient"
    )
    return messages.cogroup(responses).applyInArrow(gather, schema)
