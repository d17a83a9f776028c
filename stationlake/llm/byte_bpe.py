"""Byte-level BPE encoding and decoding of a corpus.

Spark groups the distinct words of the corpus into shards. BPE merges are applied to all words in a
shard at once, and the resulting token ids are mapped back to the texts. Ids are little-endian
uint32 values, packed into one binary value per document.
"""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    from_binary,
    from_list_array,
    gather_lists,
    to_binary,
    to_list_array,
)
from stationlake.llm.merge_replay import MergeRanks, apply_bpe_merges
from stationlake.llm.runtime import Columns, map_batches
from stationlake.llm.vocabulary import ShardingConfig, encode_by_vocabulary
from stationlake.llm.words import IS_SPACE, byte_lookup_table

# Pre-tokenization pattern for the rank files. Merges never cross the word boundaries it defines.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
IS_VISIBLE_ASCII = byte_lookup_table(bytes(range(0x21, 0x7F)))
CHUNKS_PER_STEP = 2**14


@lru_cache(maxsize=1)
def _load_ranks(file: bytes) -> MergeRanks:
    """Parse the rank file. The result is cached per worker process and reused across tasks."""
    return MergeRanks(file)


def _split_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts into chunks at guaranteed match boundaries of ``SPLIT_PATTERN``.

    These occur before whitespace that follows a visible ASCII character, and before a space that
    precedes one. Most chunks are duplicates, so the slow regex only has to run on distinct chunks.
    """
    data, offsets = from_binary(texts)
    is_visible = IS_VISIBLE_ASCII[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & IS_SPACE[data[1:]]
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary(data, boundaries).view(pa.string()), boundaries.searchsorted(offsets)
    )


def _words(chunks: pa.Array) -> pa.ListArray:
    batches = (
        chunks[i : i + CHUNKS_PER_STEP]
        for i in range(0, len(chunks) + 1, CHUNKS_PER_STEP)
    )
    matches = (
        map(SPLIT_PATTERN.findall, batch.to_numpy(zero_copy_only=False))
        for batch in batches
    )
    return pa.concat_arrays(
        [pa.array(words, pa.list_(pa.string())) for words in matches]
    )


def split_texts(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Pre-tokenize texts, returning the distinct words and each text's indices into them."""
    chunks = _split_chunks(texts)
    distinct_chunks = chunks.values.dictionary_encode()
    words = _words(distinct_chunks.dictionary)
    distinct_words = words.values.dictionary_encode()
    return distinct_words.dictionary.cast(pa.binary()), gather_lists(
        to_list_array(distinct_words.indices, words.offsets),
        to_list_array(distinct_chunks.indices, chunks.offsets),
    )


def encode_words(words: pa.BinaryArray, ranks: MergeRanks) -> pa.ListArray:
    """Encode words as token ids.

    A word that is in the vocabulary maps directly to its token, even if no merges produce it.
    """
    token_ids = pc.index_in(words, ranks.tokens)
    merged = apply_bpe_merges(pc.if_else(token_ids.is_valid(), b"", words), ranks)
    return pc.if_else(
        token_ids.is_valid(),
        to_list_array(token_ids, np.arange(len(words) + 1)),
        merged,
    )


def decode_ids(packed_ids: pa.Array, ranks: MergeRanks) -> pa.BinaryArray:
    id_bytes, offsets = from_binary(packed_ids)
    data, token_offsets = from_binary(ranks.tokens.take(id_bytes.view("<u4")))
    return to_binary(data, token_offsets[offsets // 4])


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    also_decode: bool = False,
    sharding: ShardingConfig | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and optionally the ``decoded`` bytes for each row.

    Special-token strings are encoded as ordinary text. Null or empty text produces no tokens.
    Duplicate rows and rows with a null ``doc_id`` are preserved.
    """
    ranks_bytes = Path(ranks_path).read_bytes()

    def encode(words: pa.Array) -> pa.ListArray:
        return encode_words(words, _load_ranks(ranks_bytes))

    def build_output_columns(ids_by_text: pa.ListArray) -> Columns:
        ids, offsets = from_list_array(ids_by_text)
        packed_ids = to_binary(ids.astype("<i4", copy=False), offsets)
        decoded = (
            {"decoded": decode_ids(packed_ids, _load_ranks(ranks_bytes))}
            if also_decode
            else {}
        )
        return {"n_tokens": np.diff(offsets), "ids": packed_ids, **decoded}

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if also_decode else ""
    )
    return encode_by_vocabulary(
        docs,
        split_texts,
        encode,
        build_output_columns,
        schema,
        sharding or ShardingConfig(),
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    Null ``ids`` decode to empty bytes. An out-of-vocabulary token id fails the job.
    """
    ranks_bytes = Path(ranks_path).read_bytes()

    def decode(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            "doc_id": batch["doc_id"],
            "decoded": decode_ids(batch["ids"], _load_ranks(ranks_bytes)),
        }

    ids_df = encoded_df.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_batches(ids_df, decode, "doc_id long, decoded binary")
