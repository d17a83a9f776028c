"""Store a corpus as a single stream of token ids in grammar-compressed shards.

The output directory has two Parquet tables. Each row of ``shards`` holds consecutive documents:
their ids and lengths, and the Re-Pair grammar of their tokens, whose arrays are byte-shuffled
little-endian 32-bit integers. ``index`` records each shard's start offset in the stream.
"""

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.arrays import (
    byte_unshuffle,
    from_list_array,
    lengths_to_offsets,
    to_binary,
    byte_shuffle,
)
from stationlake.llm.corpus import deduplicate_by_key, select_texts
from stationlake.llm.grammar import Grammar, compress
from stationlake.llm.runtime import BLOCK_BYTES, Columns, map_batches, map_texts
from stationlake.llm.tokenizing import TokenizerFile
from stationlake.operators.joins import lookup_join
from stationlake.operators.sequences import with_prefix_sums

GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
SHARD_SCHEMA = """first_doc_id long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,
    first_rule long, left binary, right binary, lengths binary, sequence binary"""
INDEX_SCHEMA = "first_doc_id long, n_tokens long, start long"

# Rows are about 1 MB each, so Parquet must check the row group size after every row.
SHARD_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = BLOCK_BYTES,
) -> None:
    """Write each document's token ids, then ``end_id``, to a new directory in ``doc_id`` order.

    A shard holds whole documents totalling about ``shard_bytes`` of text. A null or empty text
    produces only ``end_id``. Rows with a null ``doc_id`` are dropped and the rest are deduplicated
    by ``doc_id``.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)

    def build_shard(block: pa.RecordBatch) -> Columns:
        ids, offsets = from_list_array(tokenizer.encode(block["text"]))
        ids = np.insert(ids, offsets[1:], end_id)
        grammar = compress(ids)
        return {
            "first_doc_id": block["doc_id"][:1],
            "n_tokens": [len(ids)],
            "doc_ids": [block["doc_id"].to_numpy()],
            "doc_lengths": [np.diff(offsets) + 1],
            "first_rule": [grammar.first_rule],
            **{name: [byte_shuffle(getattr(grammar, name))] for name in GRAMMAR_ARRAYS},
        }

    sorted_docs = deduplicate_by_key(select_texts(docs)).orderBy("doc_id")
    shards = map_texts(sorted_docs, build_shard, SHARD_SCHEMA, shard_bytes)
    shards.write.options(**SHARD_FILE_OPTIONS).parquet(f"{output_dir}/shards")
    sizes = _read_shards(docs.sparkSession, output_dir).select(
        "first_doc_id", "n_tokens"
    )
    with_prefix_sums(sizes, ["first_doc_id"], start=F.col("n_tokens")).write.parquet(
        f"{output_dir}/index"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_indexed_shards(
    spark: SparkSession, path: str, predicate: Column
) -> DataFrame:
    """Read the shards whose index rows match ``predicate``, adding their ``start`` offset.

    Row groups outside the matching ``first_doc_id`` range are pruned.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index").filter(predicate)
    min_id, max_id = index.agg(F.min("first_doc_id"), F.max("first_doc_id")).first()
    shards = _read_shards(spark, path).filter(
        F.col("first_doc_id").between(min_id, max_id)
    )
    return lookup_join(shards, index.drop("n_tokens"), ["first_doc_id"])


def _load_grammar(shard: dict[str, Any]) -> Grammar:
    arrays = {name: byte_unshuffle(shard[name], "<u4") for name in GRAMMAR_ARRAYS}
    return Grammar(shard["first_rule"], **arrays)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end-of-document id.
    """

    def decode(batch: pa.RecordBatch) -> Iterator[Columns]:
        for shard in batch.to_pylist():
            offsets = lengths_to_offsets(shard["doc_lengths"])
            yield {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + offsets[:-1],
                "n_tokens": shard["doc_lengths"],
                "ids": to_binary(
                    _load_grammar(shard).expand(0, shard["n_tokens"]), offsets
                ),
            }

    shards = _read_indexed_shards(spark, path, F.lit(True))
    return map_batches(
        shards, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one ``start``, ``ids`` row per overlapping shard."""

    def decode(batch: pa.RecordBatch) -> Iterator[Columns]:
        for shard in batch.to_pylist():
            lo, hi = np.clip(
                np.array([start, stop]) - shard["start"], 0, shard["n_tokens"]
            )
            ids = _load_grammar(shard).expand(lo, hi)
            yield {"start": [shard["start"] + lo], "ids": [ids.tobytes()]}

    shard_stop = F.col("start") + F.col("n_tokens")
    overlaps = F.greatest("start", F.lit(start)) < F.least(shard_stop, F.lit(stop))
    return map_batches(
        _read_indexed_shards(spark, path, overlaps), decode, "start long, ids binary"
    )
