"""Token counting, cached by content digest and tokenizer version."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.corpus import WHITESPACE_CHARS, select_texts
from stationlake.llm.ledger import ResultCache, content_digest
from stationlake.llm.runtime import Columns, map_texts
from stationlake.llm.tokenizing import TokenizerFile
from stationlake.operators.joins import salted_join
from stationlake.storage.folders import checkpoint

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer_version string"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row of ``docs``.

    The cache in ``cache_dir`` is keyed by the digests of the normalized text and of the tokenizer.
    Each distinct uncached text is encoded once and its count is appended. Normalization never
    changes a count: whitespace is collapsed only if the tokenizer ignores it.

    A null or empty text has 0 bytes and 0 tokens. Duplicate rows and null ids are preserved.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    text = F.col("text")
    if tokenizer.ignores_white_space:
        text = F.trim(
            F.regexp_replace(
                text, rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))", " "
            )
        )
    contents = (
        select_texts(docs)
        .select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            text.alias("text"),
        )
        .withColumn("digest", content_digest(F.col("text")))
    )
    doc_digests = checkpoint(contents.drop("text"))

    def count_block(block: pa.RecordBatch) -> Columns:
        return {"n_tokens": tokenizer.encode(block["text"]).value_lengths()}

    cache = ResultCache(docs.sparkSession, cache_dir, CACHE_SCHEMA)
    misses = cache.pending(
        contents, doc_digests, [tokenizer.version], F.array("tokenizer_version")
    )
    new_counts = map_texts(
        misses.select("digest", "text"), count_block, "digest binary, n_tokens long"
    )
    cache.append(new_counts.withColumn("tokenizer_version", F.lit(tokenizer.version)))

    counts = cache.read().filter(F.col("tokenizer_version") == tokenizer.version)
    counts = counts.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return salted_join(doc_digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )
