from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm.arrays import from_binary, to_list_array
from stationlake.llm.byte_bpe import SPLIT_PATTERN, split_texts
from stationlake.llm.vocabulary import ShardingConfig, encode_by_vocabulary
from tests.llm.corpora import documents, generate_text

ROWS = [
    (doc_id, f"{generate_text(doc_id, 20)} {generate_text(99, 30)}")
    for doc_id in range(60)
]
WORDS = {word for _, text in ROWS for word in SPLIT_PATTERN.findall(text)}


def encode_words_as_bytes(docs, sharding):
    """Encode words as bytes. Return the decoded rows and counts of texts split and words encoded."""
    sc = docs.sparkSession.sparkContext
    texts_split = sc.accumulator(0)
    words_encoded = sc.accumulator(0)

    def split(texts):
        texts_split.add(len(texts))
        return split_texts(texts)

    def encode(words):
        words_encoded.add(len(words))
        data, offsets = from_binary(words)
        return to_list_array(data.astype(np.int32), offsets)

    ddl = "doc_id long, ids array<int>"
    encoded_df = encode_by_vocabulary(
        docs, split, encode, lambda ids: {"ids": ids}, ddl, sharding
    )
    rows = Counter(
        (doc_id, bytes(ids).decode()) for doc_id, ids in encoded_df.collect()
    )
    return rows, texts_split.value, words_encoded.value


def test_each_text_is_split_once_and_each_word_encoded_once(spark):
    result = encode_words_as_bytes(
        documents(spark, ROWS), ShardingConfig(block_bytes=1000)
    )
    assert result == (Counter(ROWS), len(ROWS), len(WORDS))


def test_common_words_are_encoded_once_per_volume(spark):
    docs = documents(spark, ROWS)
    sharding = ShardingConfig(300, part_bytes=2000, volume_parts=4)
    n_volumes, _ = sharding.volumes_and_parts(docs)
    rows, _, words_encoded = encode_words_as_bytes(docs, sharding)
    assert rows == Counter(ROWS) and len(WORDS) < words_encoded < n_volumes * len(WORDS)


def test_identical_blocks_are_not_merged(spark):
    rows = [(7, f"the same {'z' * 300}")] * 40
    assert encode_words_as_bytes(
        documents(spark, rows), ShardingConfig(block_bytes=600)
    )[0] == Counter(rows)


def test_blocks_are_deterministic_when_shuffled_input_is_recomputed(spark, configure):
    configure("spark.sql.exchange.reuse", "false")
    docs = documents(spark, ROWS).repartition(4, "doc_id")
    assert encode_words_as_bytes(docs, ShardingConfig(block_bytes=1000))[:2] == (
        Counter(ROWS),
        2 * len(ROWS),
    )


def test_nondeterministic_input_fails_the_job(spark, configure):
    configure("spark.sql.exchange.reuse", "false")
    nondeterministic_text = F.expr("reflect('java.util.UUID', 'randomUUID')").alias(
        "text"
    )
    docs = spark.range(4).select(F.col("id").alias("doc_id"), nondeterministic_text)
    with pytest.raises(Exception, match="documents changed"):
        encode_words_as_bytes(docs, ShardingConfig())
