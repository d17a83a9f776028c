import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stationlake.llm.mixing import cyclic_weights, mix_sources, resample_documents
from tests.llm.corpora import (
    get_text_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_dicts, tuples

# Sorted by code point. With weights 1, 2, 3, 1, 2, "b" hits its epoch cap immediately, and "a"
# only after the excess from "b" has been redistributed.
SOURCE_SIZES = {"Z": 6000, "a": 800, "b": 100, "é": 1600, None: 1500}
TARGET_SIZES = {"Z": 1825, "a": 2400, "b": 300, "é": 1825, None: 3650}
SOURCE_BY_DOC_ID = [
    source for source, size in SOURCE_SIZES.items() for _ in range(size // 50)
]
ROWS = [
    (i, generate_text(i, 50), "en", source) for i, source in enumerate(SOURCE_BY_DOC_ID)
]
BLOCK_WORDS = 16


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, ROWS), cyclic_weights(1, 2, 3), block_words=BLOCK_WORDS
    )


def test_each_source_meets_its_target_with_even_resampling(mix):
    words_by_source = Counter()
    for row in collect_dicts(mix.words_taken()):
        source = SOURCE_BY_DOC_ID[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (50, SOURCE_SIZES[source])
        assert row["target"] == pytest.approx(TARGET_SIZES[source])
        assert abs(row["taken"] / 50 - TARGET_SIZES[source] / SOURCE_SIZES[source]) < 1
        words_by_source[source] += row["taken"]
    assert words_by_source == TARGET_SIZES


def test_slots_hold_equal_size_blocks_and_every_prefix_is_balanced(mix):
    block_sizes = Counter()
    for slot, offset, doc_id, n_words in tuples(
        mix.stream, "slot", "offset", "doc_id", "n_words"
    ):
        assert offset == block_sizes[slot, SOURCE_BY_DOC_ID[doc_id]]
        block_sizes[slot, SOURCE_BY_DOC_ID[doc_id]] += n_words
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes)
    assert sum(size != BLOCK_WORDS for size in block_sizes.values()) <= len(
        TARGET_SIZES
    )
    running_counts = Counter()
    for count, (_, source) in enumerate(block_sizes, start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - count * target / 10_000) < 4
            for s, target in TARGET_SIZES.items()
        )


def test_stream_is_independent_of_row_order_and_query_plan(
    spark, mix, without_broadcasts, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(spark, random.Random(0).sample(ROWS, len(ROWS)))
    reordered_mix = mix_sources(docs, cyclic_weights(1, 2, 3), block_words=BLOCK_WORDS)
    assert tuples(reordered_mix.stream) == tuples(mix.stream)


def test_max_epochs_caps_oversampling_of_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    mix = mix_sources(docs, F.when(F.col("source") == "web", 1), share=10, max_epochs=2)
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in get_text_by_id(make_edge_case_rows()).items()
    }
    expected = [(i, size, 0 if i == 102 else 2 * size) for i, size in sizes.items()]
    assert tuples(mix.words_taken(), "doc_id", "size", "taken") == expected
    resampled_df = resample_documents(docs, mix)
    assert resampled_df.columns == docs.columns
    assert tuples(resampled_df, "doc_id") == sorted(
        2 * [(i,) for i, _, n_words in expected if n_words]
    )
