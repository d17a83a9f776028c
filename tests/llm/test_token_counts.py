from dataclasses import replace

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stationlake.llm import tokenizing
from stationlake.llm.token_counts import count_tokens
from stationlake.llm.tokenizing import TokenizerFile, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, tuples

WORD_BPE_FILE = "word_bpe_49k.json"


def load_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [WORD_BPE_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, name):
    encode = load_reference_encoder(name)
    texts = [(row[0], row[1] or "") for row in make_edge_case_rows()]
    assert_same_rows(
        tuples(
            count_tokens(documents(spark, make_edge_case_rows()), tokenizer_path(name))
        ),
        [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts],
    )


@pytest.mark.parametrize("memory", [0, 2**20])
def test_token_ids_are_independent_of_word_cache_size(monkeypatch, memory):
    monkeypatch.setattr(tokenizing, "KNOWN_WORDS_BYTES", memory)
    tokenizer = TokenizerFile.read(tokenizer_path(WORD_BPE_FILE))
    encode = load_reference_encoder(WORD_BPE_FILE)
    for seed in range(4):
        texts = [generate_text(seed, 3000), *EDGE_CASE_TEXTS[1:]]
        assert tokenizer.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_long_cached_words_are_not_copied_for_each_cache_miss():
    tokenizer = TokenizerFile.read(tokenizer_path(WORD_BPE_FILE))
    tokenizer = replace(tokenizer, version="with an empty memory")
    tokenizer.encode(pa.array([letter * 20_000 for letter in "abcdefgh"]))
    peak_bytes = pa.default_memory_pool().max_memory()
    tokenizer.encode(pa.array([generate_text(0, 100_000)]))
    assert pa.default_memory_pool().max_memory() < peak_bytes + 100 * 2**20


def test_only_distinct_misses_are_added_to_cache(spark, tmp_path):
    cache_path = str(tmp_path / "cache")

    def count_with_cache(texts, name=WORD_BPE_FILE):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), tokenizer_path(name), cache_path
        )
        cache_size = spark.read.parquet(cache_path).count()
        return [n for _, n in tuples(counts_df, "doc_id", "n_tokens")], cache_size

    assert count_with_cache(["a b", " a\n\n b", "a\tb", "c"]) == ([2, 2, 2, 1], 2)
    assert count_with_cache(["c", "a  b", "d e f"]) == ([1, 2, 3], 3)
    assert count_with_cache(["a b", "a  b"], "byte_bpe_50k.json") == ([2, 3], 5)
