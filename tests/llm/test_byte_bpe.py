import base64
import random
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from stationlake.llm.arrays import gather_lists
from stationlake.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_documents,
    encode_documents,
    encode_words,
    split_texts,
)
from stationlake.llm.merge_replay import MergeRanks
from stationlake.llm.tokenizing import tokenizer_path
from stationlake.llm.vocabulary import ShardingConfig
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows, tuples

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_reference_encoder(rank_data):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_data.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


def assert_matches_reference_encoding(texts, rank_data):
    words, word_indices = split_texts(pa.array(texts))
    ids_per_text = gather_lists(
        encode_words(words, MergeRanks(rank_data)), word_indices
    ).to_pylist()
    encoded = [np.array(ids, "<u4").tobytes() for ids in ids_per_text]
    assert encoded == list(map(load_reference_encoder(rank_data), texts))


def test_matches_tiktoken_on_whitespace_contractions_and_long_runs():
    fragments = [*" \n\t\r\x1c\x85\xa0\u3000'sa1é!漢😀", "  ", "'ll", "the", "ß"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    long_runs = [fragment * 30_001 for fragment in fragments]
    assert_matches_reference_encoding(
        texts + long_runs, Path(tokenizer_path(RANK_FILE)).read_bytes()
    )


def test_matches_tiktoken_on_every_assigned_code_point():
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = [f"a{c}'s  {c}" for c in assigned]
    assert_matches_reference_encoding(
        texts, Path(tokenizer_path(RANK_FILE)).read_bytes()
    )


@pytest.mark.parametrize("seed", range(30))
def test_matches_tiktoken_with_non_monotonic_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    rank_data = b"\n".join(
        b"%s %d" % (base64.b64encode(token), i) for i, token in enumerate(tokens)
    )
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randrange(40))) for _ in range(300)
    ]
    assert_matches_reference_encoding(texts, rank_data)


@pytest.mark.parametrize(
    "sharding", [None, ShardingConfig(block_bytes=2, volume_parts=3)]
)
def test_encode_decode_round_trip(spark, sharding):
    path = tokenizer_path(RANK_FILE)
    encode = load_reference_encoder(Path(path).read_bytes())
    texts = [(row[0], row[1] or "") for row in make_edge_case_rows()]
    docs = documents(spark, make_edge_case_rows())
    encoded_df = encode_documents(docs, path, also_decode=True, sharding=sharding)
    assert_same_rows(
        tuples(encoded_df),
        [(i, len(encode(text)) // 4, encode(text), text.encode()) for i, text in texts],
    )
    assert_same_rows(
        tuples(decode_documents(encoded_df, path)), [(i, t.encode()) for i, t in texts]
    )


def test_null_and_empty_texts_produce_no_tokens(spark):
    docs = documents(spark, [(1, None), (2, ""), (None, "")])
    encoded_df = encode_documents(docs, tokenizer_path(RANK_FILE), also_decode=True)
    assert_same_rows(
        tuples(encoded_df), [(doc_id, 0, b"", b"") for doc_id in (1, 2, None)]
    )
