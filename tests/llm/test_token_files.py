import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationlake.llm.grammar import compress
from stationlake.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from stationlake.llm.tokenizing import tokenizer_path
from tests.llm.corpora import (
    get_text_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import tuples


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 20), st.data())
def test_grammar_expands_any_range_to_original_ids(phrase, repeats, data):
    ids = np.array(phrase * repeats, np.int32)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert compress(ids).expand(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("phrase", [[7], list(range(50))])
def test_repetitive_input_compresses_to_few_rules(phrase):
    grammar = compress(np.array(phrase * 1024))
    assert len(grammar.sequence) + len(grammar.left) < 100


def test_token_files_round_trip_with_full_and_range_reads(spark, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    output_dir = str(tmp_path / "tokens")
    rows = [
        *make_edge_case_rows(),
        *[(-i, generate_text(i % 7, 200)) for i in range(1, 60)],
    ]
    write_token_files(
        documents(spark, rows), output_dir, path, end_id=1, shard_bytes=8000
    )
    assert spark.read.parquet(f"{output_dir}/index").count() > 5

    tokenizer = Tokenizer.from_file(path)
    stream = b""
    expected = []
    for doc_id, text in get_text_by_id(rows).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, len(stream) // 4, len(ids), ids.tobytes()))
        stream += ids.tobytes()
    assert tuples(read_token_files(spark, output_dir)) == expected
    for start, stop in [(3, 4), (1000, 15_000), (10**9, 10**10)]:
        chunks = tuples(read_token_range(spark, output_dir, start, stop))
        assert b"".join(ids for _, ids in chunks) == stream[4 * start : 4 * stop]
