"""The credential in this file is fake test data."""

import hashlib
import shutil
from pathlib import Path

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import tuples


def test_tokenized_output_reflects_every_pipeline_stage(spark, tmp_path, empty_corpus):
    original = generate_text(50, 300)
    secret_prefix = generate_text(51, 300)
    rows = [
        *[row for row in make_edge_case_rows() if row[0] != 102],
        (200, original),
        (201, replace_random_words(original, 2, seed=0)),
        (202, f"{secret_prefix} password=madeUpPassword"),
        (203, "again and " * 100),
        (204, generate_text(52, 100), "en", "books"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(Path(empty_corpus, "labels.parquet"), tmp_path)

    expected_texts = {row[0]: row[1] for row in rows} | {
        202: f"{secret_prefix} [REDACTED]"
    }
    encoded = tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "decoded_sha256"
    )
    assert all(
        digest == hashlib.sha256(expected_texts[i].encode()).hexdigest()
        for i, digest in encoded
    )
    # The small source is upsampled 3x, so the large one is downsampled by 200 words.
    assert [doc_id for doc_id, _ in encoded] == [
        8,
        9,
        100,
        101,
        200,
        202,
        204,
        204,
        204,
    ]


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
