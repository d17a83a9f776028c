from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import sample_dir


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        schema = pq.read_schema(Path(sample_dir("sf0.001"), name))
        pq.write_table(schema.empty_table(), corpus_dir / name)
    return str(corpus_dir)
