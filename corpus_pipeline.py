"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve the input schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.byte_bpe import encode_documents
from stationlake.llm.corpus import read_corpus_table
from stationlake.llm.mixing import cyclic_weights, mix_sources, resample_documents
from stationlake.llm.near_duplicates import drop_near_duplicates
from stationlake.llm.quality import drop_low_quality
from stationlake.llm.queries import BYTE_RANKS
from stationlake.llm.runtime import CheckpointStore
from stationlake.llm.secret_scan import redact_secrets
from stationlake.llm.tokenizing import tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the per-row quality rules, including null and empty texts."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Drop null ids."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. Keep all rows; those without secrets are unchanged."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights of 1, 2, 3, 1, ... and drop texts with no words."""
    return resample_documents(docs, mix_sources(docs, cyclic_weights(1, 2, 3)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids and decoded-text SHA-256. Null texts have no tokens."""
    encoded_df = encode_documents(docs, tokenizer_path(BYTE_RANKS), also_decode=True)
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, keeping each checkpoint until the next one is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = CheckpointStore(spark)
        docs, _ = checkpoint.keep(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint
    return docs
