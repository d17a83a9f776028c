"""Jobs that run each corpus operator on a data directory, called as ``job(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.byte_bpe import encode_documents
from stationlake.llm.corpus import read_corpus_table
from stationlake.llm.mixing import cyclic_weights, mix_sources
from stationlake.llm.near_duplicates import near_duplicate_components
from stationlake.llm.neighbours import nearest_neighbours
from stationlake.llm.passages import remove_repeated_passages
from stationlake.llm.quality import evaluate_quality
from stationlake.llm.secret_scan import GENERIC_RULES, find_secrets
from stationlake.llm.token_counts import count_tokens
from stationlake.llm.token_files import read_token_files, write_token_files
from stationlake.llm.tokenizing import tokenizer_path
from stationlake.llm.toxicity import score_toxicity, train_toxicity_model
from stationlake.storage.folders import ScratchFolder

__all__ = [
    "byte_bpe_round_trip",
    "deduplicated_passages",
    "embedding_neighbours",
    "near_duplicate_groups",
    "quality_verdicts",
    "secret_report",
    "source_mix_report",
    "token_count_report",
    "token_file_manifest",
    "toxicity_scores",
]

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def secret_report(
    spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` and summarize generic rule matches."""
    secrets_df = find_secrets(
        read_corpus_table(spark, data_dir, "documents"), ledger_dir=ledger_dir
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return secrets_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the context length ``limit``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), cache_dir
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, cyclic_weights(1, 2, 3)).words_taken()


def token_file_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    end_id: int = 1,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_path = output_dir or ScratchFolder(spark).path
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_path, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded_df = encode_documents(
        docs, tokenizer_path(BYTE_RANKS, tokenizer_dir), also_decode=True
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded_df.select("doc_id", "n_tokens", *digests)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules certified for its language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results_df = evaluate_quality(docs, labels)
    return results_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of vectors whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scores_df = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~is_held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each document's shingle count and the first document in its near-duplicate cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_components(docs, shingle_words, threshold)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report what was removed."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
