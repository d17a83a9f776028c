"""Test all jobs on empty tables, and model-based jobs against held-out labels and brute force."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from stationlake.cli import build_parser
from stationlake.llm import queries
from tests.support import sample_dir, tuples


@pytest.mark.parametrize("name", queries.__all__)
def test_empty_tables_produce_no_rows(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []


def test_jobs_are_exposed_as_cli_commands():
    command = ["near_duplicate_groups", "corpus", "--threshold", "0.9"]
    assert build_parser(queries).parse_args(command).threshold == 0.9


def run_job_with_labels(spark, job):
    labels_df = spark.read.parquet(f"{sample_dir('sf0.1')}/labels.parquet")
    return job(spark, sample_dir("sf0.1")).join(labels_df, "doc_id").toPandas()


def test_toxicity_on_held_out_labels(spark):
    results = run_job_with_labels(spark, queries.toxicity_scores).query("held_out")
    positive_rate = results.groupby("toxic")["predicted"].mean()
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.01


def test_quality_rules_keep_good_documents_and_reject_low_quality(spark):
    results = run_job_with_labels(spark, queries.quality_verdicts).query(
        "not base_failed"
    )
    pass_rate = results.groupby("quality")["kept"].mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.2


def test_nearest_neighbour_recall_on_sample_embeddings(spark):
    table = pq.read_table(Path(sample_dir("sf0.1"), "embeddings.parquet"))
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest_ids = ids[np.argsort(-scores)[:, :20]]
    expected = {
        (q, v)
        for q, row in zip(ids, nearest_ids, strict=True)
        if q % 20 == 0
        for v in row
    }
    actual = tuples(
        queries.embedding_neighbours(spark, sample_dir("sf0.1")), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)
