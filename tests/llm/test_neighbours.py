import math

import numpy as np
import pytest

from stationlake.llm import neighbours
from stationlake.llm.neighbours import footrule_distances, nearest_neighbours
from tests.support import create_df, tuples

VECTOR_COLUMNS = "vec_id long, embedding array<float>, score string, file string"


def search(spark, rows, k=20):
    vectors_df = create_df(
        spark, VECTOR_COLUMNS, [(*row, "extra", "extra") for row in rows]
    )
    return tuples(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"), k)
    )


def test_footrule_distance_sums_rank_differences():
    rankings = np.array([[0, 1, 2], [1, 0, 2], [0, 1, 5], [3, 4, 5]])
    assert footrule_distances(rankings[:1], rankings).tolist() == [[0, 2, 2, 12]]


@pytest.mark.parametrize("probed_files", [4, neighbours.PROBED_FILES])
def test_recall_with_varying_norms_and_heavily_duplicated_vector(
    spark, monkeypatch, probed_files
):
    monkeypatch.setattr(neighbours, "PROBED_FILES", probed_files)
    monkeypatch.setattr(neighbours, "TILE_ROWS", 100)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.3, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    results = search(spark, enumerate(vectors.tolist()))
    assert [row[:2] for row in results] == [
        (q, r) for q in range(0, 3000, 20) for r in range(1, 21)
    ]
    hits = 0
    for query_index, query_id in enumerate(range(0, 3000, 20)):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        expected_ids = [i for i in np.argsort(-scores, kind="stable") if i != query_id][
            :20
        ]
        top_k = [
            (-score, vec_id) for _, _, vec_id, score in results[20 * query_index :][:20]
        ]
        assert top_k == sorted(top_k)
        assert all(
            -score == pytest.approx(scores[vec_id], rel=1e-12)
            for score, vec_id in top_k
        )
        hits += len({vec_id for _, vec_id in top_k} & set(expected_ids))
    assert hits >= 0.9 * len(results)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (1, [-1.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *[(20 * (i + 1), vector) for i, vector in enumerate(invalid_vectors)],
    ]
    assert search(spark, rows) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
