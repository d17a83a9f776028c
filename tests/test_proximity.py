"""Compare the proximity searches with a brute-force, all-pairs reference."""

import math
import random
import statistics

import pytest

from stationlake.operators import neighbours, proximity
from tests.support import assert_same_rows, create_df, tuples

POINT_SCHEMA = "id string, lat double, lon double"


def distance_km(point_a, point_b):
    def to_unit_vector(point):
        lat, lon = map(math.radians, point[1:])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(1, math.dist(to_unit_vector(point_a), to_unit_vector(point_b)) / 2)
        )
    )


def generate_edge_case_points(seed: int) -> list[tuple]:
    """Generate dense and sparse clusters, co-located points, and antimeridian and polar points."""
    rng = random.Random(seed)

    def generate_cluster(count, lat, lon, spread):
        return [
            (lat + rng.random() * spread, lon + rng.random() * spread)
            for _ in range(count)
        ]

    positions = [
        *generate_cluster(120, 45, 7, 0.004),
        *generate_cluster(120, 45.0215, 7, 0.004),
        *generate_cluster(100, 44.9, 6.9, 0.25),
        *[(45.1, 7.1)] * 40,
        *[
            (rng.random() / 50, sign * (180 - rng.random() / 50))
            for sign in (1, -1) * 3
        ],
        *[(89.99, rng.uniform(-180, 180)) for _ in range(4)],
    ]
    rng.shuffle(positions)
    return [(f"p{number:03}", *position) for number, position in enumerate(positions)]


def test_join_nearest_finds_closest_target_within_radius(spark):
    origins = [*generate_edge_case_points(1), ("remote", -30.0, 0.0)]
    targets = generate_edge_case_points(2)
    expected = []
    for origin in origins:
        nearest_km, nearest_id = min(
            (distance_km(origin, target), target[0]) for target in targets
        )
        expected.append(
            (origin[0], nearest_id, nearest_km)
            if nearest_km <= 2
            else (origin[0], None, None)
        )
    result_df = proximity.join_nearest(
        create_df(spark, POINT_SCHEMA, origins),
        create_df(spark, POINT_SCHEMA, targets),
        2,
    )
    assert_same_rows(tuples(result_df, "id", "nearest_id", "distance_km"), expected)


@pytest.mark.parametrize("radius_km", [1.9, 2])
def test_clusters_include_transitive_neighbours(spark, radius_km):
    points = generate_edge_case_points(3)
    labels = {}
    for start in points:
        queue = [] if start[0] in labels else [start]
        labels.setdefault(start[0], start[0])
        for point in queue:
            new_neighbours = [
                p
                for p in points
                if p[0] not in labels and distance_km(point, p) <= radius_km
            ]
            labels |= {p[0]: start[0] for p in new_neighbours}
            queue += new_neighbours
    result_df = proximity.label_clusters(
        create_df(spark, POINT_SCHEMA, points), radius_km, "site"
    )
    assert dict(tuples(result_df, "id", "site")) == labels


@pytest.mark.parametrize("radius_km", [2.4, 60])
def test_neighbour_medians_in_sparse_and_dense_tiles(spark, monkeypatch, radius_km):
    monkeypatch.setattr(neighbours, "DISTANCES_PER_CHUNK", 500)
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", 16)
    rng = random.Random(5)
    points = generate_edge_case_points(4)
    values = {
        (point, step): float(rng.randrange(200))
        for step, sample_fraction in enumerate([1, 0.5, 0.02, 0.005])
        for point in points
        if rng.random() < sample_fraction
    }
    expected = []
    for (point, step), value in values.items():
        candidates = [p for p in points if p != point and (p, step) in values]
        if neighbour_values := [
            values[p, step] for p in candidates if distance_km(point, p) <= radius_km
        ]:
            expected.append(
                (
                    point[0],
                    step,
                    value,
                    len(neighbour_values),
                    statistics.median(neighbour_values),
                )
            )
    rows = [(point[0], step, value) for (point, step), value in values.items()]
    measurements_df = create_df(spark, "id string, step int, value double", rows)
    result_df = neighbours.neighbour_medians(
        create_df(spark, POINT_SCHEMA, points), measurements_df, radius_km
    )
    assert_same_rows(tuples(result_df), expected)


def test_dense_cluster_is_split_into_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", 50)
    cluster_df = spark.range(1000).selectExpr(
        "id", "id / 1000 AS x", "0D AS y", "0D AS z"
    )
    tiles_df = cluster_df.selectExpr("*", "'tile' AS tile", "true AS own")
    values_df = cluster_df.selectExpr("id", "0 AS step", "double(id % 20) AS value")
    group_sizes_df = (
        neighbours.build_cell_groups(tiles_df, values_df, 25)
        .groupBy("centre", "step")
        .count()
    )
    assert tuples(group_sizes_df, "count") == [(50 + 20,)] * 20
