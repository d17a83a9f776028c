"""Compare the skew-safe operators with plain Python references on random data with one hot key."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stationlake.operators import sequences
from stationlake.operators.clipping import sigma_clip
from stationlake.operators.components import label_components
from stationlake.operators.dedupe import first_per_key, last_per_key
from stationlake.operators.joins import lookup_join
from stationlake.operators.quantiles import exact_median, lower_middle, values_at_ranks
from tests.support import assert_same_rows, create_df, get_physical_plan, tuples

SERIES_SCHEMA = "key string, position bigint, value double"


def random_series(seed: int, values: int = 3) -> dict[str, list[tuple[int, float]]]:
    """Generate (position, value) points per key, starting below zero, with a few large gaps."""
    rng = random.Random(seed)
    series = {}
    for key, length in {"hot": 400, "few": 30, "single": 1}.items():
        steps = rng.choices([1, 2, 5, 6, 90], weights=[30, 20, 5, 3, 1], k=length)
        positions = list(itertools.accumulate(steps, initial=-200))[1:]
        levels = itertools.accumulate(rng.random() < 0.2 for _ in positions)
        series[key] = [
            (p, float(n % values)) for p, n in zip(positions, levels, strict=True)
        ]
    return series


def make_series_df(spark, series):
    rows = [(key, *point) for key, points in series.items() for point in points]
    return create_df(spark, SERIES_SCHEMA, rows).repartition(5)


def test_deduplication_does_not_mix_values_across_rows(spark):
    df = create_df(
        spark,
        SERIES_SCHEMA,
        [("a", 2, 5.0), ("a", 1, None), (None, 3, 1.0), (None, 4, None)],
    )
    assert tuples(first_per_key(df, ["key"], ["position"])) == [
        (None, 3, 1.0),
        ("a", 1, None),
    ]
    last_df = last_per_key(df, ["key"], ["position"], copies=F.count("*"))
    assert tuples(last_df) == [(None, 4, None, 2), ("a", 2, 5.0, 2)]
    assert "partial_max_by" in get_physical_plan(last_df)


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = random.Random(1).sample(range(-(2**61), 2**61), 500)
    df = create_df(spark, "id bigint", [(id_,) for id_ in ids])
    numbered_df = sequences.number_rows(df, ["id"], "number", start=41)
    assert tuples(numbered_df) == list(enumerate(sorted(ids), start=41))


@pytest.mark.parametrize("block_width", [1, 7, 10_000])
def test_with_previous_carries_values_across_empty_blocks(spark, block_width):
    series = random_series(2, values=1000)
    df = make_series_df(spark, series)
    result_df = sequences.with_previous(df, "key", "position", "value", block_width)
    expected = [
        (key, *point, points[n - 1][1] if n else None)
        for key, points in series.items()
        for n, point in enumerate(points)
    ]
    assert_same_rows(tuples(result_df), expected)


@pytest.mark.parametrize("block_width", [5, 16])
def test_with_previous_and_next_respects_max_gap(spark, block_width):
    series = random_series(3, values=1000)

    def get_neighbour_value(points, index, offset):
        exists = 0 <= index + offset < len(points)
        within_max_gap = (
            exists and abs(points[index + offset][0] - points[index][0]) <= 5
        )
        return points[index + offset][1] if within_max_gap else None

    df = make_series_df(spark, series)
    result_df = sequences.with_previous_and_next(
        df, "key", "position", "value", 5, block_width
    )
    expected = [
        (
            key,
            *point,
            get_neighbour_value(points, n, -1),
            get_neighbour_value(points, n, 1),
        )
        for key, points in series.items()
        for n, point in enumerate(points)
    ]
    assert_same_rows(tuples(result_df), expected)


@pytest.mark.parametrize("block_width", [2, 16])
def test_asof_join_respects_tolerance(spark, block_width):
    right_series = random_series(4, values=1000)
    left_series = random_series(5)
    left_df = make_series_df(spark, left_series)
    right_df = make_series_df(spark, right_series)
    result_df = sequences.asof_join(
        left_df, right_df, "key", "position", "value", 5, block_width
    )
    expected = []
    for key, points in left_series.items():
        for position, _ in points:
            if candidates := [
                point for point in right_series[key] if 0 <= position - point[0] <= 5
            ]:
                expected.append((key, position, max(candidates)[1]))
    assert_same_rows(tuples(result_df), expected)


@pytest.mark.parametrize("block_width", [1, 4, 13, 10_000])
def test_constant_runs_are_merged_across_blocks(spark, block_width):
    series = random_series(6, values=2)
    series["interrupted"] = [(n, float(n == 17)) for n in range(40)]
    expected = []
    for key, points in series.items():
        runs = [[points[0]]]
        for previous, point in itertools.pairwise(points):
            if point[1] != previous[1] or point[0] - previous[0] > 5:
                runs.append([])
            runs[-1].append(point)
        long_runs = [run for run in runs if run[-1][0] - run[0][0] >= 8]
        expected += [
            (key, run[0][1], run[0][0], run[-1][0], len(run)) for run in long_runs
        ]
    df = make_series_df(spark, series)
    result_df = sequences.find_constant_runs(
        df, "key", "position", "value", 5, 8, block_width
    )
    assert_same_rows(tuples(result_df), expected)


def make_grouped_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_df(spark, "key string, value double", rows).repartition(3)


def test_median_is_exact_for_tightly_clustered_and_extreme_values(spark):
    rng = random.Random(7)
    groups = {
        "coarse": [rng.randrange(-50, 50) / 10 for _ in range(500)],
        "crammed": [1000 + rng.random() ** 20 * 1e-3 for _ in range(3000)],
        "wide": [-1e300, -1e-300, 0.0, 1e-300, 1e300, float("inf")],
        "single": [4.0],
    }
    df = make_grouped_df(spark, groups | {"missing": [None]})
    result_df = exact_median(df, ["key"], "value", top=lambda size: size)
    expected = [
        (key, len(v), statistics.median(v), max(v)) for key, v in groups.items()
    ]
    assert tuples(result_df) == sorted(expected)


def test_ranks_respect_weights(spark):
    df = create_df(spark, SERIES_SCHEMA, [("a", 1, 1.0), ("a", 1, 2.0), ("a", 5, 3.0)])
    result_df = values_at_ranks(
        df, ["key"], "value", {"middle": lower_middle}, weight="position"
    )
    assert tuples(result_df) == [("a", 7, 3.0)]


@pytest.mark.parametrize("largest_packed", [3, 10_000])
def test_sigma_clip_iterates_until_convergence(spark, largest_packed):
    rng = random.Random(8)
    groups = {
        "ladder": [round(rng.gauss(50, 2), 1) for _ in range(200)]
        + [10.0**n for n in range(2, 7)],
        "constant": [0.1] * 30,
        "stuck": [41.3] * 50 + [-999.0, 41.4, 60.0],
        "single": [1.0],
    }
    expected = []
    for key, values in groups.items():
        retained, iterations = values, 0
        while True:
            mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
            inliers = [
                value for value in retained if abs(value - mean) <= 3 * stddev + 1e-6
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        expected.append(
            (
                key,
                len(values),
                len(retained),
                iterations,
                mean,
                stddev,
                min(retained),
                max(retained),
            )
        )
    result_df = sigma_clip(
        make_grouped_df(spark, groups), ["key"], "value", 3, largest_packed
    )
    assert_same_rows(tuples(result_df), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, without_broadcasts, how):
    keys = ["hot"] * 300 + [None] * 100 + ["rare", "unlisted"]
    facts_df = create_df(
        spark, "key string, n int", [(key, n % 50) for n, key in enumerate(keys)]
    )
    lookup_df = create_df(
        spark, "key string, label int", [("hot", 1), ("rare", 2), ("x", 3), (None, 4)]
    )
    salted_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert tuples(salted_df) == tuples(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "value", ["map('k', id)", "struct(map('k', id))", "parse_json('[1]')"]
)
def test_salted_join_preserves_unhashable_columns(spark, without_broadcasts, value):
    facts_df = spark.range(30).selectExpr("id % 2 AS key", f"{value} AS extra")
    joined_df = lookup_join(facts_df, spark.range(1).toDF("key"), ["key"])
    expected_df = facts_df.filter("key = 0").select(F.to_json("extra"))
    assert tuples(joined_df.select(F.to_json("extra"))) == tuples(expected_df)


def test_salted_join_spreads_hot_key_across_partitions(
    spark, without_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    joined_df = lookup_join(facts_df, spark.range(30_000).toDF("key"), ["key"])
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 10_000


def test_connected_components_of_chain_and_star_graphs(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rng = random.Random(9)
    names = [f"n{number:04}" for number in rng.sample(range(10_000), 700)]
    chain = names[:500]
    star = names[500:690]
    isolated = names[690:]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star)] * 2
    components = defaultdict(set)
    nodes_df = create_df(spark, "name string", [(name,) for name in names])
    result_df = label_components(
        nodes_df, "name", create_df(spark, "a string, b string", edges), "label"
    )
    for name, label in tuples(result_df):
        components[label].add(name)
    assert components == {
        min(members): set(members)
        for members in (chain, star, *([n] for n in isolated))
    }


def test_connected_components_without_broadcasts(spark, without_broadcasts):
    edges_df = create_df(spark, "a bigint, b bigint", [(4, 2), (2, 3), (0, 5)])
    result_df = label_components(spark.range(6), "id", edges_df, "label")
    assert tuples(result_df) == [(0, 0), (1, 1), (2, 2), (3, 2), (4, 2), (5, 0)]
