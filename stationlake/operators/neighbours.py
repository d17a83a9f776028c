"""Median value of each point's spatial neighbours at the same time step.

Space is partitioned into tiles, and each point is replicated to every tile within the radius, so
a tile contains all neighbours of its own points. Sparse tiles use a pairwise self-join. Dense
tiles are subdivided into cells of nearby points and grouped by cell and time step. A group
receives only a value histogram from cells that lie entirely within the radius; distances are
checked only within the cell itself and for cells that partially overlap the radius.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import cartesian_km, chord_km
from stationlake.operators.joins import Lookup, lookup_join
from stationlake.operators.proximity import AXES, TOLERANCE_KM
from stationlake.operators.sequences import number_rows
from stationlake.storage.folders import checkpoint, checkpoint_with_metrics

# Maximum number of points in a tile, including replicated ones, for the pairwise self-join.
MAX_PAIRWISE_TILE_SIZE = 64
POINTS_PER_CELL = 512
Z_ORDER_BITS = 10

# Number of distances a task holds in memory at a time.
DISTANCES_PER_CHUNK = 1_000_000


def _assign_tiles(points: DataFrame, radius_km: float) -> DataFrame:
    """Replicate points to nearby tiles, flagging home tiles ``own`` and dense ones ``crowded``."""
    max_chord = chord_km(radius_km) + TOLERANCE_KM
    df = points.withColumns(cartesian_km(F.col("lat"), F.col("lon")))
    is_home_tile = F.lit(True)
    for axis in AXES:
        min_index = F.floor((F.col(axis) - max_chord) / (2 * max_chord))
        df = df.withColumn(f"tile_{axis}", F.explode(F.array(min_index, min_index + 1)))
        is_home_tile &= F.col(f"tile_{axis}") == F.floor(F.col(axis) / (2 * max_chord))
    tile = F.concat_ws(" ", *[f"tile_{axis}" for axis in AXES]).alias("tile")
    tiled_points = df.select("id", *AXES, tile, is_home_tile.alias("own"))
    is_dense = (F.count("*") > MAX_PAIRWISE_TILE_SIZE).alias("crowded")
    tiles = tiled_points.groupBy("tile").agg(
        is_dense, F.bool_or("own").alias("inhabited")
    )
    return lookup_join(
        tiled_points, tiles.filter("inhabited").drop("inhabited"), ["tile"]
    )


def _within_radius(offsets: list[Column], radius_km: float) -> Column:
    return sum(offset * offset for offset in offsets) <= chord_km(radius_km) ** 2


def _medians_by_pairs(
    tiles: DataFrame, values: DataFrame, radius_km: float
) -> DataFrame:
    centres = tiles.filter("own").select("tile", F.struct("id", *AXES).alias("centre"))
    offsets = [F.col(f"centre.{axis}") - F.col(axis) for axis in AXES]
    pairs = centres.join(tiles, "tile").filter(_within_radius(offsets, radius_km))
    is_self = F.col("id") == F.col("centre")
    neighbour_value = F.when(~is_self, F.col("value"))
    return (
        lookup_join(
            values, pairs.select("id", F.col("centre.id").alias("centre")), ["id"]
        )
        .groupBy("centre", "step")
        .agg(
            F.max(F.when(is_self, F.col("value"))),
            F.count(neighbour_value),
            F.median(neighbour_value),
        )
        .toDF("id", "step", "value", "neighbours", "median")
        .dropna(subset="value")
    )


def _assign_cells(tiles: DataFrame, radius_km: float) -> DataFrame:
    """Assign each point a ``cell``, keyed by its tile and its bucket along the Z-order curve."""
    # Including its replicated points, a tile is four times as wide as the radius.
    coords = [
        F.floor(F.col(axis) / (4 * radius_km + TOLERANCE_KM) * 2**Z_ORDER_BITS)
        for axis in AXES
    ]
    z_bits = [
        F.getbit(coord, F.lit(bit))
        for bit in reversed(range(Z_ORDER_BITS))
        for coord in coords
    ]
    numbered = number_rows(tiles, ["tile", F.array(*z_bits), "id"], "number", start=0)
    bucket = F.floor(F.col("number") / POINTS_PER_CELL)
    return numbered.withColumn("cell", F.concat_ws(" ", "tile", bucket))


def _cell_pairs(cells: DataFrame, radius_km: float) -> DataFrame:
    """Pair each ``cell`` with every ``centre`` cell whose bounding box is within the radius.

    ``whole`` flags pairs of distinct cells that lie entirely within the radius of each other.
    """
    bounds = [
        F.struct(F.min(a).alias("low"), F.max(a).alias("high")).alias(a) for a in AXES
    ]
    boxes = cells.groupBy("tile", "cell").agg(F.bool_or("own").alias("own"), *bounds)
    centres = boxes.filter("own").select(
        "tile", F.struct("cell", *AXES).alias("centre")
    )

    def box_offsets(left: str, right: str) -> list[Column]:
        return [
            F.expr(
                f"greatest({a}.{left} - centre.{a}.{right}, centre.{a}.{left} - {a}.{right}, 0)"
            )
            for a in AXES
        ]

    fully_within = _within_radius(box_offsets("high", "low"), radius_km) & (
        F.col("cell") != F.col("centre.cell")
    )
    return (
        boxes.join(centres, "tile")
        .filter(_within_radius(box_offsets("low", "high"), radius_km))
        .select(
            "cell", F.col("centre.cell").alias("centre"), fully_within.alias("whole")
        )
    )


def build_cell_groups(
    tiles: DataFrame, values: DataFrame, radius_km: float
) -> DataFrame:
    """Build the input rows for each ``centre`` and ``step`` group.

    A group holds individual points, plus histogram rows of value counts with null coordinates.
    """
    cells = Lookup(_assign_cells(tiles, radius_km))
    pairs = checkpoint(_cell_pairs(cells.rows, radius_km))
    cell_values = checkpoint(cells.join(values, ["id"]))
    points = lookup_join(cell_values, pairs.filter("not whole"), ["cell"]).withColumns(
        {
            "own": F.col("own") & (F.col("cell") == F.col("centre")),
            "count": F.lit(1).cast("long"),
        }
    )
    histograms = (
        lookup_join(
            cell_values.groupBy("cell", "step", "value").count(),
            pairs.filter("whole"),
            ["cell"],
        )
        .groupBy("centre", "step", "value")
        .agg(F.sum("count").alias("count"), F.lit(False).alias("own"))
    )
    points = points.select(*histograms.columns, "id", *AXES)
    return points.unionByName(histograms, allowMissingColumns=True)


def _medians_by_cells(
    tiles: DataFrame, values: DataFrame, radius_km: float
) -> DataFrame:
    max_chord_sq = chord_km(radius_km) ** 2

    # Nested so that it is pickled by value and executors do not need to import this package.
    def compute_group_medians(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        axes = [group[axis].to_numpy() for axis in AXES]
        centres = np.flatnonzero(group["own"])
        counts = np.zeros(len(centres), np.int64)
        median_idx = np.zeros((2, len(centres)), np.int64)
        num_chunks = len(centres) * len(group) // DISTANCES_PER_CHUNK + 1
        for chunk in np.array_split(np.arange(len(centres)), num_chunks):
            excluded = (
                sum((axis[centres[chunk], None] - axis) ** 2 for axis in axes)
                > max_chord_sq
            )
            excluded[np.arange(len(chunk)), centres[chunk]] = True
            cum_counts = (~excluded * group["count"].to_numpy()).cumsum(axis=1)
            total = cum_counts[:, -1:]
            counts[chunk] = total.ravel()
            median_idx[:, chunk] = [
                (cum_counts > rank).argmax(1) for rank in ((total - 1) // 2, total // 2)
            ]

        medians = group["value"].to_numpy()[median_idx].mean(axis=0)
        centre_columns = {
            name: group[name].take(centres) for name in ("id", "step", "value")
        }
        return pa.table({**centre_columns, "neighbours": counts, "median": medians})

    schema = values.select("id", "step", "value").schema.toNullable()
    schema = schema.add("neighbours", "long").add("median", "double")
    groups = build_cell_groups(tiles, values, radius_km).groupBy("centre", "step")
    return groups.applyInArrow(compute_group_medians, schema)


def neighbour_medians(
    points: DataFrame, values: DataFrame, radius_km: float
) -> DataFrame:
    """Add the number of ``neighbours`` with a value at the same step, and their exact ``median``.

    ``points`` has ``id``, ``lat`` and ``lon``; ``values`` has one double ``value`` per ``id`` and
    ``step``. Rows with no such neighbour are dropped.
    """
    tiles, metrics = checkpoint_with_metrics(
        _assign_tiles(points, radius_km), crowded=F.count_if("crowded")
    )
    medians = _medians_by_pairs(tiles.filter("not crowded"), values, radius_km)
    if metrics["crowded"]:
        medians = medians.union(
            _medians_by_cells(tiles.filter("crowded"), values, radius_km)
        )
    return medians.filter(F.col("neighbours") > 0)
