"""Exact spatial searches over points with the columns ``id``, ``lat`` and ``lon``.

Points with identical coordinates are deduplicated into one location (the ``place`` struct).
Locations are bucketed into a 3D grid, and searches first compare the cells' bounding boxes, paired
by an equi-join on grid cells. Individual locations are compared only in sparse boxes. A dense box
is either resolved as a whole or subdivided, which avoids a quadratic join in dense areas.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.geo import cartesian_km, chord_km, great_circle_km
from stationlake.operators.components import label_components
from stationlake.operators.joins import lookup_join
from stationlake.operators.merges import union_batches
from stationlake.storage.folders import checkpoint, checkpoint_with_metrics

AXES = ("x", "y", "z")

# A box with more locations than this is subdivided rather than searched pairwise.
DENSE_CELL_THRESHOLD = 32

# Floating-point tolerance for bounding box comparisons. Cells this small are not subdivided.
TOLERANCE_KM = 1e-9


def _location_struct() -> Column:
    coords = cartesian_km(F.col("lat"), F.col("lon"))
    return F.struct("id", "lat", "lon", *[coords[axis].alias(axis) for axis in AXES])


def _distinct_locations(points: DataFrame) -> DataFrame:
    """Return one ``place`` struct per distinct location, identified by its smallest point id."""
    locations = points.groupBy("lat", "lon").agg(F.min("id").alias("id"))
    return checkpoint(locations.select(_location_struct().alias("place")))


def _grid_cell(location_col: str, cell_size: float) -> Column:
    return F.struct(
        *[
            F.floor(F.col(f"{location_col}.{axis}") / cell_size).alias(axis)
            for axis in AXES
        ]
    )


def _euclidean_norm(offsets: list[str]) -> Column:
    return F.sqrt(F.expr(" + ".join(f"pow({offset}, 2)" for offset in offsets)))


def _min_box_distance(low: str, high: str, box_col: str) -> Column:
    """Return the minimum Euclidean distance between box ``low``..``high`` and ``box_col``."""
    return _euclidean_norm(
        [
            f"greatest({box_col}.low.{a} - {high}.{a}, {low}.{a} - {box_col}.high.{a}, 0)"
            for a in AXES
        ]
    )


def _chord_distance(left: str, right: str) -> Column:
    return _euclidean_norm([f"{left}.{axis} - {right}.{axis}" for axis in AXES])


def _surface_distance(left: str, right: str) -> Column:
    return great_circle_km(
        *[F.col(f"{p}.{c}") for p in (left, right) for c in ("lat", "lon")]
    )


@dataclass(frozen=True)
class _Grid:
    """A spatial index of locations in cubic cells with an edge length of ``side`` kilometres."""

    places: DataFrame
    side: float

    def finer(self) -> "_Grid":
        return _Grid(self.places, self.side / 2)

    def boxes(self, box_col: str) -> DataFrame:
        """Return a struct per non-empty ``cell`` with its ``size``, ``first`` location and bounds."""
        corners = [
            F.struct(*[agg_fn(f"place.{axis}").alias(axis) for axis in AXES]).alias(
                corner
            )
            for corner, agg_fn in (("low", F.min), ("high", F.max))
        ]
        cells = self.places.groupBy(_grid_cell("place", self.side).alias("cell"))
        boxes = cells.agg(
            F.count("*").alias("size"), F.min("place").alias("first"), *corners
        )
        return boxes.select(F.struct("*").alias(box_col))

    def crowded(self, box_col: str) -> Column:
        return (F.col(f"{box_col}.size") > DENSE_CELL_THRESHOLD) & F.lit(
            self.side > TOLERANCE_KM
        )

    def nearby(
        self, df: DataFrame, location_col: str, box_col: str, max_chord: float
    ) -> DataFrame:
        """Join each row to the boxes within ``max_chord`` of its location.

        The result may include false positives. The join cells are wide enough that each row probes
        only two per axis.
        """
        margin = max_chord + self.side
        for axis in AXES:
            min_index = F.floor(
                (F.col(f"{location_col}.{axis}") - margin) / (2 * margin)
            )
            df = df.withColumn(axis, F.explode(F.array(min_index, min_index + 1)))
        probes = df.withColumn("_cell", F.struct(*AXES)).drop(*AXES)
        boxes = self.boxes(box_col).withColumn(
            "_cell", _grid_cell(f"{box_col}.first", 2 * margin)
        )
        return probes.join(boxes, "_cell").drop("_cell")

    def _expand(
        self, pairs: DataFrame, box_col: str, children: DataFrame, location_col: str
    ) -> DataFrame:
        keyed_children = children.withColumn(
            "_cell", _grid_cell(location_col, self.side)
        )
        keyed_pairs = pairs.withColumn("_cell", F.col(f"{box_col}.cell")).drop(box_col)
        return keyed_pairs.join(keyed_children, "_cell").drop("_cell")

    def split(self, pairs: DataFrame, box_col: str) -> DataFrame:
        """Expand the box in ``box_col`` to one row per child box in the finer grid."""
        return self._expand(
            pairs, box_col, self.finer().boxes(box_col), f"{box_col}.first"
        )

    def open(self, pairs: DataFrame, box_col: str) -> DataFrame:
        """Expand the box in ``box_col`` to one row per location it contains."""
        return self._expand(pairs, box_col, self.places.toDF(box_col), box_col)


def join_nearest(origins: DataFrame, targets: DataFrame, radius_km: float) -> DataFrame:
    """Add ``nearest_id`` and ``distance_km`` of the nearest target within the radius, or nulls.

    Ties are broken by the smaller id. A box is pruned as soon as a nearer target is known.
    """
    max_chord = chord_km(radius_km)
    grid = _Grid(_distinct_locations(targets), max_chord)
    pairs = grid.nearby(
        _distinct_locations(origins), "place", "target", max_chord + TOLERANCE_KM
    )
    upper_bound = F.min(_chord_distance("place", "target.first")).over(
        Window.partitionBy("place.id")
    )
    candidates = []
    while True:
        is_dense = grid.crowded("target")
        bounded = pairs.withColumn(
            "bound", F.least(upper_bound, F.lit(max_chord)) + TOLERANCE_KM
        )
        pairs, metrics = checkpoint_with_metrics(
            bounded.filter(
                _min_box_distance("place", "place", "target") <= F.col("bound")
            ),
            crowded=F.count_if(is_dense),
        )
        candidates.append(grid.open(pairs.filter(~is_dense), "target"))
        if not metrics["crowded"]:
            break
        pairs = grid.split(pairs.filter(is_dense), "target")
        grid = grid.finer()

    distance = _surface_distance("place", "target").alias("distance_km")
    nearest = (
        union_batches(candidates)
        .groupBy("place.lat", "place.lon")
        .agg(
            F.min(F.struct(distance, F.col("target.id").alias("nearest_id"))).alias(
                "best"
            )
        )
        .filter(F.col("best.distance_km") <= radius_km)
        .select("lat", "lon", "best.nearest_id", "best.distance_km")
    )
    return lookup_join(origins, nearest, ["lat", "lon"], "left")


def _links_between_cells(grid: _Grid, radius_km: float) -> DataFrame:
    """Return edges ``a``, ``b`` between cells that have a pair of locations within the radius.

    Each cell is identified by the id of its ``first`` location.
    """
    max_chord = chord_km(radius_km) + TOLERANCE_KM
    pairs = (
        grid.nearby(grid.boxes("one"), "one.first", "other", max_chord + grid.side)
        .withColumns({"a": F.col("one.first.id"), "b": F.col("other.first.id")})
        .filter(F.col("a") < F.col("b"))
    )
    is_linked = _surface_distance("one.first", "other.first") <= radius_km
    edges = []
    while True:
        is_dense = grid.crowded("one") | grid.crowded("other")
        pairs, metrics = checkpoint_with_metrics(
            pairs.filter(
                _min_box_distance("one.low", "one.high", "other") <= max_chord
            ),
            crowded=F.count_if(is_dense & ~is_linked),
        )
        confirmed = pairs.filter(is_linked).select("a", "b").distinct()
        candidates = grid.open(
            grid.open(pairs.filter(~is_dense & ~is_linked), "one"), "other"
        )
        edges += [
            confirmed,
            candidates.filter(_surface_distance("one", "other") <= radius_km).select(
                "a", "b"
            ),
        ]
        if not metrics["crowded"]:
            return union_batches(edges)
        unresolved = pairs.filter(is_dense).join(confirmed, ["a", "b"], "left_anti")
        pairs = grid.split(grid.split(unresolved, "one"), "other")
        grid = grid.finer()


def label_clusters(points: DataFrame, radius_km: float, label_col: str) -> DataFrame:
    """Add ``label_col`` with the smallest id in each point's single-linkage cluster.

    Cells are small enough that all locations in a cell are within the radius of each other. The
    graph therefore has one node per cell, and one pair within the radius links two cells.
    """
    grid = _Grid(
        _distinct_locations(points), chord_km(radius_km) / math.sqrt(3) - TOLERANCE_KM
    )
    cell_nodes = grid.boxes("box").select(
        "box.cell", F.col("box.first.id").alias("anchor")
    )
    with_cell = points.withColumn("place", _location_struct()).withColumn(
        "cell", _grid_cell("place", grid.side)
    )
    with_node = lookup_join(with_cell.drop("place"), cell_nodes, ["cell"])
    edges = _links_between_cells(grid, radius_km)
    return label_components(with_node, "anchor", edges, label_col).select(
        *points.columns, label_col
    )
