"""Connected components by randomised contraction.

Each iteration hashes every node to a weight and merges it into the lowest-weight node it is known
to be connected to. The graph shrinks by a constant factor per iteration regardless of its shape,
so even a long chain converges in logarithmic time (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Each task also runs union-find locally on each batch of
edges, which avoids a long tail of iterations over an already small graph.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.joins import Lookup
from stationlake.storage.folders import ScratchFolder, reduce_partitions

# Edges are coalesced to about this many per partition, since a task can only traverse local edges.
EDGES_PER_TASK = 50_000


def _min_neighbour_per_batch(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-weight ``target`` reachable within each Arrow batch."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            weights = np.empty(len(endpoints.dictionary), np.int64)
            weights[endpoints.indices] = pa.concat_arrays(
                [batch["weight_a"], batch["weight_b"]]
            )
            weight_order = np.argsort(weights)
            a, b = np.split(np.argsort(weight_order)[endpoints.indices], 2)
            root = np.arange(len(weights))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(weight_order)
            yield pa.record_batch({"node": nodes, "target": nodes.take(root)})

    weights = [
        F.xxhash64(endpoint, F.lit(seed)).alias(f"weight_{endpoint}")
        for endpoint in "ab"
    ]
    node_type = edges.schema["a"].dataType.simpleString()
    return edges.select("a", "b", *weights).mapInArrow(
        find_local_roots, f"node {node_type}, target {node_type}"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _remap_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its mapped target, leaving unmapped nodes unchanged."""
    joined = mapping.join(df, [column], "left", node=column, target="_target")
    return joined.withColumn(column, F.coalesce("_target", column)).select(*df.columns)


def _contract_graph(edges: DataFrame) -> list[Lookup]:
    """Contract the graph until no edges remain, and return each iteration's node mapping."""
    mappings: list[Lookup] = []
    # Materialise the edges to files. A checkpoint would retain the join's size estimate, whose
    # digit count multiplies with every iteration until planning takes longer than execution.
    with ScratchFolder(edges.sparkSession) as scratch:
        while True:
            edges, metrics = scratch.keep(reduce_partitions(_deduplicate_edges(edges)))
            if not metrics["rows"]:
                return mappings
            seed = len(mappings)
            min_target = F.min_by("target", F.xxhash64("target", F.lit(seed))).alias(
                "target"
            )
            edges = edges.coalesce(math.ceil(metrics["rows"] / EDGES_PER_TASK))
            mapping = Lookup(
                _min_neighbour_per_batch(edges, seed).groupBy("node").agg(min_target)
            )
            edges = _remap_nodes(_remap_nodes(edges, "a", mapping), "b", mapping)
            mappings.append(mapping)


def label_components(
    df: DataFrame, node_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col`` with the smallest node in the connected component of ``node_col``.

    ``edges`` holds the undirected edges in the columns ``a`` and ``b``.
    """
    labelled = df.withColumn(label_col, F.col(node_col))
    mappings = _contract_graph(edges)
    if not mappings:
        return labelled
    # Compose the mappings in reverse, so each is joined only to the smaller one that follows it.
    roots = mappings.pop()
    for mapping in reversed(mappings):
        paths = _remap_nodes(mapping.rows.toDF("start", "end"), "end", roots)
        roots = Lookup(paths.toDF("node", "target"))
    min_nodes = Lookup(
        roots.rows.groupBy("target").agg(F.min("node")).toDF("node", "target")
    )
    return _remap_nodes(_remap_nodes(labelled, label_col, roots), label_col, min_nodes)
