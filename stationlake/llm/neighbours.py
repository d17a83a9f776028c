"""Approximate nearest neighbours by inner product, using a permutation index.

Based on Amato and Savino (2008). A vector's signature is its nearest pivots, ordered by cosine
similarity, and the vector is added to the inverted files (posting lists) of the first few. A query
probes the files of its own nearest pivots, ranks their entries by the Spearman footrule distance
between signatures, and reranks the top candidates by exact score. The number of files to probe
depends on the data, so it is tuned by measuring recall.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stationlake.llm.arrays import from_list_array, to_list_array
from stationlake.llm.corpus import deduplicate_by_key
from stationlake.llm.runtime import Columns, arrow_schema, map_batches
from stationlake.operators.joins import Lookup
from stationlake.storage.folders import checkpoint, reduce_partitions

log = logging.getLogger(__name__)

SIGNATURE_LENGTH = 64
POSTING_LISTS_PER_VECTOR = 6
# Inverted files probed per query, and the fraction of their entries reranked, at effort 1.
PROBED_FILES = 96
RERANK_FRACTION = 0.25
# Approximate number of an inverted file's entries, and of its queries, that a task holds at once.
TILE_ROWS = 2048
# Candidates are selected within bands of up to this many vectors with similar norms.
BAND_ROWS = 512
SIGNATURE_BATCH_SIZE = 256

HITS_SCHEMA = "query_id long, vec_id long, score double"


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        is_finite & is_nonzero
    )
    return deduplicate_by_key(valid_df, "vec_id", "embedding")


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding each row to ``width``."""
    values, offsets = from_list_array(pa.chunked_array(lists).combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def footrule_distances(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return pairwise Spearman footrule distances (sums of absolute pivot rank differences).

    A pivot missing from a signature is ranked just after the signature's last position.
    """
    length = entries.shape[1]
    weights = np.arange(length, 0, -1, dtype=np.int16)
    query_weights = np.zeros(
        (max(queries.max(), entries.max()) + 1, len(queries)), np.int16
    )
    query_weights[queries, np.arange(len(queries))[:, None]] = weights
    overlap = sum(
        np.minimum(query_weights[entries[:, r]], weights[r]) for r in range(length)
    )
    return (length * (length + 1) - 2 * overlap).T


def _select_candidates(
    distances: np.ndarray, vectors: np.ndarray, share: float, k: int
) -> np.ndarray:
    """Return each query's candidate indices: the closest ``share`` of every norm band."""
    norm_order = np.argsort(np.linalg.norm(vectors, axis=1), kind="stable")
    candidates = []
    for band in map(
        np.sort, np.array_split(norm_order, math.ceil(len(vectors) / BAND_ROWS))
    ):
        n_candidates = max(math.ceil(share * len(band)), k + 1)
        candidates.append(
            band[np.argsort(distances[:, band], kind="stable")[:, :n_candidates]]
        )
    return np.hstack(candidates)


def _rerank_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> Columns:
    """Return each query's top ``k`` candidates by exact inner product.

    The summation order is fixed so that identical vectors get identical scores.
    """
    scores = np.zeros(candidates.shape)
    for query_dim, vector_dim in zip(
        queries.T, np.ascontiguousarray(vectors.T), strict=True
    ):
        scores += query_dim[:, None] * vector_dim[candidates]
    candidate_ids = ids[candidates]
    is_self = candidate_ids == query_ids[:, None]
    top_k = np.lexsort((candidate_ids, -scores, is_self))[:, :k]
    rows, columns = np.nonzero(~np.take_along_axis(is_self, top_k, 1))
    selected = rows, top_k[rows, columns]
    return {
        "query_id": query_ids[rows],
        "vec_id": candidate_ids[selected],
        "score": scores[selected],
    }


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.dense_rank().over(score_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()


class PermutationIndex:
    """An index of all valid vectors, with up to ``max_pivots`` of them sampled as pivots."""

    def __init__(self, vectors: DataFrame, max_pivots: int = 16_384) -> None:
        vectors = _valid_vectors(vectors)
        count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
        self._width = width or 1
        sample = vectors.orderBy(F.xxhash64("vec_id")).limit(
            min(4 * math.isqrt(count), max_pivots)
        )
        sample = _to_matrix(sample.toArrow()["embedding"], self._width)
        self._pivots = np.unique(_l2_normalize(sample), axis=0)
        self._entries = self._signed(vectors, POSTING_LISTS_PER_VECTOR)

    def _signed(self, vectors: DataFrame, n_files: int) -> DataFrame:
        """Add the ``signature`` and ``files`` (the nearest ``n_files`` pivots) columns."""
        pivots, width = self._pivots, self._width
        lengths = {"signature": SIGNATURE_LENGTH, "files": n_files}

        def compute_signatures(batch: pa.RecordBatch) -> Iterator[Columns]:
            for start in range(0, len(batch), SIGNATURE_BATCH_SIZE):
                rows = batch.slice(start, SIGNATURE_BATCH_SIZE)
                order = np.argsort(
                    -_l2_normalize(_to_matrix(rows["embedding"], width)) @ pivots.T
                )
                columns = {"vec_id": rows["vec_id"], "embedding": rows["embedding"]}
                for name, length in lengths.items():
                    nearest = order[:, :length].astype(np.int32)
                    offsets = np.arange(len(rows) + 1) * nearest.shape[1]
                    columns[name] = to_list_array(nearest.ravel(), offsets)
                yield columns

        ddl = f"{vectors.schema.toDDL()}, signature array<int>, files array<int>"
        return checkpoint(map_batches(vectors, compute_signatures, ddl))

    def search(self, queries: DataFrame, k: int, effort: int = 1) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours.

        ``effort`` scales the number of files probed and the fraction of entries reranked.
        """
        width = self._width
        signature_length = min(SIGNATURE_LENGTH, len(self._pivots))
        rerank_fraction = RERANK_FRACTION * effort
        schema = arrow_schema(HITS_SCHEMA)

        def search_tile(entries: pa.Table, tile_queries: pa.Table) -> pa.Table:
            if not (len(entries) and len(tile_queries)):
                return schema.empty_table()
            entries = entries.sort_by("vec_id")
            vectors = _to_matrix(entries["embedding"], width)
            distances = footrule_distances(
                *[
                    _to_matrix(rows["signature"], signature_length, np.int64)
                    for rows in (tile_queries, entries)
                ]
            )
            candidates = _select_candidates(distances, vectors, rerank_fraction, k)
            query_ids = tile_queries["vec_id"].to_numpy()
            ids = entries["vec_id"].to_numpy()
            query_vectors = _to_matrix(tile_queries["embedding"], width)
            return pa.table(
                _rerank_candidates(
                    query_ids, query_vectors, ids, vectors, candidates, k
                ),
                schema=schema,
            )

        sides = {
            "entry": self._entries,
            "query": self._signed(queries, PROBED_FILES * effort),
        }
        postings = {
            side: df.withColumn("file", F.explode("files")).drop("files")
            for side, df in sides.items()
        }
        entry_blocks, query_blocks = (
            df.groupBy("file").agg(
                F.ceil(F.count("*") / TILE_ROWS).alias(f"{side}_blocks")
            )
            for side, df in postings.items()
        )
        # Safe to broadcast: there is at most one row per pivot.
        block_counts = F.broadcast(checkpoint(entry_blocks.join(query_blocks, "file")))

        def group_by_tile(side: str, other_side: str) -> GroupedData:
            other_blocks = F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
            return (
                postings[side]
                .join(block_counts, "file")
                .withColumn(
                    f"{side}_block", F.pmod(F.xxhash64("vec_id"), f"{side}_blocks")
                )
                .withColumn(f"{other_side}_block", F.explode(other_blocks))
                .drop("entry_blocks", "query_blocks")
                .groupBy("file", "entry_block", "query_block")
            )

        cogrouped = group_by_tile("entry", "query").cogroup(
            group_by_tile("query", "entry")
        )
        return _top_k_hits(cogrouped.applyInArrow(search_tile, HITS_SCHEMA), k)

    def scan(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact ``k`` nearest neighbours for a small set of queries by brute force."""
        width = self._width
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["embedding"], width)

        def score_all(batch: pa.RecordBatch) -> Iterator[Columns]:
            for start in range(0, len(batch), TILE_ROWS):
                rows = batch.slice(start, TILE_ROWS)
                all_indices = np.tile(np.arange(len(rows)), (len(query_vectors), 1))
                vectors = _to_matrix(rows["embedding"], width)
                yield _rerank_candidates(
                    query_ids,
                    query_vectors,
                    rows["vec_id"].to_numpy(),
                    vectors,
                    all_indices,
                    k,
                )

        return _top_k_hits(
            map_batches(
                self._entries.select("vec_id", "embedding"), score_all, HITS_SCHEMA
            ),
            k,
        )

    def is_exhaustive(self, effort: int) -> bool:
        return (
            PROBED_FILES * effort >= len(self._pivots) and RERANK_FRACTION * effort >= 1
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.93,
    recall_queries: int = 256,
    max_pivots: int = 16_384,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query by inner product.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score`` (the exact inner product). Self-matches are excluded, and ties are
    broken by the smaller id. Search effort doubles until it reaches ``recall``, measured against
    brute force on a sample of ``recall_queries`` queries.

    Rows are dropped if the id is null, or if the vector is null, all zeros, or has a null or
    non-finite component. Ids are deduplicated, and shorter vectors are zero-padded.
    """
    index = PermutationIndex(vectors, max_pivots)
    queries = _valid_vectors(queries)
    sample = queries.orderBy(F.hash("vec_id"), "vec_id").limit(recall_queries).toArrow()
    ground_truth = Lookup(index.scan(sample, k).select("query_id", "vec_id"))
    effort = 1
    while True:
        neighbours = checkpoint(reduce_partitions(index.search(queries, k, effort)))
        n_hits = ground_truth.join(
            neighbours, ground_truth.rows.columns, "left_semi"
        ).count()
        log.info(
            "effort %d finds %d of the sample's %d neighbours",
            effort,
            n_hits,
            ground_truth.count,
        )
        if n_hits >= recall * ground_truth.count or index.is_exhaustive(effort):
            return neighbours
        effort *= 2
