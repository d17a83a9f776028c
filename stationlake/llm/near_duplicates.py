"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Uses adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012). With shingles in a global order,
rarest first, two similar documents must share a shingle in their prefixes. Extending the prefixes
by one shingle raises the required overlap by one. This trades more indexing work for fewer
candidate verifications, so the prefix length is chosen per document. Shingles are compared by
their 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.arrays import row_digests
from stationlake.llm.corpus import deduplicate_by_key, select_texts
from stationlake.llm.runtime import Columns, CheckpointStore, map_texts
from stationlake.llm.set_join import SetSimilarityJoin, threshold_to_fraction
from stationlake.llm.shared_keys import find_shared_keys
from stationlake.llm.words import Words
from stationlake.operators.joins import Lookup, lookup_join
from stationlake.storage.folders import checkpoint

MAX_MATCHES = 4
# Approximate cost of generating one candidate pair from a posting list, in shingle comparisons.
CANDIDATE_PAIR_COST = 20


def adaptive_prefixes(shared_shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Build ``SetSimilarityJoin`` input from shared shingles (``keys``) and their frequencies.

    Shingles unique to a document would sort first in its prefix and can never match, so they are
    only counted. Documents with too few shared shingles to reach the threshold are pruned.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    sorted_sets = shared_shingles.filter(F.size("keys") >= min_overlap).select(
        "doc_id", "size", F.sort_array(F.arrays_zip("values", "keys")).alias("shingles")
    )

    def get_prefix(matches: Column) -> Column:
        return F.slice(
            "shingles", 1, (F.size("shingles") - min_overlap + matches).cast("int")
        )

    def sum_by(counts: Column, func: Callable[[Column], Column]) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + func(count))

    def estimate_cost(matches: Column) -> Column:
        n_collisions = sum_by(get_prefix(matches)["values"], lambda count: count - 1)
        n_candidates = n_collisions / matches
        cost = n_collisions * CANDIDATE_PAIR_COST + n_candidates * F.col("size")
        return F.struct(cost.alias("work"), matches.alias("matches"))

    match_counts = F.sequence(F.lit(1), F.least(min_overlap, F.lit(MAX_MATCHES)))
    n_unshared = F.col("size") - F.size("shingles")
    rarity = (
        n_unshared + sum_by(F.col("shingles.values"), lambda count: 1 / count)
    ) / F.col("size")
    return sorted_sets.withColumn(
        "matches", F.array_min(F.transform(match_counts, estimate_cost))["matches"]
    ).select(
        F.col("doc_id").alias("node"),
        "size",
        F.col("shingles.keys").alias("tokens"),
        get_prefix(F.col("matches"))["keys"].alias("keys"),
        "matches",
        rarity.alias("rarity"),
    )


def _prepare_join(
    docs: DataFrame, shingle_words: int, threshold: float, checkpoints: CheckpointStore
) -> tuple[DataFrame, SetSimilarityJoin]:
    """Return each document's ``doc_id``, ``n_shingles`` and ``class_id``, and a join of classes.

    Documents with identical shingle sets form an equivalence class, identified by its minimum id.
    """
    exact_threshold = threshold_to_fraction(threshold)
    texts = deduplicate_by_key(select_texts(docs))

    def extract_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return Words(pc.ascii_lower(batch["text"])).shingle_sets(shingle_words)

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = extract_shingles(batch)
        return {"size": np.diff(offsets), "digest": row_digests(hashes, offsets)}

    fingerprints, totals = checkpoints.keep(
        map_texts(texts, compute_fingerprints, "doc_id long, size long, digest binary"),
        size=F.sum("size"),
    )
    classes = (
        fingerprints.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    members = lookup_join(
        fingerprints, classes.drop("members"), ["digest"], "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
    )
    duplicates = Lookup(members.filter("doc_id != class_id").select("doc_id"))
    representatives = duplicates.join(texts, ["doc_id"], "left_anti")
    if not duplicates.fits_in_memory:
        representatives, _ = checkpoints.keep(representatives)
    shared_shingles = find_shared_keys(
        representatives, extract_shingles, totals["size"] or 0, "count", fingerprints
    )
    return members, SetSimilarityJoin(
        adaptive_prefixes(shared_shingles, exact_threshold),
        exact_threshold,
        checkpoints,
    )


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (minimum id per connected component).

    Two documents are linked if the Jaccard similarity of their shingle sets, after ASCII
    lowercasing, is at least ``threshold``. A text shorter than ``shingle_words`` is a single
    shingle. Null or empty texts have no shingles and are never linked. Rows with a null id are
    dropped, and ids are deduplicated.
    """
    with CheckpointStore(docs.sparkSession) as checkpoints:
        members, similarity_join = _prepare_join(
            docs, shingle_words, threshold, checkpoints
        )
        non_root_nodes = Lookup(
            similarity_join.components().filter("node != component")
        )
        component_id = F.coalesce("component", "class_id").alias("component_id")
        labelled = non_root_nodes.join(members, ["class_id"], "left", node="class_id")
        return checkpoint(labelled.select("doc_id", "n_shingles", component_id))


def near_duplicate_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``class_id``, and all linked classes ``a < b`` with ``similarity``.

    Only identical shingle sets share a class, so the number of links is quadratic in the size of a
    near-duplicate group.
    """
    with CheckpointStore(docs.sparkSession) as checkpoints:
        members, similarity_join = _prepare_join(
            docs, shingle_words, threshold, checkpoints
        )
        return checkpoint(members), checkpoint(similarity_join.links())


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each connected component."""
    components = near_duplicate_components(docs, shingle_words, threshold)
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    rows = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    return lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti").select("row.*")
