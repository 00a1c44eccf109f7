"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute each document's MinHash bands and odd sketch in one pass, then deduplicate identical shingle sets.
2. Compare sets that share a band using their sketches. Potential matches form candidate clusters.
3. Shuffle only the texts in candidate clusters, and verify their edges against the full shingle sets.
4. Return the connected components of the verified edges as groups.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import flatten_texts
from tickloom.llm.linking import TilingConfig, find_spanning_edges
from tickloom.llm.odd_sketches import (
    SIGNATURE_SCHEMA,
    SimilarityConfig,
    compute_shingle_sets,
)
from tickloom.llm.workers import text_udf
from tickloom.operators.components import connected_components
from tickloom.operators.lookup import Lookup, skew_join
from tickloom.scratch import materialize


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id: str = "doc_id",
    text: str = "text",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each row's id, its ``n_shingles``, the smallest id in its group (``component_id``), and whether the row
    has that id (``kept``). Other columns are ignored.

    Texts that are null or have no words never match. The similarity threshold is inclusive. Rows that share an id are
    treated as one document, with the matches of all their texts. Rows with a null id never match and are kept with a
    null ``component_id``.
    """
    texts = docs.select(
        docs[id].cast("bigint").alias("id"), docs[text].cast("string").alias("text")
    )
    signature = text_udf(similarity.signatures, SIGNATURE_SCHEMA)("text").alias(
        "signature"
    )
    signatures = texts.select(
        "id", _node_id().alias("node"), F.octet_length("text").alias("size"), signature
    )
    signatures = materialize(signatures.select("id", "node", "size", "signature.*"))

    eligible = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    first_row = F.min(
        F.struct("id", "node", "size", "n_shingles", "sketch", "buckets")
    ).alias("first")
    distinct_sets = materialize(
        eligible.groupBy("set_digest").agg(first_row).select("set_digest", "first.*")
    )

    representatives = distinct_sets.select("set_digest", F.col("id").alias("other"))
    node_to_id = distinct_sets.select("node", "id")
    exact_matches = skew_join(
        eligible.select("set_digest", "id"), representatives, ["set_digest"]
    )
    verified_edges = materialize(
        _find_verified_edges(distinct_sets, texts, similarity, tiling).join(
            node_to_id, "node"
        )
    )
    near_matches = skew_join(verified_edges, node_to_id.toDF("root", "other"), ["root"])
    edges = exact_matches.select("id", "other").union(
        near_matches.select("id", "other")
    )
    roots = connected_components(edges.filter("id != other")).toDF("id", "root")
    return signatures.join(roots, "id", "left").select(
        F.col("id").alias(id),
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group, breaking ties by smallest text. All columns are preserved."""
    groups = (
        find_near_duplicate_groups(docs, similarity, id, text)
        .select(F.col(id).alias("id"), "kept")
        .dropna()
    )
    duplicate_ids = Lookup(
        groups.groupBy("id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count"),
        "id",
    )
    rows = docs.select(
        docs[id].cast("bigint").alias("id"),
        docs[text].alias("text"),
        F.struct("*").alias("row"),
    )
    flagged = duplicate_ids.join(rows, "left")
    unique_rows = flagged.filter("kept IS NULL").select("row.*")
    if duplicate_ids.table.filter("kept").isEmpty():
        return unique_rows
    deduplicated = (
        flagged.filter("kept")
        .groupBy("id")
        .agg(F.min_by("row", F.struct("text")).alias("row"))
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _node_id() -> Column:
    """Hash the id and text to distinguish different texts that share an id."""
    return F.xxhash64("id", "text")


def _find_verified_edges(
    distinct_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tiling: TilingConfig,
) -> DataFrame:
    sketches = distinct_sets.select("node", "n_shingles", "sketch")

    def join_texts(nodes: Lookup) -> DataFrame:
        node_texts = nodes.join(
            texts.select(_node_id().alias("node"), "text"), skewed_like=distinct_sets
        )
        return materialize(node_texts.dropDuplicates(["node"]).join(sketches, "node"))

    def filter_candidates(nodes: DataFrame) -> DataFrame:
        return _screen(join_texts(Lookup(nodes, "node")), similarity)

    banded = distinct_sets.select(
        F.explode("buckets").alias("group"),
        "node",
        F.lit(8 * similarity.sketch_words).alias("size"),
    )
    clusters = connected_components(
        find_spanning_edges(
            banded,
            sketches,
            partial(_build_sketch_predicate, similarity),
            filter_candidates,
            tiling,
        )
    )

    cluster_roots = clusters.select(F.col("root").alias("node"), "root").distinct()
    candidates = Lookup(clusters.union(cluster_roots).toDF("node", "group"), "node")
    members = candidates.table.join(distinct_sets.select("node", "size"), "node")
    return find_spanning_edges(
        members,
        join_texts(candidates).drop("group"),
        partial(_build_jaccard_predicate, similarity),
        filter_candidates,
        tiling,
    )


def _screen(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes in ``docs`` that could match a node in another ``family`` (known component).

    Only shingles found in multiple families can contribute to such a match, so a set is a candidate only if those alone
    reach the threshold. The smaller set of a matching pair has no more shingles outside the intersection than the
    larger, so it must reach the threshold even with its unshared shingles counted twice. ``is_pivot`` flags such sets.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )

    shingle = F.explode_outer(text_udf(hash_shingles, "array<bigint>")("text")).alias(
        "shingle"
    )
    node_shingles = docs.select("node", "family", "n_shingles", shingle)
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("family") < F.max("family")).alias("is_common")
    )
    shared_shingles = Lookup(
        shingle_flags.filter("is_common").select("shingle"), "shingle"
    )
    shared_counts = (
        shared_shingles.join(node_shingles.drop("family"), "left_semi")
        .groupBy("node", "n_shingles")
        .count()
    )
    size = F.col("n_shingles")
    num_shared = F.col("count")
    candidates = shared_counts.filter(similarity.is_reached(num_shared, size))
    return candidates.select(
        "node",
        similarity.is_reached(num_shared, 2 * size - num_shared).alias("is_pivot"),
    )


def _build_sketch_predicate(
    similarity: SimilarityConfig, rows: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate for pairs that may reach the threshold, based on their set sizes and odd sketches."""
    sizes = rows["n_shingles"].to_numpy()
    min_estimate = similarity.least_estimate
    sketches = (
        flatten_texts(rows["sketch"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(rows), -1)
    )

    def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = similarity.is_reached(
            np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
        )
        mask[mask] = (
            similarity.estimate(sketches[left[mask]], sketches[right[mask]])
            >= min_estimate
        )
        return mask

    return is_candidate_pair


def _build_jaccard_predicate(
    similarity: SimilarityConfig, rows: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate that checks exact Jaccard similarity, only for pairs that pass the sketch predicate."""
    is_candidate_pair = _build_sketch_predicate(similarity, rows)
    sizes = rows["n_shingles"].to_numpy()
    shingle_sets = [
        shingles
        for texts in rows["text"].chunks
        for shingles in compute_shingle_sets(texts, similarity.shingle_words)
    ]

    def is_similar_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = is_candidate_pair(left, right)
        left, right = left[mask], right[mask]
        num_shared = np.array(
            [
                _intersection_size(shingle_sets[a], shingle_sets[b])
                for a, b in zip(left.tolist(), right.tolist())
            ],
            np.int64,
        )
        mask[mask] = similarity.is_reached(
            num_shared, sizes[left] + sizes[right] - num_shared
        )
        return mask

    return is_similar_pair


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.concatenate([left, right])
    merged.sort()
    return np.count_nonzero(merged[1:] == merged[:-1])
