"""Connected components for graphs of any size, shape and degree.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations is logarithmic in the path length, and the number of edges never increases.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.records import explode_records, record
from tickloom.operators.lookup import Lookup
from tickloom.scratch import materialize

# Number of edges a task contracts in memory at a time, at 16 bytes each.
MAX_EDGES_PER_BATCH = 500_000


def connected_components(
    edges: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``edges`` has two columns of 64-bit node IDs.
    """
    src, dst = edges.columns
    edges_df = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    contract = partial(_contract_edge_batches, links_at_once=links_at_once)
    while True:
        edges_df = materialize(edges_df)
        # Larger partitions contain more of each component, which reduces the number of iterations.
        coalesced_df = edges_df.coalesce(edges_df.count() // links_at_once + 1)
        edges_df = materialize(
            coalesced_df.mapInArrow(contract, "node bigint, root bigint")
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(materialize(_large_star(edges_df)))


def union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``src``/``dst`` pair.

    ``roots`` and the result map each item to the smallest index in its set. ``roots`` may be modified in place.
    """
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges into stars with the same connectivity. This map-side combiner saves iterations."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= links_at_once:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = union_find(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    is_leaf = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = [
        record(member=F.col("node"), leaf=F.lit(True)),
        record(member=F.col("root"), leaf=F.lit(False)),
    ]
    nodes_df = (
        edges_df.select(explode_records(endpoints))
        .groupBy("member")
        .agg((F.bool_or("leaf") & (F.count("*") > 1)).alias("loose"))
    )
    return nodes_df.filter("loose").isEmpty()


def _min_neighbours(edges_df: DataFrame, key: str) -> Lookup:
    """Build a lookup from each node (column ``key``) to the minimum of its smaller neighbours (column ``least``)."""
    return Lookup(
        edges_df.groupBy("node").agg(F.min("root").alias("least")).toDF(key, "least"),
        key,
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _min_neighbours(edges_df, "root").join(edges_df, "left")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = _min_neighbours(edges_df, "node").join(edges_df)
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()
