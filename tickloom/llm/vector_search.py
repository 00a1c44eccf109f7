"""Exact maximum inner product search using vector-approximation (VA) files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into blocks. A block's VA-file quantizes each component to a cell index, and scanning the
cells gives a lower and an upper bound for every score. Exact vectors are then scored in descending order of upper bound
until no remaining one can beat the k-th result. Each (query block, VA-file) pair is processed in one task of bounded
size, which emits only the top k results per query. No vectors are collected or broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import concat_ranges, runs
from tickloom.llm.tables import group_by_partition_id, get_shuffle_partitions

# Below this squared norm, the inner product of two vectors cannot overflow 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_MAX_BOUNDS_PER_BATCH = 1 << 20
_MIN_BLOCK_ROWS = 256

_VA_FILE_SCHEMA = "block int, ids array<bigint>, cells binary, lows array<bigint>, highs array<bigint>, vectors array<bigint>"
_RESULT_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantize_vector(vector: Column, scale: int) -> Column:
    """Map each component x to floor(``scale`` * x), or to null if that is null, non-finite or exceeds 32 bits."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**31, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id: str = "vec_id",
    vector: str = "vector",
    cell_bits: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return up to ``k`` top candidates per query, as ``query_id``, 1-based ``rank``, the id column and ``score``.

    Vectors are integer arrays, and shorter ones are zero-padded. Ties go to the smaller id, and a query never matches
    its own id. For duplicate ids, the lexicographically smallest vector is used. A row is skipped if its id, its vector
    or any component is null, or if its scores could overflow. Other columns are ignored.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError("k must be positive, and cell_bits from 1 to 8")
    queries, num_query_blocks = _assign_blocks(queries, id, vector, block_bytes)
    candidates, num_file_blocks = _assign_blocks(candidates, id, vector, block_bytes)

    va_files_df = candidates.groupBy("block").applyInArrow(
        lambda table: _build_va_file(table, k, cell_bits), _VA_FILE_SCHEMA
    )
    va_files_df = va_files_df.withColumn(
        "task",
        F.explode(_task_ids(F.col("block") * num_query_blocks, num_query_blocks, 1)),
    )
    queries = queries.withColumn(
        "task", F.explode(_task_ids(F.col("block"), num_file_blocks, num_query_blocks))
    )
    by_task = [
        group_by_partition_id(df, "task", num_query_blocks * num_file_blocks)
        for df in (queries, va_files_df)
    ]
    results_df = (
        by_task[0]
        .cogroup(by_task[1])
        .applyInArrow(
            lambda query_table, va_table: _search_va_file(query_table, va_table, k),
            _RESULT_SCHEMA,
        )
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return results_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id), "score"
    ).filter(F.col("rank") <= k)


def _assign_blocks(
    df: DataFrame, id: str, vector: str, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a ``block`` id column, and the number of blocks."""
    df = df.select(
        df[id].cast("bigint").alias("id"),
        df[vector].cast("array<bigint>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    num_rows, num_dims = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks_for_parallelism = min(
        math.isqrt(get_shuffle_partitions(df)), num_rows // _MIN_BLOCK_ROWS
    )
    num_blocks = max(
        1,
        blocks_for_parallelism,
        math.ceil(8 * num_rows * ((num_dims or 0) + 1) / block_bytes),
    )
    return (
        df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")),
        num_blocks,
    )


def _task_ids(start: Column, count: int, step: int) -> Column:
    return F.sequence(start, start + (count - 1) * step, F.lit(step))


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a zero-padded matrix of each id's lexicographically smallest vector."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    order = np.lexsort(matrix.T[::-1])
    ids, first_indices = np.unique(table["id"].to_numpy()[order], return_index=True)
    return ids, matrix[order[first_indices]]


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file: the cell index of each vector component, and each cell's lower and upper bound per dimension."""

    ids: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, cell_bits: int) -> Self:
        """Split each dimension into equal-width cells. This keeps the outer cells, which matter most here, narrow."""
        mins = vectors.min(axis=0)
        maxs = vectors.max(axis=0)
        cell_width = ((maxs - mins) >> cell_bits) + 1
        lows = mins + cell_width * np.arange(1 << cell_bits)[:, None]
        return cls(
            ids,
            ((vectors - mins) // cell_width).astype(np.uint8),
            lows,
            lows + cell_width - 1,
            vectors,
        )

    @cached_property
    def _boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """The centre and half-widths of each vector's cell, widened to allow for floating-point error."""
        lows, highs = (
            np.take_along_axis(edges, self.cells, axis=0)
            for edges in (self.lows, self.highs)
        )
        return (lows + highs) / 2, (highs - lows) / 2 + 1e-9 * (
            np.abs(lows) + np.abs(highs)
        )

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each query, the lower and upper bounds on its score against every vector."""
        centres, half_widths = self._boxes
        for batch in np.array_split(
            queries, len(queries) * len(self.ids) // _MAX_BOUNDS_PER_BATCH + 1
        ):
            approx_scores = batch.astype(np.float64) @ centres.T
            margins = np.abs(batch).astype(np.float64) @ half_widths.T
            yield from zip(approx_scores - margins, approx_scores + margins)

    def refine(
        self,
        query_id: int,
        query: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top k vectors, and the number of vectors that were scored exactly."""
        candidates = np.flatnonzero(self.ids != query_id)
        if len(candidates) > k:
            candidates = candidates[
                upper_bounds[candidates]
                >= np.partition(lower_bounds[candidates], -k)[-k]
            ]
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        scores = self.vectors[candidates[:k]] @ query
        while (
            len(scores) < len(candidates)
            and upper_bounds[candidates[len(scores)]] >= np.partition(scores, -k)[-k]
        ):
            scores = np.append(
                scores, self.vectors[candidates[len(scores) : 2 * len(scores)]] @ query
            )
        ids = self.ids[candidates[: len(scores)]]
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k], len(scores)


def _build_va_file(table: pa.Table, k: int, cell_bits: int) -> pa.Table:
    """Build a block's VA-file as one row. Among duplicate vectors, only the k + 1 smallest ids can appear in results."""
    ids, vectors = _to_matrix(table)
    group_ids = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(group_ids, kind="stable")
    starts, counts = runs(group_ids[order])
    eligible_indices = order[concat_ranges(starts, np.minimum(counts, k + 1))]
    va_file = ApproximationFile.build(
        ids[eligible_indices], vectors[eligible_indices], cell_bits
    )
    arrays = {
        name: [getattr(va_file, name).ravel()]
        for name in ("ids", "lows", "highs", "vectors")
    }
    return pa.table(
        {"block": table["block"][:1], "cells": [va_file.cells.tobytes()], **arrays}
    )


def _deserialize_va_file(va_table: pa.Table) -> ApproximationFile:
    ids, lows, highs, vectors = (
        va_table[name][0].values.to_numpy()
        for name in ("ids", "lows", "highs", "vectors")
    )
    cells = np.frombuffer(va_table["cells"][0].as_py(), np.uint8)
    num_dims = len(vectors) // len(ids)
    return ApproximationFile(
        ids, *(flat.reshape(-1, num_dims) for flat in (cells, lows, highs, vectors))
    )


def _search_va_file(query_table: pa.Table, va_table: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(query_table) and len(va_table):
        va_file, (query_ids, matrix) = _deserialize_va_file(va_table), _to_matrix(
            query_table
        )
        num_dims = va_file.vectors.shape[1]
        matrix = np.pad(matrix, [(0, 0), (0, max(0, num_dims - matrix.shape[1]))])[
            :, :num_dims
        ]
        for query_id, query, (lower_bounds, upper_bounds) in zip(
            query_ids, matrix, va_file.bounds(matrix)
        ):
            ids, scores, _ = va_file.refine(
                query_id, query, lower_bounds, upper_bounds, k
            )
            results.append(np.array([np.full(len(ids), query_id), ids, scores]))
    return pa.table(
        dict(zip(("query_id", "id", "score"), np.concatenate(results, axis=1)))
    )
