"""Single-pass least-squares regression for any number of groups of any size.

Each task reduces its rows for a group to the small triangular factor of their QR decomposition. Only those
factors are shuffled; stacking and decomposing them again gives the factor of the whole group (Demmel et al.,
"Communication-optimal parallel and sequential QR and LU factorizations", 2012). Unlike the normal equations,
this stays numerically stable when an outlier makes two predictors almost collinear.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Unit-norm columns are treated as linearly dependent if their smallest singular value does not exceed this.
RANK_TOLERANCE = 1e-12

# Limits on the factors a task buffers: the number of groups, and the total number of matrix elements.
_MAX_OPEN_GROUPS = 10_000
_MAX_BUFFERED_VALUES = 500_000

# (group key, row count, design matrix or triangular factor of those rows)
_Block = tuple[object, int, np.ndarray]


def _add_intercept(values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(values)), values])


def compute_partial_factors(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    build_design: Callable[[np.ndarray], np.ndarray] = _add_intercept,
) -> DataFrame:
    """Reduce each partition's rows per ``key`` to a ``row_count`` and a flattened triangular ``factor``.

    ``columns`` must be finite. ``build_design`` maps a matrix of their values to the predictors followed by the
    target, or to a stack of such matrices to fit several models at once.
    """
    values = df.select(key, *[F.col(name).cast("double") for name in columns])

    def iter_blocks(batch: pa.RecordBatch) -> Iterator[_Block]:
        matrix = np.column_stack(batch.columns[1:])
        encoded_keys = batch[key].dictionary_encode(null_encoding="encode")
        codes = encoded_keys.indices.to_numpy()
        indices_by_group = np.split(
            np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
        )
        for group, row_indices in zip(
            encoded_keys.dictionary.to_pylist(), indices_by_group
        ):
            yield group, len(row_indices), build_design(matrix[row_indices])

    return _fold(values, key, iter_blocks)


def merge_factors(
    partials_df: DataFrame, key: str, shape: tuple[int, ...]
) -> DataFrame:
    """Incrementally merge :func:`compute_partial_factors` results of the given ``shape`` into one factor per key."""

    def iter_blocks(batch: pa.RecordBatch) -> Iterator[_Block]:
        return zip(
            batch[key].to_pylist(),
            batch["row_count"].to_pylist(),
            factors_to_matrices(batch["factor"], shape),
        )

    return _fold(
        partials_df.repartition(key).sortWithinPartitions(key), key, iter_blocks
    )


def factors_to_matrices(factors: pa.Array, shape: tuple[int, ...]) -> np.ndarray:
    """Reshape an Arrow column of flattened factors into one array of the given ``shape`` per row, inside a task."""
    return factors.flatten().to_numpy().reshape(-1, *shape)


def solve_least_squares(
    partials_df: DataFrame, key: str, predictor_count: int, min_rows: int
) -> DataFrame:
    """Fit each key with at least ``min_rows`` rows from the output of :func:`compute_partial_factors`.

    Returns ``row_count``, ``coefficients`` (intercept first), ``squared_error`` and ``r_squared``. The last
    three are null if the solution is not unique; ``r_squared`` is also null if the target is constant.
    """
    shape = (predictor_count + 2,) * 2

    def fit(factors: pa.Array) -> pa.Array:
        factor = factors_to_matrices(factors, shape)
        column_norms = np.linalg.norm(factor, axis=1, keepdims=True)
        scaled = factor / np.where(column_norms > 0, column_norms, 1)
        scaled[~np.isfinite(scaled)] = 0
        is_full_rank = (
            np.linalg.svd(scaled[:, :-1, :-1], compute_uv=False)[:, -1] > RANK_TOLERANCE
        )
        has_variance = np.linalg.norm(scaled[:, 1:, -1], axis=1) > RANK_TOLERANCE
        factor = np.where(is_full_rank[:, None, None], factor, np.eye(*shape))
        coefficients = np.linalg.solve(factor[:, :-1, :-1], factor[:, :-1, -1:])[
            :, :, 0
        ]
        squared_error = factor[:, -1, -1] ** 2
        total_sum_squares = (factor[:, 1:, -1] ** 2).sum(axis=1)
        fields = {
            "coefficients": pa.array(list(coefficients), pa.list_(pa.float64())),
            "squared_error": pa.array(squared_error),
            "r_squared": pa.array(
                1 - squared_error / np.where(has_variance, total_sum_squares, 1),
                mask=~has_variance,
            ),
        }
        return pa.StructArray.from_arrays(
            fields.values(), list(fields), mask=pa.array(~is_full_rank)
        )

    fit_udf = F.arrow_udf(
        fit, "coefficients array<double>, squared_error double, r_squared double"
    )
    merged_df = merge_factors(partials_df, key, shape).where(
        F.col("row_count") >= min_rows
    )
    return merged_df.withColumn("_fit", fit_udf("factor")).select(
        key, "row_count", "_fit.*"
    )


def least_squares(
    df: DataFrame, key: str, target: str, predictors: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Regress ``target`` on an intercept and ``predictors`` for each ``key`` with at least ``min_rows`` rows.

    Same output as :func:`solve_least_squares`, but the whole fit is null for a constant target (no variance to explain).
    """
    fits_df = solve_least_squares(
        compute_partial_factors(df, key, [*predictors, target]),
        key,
        len(predictors),
        min_rows,
    )
    has_variance = F.col("r_squared").isNotNull()
    return fits_df.withColumns(
        {
            name: F.when(has_variance, F.col(name))
            for name in ("coefficients", "squared_error")
        }
    )


def coefficient_columns(*names: str) -> list[Column]:
    """Unpack the ``coefficients`` array into one column per name."""
    return [F.col("coefficients")[i].alias(name) for i, name in enumerate(names)]


def _fold(
    df: DataFrame, key: str, iter_blocks: Callable[[pa.RecordBatch], Iterator[_Block]]
) -> DataFrame:
    """Reduce each partition's blocks to a triangular factor per group.

    A full buffer is flushed only when a new group starts, so input sorted by key yields one row per key.
    """
    schema = StructType(
        [df.schema[key], *StructType.fromDDL("row_count bigint, factor array<double>")]
    )
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(groups: dict) -> pa.RecordBatch:
        counts, factors = zip(*groups.values())
        return pa.record_batch(
            [list(groups), counts, [factor.ravel() for factor in factors]], arrow_schema
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = {}
        for group, count, block in chain.from_iterable(map(iter_blocks, batches)):
            if group not in groups:
                zero_factor = np.zeros(
                    (*block.shape[:-2], block.shape[-1], block.shape[-1])
                )
                if (
                    len(groups) == _MAX_OPEN_GROUPS
                    or len(groups) * zero_factor.size >= _MAX_BUFFERED_VALUES
                ):
                    yield to_record_batch(groups)
                    groups = {}
                groups[group] = 0, zero_factor
            running_count, factor = groups[group]
            groups[group] = running_count + count, np.linalg.qr(
                np.concatenate([factor, block], axis=-2), mode="r"
            )
        if groups:
            yield to_record_batch(groups)

    return df.mapInArrow(reduce_partition, schema)
