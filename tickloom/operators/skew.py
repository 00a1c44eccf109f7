"""Detect skewed keys, whose groups are too large for one task.

Group sizes are estimated from a sample. The estimates affect only partitioning, never a job's results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.operators.keyed import join_null_safe
from tickloom.settings import MIN_SLICE_ROWS, TASK_ROWS

SAMPLES_PER_SLICE = 64
SAMPLE_SEED = 1
SLICES_PER_PARTITION = 4

# The slice size is increased to stay within this count, which bounds every broadcast table of skewed keys or slices.
MAX_SLICES = 500_000

_MAX_FILTER_VALUES = 100


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction that gives even the smallest slice enough samples."""
    return min(1.0, SAMPLES_PER_SLICE / MIN_SLICE_ROWS.get(spark))


def sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(fraction=get_sample_fraction(df.sparkSession), seed=SAMPLE_SEED)


def _estimate_group_sizes(sample_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sample_df.groupBy(*keys).agg(
        (F.count("*") / get_sample_fraction(sample_df.sparkSession)).alias("_size")
    )


def estimate_slice_size(sample_df: DataFrame, keys: Sequence[str]) -> int | None:
    """Return the target number of rows per slice, or None if no group exceeds it.

    The target is a quarter of an average shuffle partition, within limits. ``sample_df`` comes from :func:`sample_rows`.
    """
    spark = sample_df.sparkSession
    total_rows, max_group_size = (
        _estimate_group_sizes(sample_df, keys)
        .agg(F.sum("_size"), F.max("_size"))
        .first()
    )
    if total_rows is None:
        return None
    balanced_size = total_rows / (
        SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    slice_size = math.ceil(
        max(
            MIN_SLICE_ROWS.get(spark),
            min(balanced_size, TASK_ROWS.get(spark)),
            total_rows / MAX_SLICES,
        )
    )
    return slice_size if max_group_size > slice_size else None


@dataclass(frozen=True)
class HeavyKeys:
    """The keys of groups larger than one slice, at most about ``MAX_SLICES`` of them. Null is a valid key.

    The keys are collected once and broadcast, so that every use and every retried task sees the same set.
    """

    table: pa.Table

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> Self | None:
        sample_df = sample_rows(df.select(*keys))
        slice_size = estimate_slice_size(sample_df, keys)
        if slice_size is None:
            return None
        return cls(
            _estimate_group_sizes(sample_df, keys)
            .where(F.col("_size") > slice_size)
            .select(*keys)
            .toArrow()
        )

    def only(self, df: DataFrame) -> DataFrame:
        return self._join(
            prefilter_by_keys(df, self.table.column_names[0], self.table[0]),
            "left_semi",
        )

    def without(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(
            df,
            broadcast_collected(df.sparkSession, self.table),
            self.table.column_names,
            how,
        )


def broadcast_collected(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert a small collected Arrow table back to a DataFrame with its original types and a broadcast hint."""
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return F.broadcast(spark.createDataFrame(table, schema))


def prefilter_by_keys(df: DataFrame, key: str, values: pa.ChunkedArray) -> DataFrame:
    """Add an ``IN`` filter before a join on a few key ``values``. Unlike the join, it lets the scan skip files."""
    is_supported_type = pa.types.is_string(values.type) or pa.types.is_integer(
        values.type
    )
    if (
        is_supported_type
        and not values.null_count
        and len(values) <= _MAX_FILTER_VALUES
    ):
        return df.where(F.col(key).isin(values.to_pylist()))
    return df
