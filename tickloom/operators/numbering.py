"""Consecutive row numbers over a globally sorted table."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.scratch import checkpoint


def add_row_numbers(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Sort by ``order``, ascending with nulls last, and number the rows from 1.

    The sort is range-partitioned, so the rows stay distributed across tasks. It is checkpointed because the range
    boundaries are sampled and could change on recomputation. Only one count per partition is collected.
    """
    sorted_df = checkpoint(
        df.orderBy(*map(F.asc_nulls_last, order)).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.min("_serial").alias("_first"), F.count("*").alias("_size")
    )
    partition_stats = partition_stats.toArrow().sort_by("_range")
    offsets = list(accumulate(partition_stats["_size"].to_pylist(), initial=1))[:-1]
    offsets_df = df.sparkSession.createDataFrame(
        partition_stats.append_column("_start", pa.array(offsets, pa.int64()))
    )
    row_number = F.col("_start") + F.col("_serial") - F.col("_first")
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(output_col)
    )
