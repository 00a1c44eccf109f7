"""Size shuffles so that the number of rows per task stays constant as the input grows.

Adaptive query execution only coalesces partitions, and does so by compressed size, which is a poor predictor of the
memory used by downstream sorts and aggregations. Here the partition count is derived from the row count instead.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from tickloom.settings import TASK_ROWS


def get_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the task count at ``settings.TASK_ROWS`` rows each, using all cores if more than one task is needed."""
    task_count = math.ceil(row_count / TASK_ROWS.get(spark))
    return (
        max(task_count, spark.sparkContext.defaultParallelism) if task_count > 1 else 1
    )


def spread(rows: DataFrame, row_count: float, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a step that processes about ``row_count`` rows.

    Windows, aggregations and joins on these keys need no further shuffle. Input that fits one task is returned unchanged.
    """
    task_count = get_task_count(rows.sparkSession, row_count)
    return rows.repartition(task_count, *keys) if task_count > 1 else rows
