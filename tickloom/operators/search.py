"""Binary search in a sorted array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.records import with_pushdown_barrier


def with_insertion_point(
    df: DataFrame, output_col: str, items: Column, value: Column, longest: int
) -> DataFrame:
    """Add a column with the number of ``items`` less than ``value``, or 0 if either is null.

    ``items`` is an ascending array of at most ``longest`` elements. The search is unrolled into one
    projection per iteration. This keeps it in the whole-stage codegen of the join that supplies the array,
    so the array is read in place; a higher-order function would copy it for every row.
    """
    index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(longest.bit_length())):
        step = 1 << bit
        df = df.withColumn(
            output_col,
            index + F.when(F.get(items, index + (step - 1)) < value, step).otherwise(0),
        )
    # Block predicate pushdown: a filter expression would double in size at each projection.
    return df.withColumn(output_col, with_pushdown_barrier(index))
