"""Replay a stored table as batches in arrival order."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, arrival: Column, max_batches: int
) -> Iterator[DataFrame]:
    """Yield 1 to ``max_batches`` batches of similar size, ordered by the non-null numeric column ``arrival``."""
    quantiles = F.array(*[F.lit(i / max_batches) for i in range(1, max_batches + 1)])
    boundaries = sorted(
        set(df.agg(F.percentile_approx(arrival, quantiles, 100)).first()[0] or ())
    )[:-1]
    for lower, upper in pairwise([None, *boundaries, None]):
        batch_df = df if lower is None else df.filter(arrival > lower)
        yield batch_df if upper is None else batch_df.filter(arrival <= upper)
