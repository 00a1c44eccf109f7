"""Join a large, possibly skewed table to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.skew import HeavyKeys
from tickloom.scratch import checkpoint
from tickloom.settings import MAX_BROADCAST_ROWS


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, using a broadcast join for skewed keys and a shuffle join for the rest.

    Adaptive query execution does not split a skewed join when the preceding or following step groups by the same key.
    Both sides may be read twice. Skewed keys are detected by first sampling ``df``, or ``skewed_like`` if given.
    """
    keys = list(keys)
    skewed_keys = HeavyKeys.find(df if skewed_like is None else skewed_like, keys)
    if skewed_keys is None:
        return df.join(lookup_df, keys, how)
    broadcast_joined_df = skewed_keys.only(df).join(
        F.broadcast(skewed_keys.only(lookup_df)), keys, how
    )
    return broadcast_joined_df.unionByName(
        skewed_keys.without(df).join(lookup_df, keys, how)
    )


class Lookup:
    """A narrow table with one row per key, checkpointed and counted on construction.

    It is broadcast if it has at most ``settings.MAX_BROADCAST_ROWS`` rows, and joined with :func:`skew_join` otherwise.
    In both cases the rows of a skewed key stay distributed across partitions.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self.table = checkpoint(table)
        self._keys = list(keys)
        self._is_small = self.table.count() <= MAX_BROADCAST_ROWS.get(
            table.sparkSession
        )

    def join(
        self, df: DataFrame, how: str = "inner", skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Join with ``df`` as the left side. If it is expensive to compute, pass ``skewed_like`` to sample instead."""
        if self._is_small:
            return df.join(F.broadcast(self.table), self._keys, how)
        return skew_join(df, self.table, self._keys, how, skewed_like)
