"""Zip lists by position, and collect values by key while preserving input order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.records import record

PAGE_BITS = 16


def zip_by_position(
    keys_df: DataFrame, values_df: DataFrame, position: str = "pos"
) -> DataFrame:
    """Zip two lists stored as DataFrames by joining on the ``position`` column. Unmatched rows are dropped."""
    return keys_df.join(values_df, position)


def zip_shortest(keys: Column, values: Column) -> Column:
    """Zip two arrays into structs of ``key``, ``position`` and ``value``, truncating to the shorter array."""
    truncated_keys = F.slice(keys, 1, F.array_size(values))
    return F.transform(
        truncated_keys,
        lambda key, position: record(
            key=key, position=position, value=F.get(values, position)
        ),
    )


def group_pairs(df: DataFrame, pairs: Column, keep_cols: Sequence[str]) -> DataFrame:
    """Group the :func:`zip_shortest` pairs within each row by key, without a shuffle.

    Returns one row per input row and key, with ``keep_cols``, the ``key``, its ``items`` in list order, its
    ``first_position``, and its 1-based ``key_rank`` by first appearance. Null keys and items are preserved.
    Grouping is sort-based, so a long list costs no more than sorting it.
    """
    sorted_pairs = F.col("_ordered")
    group_starts = F.col("_starts")

    def index_if_group_start(pair: Column, index: Column) -> Column:
        return F.when(
            (index == 0)
            | ~pair["key"].eqNullSafe(F.get(sorted_pairs, index - 1)["key"]),
            index,
        )

    def build_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(
            F.get(group_starts, group_index + 1), F.array_size(sorted_pairs)
        )
        first_pair = F.get(sorted_pairs, start)
        items = F.transform(
            F.sequence(start, end - 1),
            lambda index: F.get(sorted_pairs, index)["value"],
        )
        return record(
            first_position=first_pair["position"], key=first_pair["key"], items=items
        )

    return (
        df.select(*keep_cols, F.sort_array(pairs).alias("_ordered"))
        .withColumn(
            "_starts", F.array_compact(F.transform(sorted_pairs, index_if_group_start))
        )
        .select(
            *keep_cols,
            F.posexplode(F.sort_array(F.transform(group_starts, build_group))).alias(
                "_nth", "_group"
            )
        )
        .select(*keep_cols, (F.col("_nth") + 1).alias("key_rank"), "_group.*")
    )


def page_number(position: Column) -> Column:
    """Return the page containing ``position``. A page spans 65,536 positions, so it holds at most that many items."""
    return F.shiftright(position, PAGE_BITS)


def collect_pages(
    df: DataFrame, keys: Sequence[str], position: str, value: str
) -> DataFrame:
    """Collect each key's values into bounded pages: one row per ``page_no``, with sorted ``positions`` and ``items``.

    ``position`` is an integer column, unique within a key. Duplicate and null items are preserved. A key's pages
    are collected and sorted by different tasks, so this scales to lists of any length.
    """
    sorted_entries = F.sort_array(F.collect_list(F.struct(position, value)))
    grouped = df.groupBy(*keys, page_number(F.col(position)).alias("page_no"))
    return grouped.agg(
        sorted_entries[position].alias("positions"),
        sorted_entries[value].alias("items"),
    )


def concat_pages(pages_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate each key's pages into ``positions`` and ``items``, with its ``first_position`` and ``item_count``.

    Each full list must fit in a single row. If it might not, use the pages directly.
    """

    def concat_column(name: str) -> Column:
        return F.flatten(
            F.sort_array(F.collect_list(F.struct("page_no", name)))[name]
        ).alias(name)

    return pages_df.groupBy(*keys).agg(
        F.min(F.get("positions", 0)).alias("first_position"),
        F.sum(F.array_size("items")).alias("item_count"),
        concat_column("positions"),
        concat_column("items"),
    )


def collect_in_order(
    df: DataFrame, keys: Sequence[str], position: str, value: str
) -> DataFrame:
    """Return one row per key with all its values ordered by ``position``; see :func:`concat_pages`."""
    return concat_pages(collect_pages(df, keys, position, value), keys)
