"""Group exchange codes, preserving list order. Group names are matched exactly, and null is a valid group key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.grouping import (
    collect_pages,
    group_pairs,
    concat_pages,
    zip_shortest,
)
from tickloom.operators.numbering import add_row_numbers


def _group_code_pairs() -> Column:
    return zip_shortest(F.col("exchange_groups"), F.col("exchange_codes"))


def zip_lists(lists: DataFrame) -> DataFrame:
    """Zip each delivery's two lists into one row per shared position, with a count of the unpaired items."""
    unpaired_count = F.abs(
        F.array_size("exchange_groups") - F.array_size("exchange_codes")
    )
    zipped = lists.select(
        "list_id",
        unpaired_count.alias("unpaired_items"),
        _group_code_pairs().alias("pairs"),
    )
    exploded_pairs = F.inline("pairs").alias(
        "exchange_group", "item_pos", "exchange_code"
    )
    return zipped.select("list_id", exploded_pairs, "unpaired_items").select(
        "list_id", "item_pos", "exchange_group", "exchange_code", "unpaired_items"
    )


def group_lists(lists: DataFrame) -> DataFrame:
    """Return each delivery's groups ranked by first appearance, each with its codes in list order."""
    return group_pairs(lists, _group_code_pairs(), ["list_id"]).select(
        "list_id",
        F.col("key_rank").alias("group_rank"),
        F.col("key").alias("exchange_group"),
        F.col("first_position").alias("first_pos"),
        F.col("items").alias("codes"),
    )


def collect_code_pages(pairs: DataFrame) -> DataFrame:
    """Collect each group's codes into pages of bounded size, for groups too large to fit in one row."""
    return collect_pages(pairs, ["exchange_group"], "pos", "exchange_code")


def concat_code_pages(pages: DataFrame) -> DataFrame:
    """Concatenate the pages from :func:`collect_code_pages` into one list per group."""
    return concat_pages(pages, ["exchange_group"]).select(
        "exchange_group",
        F.col("first_position").alias("first_pos"),
        F.col("item_count").alias("code_count"),
        F.col("items").alias("codes"),
    )


def collect_codes_by_group(pairs: DataFrame) -> DataFrame:
    """Return the groups of a single long list, ranked by first appearance, each with all its codes in list order."""
    first_seen = (
        pairs.groupBy("exchange_group")
        .agg(F.min("pos").alias("first_pos"))
        .select("first_pos")
    )
    ranked = concat_code_pages(collect_code_pages(pairs)).join(
        add_row_numbers(first_seen, ["first_pos"], "group_rank"), "first_pos"
    )
    return ranked.select(
        "group_rank", "exchange_group", "first_pos", "code_count", "codes"
    )
