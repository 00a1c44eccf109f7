"""Overlap detection and turnover aggregation for exchange groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.components import connected_components
from tickloom.operators.grouping import collect_in_order
from tickloom.operators.lookup import Lookup
from tickloom.plans.prices.quality import (
    valid_volume,
    filter_valid_bars,
    deduplicate_bars,
)
from tickloom.scratch import checkpoint
from tickloom.sources.tables import require_columns

UNLISTED_GROUP = "(unlisted)"


def _drop_incomplete_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(
        F.col("exchange_group").isNotNull() & F.col("exchange_code").isNotNull()
    )


def find_code_conflicts(pairs: DataFrame) -> DataFrame:
    """Return the codes listed under multiple groups, with the groups ordered by their first listing of the code."""
    listings = _drop_incomplete_pairs(pairs)
    conflicting_codes = (
        listings.groupBy("exchange_code")
        .agg(
            F.count("*").alias("listing_count"),
            (F.min("exchange_group") < F.max("exchange_group")).alias("contested"),
        )
        .filter("contested")
    )
    conflicting_listings = Lookup(conflicting_codes, "exchange_code").join(listings)
    first_listings = conflicting_listings.groupBy(
        "exchange_code", "listing_count", "exchange_group"
    ).agg(F.min("pos").alias("pos"))
    return collect_in_order(
        first_listings, ["exchange_code", "listing_count"], "pos", "exchange_group"
    ).select(
        "exchange_code",
        F.col("items").alias("exchange_groups"),
        "listing_count",
        F.col("first_position").alias("first_pos"),
    )


def merge_overlapping_groups(pairs: DataFrame) -> DataFrame:
    """Merge groups that share codes, directly or transitively, into families named after their first member.

    Families are the connected components of a graph with one node per group, identified by its first position. Each
    code links its groups to the first of them rather than pairwise, so a code in n groups adds only O(n) edges.
    """
    named_pairs = pairs.filter(F.col("exchange_group").isNotNull())
    group_nodes = Lookup(
        named_pairs.groupBy("exchange_group").agg(F.min("pos").alias("node")),
        "exchange_group",
    )
    code_nodes = group_nodes.join(_drop_incomplete_pairs(pairs)).select(
        "exchange_code", "node"
    )
    code_owners = Lookup(
        code_nodes.groupBy("exchange_code").agg(F.min("node").alias("owner")),
        "exchange_code",
    )
    edges = (
        code_owners.join(code_nodes, skewed_like=pairs)
        .select("node", "owner")
        .filter("node != owner")
        .distinct()
    )

    with_roots = group_nodes.table.join(connected_components(edges), "node", "left")
    members = checkpoint(with_roots.withColumn("root", F.coalesce("root", "node")))
    code_counts = code_owners.table.groupBy(F.col("owner").alias("node")).agg(
        F.count("*").alias("codes")
    )
    families = (
        members.join(code_counts, "node", "left")
        .groupBy("root")
        .agg(
            F.min_by("exchange_group", "node").alias("family"),
            F.count("*").alias("family_size"),
            F.zeroifnull(F.sum("codes")).alias("family_codes"),
        )
    )
    return (
        Lookup(families, "root")
        .join(members)
        .select("exchange_group", "family", "family_size", "family_codes")
    )


def monthly_turnover(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Aggregate the bar count, distinct ticker count and traded value by exchange group and month.

    Each code maps to the first group that listed it, so no bar is double-counted. Currencies are not converted.
    """
    require_columns(bars, ["exchange_code"], "the price panel")
    traded_codes = Lookup(bars.select("exchange_code").distinct(), "exchange_code")
    listings = traded_codes.join(_drop_incomplete_pairs(pairs), "left_semi")
    code_to_group = listings.groupBy("exchange_code").agg(
        F.min_by("exchange_group", "pos").alias("exchange_group")
    )
    return (
        Lookup(code_to_group, "exchange_code")
        .join(deduplicate_bars(filter_valid_bars(bars)), "left", skewed_like=bars)
        .fillna({"exchange_group": UNLISTED_GROUP})
        .groupBy("exchange_group", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("bar_count"),
            F.count_distinct("ticker").alias("ticker_count"),
            F.zeroifnull(F.sum(F.col("close_price") * valid_volume())).alias(
                "turnover"
            ),
        )
    )
