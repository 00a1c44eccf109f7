"""Tests that skew-aware windows and lookups match plain windows and joins while spreading hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, configured, create_df, table_to_rows
from tickloom.functions.windows import fill_forward
from tickloom.operators.lookup import Lookup
from tickloom.operators.series import (
    OrderedSeries,
    lookahead,
    before_now,
    lookback,
    overall,
    so_far,
)
from tickloom.operators.skew import HeavyKeys
from tickloom.settings import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS

KEYS, ORDER = ("key",), ("time", "id")
UNSPLIT_SERIES = OrderedSeries(KEYS, ORDER)


@pytest.fixture
def rows(spark):
    """Return a DataFrame with two hot keys (one null), tied and null times, and long runs of null values."""
    rng = random.Random(5)
    data = [
        (
            rng.choice(["hot", "hot", None, f"k{i % 40}"]),
            rng.choice([None, *"abbbbc"]),
            i,
            i if i % 23 < 2 else None,
        )
        for i in range(600)
    ]
    return create_df(spark, "key string, time string, id int, value int", data)


@pytest.fixture
def sliced(spark, rows):
    with configured(
        spark, {MIN_SLICE_ROWS.key: "4", "spark.sql.shuffle.partitions": "1000"}
    ):
        series = OrderedSeries.measure(rows, KEYS, ORDER)
    assert series.most_cuts > 50
    return series


@pytest.mark.parametrize("offset", [1, 11])
def test_lag_and_lead_span_multiple_slices(rows, sliced, offset):
    def add_lag_and_lead(series):
        columns = {
            "before": F.lag("id", offset).over(series.window),
            "after": F.lead("id", offset).over(series.window),
        }
        return series.compute(
            rows,
            lambda df: df.withColumns(columns),
            lookback(offset),
            lookahead(offset),
        )

    assert_rows_equal(
        add_lag_and_lead(sliced), table_to_rows(add_lag_and_lead(UNSPLIT_SERIES))
    )


def test_forward_fill_spans_all_null_slices(rows, sliced):
    def add_forward_fill(series):
        filled_value = fill_forward(F.col("value"), series.window, 2)
        lookback_spec = lookback(2, F.lit(True), F.col("value").isNotNull())
        return series.compute(
            rows, lambda df: df.withColumn("filled", filled_value), lookback_spec
        )

    assert_rows_equal(
        add_forward_fill(sliced), table_to_rows(add_forward_fill(UNSPLIT_SERIES))
    )


def test_window_aggregates_accumulate_across_slices(rows, sliced):
    aggregates = {
        f"{agg_name}_{frame.__name__}": frame(agg_name, F.col("value"))
        for agg_name in ("sum", "min", "max")
        for frame in (so_far, before_now, overall)
    }
    assert_rows_equal(
        sliced.accumulate(rows, **aggregates),
        table_to_rows(UNSPLIT_SERIES.accumulate(rows, **aggregates)),
    )


def test_small_and_empty_inputs_are_not_sliced(rows):
    assert OrderedSeries.measure(rows, KEYS, ORDER).cuts is None
    assert OrderedSeries.measure(rows.limit(0), KEYS, ORDER).cuts is None


def _create_skewed_df(spark):
    range_df = spark.range(3_000_000, numPartitions=8)
    return range_df.selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "0 AS time", "id"
    )


def test_hot_key_with_tied_times_is_sliced_evenly(spark):
    skewed_df = _create_skewed_df(spark)
    series = OrderedSeries.measure(skewed_df, KEYS, ORDER)
    sliced_df = series.compute(
        skewed_df, lambda df: df.withColumn("slice", F.struct(*series.partition))
    )
    total_rows, max_slice_rows = (
        sliced_df.groupBy("slice").count().agg(F.sum("count"), F.max("count")).first()
    )
    assert total_rows == 3_000_000
    assert max_slice_rows < total_rows / 20


def test_only_hot_key_is_isolated(spark):
    skewed_df = _create_skewed_df(spark)
    skewed_keys = HeavyKeys.find(skewed_df, KEYS)
    assert table_to_rows(skewed_keys.only(skewed_df).groupBy("key").count()) == [
        (-1, 1_000_000)
    ]
    assert skewed_keys.without(skewed_df).count() == 2_000_000


def test_lookup_too_large_to_broadcast_spreads_hot_key_across_partitions(spark):
    lookup_df = spark.range(-1, 5000).selectExpr("id AS key", "1 AS found")
    with configured(
        spark,
        {MAX_BROADCAST_ROWS.key: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = Lookup(lookup_df, "key").join(_create_skewed_df(spark))
        partition_sizes = [
            size
            for _, size in table_to_rows(
                joined_df.groupBy(F.spark_partition_id()).sum("found")
            )
        ]
    assert sum(partition_sizes) == 3_000_000
    assert max(partition_sizes) < 1_000_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, rows, either_plan, how):
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("hot", 1), ("k3", 2), (None, 3), ("absent", 4)],
    )
    assert_rows_equal(
        Lookup(lookup_df, "key").join(rows, how),
        table_to_rows(rows.join(lookup_df, "key", how)),
    )
