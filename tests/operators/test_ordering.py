"""Tests for row numbering, binary search, latest-row deduplication, zipping and ordered aggregation."""

import bisect
import random

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, configured, create_df, shuffled
from tickloom.operators.grouping import (
    collect_in_order,
    group_pairs,
    zip_by_position,
    zip_shortest,
)
from tickloom.operators.keyed import latest_per_key
from tickloom.operators.numbering import add_row_numbers
from tickloom.operators.search import with_insertion_point

KEYS = ["b", "a", "b", None, "a", "b"]
VALUES = [9, 4, 2, 7, None, 9, 1]


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10**6), 500)
    df = create_df(spark, "value int", [(value,) for value in [None, *values]])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(df, ["value"], "place")
    assert_rows_equal(numbered_df, zip([*sorted(values), None], range(1, 502)))
    assert_rows_equal(add_row_numbers(df.limit(0), ["value"], "place"), [])


def test_binary_search_matches_bisect_and_supports_filtering(spark):
    cases = [
        (size, list(range(0, 2 * size, 2)), value)
        for size in range(10)
        for value in range(-1, 20)
    ]
    df = create_df(spark, "size int, items array<int>, value int", cases)
    result_df = with_insertion_point(
        df, "place", F.col("items"), F.col("value"), longest=2**29
    )
    expected = [(*case, bisect.bisect_left(*case[1:])) for case in cases]
    assert_rows_equal(
        result_df.filter(F.col("place") != 3), [row for row in expected if row[-1] != 3]
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    versions = [("a", None, 9, "x"), ("a", 1, 1, "y"), ("a", 1, 2, None)]
    df = create_df(spark, "key string, day int, nth int, value string", versions)
    assert_rows_equal(latest_per_key(df, ["key"], ["day", "nth"]), [("a", 1, 2, None)])


def test_latest_per_key_deduplicates_before_shuffle_with_low_overhead(spark):
    columns = [f"xxhash64(id, {i}) AS value_{i}" for i in range(6)]
    df = spark.range(40_000, numPartitions=2).selectExpr(
        "id DIV 4 AS key", "1L AS day", "id AS nth", *columns
    )
    with shuffled(spark) as baseline_shuffle:
        expected = df.filter("nth % 4 = 3").repartition("key").toArrow()
    with shuffled(spark) as actual_shuffle:
        latest = latest_per_key(df, ["key"], ["day", "nth"]).toArrow()
    assert latest.sort_by("key").to_pylist() == expected.sort_by("key").to_pylist()
    assert (
        actual_shuffle.rows == baseline_shuffle.rows
        and actual_shuffle.bytes < 1.1 * baseline_shuffle.bytes
    )


def test_dataframes_are_zipped_by_position_and_collected_in_order(spark):
    keys_df = create_df(
        spark,
        "pos bigint, key string",
        [(i * 40_000, key) for i, key in enumerate(KEYS)],
    )
    values_df = create_df(
        spark,
        "pos bigint, value int",
        [(i * 40_000, value) for i, value in enumerate(VALUES)],
    )
    collected_df = collect_in_order(
        zip_by_position(keys_df, values_df).repartition(5), ["key"], "pos", "value"
    )
    assert_rows_equal(
        collected_df.select("key", "first_position", "items"),
        [("b", 0, [9, 2, 9]), ("a", 40_000, [4, None]), (None, 120_000, [7])],
    )


def test_zipped_arrays_are_grouped_in_first_occurrence_order(spark):
    rows = [(1, KEYS, VALUES), (2, None, [1]), (3, KEYS, [])]
    arrays_df = create_df(spark, "id int, keys array<string>, codes array<int>", rows)
    assert_rows_equal(
        group_pairs(arrays_df, zip_shortest(F.col("keys"), F.col("codes")), ["id"]),
        [(1, 1, 0, "b", [9, 2, 9]), (1, 2, 1, "a", [4, None]), (1, 3, 3, None, [7])],
    )
