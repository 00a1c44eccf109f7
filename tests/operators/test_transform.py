from math import log

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from tickloom.operators.recurrences import RUNNING_SUM
from tickloom.operators.transform import grouped_transform


def _next_log_return(closes):
    return np.log(closes).diff().shift(-1)


@pytest.fixture
def closes(spark):
    doubling_rows = [("a", day, 2.0**day) for day in range(30)]
    null_key_rows = [(None, 1, 1.0), (None, 2, 2.0)]
    return create_df(
        spark,
        "key string, day int, close double",
        [("a", None, 1.0), *doubling_rows, *null_key_rows],
    )


def test_function_receives_each_group_in_sorted_order(closes, either_plan):
    returns_df = grouped_transform(
        closes.repartition(4), "key", ["day"], "close", _next_log_return, "result"
    )
    edge_case_rows = [
        ("a", 29, log(2.0**-29)),
        ("a", None, None),
        (None, 1, None),
        (None, 2, None),
    ]
    assert_rows_equal(
        returns_df.drop("close"),
        [*[("a", day, log(2)) for day in range(29)], *edge_case_rows],
    )


def test_output_length_mismatch_raises(closes):
    with pytest.raises(
        PythonException, match="must keep the length: it made 30 values of 31"
    ):
        grouped_transform(
            closes, "key", ["day"], "close", lambda values: values[1:], "result"
        ).collect()


@pytest.mark.parametrize(
    "function",
    [RUNNING_SUM, lambda values: values.cumsum()],
    ids=["in slices", "whole"],
)
def test_running_sum_is_exact_over_millions_of_rows(spark, function):
    df = spark.range(4_100_000).selectExpr("0 AS key", "id", "1000000000001 AS value")
    result_df = grouped_transform(
        df, "key", ["id"], "value", function, "total", "bigint"
    )
    assert_rows_equal(
        result_df.groupBy(F.expr("total = (id + 1) * value")).count(),
        [(True, 4_100_000)],
    )


def test_running_sum_is_null_only_before_first_value_and_during_overflow(
    spark, either_plan
):
    null_steps = [(None, None)] * 7
    steps = [
        *null_steps,
        (2**63 - 1, 2**63 - 1),
        (5, None),
        *null_steps,
        (-9, 2**63 - 5),
        (None, 2**63 - 5),
    ]
    df = create_df(
        spark,
        "key int, id int, value bigint",
        [(0, id, value) for id, (value, _) in enumerate(steps)],
    )
    result_df = grouped_transform(
        df, "key", ["id"], "value", RUNNING_SUM, "total", "bigint"
    )
    assert_rows_equal(
        result_df.drop("key"), [(id, *step) for id, step in enumerate(steps)]
    )


def test_supports_custom_return_type(closes):
    labels_df = grouped_transform(
        closes,
        "key",
        ["day"],
        "day",
        lambda days: days.astype("string"),
        "label",
        "string",
    )
    assert_rows_equal(
        labels_df.filter("key = 'a'").select("label"),
        [(None,), *[(str(day),) for day in range(30)]],
    )
