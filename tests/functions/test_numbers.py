from math import inf, log, nan

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, configured, create_df
from tickloom.functions.numbers import (
    is_finite,
    log_ratio,
    parse_decimal,
    parse_integer,
    relative_change,
)


@pytest.fixture(autouse=True, params=["true", "false"])
def ansi_mode(request, spark):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_ratios_with_and_without_infinities(spark):
    # Inputs (later, earlier), then the expected log ratio and relative change, each with and without infinities
    cases = [
        (2.0, 1.0, log(2), log(2), 1.0, 1.0),
        (-2.0, -1.0, log(2), log(2), 1.0, 1.0),
        (1.0, 0.0, inf, None, inf, None),
        (-1.0, 0.0, None, None, -inf, None),
        (3.0, -0.0, None, None, -inf, None),
        (0.0, -1.0, -inf, None, -1.0, -1.0),
        (0.0, 0.0, None, None, None, None),
        (-1.0, 1.0, None, None, -2.0, -2.0),
        (nan, 1.0, None, None, None, None),
        (inf, inf, None, None, None, None),
        (1.0, None, None, None, None, None),
    ]
    df = create_df(spark, "later double, earlier double", [case[:2] for case in cases])
    ratio_funcs = (log_ratio, relative_change)
    ratio_cols = [
        func(df.later, df.earlier, allow_inf)
        for func in ratio_funcs
        for allow_inf in (True, False)
    ]
    assert_rows_equal(df.select("*", *ratio_cols), cases)


def test_is_finite_is_never_null(spark):
    cases = [
        (0.0, True),
        (-1.7e308, True),
        (inf, False),
        (-inf, False),
        (nan, False),
        (None, False),
    ]
    df = create_df(spark, "value double", [case[:1] for case in cases])
    assert_rows_equal(df.select("value", is_finite(F.col("value"))), cases)


def test_parsers_accept_only_strict_numeric_formats(spark):
    cases = [
        ("+12", 12.0, 12),
        ("-.5e1", -5.0, None),
        ("3.", 3.0, None),
        (str(-(2**63)), -(2.0**63), -(2**63)),
        (str(2**63), 2.0**63, None),
        *[
            (text, None, None)
            for text in [
                None,
                "",
                ".",
                " 1",
                "1\n",
                "1d",
                "0x10",
                "Infinity",
                "NaN",
                "1,000",
                "١",
            ]
        ],
    ]
    df = create_df(spark, "text string", [case[:1] for case in cases])
    assert_rows_equal(
        df.select("text", parse_decimal(df.text), parse_integer(df.text)), cases
    )
