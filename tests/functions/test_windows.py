from math import log

from pyspark.sql import Window

from tests.support import assert_rows_equal, create_df
from tickloom.functions.windows import (
    forward_log_return,
    lag_value,
    lagged_pct_change,
    pct_change,
)


def _create_series_and_window(spark):
    rows = [(1, day, value) for day, value in enumerate([100, 150, None, 0, 200])]
    return create_df(spark, "key int, day int, value bigint", rows), Window.partitionBy(
        "key"
    ).orderBy("day")


def test_forward_return_uses_next_row_and_lag_uses_previous_row(spark):
    df, window = _create_series_and_window(spark)
    assert_rows_equal(
        df.select(
            "day", forward_log_return(df.value, window), lag_value(df.value, window)
        ),
        [
            (0, log(1.5), None),
            (1, None, 100),
            (2, None, 150),
            (3, None, None),
            (4, None, 0),
        ],
    )


def test_pct_change_with_and_without_forward_fill(spark):
    df, window = _create_series_and_window(spark)
    change_funcs = (pct_change, lagged_pct_change)
    change_cols = [
        func(df.value, window, fill=fill)
        for fill in (False, True)
        for func in change_funcs
    ]
    assert_rows_equal(
        df.select("day", *change_cols),
        [
            (0, None, None, None, None),
            (1, 0.5, None, 0.5, None),
            (2, None, 0.5, 0.0, 0.5),
            (3, None, None, -1.0, 0.0),
            (4, None, None, None, -1.0),
        ],
    )
