from datetime import date

import pytest

from tests.support import assert_rows_equal, create_price_lines_df
from tickloom.plans.factors.parsing import (
    audit_files,
    raw_factor_rows,
    store_factor_table,
    store_factor_values,
)
from tickloom.sources.store import ValidatedTable

# Synthetic factor file.
FACTOR_LINES = [
    ",Mkt-RF,SMB,HML,Extra",
    "198701,   1.50,  -2.25,   0.75,   0.40",
    "  ",
    "198713,   1.00,   1.00,   1.00,   1.00",
    "198702,  -0.50,   n.a.,   1.25",
    "198705,   2.00,   2.00,   2.00,   2.00",
    "Yearly block",
]


def test_row_limit_counts_invalid_months_but_not_blank_lines(spark, tmp_path):
    factors_df = store_factor_table(
        create_price_lines_df(spark, {"f": FACTOR_LINES}), str(tmp_path), row_bound=3
    )
    assert_rows_equal(
        factors_df,
        [
            ("f", 2, date(1987, 1, 1), 0.015, -0.0225, 0.0075, None, 0.4),
            ("f", 5, date(1987, 2, 1), -0.005, None, 0.0125, None, None),
        ],
    )
    quarantine_df = ValidatedTable(spark, str(tmp_path)).quarantine()
    assert_rows_equal(
        quarantine_df.select("file_path", "line_no", "status", "line_text"),
        [("f", 4, "bad_month", FACTOR_LINES[3])],
    )


def test_rescaled_columns_are_configurable(spark, tmp_path):
    lines_df = create_price_lines_df(spark, {"f": FACTOR_LINES})
    assert_rows_equal(
        store_factor_table(lines_df, str(tmp_path), 1, ["Extra"]).select(
            "mkt_rf", "extra"
        ),
        [(1.5, 0.004)],
    )
    with pytest.raises(ValueError, match="cannot rescale Mom"):
        store_factor_table(lines_df, str(tmp_path), rescale=["Mom"])


def test_audit_reports_rows_excluded_and_included_by_row_limit(spark):
    assert_rows_equal(
        audit_files(
            create_price_lines_df(spark, {"f": FACTOR_LINES, "bare": FACTOR_LINES[:1]}),
            row_bound=3,
        ),
        [
            ("f", 3, 1, date(1987, 1, 1), date(1987, 5, 1), 2, 0, 1, 1),
            ("bare", 0, 0, None, None, 0, 0, 0, 0),
        ],
    )


def test_raw_rows_preserve_text_of_values_parsed_as_null(spark, tmp_path):
    lines_df = create_price_lines_df(
        spark, {"f": [" , Mkt-RF ,SMB, HML,RF", '198701,NA,1"5,  2.0,NaN']}
    )
    assert_rows_equal(
        store_factor_table(lines_df, str(tmp_path)),
        [("f", 2, date(1987, 1, 1), None, None, 0.02, None, None)],
    )
    assert_rows_equal(
        raw_factor_rows(lines_df), [("f", 2, "198701", "NA", '1"5', "2.0", "NaN", None)]
    )


def test_arbitrarily_named_columns_are_preserved_and_can_be_rescaled(spark, tmp_path):
    files = {
        "five": [",SMB,RMW,CMA,smb,Status", "198701,1,2,3,4,5"],
        "three": [",SMB,,SMB", "198701,1,2"],
    }
    lines_df = create_price_lines_df(spark, files)
    wide_df = store_factor_table(
        lines_df, str(tmp_path / "wide"), rescale=["SMB", "RMW", "CMA"]
    )
    expected = [(0.01, 0.02, 0.03, 4.0, 5.0), (0.01, None, None, None, None)]
    assert_rows_equal(wide_df.select("smb", "rmw", "cma", "smb_", "status_"), expected)
    long_df = store_factor_values(lines_df, str(tmp_path / "long"), ["RMW"]).filter(
        "column_no IN (3, 4)"
    )
    assert_rows_equal(
        long_df.select("factor", "factor_value"),
        [("RMW", 0.02), ("CMA", 3.0), ("", 2.0), ("SMB", None)],
    )
