from datetime import UTC, date, datetime

from tests.awkward import INVALID_TIMESTAMPS
from tests.support import assert_rows_equal, create_df
from tickloom.functions.times import (
    bar_epoch,
    parse_compact_date,
    parse_offset_timestamp,
    parse_year_month,
)


def test_bar_epoch_matches_stdlib(spark):
    valid = [
        "2004-02-29 23:59:59+05:30",
        "1969-12-31 23:59:59-00:30",
        "0001-01-01 00:00:00+18:00",
        "1582-10-10 12:00:00-00:00",
        "9999-12-31 23:59:59-18:00",
    ]
    invalid = [
        *INVALID_TIMESTAMPS,
        "0000-01-01 00:00:00+00:00",
        "1900-02-29 00:00:00+00:00",
        "2004-01-01 00:00:60+00:00",
    ]
    unix_epoch = datetime(1970, 1, 1, tzinfo=UTC)
    expected = [
        (text, int((datetime.fromisoformat(text) - unix_epoch).total_seconds()))
        for text in valid
    ]
    df = create_df(spark, "text string", [(text,) for text in valid + invalid])
    assert_rows_equal(
        df.select("text", bar_epoch(df.text)),
        expected + [(text, None) for text in invalid],
    )


def test_parse_offset_timestamp_normalizes_utc_offsets(spark):
    df = create_df(
        spark,
        "text string",
        [("2001-03-01 00:00:00+09:00",), ("2001-02-28 10:00:00-05:00",)],
    )
    assert_rows_equal(
        df.select(parse_offset_timestamp(df.text)).distinct(),
        [(datetime(2001, 2, 28, 15, tzinfo=UTC),)],
    )


def test_parse_year_month_accepts_strings_and_integers(spark):
    cases = [("192607", date(1926, 7, 1)), ("000112", date(1, 12, 1))]
    cases += [
        (text, None)
        for text in ["192613", "192600", "1926", "000001", "19260701", "+92607", None]
    ]
    string_df = create_df(spark, "code string", [case[:1] for case in cases])
    assert_rows_equal(string_df.select("code", parse_year_month(string_df.code)), cases)
    integer_df = create_df(spark, "code bigint", [(200612,), (2**40,)])
    assert_rows_equal(
        integer_df.select(parse_year_month(integer_df.code)),
        [(date(2006, 12, 1),), (None,)],
    )


def test_parse_compact_date_returns_null_for_invalid_dates(spark):
    cases = [
        ("20040229", date(2004, 2, 29)),
        ("20030229", None),
        ("040229", None),
        ("00000101", None),
        ("", None),
    ]
    df = create_df(spark, "text string", [case[:1] for case in cases])
    assert_rows_equal(df.select("text", parse_compact_date(df.text)), cases)
