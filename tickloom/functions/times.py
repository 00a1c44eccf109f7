"""Strict parsing of bar times, months and file dates, independent of the session time zone.

A bar time is a local timestamp with a UTC offset: ``2003-07-01 09:30:00-04:00``. The format is fixed-width,
so a regex check and some arithmetic are faster than a general-purpose timestamp parser.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_BAR_TIME_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9] {_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"
)


def _ascii_substring(text: Column, start: int, length: int) -> Column:
    """Return a substring of ASCII text. Slicing bytes avoids scanning the preceding characters."""
    return F.substring(text.cast("binary"), start, length).cast("string")


def _parse_two_digits(text: Column, start: int) -> Column:
    return _ascii_substring(text, start, 2).try_cast("int")


def parse_local_date(bar_time: Column) -> Column:
    """Return the local trading date of a well-formed bar time, which may differ from its UTC date."""
    return F.substring(bar_time, 1, 10).try_cast("date")


def offset_minutes(bar_time: Column) -> Column:
    """Return the UTC offset of a well-formed bar time in minutes, negative west of UTC."""
    sign = F.when(_ascii_substring(bar_time, 20, 1) == "-", -1).otherwise(1)
    return sign * (
        _parse_two_digits(bar_time, 21) * 60 + _parse_two_digits(bar_time, 24)
    )


def bar_epoch(bar_time: Column) -> Column:
    """Parse a bar time to Unix seconds. Return null unless it is a valid ``yyyy-MM-dd HH:mm:ss[+-]HH:MM``."""
    days = F.unix_date(parse_local_date(bar_time)).cast("bigint")
    minutes = (
        _parse_two_digits(bar_time, 12) * 60
        + _parse_two_digits(bar_time, 15)
        - offset_minutes(bar_time)
    )
    return F.when(
        bar_time.rlike(_BAR_TIME_PATTERN),
        days * SECONDS_PER_DAY + minutes * 60 + _parse_two_digits(bar_time, 18),
    )


def parse_offset_timestamp(bar_time: Column) -> Column:
    """Parse a bar time to a timestamp, with the same validation as :func:`bar_epoch`."""
    return F.timestamp_seconds(bar_epoch(bar_time))


def utc_day_number(epoch_seconds: Column) -> Column:
    """Convert Unix seconds to the number of days since 1970-01-01 in UTC."""
    return F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int")


def parse_compact_date(text: Column) -> Column:
    """Parse ``yyyyMMdd``. Return null unless the text is eight digits that form a valid date."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(
        text.rlike(rf"\A{_YEAR_PATTERN}[0-9]{{4}}\z"), iso_date.try_cast("date")
    )


def parse_year_month(month_code: Column) -> Column:
    """Parse a ``yyyyMM`` string or number to the first day of that month, or null if it is invalid."""
    text = month_code.cast("string")
    yyyymm = text.try_cast("int")
    first_day = F.make_date((yyyymm / 100).cast("int"), yyyymm % 100, F.lit(1))
    return F.when(text.rlike(rf"\A{_YEAR_PATTERN}(?:0[1-9]|1[0-2])\z"), first_day)


def month_number(date: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date)
