"""Filters that select the subset of the price panel a job processes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StudyFilter:
    """A filter on country, date range and, optionally, tickers. Defaults to the USA from 2000 through 2005.

    Countries and tickers must match exactly. Both bounds are inclusive and are compared with ``date_text`` as
    strings, that is, in local time with no time zone conversion.
    """

    country: str = "usa"
    start: str = "2000-01-01 00:00:00-05:00"
    end: str = "2006-01-01 00:00:00-05:00"
    tickers: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.tickers, str):
            raise TypeError(f"tickers must be a list, such as [{self.tickers!r}]")
        if self.start > self.end:
            raise ValueError(
                f"the period ends ({self.end}) before it starts ({self.start})"
            )

    def in_country_and_period(self) -> Column:
        return (F.col("country") == self.country) & F.col("date_text").between(
            self.start, self.end
        )

    def has_ticker(self) -> Column:
        ticker = F.col("ticker")
        return (
            ticker.isNotNull() if self.tickers is None else ticker.isin(*self.tickers)
        )


DEFAULT_STUDY = StudyFilter()
