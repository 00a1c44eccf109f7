"""Data quality rules for price bars, shared by validation, the daily jobs and the streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.functions.records import with_pushdown_barrier
from tickloom.functions.times import bar_epoch, parse_local_date
from tickloom.operators.keyed import latest_per_key


def has_ticker() -> Column:
    return F.col("ticker").isNotNull() & (F.col("ticker") != "")


def has_valid_close() -> Column:
    return is_finite(F.col("close_price")) & (F.col("close_price") > 0)


def valid_volume() -> Column:
    """Return the volume, or null if it is missing or negative."""
    return F.when(F.col("volume") >= 0, F.col("volume"))


def timed_bars(bars: DataFrame) -> DataFrame:
    """Replace ``date_text`` with ``bar_epoch`` and the local ``trade_date``, dropping bars with malformed timestamps."""
    date_text = F.col("date_text")
    parsed = bars.withColumn(
        "bar_epoch", with_pushdown_barrier(bar_epoch(date_text))
    ).filter(F.col("bar_epoch").isNotNull())
    return parsed.withColumn("trade_date", parse_local_date(date_text)).drop(
        "date_text"
    )


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the :func:`timed_bars` with a ticker and a finite positive close. Duplicates are not removed."""
    return timed_bars(bars.filter(has_ticker() & has_valid_close()))


def filter_traded_bars(bars: DataFrame) -> DataFrame:
    """Return the :func:`timed_bars` with a non-null ticker and a positive volume, regardless of close price."""
    return timed_bars(bars.filter(F.col("ticker").isNotNull() & (F.col("volume") > 0)))


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and ``bar_epoch``, keeping the last to arrive."""
    return latest_per_key(bars, ["ticker", "bar_epoch"], ["row_no"])
