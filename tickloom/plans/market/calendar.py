"""Derive each country's trading calendar and align daily bars to it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import Lookup
from tickloom.operators.sizing import spread
from tickloom.plans.market.bars import ticker_day_window
from tickloom.scratch import materialize
from tickloom.sources.store import StoredTable


def open_days(daily_df: DataFrame) -> DataFrame:
    """Return the distinct ``country`` and ``trade_date`` pairs on which at least one ticker traded."""
    return daily_df.select("country", "trade_date").dropna().distinct()


def align_to_calendar(daily_df: DataFrame) -> DataFrame:
    """Forward-fill the daily bars with a row for each trading day missing between two of a ticker's bars.

    A filled row has zero volume and carries the country and close of the last bar before the gap, dated ``price_date``.
    ``stale_days`` counts the trading days since that bar. The calendar is joined by month, so the cost scales with
    the number of output rows.
    """
    daily_df = materialize(
        daily_df.select("ticker", "trade_date", "country", "close_price", "volume")
    )
    month = F.trunc("trade_date", "month").alias("month")
    calendar_df = (
        open_days(daily_df)
        .groupBy("country", month)
        .agg(F.collect_list("trade_date").alias("open"))
    )

    span_start = F.col("price_date")
    span_end = F.col("next_date")
    next_date = F.coalesce(F.lead("trade_date").over(ticker_day_window()), "trade_date")
    spans_df = spread(daily_df, daily_df.count(), "ticker").withColumn(
        "next_date", next_date
    )
    months = F.sequence(
        F.trunc(span_start, "month"),
        F.trunc(span_end, "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    spans_df = spans_df.withColumnRenamed("trade_date", "price_date").select(
        "*", F.posexplode(months).alias("nth", "month")
    )
    spans_df = Lookup(calendar_df, "country", "month").join(
        spans_df, "left", skewed_like=daily_df.select("country", month)
    )

    missing_dates = F.filter(
        F.coalesce("open", F.array()), lambda day: (span_start < day) & (day < span_end)
    )
    dates = F.when(
        F.col("nth") == 0, F.array_prepend(missing_dates, span_start)
    ).otherwise(missing_dates)
    filled_df = spans_df.withColumn("trade_date", F.explode(dates))
    stale_days = (
        F.row_number().over(
            Window.partitionBy("ticker", span_start).orderBy("trade_date")
        )
        - 1
    )
    volume = F.when(F.col("trade_date") == span_start, F.col("volume")).otherwise(0)
    return filled_df.select(
        "ticker",
        "trade_date",
        "country",
        "close_price",
        volume.alias("volume"),
        span_start,
        stale_days.alias("stale_days"),
    )


def store_aligned_panel(daily_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the output of :func:`align_to_calendar`, and return it."""
    return StoredTable(daily_df.sparkSession, path).replace(align_to_calendar(daily_df))
