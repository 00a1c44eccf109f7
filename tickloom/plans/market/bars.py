"""Aggregate the raw price panel into daily bars and monthly returns.

After aggregation a ticker has at most one row per date. Its partition size is then bounded by the number of dates,
so downstream jobs can use ordinary window functions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import bar_epoch, month_number, utc_day_number
from tickloom.functions.windows import lag_value, pct_change
from tickloom.operators.sizing import spread
from tickloom.operators.skew import HeavyKeys
from tickloom.plans.prices.quality import (
    valid_volume,
    filter_valid_bars,
    deduplicate_bars,
)


def ticker_day_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def daily_bars(
    bars: DataFrame, max_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Deduplicate the valid bars and aggregate them to one bar per ticker and local trading day.

    The close, country and ``bar_epoch`` come from the day's latest bar. The volume is the sum of the valid
    volumes, or null if there are none. ``max_exprs`` maps extra output columns to expressions to aggregate with max.

    The panel is shuffled once, by ticker, into bounded-size partitions that downstream windows by ticker can reuse.
    Skewed tickers are first pre-aggregated separately by UTC day, also in bounded-size partitions. Unlike the local
    day, the UTC day is the same for all bars with the same timestamp.
    """
    max_exprs = max_exprs or {}
    row_count = bars.count()
    close = F.col("close_price")
    measures = {
        "country": (F.col("country"), F.max_by("country", "bar_epoch")),
        "first_price": (close, F.min_by("first_price", "bar_epoch")),
        "high_price": (close, F.max("high_price")),
        "low_price": (close, F.min("low_price")),
        "close_price": (close, F.max_by("close_price", "bar_epoch")),
        "volume": (valid_volume(), F.sum("volume")),
        "bar_count": (F.lit(1).cast("bigint"), F.sum("bar_count")),
        **{name: (F.col(name), F.max(name)) for name in ("bar_epoch", "row_no")},
        **{name: (expr, F.max(name)) for name, expr in max_exprs.items()},
    }

    def init_partials(raw_df: DataFrame) -> DataFrame:
        init_exprs = [
            init_expr.alias(name) for name, (init_expr, _) in measures.items()
        ]
        return filter_valid_bars(raw_df).select("ticker", "trade_date", *init_exprs)

    def merge_partials(partials_df: DataFrame, *keys: str) -> DataFrame:
        next_epoch = F.lead("bar_epoch").over(
            Window.partitionBy(*keys).orderBy("bar_epoch", "row_no")
        )
        partials_df = spread(partials_df, row_count, *keys).withColumn(
            "resent", next_epoch.eqNullSafe(F.col("bar_epoch"))
        )
        agg_exprs = [agg_expr.alias(name) for name, (_, agg_expr) in measures.items()]
        return (
            partials_df.filter(~F.col("resent"))
            .groupBy(*keys, "trade_date")
            .agg(*agg_exprs)
        )

    def preaggregate_by_utc_day(raw_df: DataFrame) -> DataFrame:
        keys = ["ticker", "utc_day"]
        partials_df = init_partials(raw_df).withColumn(
            "utc_day", utc_day_number(F.col("bar_epoch"))
        )
        # A day has a bounded number of distinct timestamps, so deduplication shrinks any day too large for one task.
        if skewed_days := HeavyKeys.find(
            raw_df.withColumn("utc_day", utc_day_number(bar_epoch(F.col("date_text")))),
            keys,
        ):
            partials_df = skewed_days.without(partials_df).unionByName(
                deduplicate_bars(skewed_days.only(partials_df))
            )
        return merge_partials(partials_df, *keys).drop("utc_day")

    if skewed_tickers := HeavyKeys.find(bars, ["ticker"]):
        partials_df = init_partials(skewed_tickers.without(bars)).unionByName(
            preaggregate_by_utc_day(skewed_tickers.only(bars))
        )
    else:
        partials_df = init_partials(bars)
    return merge_partials(partials_df, "ticker").drop("row_no")


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's ``month_return`` between the last closes of consecutive calendar months."""
    month = F.col("month_start")
    closes_df = (
        daily_bars(bars)
        .groupBy("ticker", F.trunc("trade_date", "month").alias("month_start"))
        .agg(F.max_by("close_price", "bar_epoch").alias("close_price"))
    )
    month_window = Window.partitionBy("ticker").orderBy(month)
    is_consecutive = (
        month_number(month) - month_number(lag_value(month, month_window)) == 1
    )
    month_return = F.when(
        is_consecutive, pct_change(F.col("close_price"), month_window)
    )
    return closes_df.select("ticker", month, month_return.alias("month_return")).filter(
        F.col("month_return").isNotNull()
    )
