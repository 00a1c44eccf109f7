"""Per-ticker time series metrics on daily bars. Windows count the ticker's own trading days, not calendar days."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.records import explode_records, record
from tickloom.functions.windows import (
    forward_log_return,
    lag_value,
    log_return,
    pct_change,
)
from tickloom.operators.lookup import Lookup
from tickloom.plans.market.bars import ticker_day_window
from tickloom.scratch import materialize

TRADING_DAYS_PER_YEAR = 252


def horizon_features(
    daily_bars: DataFrame, horizons: Sequence[int] = (1, 5, 21)
) -> DataFrame:
    """Compute the forward return, lagged volume and change in forward-filled volume for each of the ``horizons``."""
    window = ticker_day_window()
    close = F.col("close_price")
    volume = F.col("volume")
    return daily_bars.select(
        "ticker",
        "trade_date",
        *[
            forward_log_return(close, window, horizon).alias(f"fwd_return_{horizon}")
            for horizon in horizons
        ],
        *[
            lag_value(volume, window, horizon).alias(f"lag_vol_{horizon}")
            for horizon in horizons
        ],
        *[
            pct_change(volume, window, horizon, fill=True).alias(
                f"change_vol_{horizon}"
            )
            for horizon in horizons
        ],
    )


def rolling_volatility(daily_bars: DataFrame, window_days: int = 21) -> DataFrame:
    """Compute annualised volatility and mean volume over the trailing ``window_days``.

    Volatility is null unless the window contains a full set of returns.
    """
    trailing_window = ticker_day_window().rowsBetween(
        1 - window_days, Window.currentRow
    )
    volatility = F.stddev_samp("log_return").over(trailing_window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    return daily_bars.withColumn(
        "log_return", log_return(F.col("close_price"), ticker_day_window())
    ).select(
        "ticker",
        "trade_date",
        "log_return",
        F.when(
            F.count("log_return").over(trailing_window) == window_days, volatility
        ).alias("volatility"),
        F.avg("volume").over(trailing_window).alias("mean_volume"),
    )


def volume_spikes(
    daily_bars: DataFrame,
    multiplier: float = 3,
    baseline_days: int = 20,
    return_days: int = 5,
) -> DataFrame:
    """Find days whose volume exceeds ``multiplier`` times the trailing mean, with the returns before and after.

    A day qualifies only if the previous ``baseline_days`` volumes are all non-null and their mean is positive.
    """
    window = ticker_day_window()
    close = F.col("close_price")
    volume = F.col("volume").cast("double")
    baseline_total = F.col("baseline_total")
    baseline = window.rowsBetween(-baseline_days, -1)
    with_metrics = daily_bars.withColumns(
        {
            "baseline_total": F.when(
                F.count(volume).over(baseline) == baseline_days,
                F.sum(volume).over(baseline),
            ),
            "return_before": log_return(close, window, return_days),
            "return_after": forward_log_return(close, window, return_days),
        }
    )
    # Compare totals rather than means so rounding error cannot flag a volume that is exactly at the threshold.
    spikes = with_metrics.filter(
        (baseline_total > 0) & (volume * baseline_days > baseline_total * multiplier)
    )
    ratio = (volume / (baseline_total / baseline_days)).alias("volume_ratio")
    return spikes.select(
        "ticker", "trade_date", "volume", ratio, "return_before", "return_after"
    )


def max_drawdowns(daily_bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates.

    Ties go to the earliest date. A ticker whose price never declines has a drawdown of 0 and null dates.
    """
    close = F.col("close_price")
    date = F.col("trade_date")
    max_drawdown = F.col("worst")
    expanding_window = ticker_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ticker_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peak = F.min(record(depth=-close, date=date)).over(expanding_window)
    peak_price = -F.col("peak.depth")
    drawdown = record(
        ratio=close / peak_price,
        trough_date=date,
        peak_date=F.col("peak.date"),
        high=peak_price,
    )
    drawdowns = daily_bars.withColumn("peak", peak).withColumn(
        "worst", F.min(drawdown).over(full_window)
    )

    is_recovered = (date > max_drawdown["trough_date"]) & (
        close >= max_drawdown["high"]
    )
    per_ticker = drawdowns.groupBy(
        "ticker", "worst.ratio", "worst.peak_date", "worst.trough_date"
    ).agg(F.min(F.when(is_recovered, date)).alias("recovery_date"))
    has_drawdown = F.col("ratio") < 1
    dates = [
        F.when(has_drawdown, F.col(name)).alias(name)
        for name in ("peak_date", "trough_date", "recovery_date")
    ]
    return per_ticker.select("ticker", (1 - F.col("ratio")).alias("drawdown"), *dates)


def trading_gaps(daily_bars: DataFrame) -> DataFrame:
    """Find gaps where a ticker is missing trading days of its country, so one row's return spans several days.

    Gap length is derived from a cumulative count of each country's trading days, which avoids a range join.
    """
    intervals = daily_bars.select(
        "ticker",
        "trade_date",
        lag_value(F.col("trade_date"), ticker_day_window()).alias("previous_date"),
        "country",
        log_return(F.col("close_price"), ticker_day_window()).alias("gap_return"),
    )
    intervals = materialize(intervals.filter(F.col("country").isNotNull()))

    # Include previous dates too: if a ticker changed country, the new market may have been closed on that date.
    bounds = [
        record(day=F.col("trade_date"), is_open=F.lit(1)),
        record(day=F.col("previous_date"), is_open=F.lit(0)),
    ]
    dates = (
        intervals.select("country", explode_records(bounds))
        .groupBy("country", "day")
        .agg(F.max("is_open").alias("is_open"))
    )
    cumulative_open_days = (
        F.sum("is_open").over(Window.partitionBy("country").orderBy("day")).cast("int")
    )
    calendar = Lookup(
        dates.select("country", "day", cumulative_open_days.alias("open_days")),
        "country",
        "day",
    )

    def with_open_days(df: DataFrame, date_col: str) -> DataFrame:
        return calendar.join(df.withColumn("day", F.col(date_col))).withColumnRenamed(
            "open_days", f"open_by_{date_col}"
        )

    return (
        intervals.filter(F.datediff("trade_date", "previous_date") > 1)
        .transform(with_open_days, "trade_date")
        .transform(with_open_days, "previous_date")
        .withColumn(
            "missed_days",
            F.col("open_by_trade_date") - F.col("open_by_previous_date") - 1,
        )
        .filter(F.col("missed_days") > 0)
        .select(
            "ticker",
            "trade_date",
            "previous_date",
            "country",
            "missed_days",
            "gap_return",
        )
    )
