"""Cross-sectional metrics per country and day. All functions take daily bars and exclude rows with a null country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import log_ratio
from tickloom.functions.windows import forward_log_return, lag_value, pct_change
from tickloom.operators.series import OrderedSeries, overall, so_far
from tickloom.plans.market.bars import ticker_day_window
from tickloom.scratch import materialize

_MARKET_DAY_KEY = ["country", "trade_date"]


def volume_quintile_returns(daily_df: DataFrame) -> DataFrame:
    """Bucket each day's tickers into quintiles by volume change, and average each quintile's forward log return."""
    volume = F.col("volume")
    signals_df = daily_df.select(
        *_MARKET_DAY_KEY,
        "ticker",
        F.try_divide(volume, lag_value(volume, ticker_day_window())).alias("signal"),
        forward_log_return(F.col("close_price"), ticker_day_window()).alias(
            "fwd_return"
        ),
    )
    signals_df = materialize(signals_df.dropna())
    series = OrderedSeries.measure(signals_df, _MARKET_DAY_KEY, ["signal", "ticker"])
    ranked_df = series.accumulate(
        signals_df, place=so_far("sum", F.lit(1)), size=overall("sum", F.lit(1))
    )
    quintile = F.expr("5 * (place - 1) DIV size + 1").cast("int").alias("quintile")
    return ranked_df.groupBy(*_MARKET_DAY_KEY, quintile).agg(
        F.count("*").alias("ticker_count"), F.avg("fwd_return").alias("mean_return")
    )


def top_movers(daily_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` largest price moves, up or down, ranked by the ratio of the higher to the lower close.

    Spark applies the rank limit in each task before the shuffle, so no task has to hold all rows of a skewed day.
    """
    close = F.col("close_price")
    previous_close = F.col("previous_close")
    moves_df = (
        daily_df.withColumn("previous_close", lag_value(close, ticker_day_window()))
        .filter(previous_close.isNotNull() & F.col("country").isNotNull())
        .withColumn(
            "size", F.greatest(close, previous_close) / F.least(close, previous_close)
        )
    )
    rank_window = Window.partitionBy(*_MARKET_DAY_KEY).orderBy(F.desc("size"), "ticker")
    ranked_df = moves_df.withColumn(
        "move_rank", F.row_number().over(rank_window)
    ).filter(F.col("move_rank") <= top_n)
    return ranked_df.select(
        *_MARKET_DAY_KEY,
        "move_rank",
        "ticker",
        log_ratio(close, previous_close).alias("log_return"),
    )


def country_index(daily_df: DataFrame, base_level: float = 100) -> DataFrame:
    """Compute each country's equal-weighted daily return and compound it into an index level."""
    returns_df = daily_df.select(
        *_MARKET_DAY_KEY,
        pct_change(F.col("close_price"), ticker_day_window()).alias("day_return"),
    ).dropna()
    market_df = returns_df.groupBy(*_MARKET_DAY_KEY).agg(
        F.count("*").alias("ticker_count"), F.avg("day_return").alias("mean_return")
    )
    cumulative_window = Window.partitionBy("country").orderBy("trade_date")
    return market_df.withColumn(
        "index_level",
        base_level * F.product(1 + F.col("mean_return")).over(cumulative_window),
    )
