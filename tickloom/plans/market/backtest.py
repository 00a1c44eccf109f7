"""Backtest the volume signal: long the tickers with the highest volume growth, and short those with the lowest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.records import explode_records, record
from tickloom.functions.windows import lag_value
from tickloom.operators.asof import asof_join
from tickloom.operators.lookup import Lookup
from tickloom.operators.series import OrderedSeries, overall, so_far
from tickloom.plans.market.bars import ticker_day_window
from tickloom.plans.market.calendar import open_days
from tickloom.scratch import materialize
from tickloom.sources.store import StoredTable

_MARKET_DAY_KEY = ["country", "trade_date"]


def volume_positions(daily_df: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Return the non-zero weights per country and day: 1/k for the top k tickers and -1/k for the bottom k.

    k (``side_count``) is the number of tickers with a non-null signal divided by ``num_quantiles``, rounded down.
    """
    volume = F.col("volume")
    signal = F.try_divide(volume, lag_value(volume, ticker_day_window())).alias(
        "signal"
    )
    signals_df = materialize(
        daily_df.select(*_MARKET_DAY_KEY, "ticker", "close_price", signal).dropna()
    )
    series = OrderedSeries.measure(signals_df, _MARKET_DAY_KEY, ["signal", "ticker"])
    ranked_df = series.accumulate(
        signals_df, place=so_far("sum", F.lit(1)), size=overall("sum", F.lit(1))
    )
    rank = F.col("place")
    side_count = F.floor(F.col("size") / num_quantiles)
    side = F.when(rank <= side_count, -1).when(rank > F.col("size") - side_count, 1)
    position_cols = [
        side_count.alias("side_count"),
        F.try_divide(side, side_count).alias("weight"),
    ]
    return ranked_df.filter(side.isNotNull()).select(
        *_MARKET_DAY_KEY, "ticker", "close_price", *position_cols
    )


def backtest_volume_signal(
    daily_df: DataFrame, positions_path: str, cost_rate: float = 0.001
) -> DataFrame:
    """Write :func:`volume_positions` to ``positions_path`` and return each country's daily turnover and returns.

    A position is held until its country's next trading day and valued at the ticker's latest close as of that day.
    ``cost_rate`` is the transaction cost per unit of turnover. No metric uses future data (no look-ahead bias).
    """
    daily_df = materialize(
        daily_df.select("ticker", *_MARKET_DAY_KEY, "close_price", "volume")
    )
    positions_df = StoredTable(daily_df.sparkSession, positions_path).replace(
        volume_positions(daily_df)
    )
    date_window = Window.partitionBy("country").orderBy("trade_date")
    calendar = Lookup(
        open_days(daily_df).withColumn(
            "exit_date", F.lead("trade_date").over(date_window)
        ),
        *_MARKET_DAY_KEY,
    )

    holdings_df = calendar.join(positions_df)
    closes_df = daily_df.select(
        "ticker",
        F.col("trade_date").alias("close_date"),
        F.col("close_price").alias("exit_price"),
    )
    priced_df = holdings_df.join(
        asof_join(holdings_df, closes_df, "ticker", "exit_date", "close_date"),
        ["ticker", "exit_date"],
        "left",
    )
    weight = F.col("weight")
    weighted_return = F.col("weight") * (F.col("exit_price") / F.col("close_price") - 1)
    trades = [
        record(
            trade_date=F.col("trade_date"),
            side_count=F.col("side_count"),
            change=weight,
            gain=F.lit(0.0),
        ),
        record(
            trade_date=F.col("exit_date"),
            side_count=F.lit(0),
            change=-weight,
            gain=weighted_return,
        ),
    ]
    agg_exprs = [F.max("side_count").alias("side_count"), F.sum("gain").alias("gain")]
    net_trades = priced_df.select("country", "ticker", explode_records(trades)).groupBy(
        *_MARKET_DAY_KEY, "ticker"
    )
    net_trades = net_trades.agg(*agg_exprs, F.abs(F.sum("change")).alias("turnover"))
    daily_totals_df = net_trades.groupBy(*_MARKET_DAY_KEY).agg(
        *agg_exprs, F.sum("turnover").alias("turnover")
    )

    net_return = F.col("gain") - cost_rate * F.col("turnover")
    return (
        calendar.table.join(daily_totals_df, _MARKET_DAY_KEY, "left")
        .fillna(0)
        .select(
            *_MARKET_DAY_KEY,
            "side_count",
            "turnover",
            F.col("gain").alias("gross_return"),
            net_return.alias("net_return"),
            F.sum(net_return).over(date_window).alias("total_return"),
        )
    )
