"""Entry points for the daily and monthly market jobs. Each reads its input tables from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.market import (
    backtest,
    bars,
    calendar,
    cross_section,
    excess,
    peers,
    timeseries,
)
from tickloom.scratch import create_scratch_folder
from tickloom.sources.tables import load_table, load_tables


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one bar per ticker and trading day from a panel containing intraday, invalid and duplicate bars."""
    return bars.daily_bars(load_table(spark, data_dir, "price_bars")).drop("bar_epoch")


def multi_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns, lagged volumes and volume changes at daily, weekly and monthly horizons."""
    return timeseries.horizon_features(daily_bars(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-month volatility and average volume per ticker and trading day."""
    return timeseries.rolling_volatility(daily_bars(spark, data_dir))


def volume_spike_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days of unusually high volume, with the returns before and after each spike."""
    return timeseries.volume_spikes(daily_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    return timeseries.max_drawdowns(daily_bars(spark, data_dir))


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a ticker has no bars on days its market was open."""
    return timeseries.trading_gaps(daily_bars(spark, data_dir))


def volume_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forward return of each daily quintile of tickers, ranked by volume change."""
    return cross_section.volume_quintile_returns(daily_bars(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest price moves per country and day, which typically indicate news or bad price data."""
    return cross_section.top_movers(daily_bars(spark, data_dir))


def country_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted daily return and index for each country."""
    return cross_section.country_index(daily_bars(spark, data_dir))


def monthly_excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's monthly return in excess of the risk-free rate, joined with that month's factors."""
    return excess.monthly_excess_returns(
        *load_tables(spark, data_dir, "price_bars", "factor_months")
    )


def daily_excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily forward return in excess of the 30-day zero rate as of that day."""
    return excess.daily_excess_returns(
        *load_tables(spark, data_dir, "price_bars", "curve_files", "curve_knots")
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's top three peers on the same exchange by daily return correlation."""
    return peers.correlated_peers(load_table(spark, data_dir, "price_bars"))


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top five market-wide peers per ticker and year by monthly return correlation."""
    return peers.find_similar_tickers(load_table(spark, data_dir, "price_bars"))


def calendar_aligned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a panel aligned to each ticker's market trading calendar, forward-filling the close on missing days."""
    return calendar.store_aligned_panel(
        daily_bars(spark, data_dir), create_scratch_folder(spark, "aligned-panel")
    )


def volume_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long-short strategy on volume growth, reporting each country's returns net of costs."""
    return backtest.backtest_volume_signal(
        daily_bars(spark, data_dir), create_scratch_folder(spark, "positions")
    )
