"""Excess returns over the risk-free rate: monthly from the factor table, daily from the zero-rate curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null, percent_to_fraction
from tickloom.functions.times import parse_year_month, parse_local_date
from tickloom.functions.windows import forward_log_return
from tickloom.operators.asof import asof_join
from tickloom.operators.lookup import Lookup
from tickloom.plans.curves.interpolation import CurveLookup
from tickloom.plans.curves.quality import latest_usable_curves, parse_curve_paths
from tickloom.plans.curves.valuation import DAYS_PER_YEAR
from tickloom.plans.market.bars import daily_bars, monthly_returns, ticker_day_window
from tickloom.scratch import materialize

FACTORS = ["mkt_rf", "smb", "hml"]


def monthly_excess_returns(bars: DataFrame, monthly_factors: DataFrame) -> DataFrame:
    """Compute each ticker's monthly return and excess return, joined with that month's factors as fractions."""
    factor_cols = [
        percent_to_fraction(finite_or_null(F.col(name))).alias(name)
        for name in [*FACTORS, "rf"]
    ]
    factors_df = monthly_factors.select(
        parse_year_month(F.col("month_code")).alias("month_start"), *factor_cols
    )
    # Safe to broadcast: there is one row per month, and yyyyMM allows fewer than 120,000 distinct months.
    factors_df = F.broadcast(factors_df.filter(F.col("month_start").isNotNull()))
    excess_return = (F.col("month_return") - F.col("rf")).alias("excess_return")
    joined_df = monthly_returns(bars).join(factors_df, "month_start", "left")
    return joined_df.select(
        "ticker", "month_start", "month_return", excess_return, *FACTORS, "rf"
    )


def daily_excess_returns(
    bars: DataFrame,
    curve_files: DataFrame,
    knots: DataFrame,
    curve_set: str = "base",
    maturity_days: int = 30,
) -> DataFrame:
    """Compute each daily bar's forward log return minus the risk-free interest over its holding period.

    The rate comes from the latest usable curve in ``curve_set`` as of the trade date. It is looked up once per date,
    regardless of how many tickers traded.
    """
    curve_files = parse_curve_paths(curve_files).filter(F.col("curve_set") == curve_set)
    knots = materialize(knots.join(curve_files, "curve_id", "left_semi"))
    curves_df = latest_usable_curves(curve_files, knots)
    rates_df = CurveLookup(knots).interpolate(
        curves_df.withColumn("maturity_days", F.lit(maturity_days)), "curve_date"
    )
    dates_df = bars.select(
        F.lit(curve_set).alias("curve_set"),
        parse_local_date(F.col("date_text")).alias("trade_date"),
    )
    rate_history_df = rates_df.select(
        "curve_set", "curve_date", "curve_id", "zero_rate"
    )
    rate_lookup = Lookup(
        asof_join(dates_df, rate_history_df, "curve_set", "trade_date", "curve_date"),
        "trade_date",
    )

    returns_df = daily_bars(bars).select(
        "ticker",
        "trade_date",
        forward_log_return(F.col("close_price"), ticker_day_window()).alias(
            "fwd_return"
        ),
        F.datediff(F.lead("trade_date").over(ticker_day_window()), "trade_date").alias(
            "held_days"
        ),
    )
    excess_return = (
        F.col("fwd_return") - F.col("zero_rate") * F.col("held_days") / DAYS_PER_YEAR
    )
    joined_df = rate_lookup.join(returns_df, "left", skewed_like=dates_df)
    return joined_df.select(
        *returns_df.columns,
        "curve_id",
        "zero_rate",
        excess_return.alias("excess_return")
    )
