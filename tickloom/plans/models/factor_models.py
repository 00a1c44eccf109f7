"""Three-factor regressions. All jobs take monthly excess returns joined with their factors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import month_number
from tickloom.operators.least_squares import least_squares, coefficient_columns
from tickloom.operators.sizing import spread
from tickloom.plans.market.excess import FACTORS
from tickloom.scratch import materialize

BETAS = ["beta_mkt", "beta_smb", "beta_hml"]


def factor_loadings(monthly_returns: DataFrame, min_months: int = 24) -> DataFrame:
    """Estimate each ticker's monthly alpha and its loadings on the market, size and value factors."""
    complete_rows = monthly_returns.dropna(subset=["excess_return", *FACTORS])
    degrees_of_freedom = F.col("row_count") - len(FACTORS) - 1
    return least_squares(
        complete_rows, "ticker", "excess_return", FACTORS, min_months
    ).select(
        "ticker",
        F.col("row_count").cast("int").alias("month_count"),
        *coefficient_columns("alpha", *BETAS),
        "r_squared",
        F.sqrt(F.try_divide("squared_error", degrees_of_freedom)).alias(
            "residual_stddev"
        ),
    )


def rolling_beta(
    monthly_returns: DataFrame, window_months: int = 36, min_months: int = 12
) -> DataFrame:
    """Estimate each ticker's market alpha and beta over a trailing window of calendar months.

    Both are null if the market return is constant within the window.
    """
    window = (
        Window.partitionBy("ticker")
        .orderBy(month_number(F.col("month_start")))
        .rangeBetween(1 - window_months, 0)
    )
    fitted = monthly_returns.dropna(subset=["excess_return", "mkt_rf"]).select(
        "ticker",
        "month_start",
        F.count("*").over(window).cast("int").alias("month_count"),
        F.regr_intercept("excess_return", "mkt_rf").over(window).alias("alpha"),
        F.regr_slope("excess_return", "mkt_rf").over(window).alias("beta"),
    )
    return fitted.filter(F.col("month_count") >= min_months)


def factor_premia(monthly_returns: DataFrame, min_tickers: int = 5) -> DataFrame:
    """Estimate monthly factor premia using the second-pass cross-sectional regression of Fama and MacBeth (1973)."""
    monthly_returns = materialize(monthly_returns.dropna(subset=["excess_return"]))
    loadings = factor_loadings(monthly_returns).select("ticker", *BETAS).dropna()
    with_betas = spread(monthly_returns, monthly_returns.count(), "ticker").join(
        loadings.hint("shuffle_hash"), "ticker"
    )
    return least_squares(
        with_betas, "month_start", "excess_return", BETAS, min_tickers
    ).select(
        "month_start",
        F.col("row_count").alias("ticker_count"),
        *coefficient_columns("intercept", "premium_mkt", "premium_smb", "premium_hml"),
    )
