"""Entry points for the model jobs. Inputs are read from ``data_dir``; models and reports go to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.curves.queries import constant_maturity_series
from tickloom.plans.market.queries import daily_bars, monthly_excess_returns
from tickloom.plans.models import (
    curve_models,
    factor_models,
    styles,
    volatility,
    volume,
)
from tickloom.plans.prices.features import price_features
from tickloom.scratch import create_scratch_folder
from tickloom.sources.tables import load_table


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_features(load_table(spark, data_dir, "price_bars"))


def volume_return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each ticker's forward return on the four volume features."""
    return volume.regress_by_ticker(_features(spark, data_dir))


def return_forecast_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each year's returns with a market-wide model trained only on earlier years."""
    return volume.walk_forward(
        _features(spark, data_dir), create_scratch_folder(spark, "forecast-report")
    )


def return_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier that predicts whether the forward return is positive, and score a holdout period."""
    return volume.classify_direction(
        _features(spark, data_dir), create_scratch_folder(spark, "direction-model")
    )


def factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's alpha and its loadings on the market, size and value factors."""
    return factor_models.factor_loadings(monthly_excess_returns(spark, data_dir))


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market beta per ticker and month over a trailing three-year window."""
    return factor_models.rolling_beta(monthly_excess_returns(spark, data_dir))


def factor_premia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly risk premium of each factor."""
    return factor_models.factor_premia(monthly_excess_returns(spark, data_dir))


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into four investment styles by their factor loadings."""
    return styles.cluster_by_style(factor_loadings(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast next-day volatility."""
    return volatility.forecast_volatility(daily_bars(spark, data_dir))


def curve_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of zero-rate changes between consecutive curve dates."""
    return curve_models.principal_components(constant_maturity_series(spark, data_dir))


def curve_shape_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Nelson-Siegel level, slope, hump and decay to each curve, and report the RMSE."""
    return curve_models.fit_nelson_siegel(load_table(spark, data_dir, "curve_knots"))
