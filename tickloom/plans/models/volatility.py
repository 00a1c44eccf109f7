"""Per-ticker GARCH(1,1) model of daily variance (Bollerslev, 1986), with variance targeting."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.windows import log_return
from tickloom.plans.market.bars import ticker_day_window

MAX_PERSISTENCE = 0.999

_COARSE_STEP = 0.05
_REFINEMENT_ROUNDS = 4


class _GarchFit(NamedTuple):
    shock_weight: float
    carry_weight: float
    loss: float
    next_volatility: float


def forecast_volatility(daily_bars: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit a GARCH(1,1) model to each ticker's daily log returns r, and forecast next-day volatility.

    Let v be the mean of r^2. The conditional variance h starts at v and is updated after each return to
    v * (1 - alpha - beta) + alpha * r^2 + beta * h. The ARCH coefficient alpha (``shock_weight``) and GARCH
    coefficient beta (``carry_weight``) minimise ``loss``, the mean of ln(h) + r^2 / h. The recursion requires
    collecting each ticker's returns into one array, whose size is bounded by the number of trading days.
    """
    returns = daily_bars.select(
        "ticker",
        "trade_date",
        log_return(F.col("close_price"), ticker_day_window()).alias("r"),
    ).dropna()
    series = returns.groupBy("ticker").agg(
        F.count("*").alias("return_count"),
        F.bool_or(F.col("r") != 0).alias("moves"),
        F.sort_array(F.collect_list(F.struct("trade_date", "r")))["r"].alias("returns"),
    )
    fit_udf = F.arrow_udf(
        _fit_garch_batch, ", ".join(f"{name} double" for name in _GarchFit._fields)
    )
    fitted = series.filter(
        F.col("moves") & (F.col("return_count") >= min_returns)
    ).withColumn("fit", fit_udf("returns"))
    return fitted.select("ticker", "return_count", "fit.*")


def _fit_garch_batch(series: pa.Array) -> pa.Array:
    fits = np.reshape(
        [_fit(returns.values.to_numpy()) for returns in series],
        (-1, len(_GarchFit._fields)),
    )
    return pa.StructArray.from_arrays(list(fits.T), _GarchFit._fields)


def _fit(returns: np.ndarray) -> _GarchFit:
    """Run a coarse grid search over all feasible (alpha, beta), then refine the grid around the best pair."""
    squared_returns = returns**2
    step = _COARSE_STEP
    alphas = betas = np.arange(0, 1, step)
    for _ in range(1 + _REFINEMENT_ROUNDS):
        fits = [
            _search_arch_coefficient(
                squared_returns, alphas[alphas + beta <= MAX_PERSISTENCE], beta
            )
            for beta in betas[betas + alphas[0] <= MAX_PERSISTENCE]
        ]
        best_fit = min(fits, key=lambda fit: fit.loss)
        step /= 2
        alphas, betas = (
            np.maximum(coefficient + step * np.arange(-2, 3), 0)
            for coefficient in best_fit[:2]
        )
    return best_fit


def _search_arch_coefficient(
    squared_returns: np.ndarray, alphas: np.ndarray, beta: float
) -> _GarchFit:
    """Return the lowest-loss fit among ``alphas`` for a fixed ``beta``.

    The variance is v + alpha * d, where d is the sum of past deviations r^2 - v, exponentially decayed by beta.
    Since d does not depend on alpha, it is computed once for all candidates.
    """
    long_run_variance = squared_returns.mean()
    variances = long_run_variance + alphas[:, None] * _decayed_sums(
        squared_returns - long_run_variance, beta
    )
    losses = (np.log(variances[:, :-1]) + squared_returns / variances[:, :-1]).mean(
        axis=1
    )
    best_index = losses.argmin()
    return _GarchFit(
        alphas[best_index], beta, losses[best_index], np.sqrt(variances[best_index, -1])
    )


def _decayed_sums(values: np.ndarray, decay: float) -> np.ndarray:
    """Compute s[0] = 0, s[t + 1] = values[t] + decay * s[t] with a prefix scan that doubles its stride each step."""
    sums = np.concatenate([[0.0], values])
    for bit in range(len(values).bit_length()):
        stride = 1 << bit
        sums[stride:] += decay**stride * sums[:-stride]
    return sums
