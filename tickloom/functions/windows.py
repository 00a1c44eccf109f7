"""Lag and lead features over an ordered window. Offsets count rows, not calendar days."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import log_ratio, relative_change


def lag_value(value: Column, window: WindowSpec, rows: int = 1) -> Column:
    """Return the value ``rows`` rows earlier, without filling nulls or changing its type."""
    return F.lag(value, rows).over(window)


def fill_forward(value: Column, window: WindowSpec, rows: int = 0) -> Column:
    """Return the last non-null value as of the current row, or as of ``rows`` rows earlier."""
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -rows)
    )


def log_return(close: Column, window: WindowSpec, rows: int = 1) -> Column:
    """Return ln(current close / close ``rows`` rows earlier)."""
    return log_ratio(close, lag_value(close, window, rows))


def forward_log_return(close: Column, window: WindowSpec, rows: int = 1) -> Column:
    """Return ln(close ``rows`` rows later / current close). This looks ahead: use it as a target, never a predictor."""
    return log_ratio(F.lead(close, rows).over(window), close)


def pct_change(
    value: Column, window: WindowSpec, rows: int = 1, fill: bool = False
) -> Column:
    """Return the fractional change from ``rows`` rows earlier. If ``fill`` is set, nulls are forward-filled first."""
    if fill:
        return relative_change(
            fill_forward(value, window), fill_forward(value, window, rows)
        )
    return relative_change(value, lag_value(value, window, rows))


def lagged_pct_change(value: Column, window: WindowSpec, fill: bool = False) -> Column:
    """Return the previous row's :func:`pct_change`."""
    lag_fn = fill_forward if fill else lag_value
    return relative_change(lag_fn(value, window, 1), lag_fn(value, window, 2))
