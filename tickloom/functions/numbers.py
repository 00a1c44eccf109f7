"""Arithmetic and number parsing that behave the same with and without Spark's ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinities. Spark orders NaN above infinity, so one comparison is enough."""
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def ieee_divide(dividend: Column, divisor: Column) -> Column:
    """Divide with IEEE 754 semantics: x/0 is a signed infinity and 0/0 is NaN, where Spark's operator would raise."""
    return F.when(divisor == 0, dividend * F.pow(divisor, -1.0)).otherwise(
        F.try_divide(dividend, divisor)
    )


def log_ratio(later: Column, earlier: Column, infinities: bool = False) -> Column:
    """Return ln(later / earlier), or null if undefined. A zero on one side yields null unless ``infinities`` is set."""
    if not infinities:
        return nan_to_null(F.log(F.try_divide(later, earlier)))
    ratio = ieee_divide(later, earlier)
    return F.when(ratio == 0, -math.inf).otherwise(nan_to_null(F.log(ratio)))


def relative_change(later: Column, earlier: Column, infinities: bool = False) -> Column:
    """Return later / earlier - 1 as a fraction. A change from zero yields null unless ``infinities`` is set."""
    divide = ieee_divide if infinities else F.try_divide
    return nan_to_null(divide(later, earlier) - 1)


def percent_to_fraction(percent: Column) -> Column:
    return percent.cast("double") / 100


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with an optional exponent. Padded values, ``Infinity``, ``1d`` and the like yield null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from digits with an optional sign. Any other input yields null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
