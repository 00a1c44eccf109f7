"""Reference OLS implementation in exact rational arithmetic. Slow, but needs no rounding or numerical tolerances."""

from collections.abc import Sequence
from fractions import Fraction
from operator import mul
from typing import NamedTuple


class RegressionFit(NamedTuple):
    coefficients: list[float]
    squared_error: float
    r_squared: float


def _scale_to_integers(values: Sequence[float]) -> tuple[list[int], int]:
    """Return the values as integer numerators, along with their common power-of-two denominator."""
    ratios = [value.as_integer_ratio() for value in values]
    scale = max(denominator for _, denominator in ratios)
    return [
        numerator * (scale // denominator) for numerator, denominator in ratios
    ], scale


def fit_exact_ols(rows: Sequence[Sequence[float]]) -> RegressionFit | None:
    """Regress the last column on the others plus an intercept. Return None for a constant target or singular system."""
    columns = [_scale_to_integers(column) for column in ([1] * len(rows), *zip(*rows))]
    gram_matrix = [
        [
            Fraction(sum(map(mul, left, right)), left_scale * right_scale)
            for right, right_scale in columns
        ]
        for left, left_scale in columns
    ]
    total_sum_squares = gram_matrix[-1][-1] - gram_matrix[0][-1] ** 2 / len(rows)
    for pivot in range(len(columns) - 1):
        if total_sum_squares == 0 or gram_matrix[pivot][pivot] == 0:
            return None
        pivot_row = [value / gram_matrix[pivot][pivot] for value in gram_matrix[pivot]]
        gram_matrix = [
            [value - row[pivot] * entry for value, entry in zip(row, pivot_row)]
            for row in gram_matrix
        ]
        gram_matrix[pivot] = pivot_row
    *coefficients, squared_error = (row[-1] for row in gram_matrix)
    return RegressionFit(
        list(map(float, coefficients)),
        float(squared_error),
        float(1 - squared_error / total_sum_squares),
    )
