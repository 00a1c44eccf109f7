"""Recurrences over a series' full history, defined so that :func:`transform.grouped_transform` can run them in slices."""

import numpy as np
import pandas as pd

from tickloom.operators.transform import Recurrence

_INT64 = np.iinfo(np.int64)


def exponential_smoothing(weight: float) -> Recurrence:
    """Build the recurrence ``level = weight * value + (1 - weight) * level``.

    The level starts at the first finite value, and non-finite values are skipped. The update is affine,
    so a slice of values can be summarised as a decay factor on the incoming level plus an offset.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie between 0 and 1, not {weight}")

    def resume(level: float | None, values: pd.Series) -> np.ndarray:
        inputs = np.append(
            np.nan if level is None else level, values.to_numpy(float, na_value=np.nan)
        )
        inputs[~np.isfinite(inputs)] = np.nan
        return (
            pd.Series(inputs)
            .ewm(alpha=weight, adjust=False, ignore_na=True)
            .mean()
            .to_numpy()[1:]
        )

    def summarise(values: pd.Series) -> tuple[int, float, float]:
        return (
            int(np.isfinite(values).sum()),
            resume(0.0, values)[-1],
            resume(None, values)[-1],
        )

    def advance(level: float | None, summary: tuple[int, float, float]) -> float | None:
        steps, offset, unseeded_level = summary
        if not steps:
            return level
        # Apply the decay in two steps: the full factor may underflow even though a very large level still contributes.
        sqrt_decay = (1 - weight) ** (steps / 2)
        return (
            unseeded_level
            if level is None
            else level * sqrt_decay * sqrt_decay + offset
        )

    return Recurrence(resume, summarise, advance)


def _resume_running_sum(total: int | None, values: pd.Series) -> np.ndarray:
    sums = values.fillna(0).to_numpy(np.int64).astype(object).cumsum() + (total or 0)
    has_started = values.notna().cummax().to_numpy() | (total is not None)
    return np.where(
        has_started & (sums >= _INT64.min) & (sums <= _INT64.max), sums, None
    )


# Cumulative integer sum in arbitrary precision. Null before the first non-null value and wherever it overflows int64.
RUNNING_SUM = Recurrence(
    resume=_resume_running_sum,
    summarise=lambda values: sum(values.dropna().tolist()) if values.count() else None,
    advance=lambda total, slice_sum: (
        total if slice_sum is None else (total or 0) + slice_sum
    ),
)
