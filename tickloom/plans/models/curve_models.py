"""Nelson-Siegel fitting and principal component analysis (PCA) of zero-rate curves."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import percent_to_fraction
from tickloom.operators.grouping import page_number
from tickloom.operators.least_squares import (
    RANK_TOLERANCE,
    factors_to_matrices,
    merge_factors,
    compute_partial_factors,
)
from tickloom.plans.curves.history import STANDARD_MATURITIES
from tickloom.plans.curves.quality import validate_knots, validate_curves
from tickloom.session import use_small_batches

DECAY_DAYS = (30, 50, 75, 100, 150, *range(200, 3700, 100))

_FACTOR_SHAPE = (len(DECAY_DAYS), 4, 4)
_CURVES_PER_BATCH = 256
_NELSON_SIEGEL_FIELDS = ["level_term", "slope_term", "hump_term", "decay_days", "rmse"]


def principal_components(
    rates: DataFrame,
    maturities: Sequence[int] = STANDARD_MATURITIES[:-1],
    num_components: int = 3,
) -> DataFrame:
    """Compute the leading principal components of ``rate_change`` in a constant-maturity table, pooling all curve sets.

    An observation is a curve set and date with a rate change at all ``maturities``. The ten-year maturity is
    excluded by default because many curves end just short of it. Each component is oriented so that its largest
    absolute loading is positive. The result is empty if there are too few observations or the variance is zero.
    """
    columns = list(map(str, maturities))
    observations = (
        rates.groupBy("curve_set", "curve_date")
        .pivot("maturity_days", list(maturities))
        .max("rate_change")
    )
    complete_rows = observations.dropna().withColumn("pool", F.lit(1))
    shape = (len(columns) + 1,) * 2
    pooled_factor = merge_factors(
        compute_partial_factors(complete_rows, "pool", columns), "pool", shape
    )

    def compute_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (factor,) = factors_to_matrices(batch["factor"], shape)
            # Dropping the intercept row and column leaves the factor of the centred changes, whose right singular
            # vectors are the principal components.
            _, singular_values, vectors = np.linalg.svd(factor[1:, 1:])
            if singular_values[0] <= RANK_TOLERANCE * np.linalg.norm(factor[:, 1:]):
                continue
            variance_ratios = singular_values**2 / (singular_values**2).sum()
            for i, vector in enumerate(vectors[:num_components]):
                yield pa.record_batch(
                    {
                        "component_no": np.full(len(columns), i + 1, np.int32),
                        "maturity_days": np.array(maturities, np.int32),
                        "observation_count": pa.repeat(
                            batch["row_count"][0], len(columns)
                        ),
                        "variance_share": np.full(len(columns), variance_ratios[i]),
                        "loading": vector * np.sign(vector[np.abs(vector).argmax()]),
                    }
                )

    schema = "component_no int, maturity_days int, observation_count bigint, variance_share double, loading double"
    return pooled_factor.filter(F.col("row_count") > num_components).mapInArrow(
        compute_components, schema
    )


def fit_nelson_siegel(knots: DataFrame, min_knots: int = 5) -> DataFrame:
    """Fit the Nelson-Siegel (1987) level, slope, hump and decay to each usable curve, with rates as fractions.

    Only valid knots with a positive tenor are used. The model is linear for a fixed decay, so every value in
    ``DECAY_DAYS`` is fitted in a single pass and the fit with the lowest ``rmse`` is returned.
    """
    use_small_batches(knots.sparkSession)
    points = (
        validate_knots(knots)
        .filter(F.col("sound") & (F.col("tenor_days") > 0))
        .withColumn("rate", percent_to_fraction(F.col("rate")))
        .repartition("curve_id", page_number(F.col("tenor_days")))
        .sortWithinPartitions("curve_id")
    )
    partial_factors = compute_partial_factors(
        points, "curve_id", ["tenor_days", "rate"], _build_design_matrices
    )
    curve_factors = merge_factors(partial_factors, "curve_id", _FACTOR_SHAPE)
    solve_udf = F.arrow_udf(
        _solve_in_batches, ", ".join(f"{name} double" for name in _NELSON_SIEGEL_FIELDS)
    )
    return (
        curve_factors.filter(F.col("row_count") >= min_knots)
        .withColumn("shape", solve_udf("factor"))
        .select("curve_id", F.col("row_count").alias("knot_count"), "shape.*")
        .join(validate_curves(knots).filter("usable"), "curve_id", "left_semi")
    )


def _build_design_matrices(points: np.ndarray) -> np.ndarray:
    """Build one design matrix per decay, with a row per knot and columns for level, slope, hump and observed rate."""
    tenors, rates = points.T
    scaled_tenors = tenors / np.array(DECAY_DAYS)[:, None]
    slope = -np.expm1(-scaled_tenors) / scaled_tenors
    return np.stack(
        np.broadcast_arrays(1.0, slope, slope - np.exp(-scaled_tenors), rates), axis=-1
    )


def _solve_in_batches(factors: pa.Array) -> pa.Array:
    """Solve curves in small batches, because the solver needs several times the memory of its input factors."""
    offsets = range(0, len(factors), _CURVES_PER_BATCH)
    return pa.concat_arrays(
        [
            _solve_nelson_siegel(factors.slice(offset, _CURVES_PER_BATCH))
            for offset in offsets
        ]
    )


def _solve_nelson_siegel(factors: pa.Array) -> pa.Array:
    matrices = factors_to_matrices(factors, _FACTOR_SHAPE)
    design = matrices[..., :3]
    rates = matrices[..., 3:]
    coefficients = np.linalg.pinv(design, RANK_TOLERANCE) @ rates
    # The intercept column has norm sqrt(n), so dividing by it converts the residual norm to an RMSE.
    rmse = np.linalg.norm(design @ coefficients - rates, axis=(-2, -1)) / np.abs(
        matrices[..., 0, 0]
    )
    best = np.arange(len(matrices)), rmse.argmin(axis=1)
    decays = np.array(DECAY_DAYS, float)[best[1]]
    return pa.StructArray.from_arrays(
        [*coefficients[best][..., 0].T, decays, rmse[best]], _NELSON_SIEGEL_FIELDS
    )
