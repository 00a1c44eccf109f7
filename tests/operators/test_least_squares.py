import random

from tests.exact import fit_exact_ols
from tests.support import assert_rows_equal, create_df
from tickloom.operators.least_squares import least_squares


def test_fits_match_exact_ols_across_partitions(spark, large_data_plans, monkeypatch):
    monkeypatch.setattr("tickloom.operators.least_squares._MAX_OPEN_GROUPS", 3)
    rng = random.Random(4)
    samples = [(rng.random(), rng.random(), rng.random()) for _ in range(400)]
    groups = {
        "plain": samples,
        None: samples[:9],
        "outlier in both predictors": [*samples[:50], (3e7, 6e7, 0.5)],
        "perfect": [(a, b, 1 + 2 * a - b) for a, b, _ in samples],
        "collinear": [(a, 2 * a, y) for a, _, y in samples],
        "constant predictor": [(a, 0.1, y) for a, _, y in samples],
        "zero predictor": [(a, 0.0, y) for a, _, y in samples],
        "constant target": [(a, b, 0.3) for a, b, _ in samples],
        "too few rows": samples[:2],
    }
    keyed_rows = [(key, *row) for key in groups for row in groups[key]]
    df = create_df(spark, "key string, a double, b double, y double", keyed_rows)
    expected = [
        (key, len(rows), *(fit_exact_ols(rows) or [None] * 3))
        for key, rows in groups.items()
    ]
    assert_rows_equal(
        least_squares(df.repartition(7), "key", "y", ["a", "b"]),
        expected,
        relative=1e-6,
    )
