"""Compare each model with a naive reference implementation."""

import tracemalloc
from collections import defaultdict
from math import exp, isfinite, log, sqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.exact import fit_exact_ols
from tests.support import (
    assert_rows_equal,
    expected_result,
    create_df,
    midnight_bar_time,
    table_to_rows,
)
from tickloom.plans.models import curve_models, queries
from tickloom.plans.models.curve_models import principal_components
from tickloom.plans.models.styles import cluster_by_style
from tickloom.plans.models.volume import PREDICTORS, classify_direction, walk_forward
from tickloom.plans.prices.features import price_features
from tickloom.sources.store import StoredTable
from tickloom.sources.tables import load_table

VOLUME_MODEL_COLUMNS = [*PREDICTORS, "fwd_return"]
FACTOR_MODEL_COLUMNS = ["mkt_rf", "smb", "hml", "excess_return"]
LOADINGS_SCHEMA = "ticker string, beta_mkt double, beta_smb double, beta_hml double"


def _get_complete_rows(name, data_dir, columns):
    rows = expected_result(name, data_dir).to_pylist()
    return [
        row
        for row in rows
        if all(row[column] is not None and isfinite(row[column]) for column in columns)
    ]


def _group_rows(rows, key, columns):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append([row[column] for column in columns])
    return groups


def test_volume_regressions(spark, either_data):
    expected = []
    features = _get_complete_rows("price_features", either_data, VOLUME_MODEL_COLUMNS)
    for ticker, rows in _group_rows(features, "ticker", VOLUME_MODEL_COLUMNS).items():
        if len(rows) >= 30:
            fit = fit_exact_ols(rows)
            expected.append(
                (
                    ticker,
                    len(rows),
                    *([*fit.coefficients, fit.r_squared] if fit else [None] * 6),
                )
            )
    assert_rows_equal(
        queries.volume_return_regression(spark, either_data),
        expected,
        absolute=0,
        relative=1e-7,
    )


def test_walk_forward_trains_on_prior_years_excluding_year_end_rows(
    spark, either_data, tmp_path
):
    rows = _get_complete_rows(
        "price_features", either_data, [*VOLUME_MODEL_COLUMNS, "bar_epoch"]
    )
    rows.sort(key=lambda row: (row["date_text"], row["row_no"]))
    year_end_row_numbers = set(
        {(row["ticker"], row["date_text"][:4]): row["row_no"] for row in rows}.values()
    )
    expected, expected_report = [], []
    for year in {row["date_text"][:4] for row in rows}:
        train_rows = [
            row
            for row in rows
            if row["date_text"] < year and row["row_no"] not in year_end_row_numbers
        ]
        if len(train_rows) >= 30:
            coefficients = fit_exact_ols(
                [[row[name] for name in VOLUME_MODEL_COLUMNS] for row in train_rows]
            ).coefficients
            test_rows = [row for row in rows if row["date_text"].startswith(year)]
            forecasts = (
                np.array(
                    [[1, *[row[name] for name in PREDICTORS]] for row in test_rows]
                )
                @ coefficients
            )
            targets, fold_info = np.array([row["fwd_return"] for row in test_rows]), (
                int(year),
                len(train_rows),
            )
            expected += [
                (row["row_no"], row["ticker"], *fold_info, *pair)
                for row, *pair in zip(test_rows, targets, forecasts)
            ]
            expected_report.append(
                (
                    *fold_info,
                    coefficients,
                    len(test_rows),
                    np.mean((forecasts - targets) ** 2),
                    np.mean(targets**2),
                )
            )
    assert expected
    features_df = price_features(load_table(spark, either_data, "price_bars"))
    assert_rows_equal(
        walk_forward(features_df, str(tmp_path)), expected, absolute=1e-9, relative=1e-8
    )
    assert_rows_equal(
        StoredTable(spark, str(tmp_path)).read(), expected_report, relative=1e-7
    )


def test_walk_forward_forecasts_constant_return(spark, tmp_path):
    bars = [
        (
            i,
            midnight_bar_time(f"{2001 + i // 50}-01-01"),
            2.0**i,
            1 + i**2 % 17,
            "A",
            "usa",
        )
        for i in range(53)
    ]
    forecasts_df = walk_forward(
        price_features(create_df(spark, "price_bars", bars)), str(tmp_path)
    )
    assert_rows_equal(
        forecasts_df.select("row_no", "train_count", "forecast"),
        [(50, 47, log(2)), (51, 47, log(2))],
    )


def _roc_auc(scores, labels):
    score_diffs = (
        np.array(scores)[np.array(labels), None] - np.array(scores)[~np.array(labels)]
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def test_classifier_auc_is_comparable_to_best_feature_on_holdout(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    rows = _get_complete_rows(
        "price_features", data_dir, [*VOLUME_MODEL_COLUMNS, "bar_epoch"]
    )
    test_rows = [row for row in rows if row["date_text"] > "2005"]
    holdout = sorted(
        (row["row_no"], row["fwd_return"] > 0, row["change_vol"]) for row in test_rows
    )
    row_numbers, labels, volume_changes = zip(*holdout)
    features_df = price_features(load_table(spark, data_dir, "price_bars"))
    actual = sorted(table_to_rows(classify_direction(features_df, str(tmp_path))))
    assert [(row[0], row[2]) for row in actual] == list(zip(row_numbers, labels))

    scores = [row[3] for row in actual]
    auc = _roc_auc(scores, labels)
    assert auc >= _roc_auc(volume_changes, labels) - 0.03
    train_positive_rate = np.mean(
        [row["fwd_return"] > 0 for row in rows if row["date_text"] < "2005"]
    )
    assert np.mean(scores) == pytest.approx(train_positive_rate, abs=0.05)
    assert_rows_equal(
        StoredTable(spark, f"{tmp_path}/report").read(),
        [(auc, sum(labels), len(labels) - sum(labels))],
    )

    sign = F.when(F.col("date_text") > "2005", -1).otherwise(1)
    flipped_df = classify_direction(
        features_df.withColumn("fwd_return", sign * F.col("fwd_return")), str(tmp_path)
    )
    assert_rows_equal(
        flipped_df.select("row_no", "rise_probability"), zip(row_numbers, scores)
    )


@pytest.mark.parametrize(("first_year", "probability"), [(2005, 0.5), (2004, 1.0)])
def test_classifier_handles_empty_or_single_class_training_set(
    spark, tmp_path, first_year, probability
):
    bars = [
        (
            i,
            midnight_bar_time(f"{2005 if i > 5 else first_year}-01-01"),
            1.0 + i,
            9,
            "A",
            "usa",
        )
        for i in range(9)
    ]
    predictions_df = classify_direction(
        price_features(create_df(spark, "price_bars", bars)), str(tmp_path)
    )
    assert_rows_equal(
        predictions_df.select("rise_probability").distinct(), [(probability,)]
    )


def _fit_exact_loadings(data_dir):
    rows_by_ticker = _group_rows(
        _get_complete_rows("monthly_excess_returns", data_dir, FACTOR_MODEL_COLUMNS),
        "ticker",
        FACTOR_MODEL_COLUMNS,
    )
    return {
        ticker: (len(rows), fit_exact_ols(rows))
        for ticker, rows in rows_by_ticker.items()
        if len(rows) >= 24
    }


def test_factor_loadings(spark, either_data):
    expected = []
    for ticker, (count, fit) in _fit_exact_loadings(either_data).items():
        results = (
            [*fit.coefficients, fit.r_squared, sqrt(fit.squared_error / (count - 4))]
            if fit
            else [None] * 6
        )
        expected.append((ticker, count, *results))
    assert expected
    assert_rows_equal(queries.factor_loadings(spark, either_data), expected)


def test_factor_premia(spark, either_data):
    betas = {
        ticker: fit.coefficients[1:]
        for ticker, (_, fit) in _fit_exact_loadings(either_data).items()
        if fit
    }
    rows_by_month = defaultdict(list)
    for row in _get_complete_rows(
        "monthly_excess_returns", either_data, ["excess_return"]
    ):
        if row["ticker"] in betas:
            rows_by_month[row["month_start"]].append(
                [*betas[row["ticker"]], row["excess_return"]]
            )
    expected = [
        (month, len(rows), *fit_exact_ols(rows).coefficients)
        for month, rows in rows_by_month.items()
        if len(rows) >= 5
    ]
    assert expected
    assert_rows_equal(
        queries.factor_premia(spark, either_data), expected, absolute=1e-10
    )


def _assert_valid_clusters(rows):
    rows = sorted(rows, key=lambda row: (row[1], row[0]))
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] - 1 for row in rows])
    num_clusters = min(4, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row[5] for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.99
    quartiles = 4 * np.arange(len(rows)) // len(rows)
    baseline_sse = sum(
        ((points[quartiles == q] - points[quartiles == q].mean(axis=0)) ** 2).sum()
        for q in set(quartiles)
    )
    assert (assigned_distances**2).sum() <= baseline_sse + 1e-12


def test_ticker_clusters_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = table_to_rows(queries.ticker_clusters(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(_fit_exact_loadings(data_dir))
    _assert_valid_clusters(rows)
    assert_rows_equal(
        cluster_by_style(
            create_df(
                spark, LOADINGS_SCHEMA, [row[:4] for row in reversed(rows)]
            ).repartition(5)
        ),
        rows,
    )


@pytest.mark.parametrize(
    "betas", [[1.0], [1.0, 1.0, 2.0, 3.0], [0.0] * 40 + [1.0, 2.0, 3.0, 50.0]]
)
def test_no_empty_clusters_with_few_or_duplicate_points(spark, betas):
    loadings_df = create_df(
        spark,
        LOADINGS_SCHEMA,
        [(f"T{i}", beta, 0.0, 0.0) for i, beta in enumerate([*betas, None])],
    )
    rows = table_to_rows(cluster_by_style(loadings_df))
    assert len(rows) == len(betas)
    _assert_valid_clusters(rows)


def _reference_garch(returns, alpha, beta):
    variance = long_run_variance = np.mean(np.square(returns))
    loss = 0
    for value in returns:
        loss = loss + np.log(variance) + value**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return loss / len(returns), np.sqrt(variance)


def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(
    spark, either_data
):
    daily_rows = sorted(
        _get_complete_rows("daily_steps", either_data, ["log_return"]),
        key=lambda row: row["trade_date"],
    )
    returns = {
        ticker: np.ravel(rows)
        for ticker, rows in _group_rows(daily_rows, "ticker", ["log_return"]).items()
    }
    counts = {
        ticker: len(values)
        for ticker, values in returns.items()
        if len(values) >= 250 and values.any()
    }
    actual = table_to_rows(queries.volatility_forecast(spark, either_data))
    assert dict(row[:2] for row in actual) == counts != {}
    grid = (
        np.array([(alpha, beta) for alpha in range(20) for beta in range(20 - alpha)]).T
        * 0.05
    )
    for ticker, _, alpha, beta, loss, next_volatility in actual:
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        assert (loss, next_volatility) == pytest.approx(
            _reference_garch(returns[ticker], alpha, beta), rel=1e-9
        )
        assert loss <= _reference_garch(returns[ticker], *grid)[0].min() + 1e-9


def test_principal_components_match_covariance_eigenvectors(spark, either_data):
    rates = _get_complete_rows("constant_maturity_series", either_data, ["rate_change"])
    rates.sort(key=lambda row: row["maturity_days"])
    changes_by_curve = defaultdict(dict)
    for row in rates:
        if row["maturity_days"] < 3650:
            changes_by_curve[row["curve_id"]][row["maturity_days"]] = row["rate_change"]
    observations = [curve for curve in changes_by_curve.values() if len(curve) == 8]
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.cov([list(curve.values()) for curve in observations], rowvar=False)
    )
    expected = []
    for component in (1, 2, 3):
        eigenvector = eigenvectors[:, -component] * np.sign(
            max(eigenvectors[:, -component], key=abs)
        )
        explained_variance_ratio = eigenvalues[-component] / eigenvalues.sum()
        for maturity_days, loading in zip(observations[0], eigenvector):
            expected.append(
                (
                    component,
                    maturity_days,
                    len(observations),
                    explained_variance_ratio,
                    loading,
                )
            )
    assert_rows_equal(
        queries.curve_principal_components(spark, either_data), expected, absolute=1e-9
    )


@pytest.mark.parametrize("changes", [[], [0.1, 0.2, 0.4], [0.1] * 7])
def test_principal_components_are_empty_for_too_few_or_constant_changes(spark, changes):
    rows = [
        ("base", day, maturity, change)
        for day, change in enumerate(changes)
        for maturity in (1, 2, 3)
    ]
    rates_df = create_df(
        spark,
        "curve_set string, curve_date int, maturity_days int, rate_change double",
        rows,
    )
    assert_rows_equal(principal_components(rates_df, (1, 2, 3)), [])


def _nelson_siegel_basis(tenors, decay):
    slopes = [(1 - exp(-tenor / decay)) / (tenor / decay) for tenor in tenors]
    return np.array(
        [
            [1, slope, slope - exp(-tenor / decay)]
            for tenor, slope in zip(tenors, slopes)
        ]
    )


def test_nelson_siegel_fits_report_correct_rmse_and_are_no_worse_than_grid_search(
    spark, either_data
):
    knots = [
        knot
        for knot in expected_result("usable_knots", either_data).to_pylist()
        if knot["tenor_days"] > 0
    ]
    curves = _group_rows(knots, "curve_id", ["tenor_days", "rate"])
    actual = table_to_rows(queries.curve_shape_fit(spark, either_data))
    assert dict(row[:2] for row in actual) == {
        curve_id: len(rows) for curve_id, rows in curves.items() if len(rows) >= 5
    }
    for curve_id, count, *coefficients, decay, rmse in actual:
        tenors, rates = (np.array(curves[curve_id]) / [1, 100]).T
        assert 30 <= decay <= 3650
        assert rmse == pytest.approx(
            np.linalg.norm(_nelson_siegel_basis(tenors, decay) @ coefficients - rates)
            / sqrt(count)
        )
        for basis in (
            _nelson_siegel_basis(tenors, decay_days)
            for decay_days in range(100, 3700, 100)
        ):
            assert (
                rmse
                <= np.linalg.norm(basis @ np.linalg.lstsq(basis, rates)[0] - rates)
                / sqrt(count)
                + 1e-10
            )


def test_batched_curve_solver_uses_less_memory_than_its_input():
    knots = np.array(
        [(30, 0.01), (90, 0.012), (365, 0.02), (1000, 0.026), (3000, 0.03)]
    )
    r_factor = np.linalg.qr(
        curve_models._build_design_matrices(knots), mode="r"
    ).ravel()
    r_factors = pa.array([r_factor] * 3000)
    tracemalloc.start()
    try:
        fits = curve_models._solve_in_batches(r_factors)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        fits.to_pylist()
        == curve_models._solve_in_batches(r_factors[:1]).to_pylist() * 3000
    )
    assert peak_bytes < r_factors.nbytes / 2
