from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    expected_result,
    create_df,
    midnight_bar_time,
    table_to_rows,
)
from tickloom.plans.market import queries
from tickloom.plans.market.peers import correlated_peers, find_similar_tickers
from tickloom.sources.tables import load_table


def test_exact_peers_are_independent_of_block_size(spark, data_root, monkeypatch):
    monkeypatch.setattr("tickloom.plans.market.peers._DATES_AT_ONCE", 500)
    data_dir = str(data_root / "sf0.01")
    peers_df = correlated_peers(load_table(spark, data_dir, "price_bars"), block_size=2)
    assert_tables_equal(peers_df, expected_result("correlated_peers", data_dir))


def test_excludes_peers_with_constant_returns_on_overlapping_days(spark):
    periodic_closes = [10.0 + day % 3 for day in range(25)]
    closes = {
        "wavy": periodic_closes,
        "twin": periodic_closes,
        "tripling": [3.0**day for day in range(25)] + periodic_closes,
        "short": periodic_closes[:20],
    }
    bars = [
        (
            0,
            midnight_bar_time(date(2001, 1, 1) + timedelta(day)),
            close,
            1,
            ticker,
            "usa",
        )
        for ticker in closes
        for day, close in enumerate(closes[ticker])
    ]
    peers_df = correlated_peers(
        create_df(spark, "price_bars", bars).selectExpr("*", "1 AS exchange_code")
    )
    assert_rows_equal(
        peers_df, [("wavy", 1, "twin", 24, 1.0), ("twin", 1, "wavy", 24, 1.0)]
    )


def test_near_constant_returns_do_not_trigger_correlation_fallback(spark, monkeypatch):
    monkeypatch.setattr("tickloom.plans.market.peers._careful_correlations", None)
    returns = 0.01 + np.random.default_rng(1).normal(0, 1e-7, (12, 40))
    days = [midnight_bar_time(date(2001, 1, 1) + timedelta(day)) for day in range(40)]
    closes = np.exp(returns.cumsum(axis=1))
    bars = [
        (0, *bar, 1, str(i), "usa")
        for i, row in enumerate(closes)
        for bar in zip(days, row)
    ]
    peers_df = correlated_peers(
        create_df(spark, "price_bars", bars).selectExpr("*", "1 AS exchange_code"),
        count=1,
    )
    corr_matrix = np.corrcoef(returns[:, 1:]) - 2 * np.eye(12)
    expected = [
        (str(i), 1, str(row.argmax()), 39, float(row.max()))
        for i, row in enumerate(corr_matrix)
    ]
    assert_rows_equal(peers_df, expected, absolute=1e-7)


def _check_peers_and_get_recall(actual, returns):
    """Validate the count, order and correlations of each ticker's peers and return recall@5.

    A peer counts as a hit if its correlation is at least the ticker's true fifth highest.
    """
    peers = defaultdict(list)
    for ticker, year, _, peer, correlation in sorted(actual):
        peers[ticker, year].append((peer, correlation))
    hits = []
    for year in {year for _, year in returns}:
        tickers = [ticker for ticker, return_year in returns if return_year == year]
        corr_matrix = np.atleast_2d(
            np.corrcoef([returns[ticker, year] for ticker in tickers])
        )
        for ticker, row in zip(tickers, corr_matrix):
            exact_corrs = {
                other: value for other, value in zip(tickers, row) if other != ticker
            }
            top_corrs, actual_corrs = sorted(exact_corrs.values())[-5:], dict(
                peers.pop((ticker, year), [])
            )
            assert len(actual_corrs) == len(top_corrs)
            assert list(actual_corrs.values()) == sorted(
                actual_corrs.values(), reverse=True
            )
            assert actual_corrs == pytest.approx(
                {peer: exact_corrs[peer] for peer in actual_corrs}
            )
            hits += [value >= top_corrs[0] - 1e-9 for value in actual_corrs.values()]
    assert not peers
    return np.mean(hits)


def test_similar_tickers_are_exact_when_year_fits_in_one_block(spark, either_data):
    returns_by_ticker_year = defaultdict(list)
    for ticker, month, month_return, *_ in sorted(
        table_to_rows(expected_result("monthly_excess_returns", either_data))
    ):
        returns_by_ticker_year[ticker, month.year].append(month_return)
    returns = {
        key: values
        for key, values in returns_by_ticker_year.items()
        if len(values) == 12 and len(set(values)) > 1
    }
    assert (
        _check_peers_and_get_recall(
            table_to_rows(queries.approx_similar_tickers(spark, either_data)), returns
        )
        == 1
    )


def test_similar_tickers_have_high_recall_across_blocks_with_duplicate_series(spark):
    returns = np.random.default_rng(0).normal(0, 0.05, (3000, 12))
    returns[:1000] = returns[0]
    closes = np.cumprod(np.column_stack([np.ones(len(returns)), 1 + returns]), axis=1)
    months = [
        midnight_bar_time("2000-12-01"),
        *[midnight_bar_time(f"2001-{month:02d}-01") for month in range(1, 13)],
    ]
    bars = [
        (0, *month_end, 1, f"T{i}", "usa")
        for i, row in enumerate(closes)
        for month_end in zip(months, row)
    ]
    actual = table_to_rows(
        find_similar_tickers(create_df(spark, "price_bars", bars), block_size=64)
    )
    assert (
        _check_peers_and_get_recall(
            actual, {(f"T{i}", 2001): row for i, row in enumerate(returns)}
        )
        > 0.9
    )
