"""Tests that the rows per task stay bounded, even with very few shuffle partitions."""

import pytest

from tests.support import assert_rows_equal, assert_tables_equal, configured, shuffled
from tickloom.catalog import all_queries
from tickloom.plans.market.bars import daily_bars

NUM_BARS = 60_000
QUERIES = [
    "max_drawdown",
    "volatility_forecast",
    "daily_excess_returns",
    "volume_spike_returns",
    "multi_horizon_features",
    "rolling_volatility",
    "approx_similar_tickers",
    "feature_summary",
    "factor_loadings",
    "factor_premia",
    "monthly_excess_returns",
    "ticker_clusters",
    "calendar_aligned_panel",
    "rolling_market_beta",
]
INTRADAY_QUERIES = [
    "volatility_forecast",
    "daily_excess_returns",
    "volume_spike_returns",
    "multi_horizon_features",
    "rolling_volatility",
    "approx_similar_tickers",
    "factor_loadings",
    "factor_premia",
    "monthly_excess_returns",
    "ticker_clusters",
    "rolling_market_beta",
]
SMALL_TASK_SETTINGS = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tickloom.taskRows": str(NUM_BARS // 12),
    "spark.tickloom.minSliceRows": "640",
}


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("market")
    factor_exprs = [
        f"hash(id, '{name}') % 100 / 20 AS {name}"
        for name in ("mkt_rf", "smb", "hml", "rf")
    ]
    tables = {
        "price_bars": spark.range(NUM_BARS).selectExpr(
            "id AS row_no",
            "date_add(DATE '2001-01-01', int(id % 300) * 4) || ' 00:00:00-05:00' AS date_text",
            "50 + hash(id) % 10000 / 1000 AS close_price",
            "bigint(exp(pmod(hash(id), 9))) AS volume",
            "'T' || id DIV 300 AS ticker",
            "'usa' AS country",
        ),
        "factor_months": spark.range(48).selectExpr(
            "200101 + id DIV 12 * 100 + id % 12 AS month_code", *factor_exprs
        ),
        "curve_files": spark.range(1).selectExpr(
            "id AS curve_id", "'base/20010101.zero_rate.csv' AS file_path"
        ),
        "curve_knots": spark.range(2).selectExpr(
            "0L AS curve_id", "id * 90 AS tenor_days", "2D AS rate"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_task_size_is_bounded_and_results_are_unchanged(spark, market_dir, name):
    query = all_queries()[name]
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.tickloom.taskRows": str(NUM_BARS // 12),
    }
    with configured(spark, settings), shuffled(spark) as shuffle_stats:
        result = query(spark, market_dir).toArrow()
    assert len(result) > 0 and shuffle_stats.most < NUM_BARS / 4
    assert_tables_equal(result, query(spark, market_dir).toArrow())


def create_data_dir_with_bars(market_dir, data_dir, bars):
    bars.write.parquet(f"{data_dir}/price_bars.parquet")
    for name in ("factor_months", "curve_files", "curve_knots"):
        (data_dir / f"{name}.parquet").symlink_to(f"{market_dir}/{name}.parquet")
    return str(data_dir)


def assert_small_tasks(spark, data_dir, query_name):
    query = all_queries()[query_name]
    with configured(spark, SMALL_TASK_SETTINGS), shuffled(spark) as shuffle_stats:
        result = query(spark, data_dir).toArrow()
    assert len(result) > 0 and shuffle_stats.most < NUM_BARS / 4
    assert_tables_equal(result, query(spark, data_dir).toArrow())


@pytest.fixture(scope="module")
def intraday_dir(spark, market_dir, tmp_path_factory):
    """Intraday bars for eight tickers, each too large for one task, with local days that span midnight UTC."""
    bars = spark.range(NUM_BARS).selectExpr(
        "id AS row_no",
        "date_add(DATE '2001-01-01', int(id % 300) * 4) || printf(' %02d:00:00-05:00', id DIV 2400 % 24) AS date_text",
        "50 + hash(id) % 10000 / 1000 AS close_price",
        "bigint(exp(pmod(hash(id % 2400), 9))) AS volume",
        "'T' || id DIV 300 % 8 AS ticker",
        "'usa' AS country",
    )
    return create_data_dir_with_bars(
        market_dir, tmp_path_factory.mktemp("intraday"), bars
    )


@pytest.mark.parametrize("name", INTRADAY_QUERIES)
def test_task_size_is_bounded_for_oversized_tickers(spark, intraday_dir, name):
    assert_small_tasks(spark, intraday_dir, name)


def test_heavily_duplicated_bar_across_two_local_dates_is_deduplicated_without_skew(
    spark,
):
    timestamps = "'2001-01-02 01:00:00+00:00', '2001-01-01 20:00:00-05:00', '2001-01-01 09:00:00-05:00'"
    bars = spark.range(NUM_BARS).selectExpr(
        "id AS row_no",
        f"array({timestamps})[int(if(id = 0, 2, id % 2))] AS date_text",
        "double(id + 1) AS close_price",
        "10L AS volume",
        "'T' AS ticker",
        "'usa' AS country",
    )
    columns = [
        "string(trade_date)",
        "first_price",
        "close_price",
        "volume",
        "bar_count",
    ]
    with configured(spark, SMALL_TASK_SETTINGS), shuffled(spark) as shuffle_stats:
        result = daily_bars(bars).selectExpr(*columns).toArrow()
    assert shuffle_stats.most < NUM_BARS / 4
    assert_rows_equal(result, [("2001-01-01", 1.0, float(NUM_BARS), 20, 2)])


@pytest.fixture(scope="module")
def monthly_dir(spark, market_dir, tmp_path_factory):
    """Many tickers with one bar per month, so that monthly aggregation does not reduce the row count."""
    bars = spark.range(NUM_BARS).selectExpr(
        "id AS row_no",
        "add_months(DATE '2001-01-15', int(id % 30)) || ' 00:00:00-05:00' AS date_text",
        "50 + hash(id) % 10000 / 1000 AS close_price",
        "1L AS volume",
        "'T' || id DIV 30 AS ticker",
        "'usa' AS country",
    )
    return create_data_dir_with_bars(
        market_dir, tmp_path_factory.mktemp("monthly"), bars
    )


def test_task_size_is_bounded_when_ranking_similar_ticker_candidates(
    spark, monthly_dir
):
    assert_small_tasks(spark, monthly_dir, "approx_similar_tickers")


def test_task_size_is_bounded_when_joining_loadings_to_monthly_returns(
    spark, monthly_dir
):
    assert_small_tasks(spark, monthly_dir, "factor_premia")
