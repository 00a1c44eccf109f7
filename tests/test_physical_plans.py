"""Physical plan tests covering shuffles, scans and Python execution outside the JVM."""

import re
from unittest import mock

import pytest

from tests.support import assert_tables_equal, configured, expected_result, rows_scanned
from tickloom.catalog import all_queries
from tickloom.plans.curves import interpolation
from tickloom.plans.prices.features import price_features
from tickloom.settings import MAX_BROADCAST_KNOTS, MIN_SLICE_ROWS
from tickloom.sources.tables import load_table


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        all_queries()[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_bar_times", 0),
        ("exchange_lists_grouped", 0),
        ("feature_series", 1),
        ("feature_summary", 1),
        ("multi_horizon_features", 1),
        ("max_drawdown", 1),
        ("rolling_market_beta", 1),
        ("top_movers", 2),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_ticker_and_start_date_filters_are_pushed_down(plan_of):
    plan = plan_of("ticker_feature_series")
    assert (
        "EqualTo(ticker,QUVORZ)" in plan
        and "GreaterThanOrEqual(date_text,2000-01-01" in plan
    )
    assert "remark" not in plan


def test_country_and_period_filters_prune_partitions(plan_of):
    assert re.search(
        r"PartitionFilters: .*country_folder#\d+ = usa.*year_folder",
        plan_of("parquet_country_period"),
    )


def test_top_movers_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_movers")


def test_price_features_on_skewed_data_scan_input_three_times(spark, tmp_path):
    value_exprs = (
        "1D AS close_price",
        "5L AS volume",
        "'usa' AS country",
        "'T' || if(id % 3 = 0, 0, id % 999) AS ticker",
    )
    bars_df = spark.range(200_000).selectExpr(
        "id AS row_no", "'2001 ' || id AS date_text", *value_exprs
    )
    bars_df.write.parquet(f"{tmp_path}/bars")
    with configured(spark, {MIN_SLICE_ROWS.key: "10000"}), rows_scanned(
        spark
    ) as scan_metrics:
        assert (
            len(price_features(spark.read.parquet(f"{tmp_path}/bars")).toArrow())
            == 200_000
        )
    assert round(scan_metrics.rows / 200_000) == 3


def test_forward_rates_sort_requests_once(spark, awkward_dir, large_data_plans):
    with mock.patch.object(
        interpolation, "nearest_marks", wraps=interpolation.nearest_marks
    ) as lookup_spy:
        rates_df = all_queries()["curve_forward_rates"](spark, awkward_dir)
    assert lookup_spy.call_count == 1
    assert_tables_equal(rates_df, expected_result("curve_forward_rates", awkward_dir))


def test_only_requested_curves_count_towards_broadcast_threshold(spark, data_root):
    knots_df = load_table(spark, str(data_root / "sf0.01"), "curve_knots")
    with configured(spark, {MAX_BROADCAST_KNOTS.key: str(knots_df.count() - 1)}):
        assert not interpolation.CurveLookup(knots_df).is_broadcast
        assert interpolation.CurveLookup(
            knots_df, wanted=knots_df.limit(1)
        ).is_broadcast
