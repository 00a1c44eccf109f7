from datetime import date, timedelta
from unittest import mock

import pyarrow.parquet as pq

from tests.support import assert_tables_equal, expected_result, create_df, shuffled
from tickloom.plans.curves import queries, risk


def _date_from_offset(offset_days):
    return date(2001, 1, 1) + timedelta(offset_days)


def _write_tables(spark, data_dir, flows, curves):
    """Write the cash flow and curve tables as Parquet. ``curves`` holds (curve set, day offset, tenors) tuples."""
    files = [
        (i, f"{curve_set}/{_date_from_offset(day):%Y%m%d}.zero_rate.csv")
        for i, (curve_set, day, _) in enumerate(curves)
    ]
    knots = [
        (i, tenor, 2 + (i * i + tenor) % 17 / 50)
        for i, curve in enumerate(curves)
        for tenor in curve[2]
    ]
    tables = {
        "cash_flows": [(i, *flow) for i, flow in enumerate(flows)],
        "curve_files": files,
        "curve_knots": knots,
    }
    for name, rows in tables.items():
        pq.write_table(
            create_df(spark, name, rows).toArrow(), data_dir / f"{name}.parquet"
        )


def test_value_at_risk_does_not_shuffle_flow_scenario_pairs(
    spark, tmp_path, large_data_plans
):
    flows = [
        (i % 10, "base", _date_from_offset(300), 1 + i, 100.0) for i in range(1500)
    ]
    _write_tables(
        spark, tmp_path, flows, [("base", day, [1, 700, 2000]) for day in range(301)]
    )
    with shuffled(spark) as shuffle_metrics:
        actual = queries.deal_value_at_risk(spark, str(tmp_path)).toArrow()
    assert_tables_equal(actual, expected_result("deal_value_at_risk", tmp_path))
    assert shuffle_metrics.rows < len(flows) * 300 / 2


def test_value_at_risk_aggregates_across_curve_sets_dates_and_long_maturities(
    spark, tmp_path
):
    tenors = [[1, 4095, 4096, 30_000], [30, 20_000], [5000], [-5, 100, 9000, 13_000]]
    days = [-900, 0, 1, 2, 130, 364, 365, 366, 1200, 1201]
    curves = [
        (curve_set, day, tenors[(i + len(curve_set)) % 4])
        for curve_set in ("a", "bb")
        for i, day in enumerate(days)
    ]
    flows = [
        (deal_id, curve_set, _date_from_offset(day), maturity, 50.0 - 30 * deal_id)
        for deal_id in range(4)
        for curve_set in ("a", "bb", "absent")
        for day in (-901, 0, 364, 365, 366, 730, 1200, 1565, 1566)[deal_id:]
        for maturity in (-1, 1, 4095, 4096, 5000, 10_000, 20_000, 30_001)[deal_id:]
    ]
    _write_tables(
        spark, tmp_path, [*flows, (9, "absent", _date_from_offset(5), 10, 1.0)], curves
    )
    with mock.patch.object(risk, "_LOT_FLOWS", 3):
        actual_df = queries.deal_value_at_risk(spark, str(tmp_path))
    assert_tables_equal(actual_df, expected_result("deal_value_at_risk", tmp_path))
