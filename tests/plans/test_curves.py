from collections import defaultdict
from math import exp

import pytest

from tests.support import assert_rows_equal, expected_result, create_df
from tickloom.plans.curves import queries
from tickloom.plans.curves.interpolation import (
    CurveLookup,
    interpolate_requests,
    forward_rates,
)

# Curve 1 is the short end of a real curve, in percent, with one duplicate row. Curve 3 has two rates for one tenor.
KNOTS = [
    (1, 7, 0.136752),
    (1, 16, 0.149258),
    (1, 44, 0.217175),
    (1, 16, 0.149258),
    (2, 30, -1.0),
    (3, 5, 1.0),
    (3, 5, 2.0),
]


def test_interpolation_boundary_cases(spark, either_plan):
    # Inputs: curve ID, maturity. Expected: knots below, lower tenor, upper tenor, status, rate.
    cases = [
        (1, 6, 0, None, 7, "out_of_range", None),
        (1, 7, 0, None, 7, "ok", 0.00136752),
        (1, 16, 1, 7, 16, "ok", 0.00149258),
        (1, 30, 2, 16, 44, "ok", 0.001832165),
        (1, 44, 2, 16, 44, "ok", 0.00217175),
        (1, 45, 3, 44, None, "out_of_range", None),
        (1, None, None, None, None, "no_maturity", None),
        (2, 30, 0, None, 30, "ok", -0.01),
        (3, 5, None, None, None, "bad_curve", None),
        (4, 30, None, None, None, "unknown_curve", None),
        (None, 30, None, None, None, "unknown_curve", None),
    ]
    requests_df = create_df(
        spark, "rate_requests", [(i, *case[:2]) for i, case in enumerate(cases)]
    )
    result_df = CurveLookup(create_df(spark, "curve_knots", KNOTS)).interpolate(
        requests_df, "request_id"
    )
    columns = [
        "curve_id",
        "maturity_days",
        "knots_below",
        "lower_days",
        "upper_days",
        "status",
        "zero_rate",
    ]
    assert_rows_equal(result_df.select(*columns), cases)


def test_strict_interpolation_raises_on_out_of_range_request(spark):
    lookup = CurveLookup(create_df(spark, "curve_knots", KNOTS))
    with pytest.raises(Exception, match="request 8 has no answer: out_of_range"):
        interpolate_requests(
            create_df(spark, "rate_requests", [(7, 1, 30), (8, 1, 45)]),
            lookup,
            strict=True,
        ).collect()


def test_forward_rates_equal_zero_rate_on_flat_curve(spark):
    lookup = CurveLookup(create_df(spark, "curve_knots", [(1, 0, 3.0), (1, 400, 3.0)]))
    requests_df = create_df(spark, "rate_requests", [(1, 1, 100), (2, 1, 350)])
    assert_rows_equal(
        forward_rates(requests_df, lookup),
        [(1, 0.03, 0.03, 0.03), (2, 0.03, None, None)],
    )


def _solve_yield_by_bisection(flows):
    low, high = -1.0, 1.0
    for _ in range(60):
        mid = (low + high) / 2
        residual = sum(
            flow["amount"] * exp(-mid * flow["term"]) - flow["flow_value"]
            for flow in flows
        )
        low, high = (mid, high) if residual > 0 else (low, mid)
    return low


def test_flat_yields_match_bisection(spark, either_data):
    flows_by_deal = defaultdict(list)
    for flow in expected_result("valued_flows", either_data).to_pylist():
        flows_by_deal[flow["deal_id"]].append(flow)
    expected = []
    for deal_id, flows in flows_by_deal.items():
        solvable = all(
            flow["flow_value"] is not None and flow["amount"] > 0 and flow["term"] > 0
            for flow in flows
        )
        expected.append(
            (deal_id, solvable, _solve_yield_by_bisection(flows) if solvable else None)
        )
    assert {row[1] for row in expected} == {True, False}
    assert_rows_equal(
        queries.deal_flat_yields(spark, either_data), expected, absolute=1e-11
    )
