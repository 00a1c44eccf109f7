"""Discount cash flows using the curves available as of their valuation dates."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null
from tickloom.functions.records import explode_records, record
from tickloom.operators.asof import asof_join
from tickloom.operators.lookup import Lookup
from tickloom.plans.curves.interpolation import CurveLookup, days_from_lower_knot
from tickloom.plans.curves.quality import latest_usable_curves
from tickloom.sources.tables import TABLES

DAYS_PER_YEAR = 365
BASIS_POINT = 0.0001

_YIELD_TOLERANCE = 1e-12


def attach_zero_rates(
    flows: DataFrame, files: DataFrame, knots: DataFrame
) -> DataFrame:
    """Join each distinct flow to the latest usable curve of its set as of ``value_date``, and interpolate its rate.

    The curve is resolved once per set and date, regardless of how many flows share them. A later curve is never
    used, and there is no fallback to an older curve when the maturity is out of range.
    """
    flows = flows.select(*TABLES["cash_flows"])
    effective_curves = asof_join(
        flows,
        latest_usable_curves(files, knots),
        "curve_set",
        "value_date",
        "curve_date",
    )
    curves = Lookup(effective_curves, "curve_set", "value_date")
    with_curve = curves.join(flows.distinct(), "left", skewed_like=flows)
    return CurveLookup(knots, wanted=curves.table).interpolate(with_curve, "flow_id")


def valued_flows(flows: DataFrame, files: DataFrame, knots: DataFrame) -> DataFrame:
    """Return the output of :func:`attach_zero_rates` with each flow's continuously discounted ``value``.

    The value is null if the rate is missing or the amount is not finite.
    """
    with_rates = attach_zero_rates(flows, files, knots).withColumn(
        "years", F.col("maturity_days") / DAYS_PER_YEAR
    )
    return with_rates.withColumn(
        "value",
        finite_or_null(F.col("amount")) * F.exp(-F.col("zero_rate") * F.col("years")),
    )


def present_values(valued_df: DataFrame) -> DataFrame:
    """Return each deal's present value, total flow count and priced flow count."""
    return valued_df.groupBy("deal_id").agg(
        F.count("*").alias("flow_count"),
        F.count("value").alias("priced_count"),
        F.sum("value").alias("present_value"),
    )


def knot_sensitivities(valued_df: DataFrame) -> DataFrame:
    """Compute the first-order change in total present value for a one basis point rise in each knot.

    A flow's sensitivity to its own rate is allocated to its two bracketing knots by their interpolation weights.
    """
    days = F.col("maturity_days")
    upper_days = F.col("upper_days")
    lower_weight = F.when(days == upper_days, 0.0).otherwise(
        F.try_divide(upper_days.cast("double") - days, days_from_lower_knot(upper_days))
    )
    knot_weights = [
        record(tenor_days=F.col("lower_days"), weight=lower_weight),
        record(tenor_days=upper_days, weight=1 - lower_weight),
    ]
    allocations = valued_df.where(F.col("value").isNotNull()).select(
        "curve_id", "years", "value", explode_records(knot_weights)
    )
    value_change = -BASIS_POINT * F.col("weight") * F.col("years") * F.col("value")
    return (
        allocations.where(F.col("weight") > 0)
        .groupBy("curve_id", "tenor_days")
        .agg(F.count("*").alias("flow_count"), F.sum(value_change).alias("sensitivity"))
    )


def flat_yields(valued_df: DataFrame) -> DataFrame:
    """Compute the flat yield that gives each deal the same present value as its zero rates.

    The yield is unique, and the deal ``solvable``, if all its flows are priced, positive and in the future. Flows
    due on the same day are pre-aggregated, so a deal's schedule has one entry per day regardless of its flow count.
    """
    is_eligible = F.coalesce(
        F.col("value").isNotNull() & (F.col("amount") > 0) & (F.col("years") > 0),
        F.lit(False),
    )
    daily_payments = valued_df.groupBy(
        "deal_id", F.when(is_eligible, F.col("years")).alias("years")
    ).agg(
        F.sum("amount").alias("amount"),
        F.sum("value").alias("value"),
        F.min("zero_rate").alias("least_rate"),
    )
    is_solvable = F.count("years") == F.count("*")
    deals = daily_payments.groupBy("deal_id").agg(
        is_solvable.alias("solvable"),
        F.when(is_solvable, F.collect_list(F.struct("years", "amount"))).alias(
            "schedule"
        ),
        F.sum("value").alias("value"),
        F.min("least_rate").alias("least_rate"),
    )
    yield_udf = F.arrow_udf(_solve_yields, "double")
    return deals.select(
        "deal_id",
        "solvable",
        yield_udf("schedule", "value", "least_rate").alias("flat_yield"),
    )


def _solve_yields(
    schedules: pa.Array, values: pa.Array, least_rates: pa.Array
) -> pa.Array:
    """Solve a batch of deals' yields with vectorised Newton's method, returning null where there is no schedule.

    The log of a deal's value is convex and decreasing in the yield, so iterating from its minimum zero rate
    converges from below without overshooting. Each deal iterates until its yield stops increasing, within tolerance.
    """
    payments = schedules.flatten()
    deal_idx = np.repeat(
        np.arange(len(schedules)),
        pc.list_value_length(schedules).fill_null(0).to_numpy(),
    )
    years = payments.field("years").to_numpy()
    amounts = payments.field("amount").to_numpy()
    target_pv = values.to_numpy(zero_copy_only=False)
    yields = least_rates.to_numpy(zero_copy_only=False)
    is_active = np.ones(len(schedules), bool)
    with np.errstate(divide="ignore", invalid="ignore"):
        while is_active.any():
            discounted = amounts * np.exp(-yields[deal_idx] * years)
            pv = np.bincount(deal_idx, discounted, len(schedules))
            duration = np.bincount(deal_idx, discounted * years, len(schedules)) / pv
            next_yields = np.where(
                is_active, yields + np.log(pv / target_pv) / duration, yields
            )
            yields, is_active = next_yields, next_yields - yields > _YIELD_TOLERANCE
    return pa.array(yields, from_pandas=True)
