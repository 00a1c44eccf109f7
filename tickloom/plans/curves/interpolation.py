"""Linear interpolation of zero rates for DataFrames of requested maturities."""

from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import percent_to_fraction
from tickloom.operators.asof import nearest_marks
from tickloom.operators.lookup import Lookup
from tickloom.operators.search import with_insertion_point
from tickloom.operators.series import OrderedSeries, so_far
from tickloom.plans.curves.quality import validate_knots, parse_curve_paths
from tickloom.scratch import checkpoint, materialize
from tickloom.settings import MAX_BROADCAST_KNOTS

BRACKET_COLUMNS = [
    "knots_below",
    "lower_days",
    "lower_rate",
    "upper_days",
    "upper_rate",
]


class CurveLookup:
    """A table of knots (``curve_id``, ``tenor_days``, ``rate`` in percent), prepared for lookups.

    If the knot count is within ``settings.MAX_BROADCAST_KNOTS``, each curve is packed into sorted arrays and
    broadcast, and requests are resolved by binary search without a shuffle. Otherwise requests and knots are
    sorted together in an as-of join. Both strategies tolerate skew in the requests or knots per curve.

    ``wanted`` optionally lists the ``curve_id`` of every curve that will be requested. If the knots exceed the
    broadcast threshold, all other curves are filtered out before the strategy is chosen.
    """

    def __init__(self, knots: DataFrame, wanted: DataFrame | None = None):
        broadcast_threshold = MAX_BROADCAST_KNOTS.get(knots.sparkSession)
        self._knots = knots
        self._knot_count = knots.count()
        if self._knot_count > broadcast_threshold and wanted is not None:
            self._knots = materialize(
                Lookup(wanted.select("curve_id").distinct(), "curve_id").join(
                    knots, "left_semi"
                )
            )
            self._knot_count = self._knots.count()
        self.is_broadcast = self._knot_count <= broadcast_threshold

    @cached_property
    def _curves(self) -> DataFrame:
        return _pack_knots(self._knots) if self.is_broadcast else _number(self._knots)

    def store(self) -> None:
        """Eagerly validate, sort and checkpoint the curves for reuse across many batches."""
        self._curves = checkpoint(self._curves)

    def bracket(
        self, requests: DataFrame, request_id: str, maturity: str = "maturity_days"
    ) -> DataFrame:
        """Add each request's position on the curve identified by its ``curve_id``, and the bracketing knots.

        ``knots_below`` counts the knots strictly below the maturity, so a knot exactly at the maturity is the
        upper bound. A missing bound is null. All ``BRACKET_COLUMNS`` are null without a maturity or a
        usable curve; ``usable`` is false for an invalid curve and null for an unknown one. ``request_id``
        names the column that distinguishes requests with the same curve and maturity.
        """
        if self.is_broadcast:
            bracketed = _search_packed(
                requests, self._curves, maturity, self._knot_count
            )
        else:
            bracketed = _search_sorted(requests, self._curves, maturity, request_id)
        is_valid = F.col("usable") & F.col(maturity).isNotNull()
        bracket_cols = [
            F.when(is_valid, F.col(name)).alias(name) for name in BRACKET_COLUMNS
        ]
        return bracketed.select(*requests.columns, "usable", *bracket_cols)

    def interpolate(
        self, requests: DataFrame, request_id: str, maturity: str = "maturity_days"
    ) -> DataFrame:
        """Return the output of :meth:`bracket` with a ``status`` and the ``zero_rate`` as a fraction.

        The status is ``no_maturity``, ``unknown_curve``, ``bad_curve``, ``out_of_range`` or ``ok``. Only ``ok``
        has a rate; nothing is extrapolated. A maturity exactly on a knot, including the first, gets that knot's rate.
        """
        days = F.col(maturity)
        status = (
            F.when(days.isNull(), "no_maturity")
            .when(F.col("usable").isNull(), "unknown_curve")
            .when(~F.col("usable"), "bad_curve")
            .when(F.col("zero_rate").isNull(), "out_of_range")
            .otherwise("ok")
        )
        with_rates = self.bracket(requests, request_id, maturity).withColumn(
            "zero_rate", _interpolate_rate(days)
        )
        return with_rates.withColumn("status", status)


def _pack_knots(knots: DataFrame) -> DataFrame:
    sorted_knots = F.sort_array(F.collect_list(F.struct("tenor_days", "rate")))
    return (
        validate_knots(knots)
        .groupBy("curve_id")
        .agg(
            F.bool_and("sound").alias("usable"),
            sorted_knots["tenor_days"].alias("_tenors"),
            sorted_knots["rate"].alias("_rates"),
        )
    )


def _search_packed(
    requests: DataFrame, curves: DataFrame, maturity: str, max_knots: int
) -> DataFrame:
    tenors = F.col("_tenors")
    rates = F.col("_rates")
    knots_below = F.col("knots_below")
    joined = requests.join(F.broadcast(curves), "curve_id", "left")
    return with_insertion_point(
        joined, "knots_below", tenors, F.col(maturity), max_knots
    ).withColumns(
        {
            "lower_days": F.get(tenors, knots_below - 1),
            "lower_rate": F.get(rates, knots_below - 1),
            "upper_days": F.get(tenors, knots_below),
            "upper_rate": F.get(rates, knots_below),
        }
    )


def _number(knots: DataFrame) -> DataFrame:
    validated = materialize(validate_knots(knots))
    invalid_curves = (
        validated.filter(~F.col("sound"))
        .select("curve_id", F.col("sound").alias("usable"))
        .distinct()
    )
    series = OrderedSeries.measure(validated, ["curve_id"], ["tenor_days"])
    numbered = series.accumulate(
        validated.drop("sound"), knot_no=so_far("sum", F.lit(1))
    )
    return (
        Lookup(invalid_curves, "curve_id")
        .join(numbered, "left", skewed_like=validated)
        .fillna({"usable": True})
    )


def _search_sorted(
    requests: DataFrame, knots: DataFrame, maturity: str, request_id: str
) -> DataFrame:
    lower_knot = F.col("below")
    upper_knot = F.col("above")
    renamed_knots = knots.withColumnRenamed("tenor_days", maturity)
    return nearest_marks(
        requests, renamed_knots, "curve_id", maturity, request_id
    ).withColumns(
        {
            "usable": F.coalesce(lower_knot["usable"], upper_knot["usable"]),
            "knots_below": F.zeroifnull(lower_knot["knot_no"]).cast("int"),
            "lower_days": lower_knot[maturity],
            "lower_rate": lower_knot["rate"],
            "upper_days": upper_knot[maturity],
            "upper_rate": upper_knot["rate"],
        }
    )


def days_from_lower_knot(days: Column) -> Column:
    """Return the distance from the bracket's lower knot, as a double to avoid integer overflow."""
    return days.cast("double") - F.col("lower_days")


def _interpolate_rate(days: Column) -> Column:
    lower_rate = F.col("lower_rate")
    upper_rate = F.col("upper_rate")
    upper_days = F.col("upper_days")
    slope = F.try_divide(upper_rate - lower_rate, days_from_lower_knot(upper_days))
    interpolated = lower_rate + slope * days_from_lower_knot(days)
    return percent_to_fraction(
        F.when(days == upper_days, upper_rate).otherwise(interpolated)
    )


def zero_rates(
    tenors: np.ndarray, rates: np.ndarray, maturities: np.ndarray
) -> np.ndarray:
    """Interpolate one usable curve within a task, as a NumPy equivalent of :meth:`CurveLookup.interpolate`.

    The tenors must be ascending. Out-of-range maturities return NaN.
    """
    in_range = (tenors[0] <= maturities) & (maturities <= tenors[-1])
    return np.where(in_range, np.interp(maturities, tenors, rates) / 100, np.nan)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. A retry is an exact copy of the original row."""
    return requests.select("request_id", "curve_id", "maturity_days").distinct()


def interpolate_requests(
    requests: DataFrame, curve_lookup: CurveLookup, strict: bool = False
) -> DataFrame:
    """Return each request's status and zero rate. With ``strict``, any request without a rate fails the job."""
    results = curve_lookup.interpolate(deduplicate_requests(requests), "request_id")
    if strict:
        missing_rate_error = F.raise_error(
            F.format_string("request %d has no answer: %s", "request_id", "status")
        )
        results = results.withColumn(
            "zero_rate", F.coalesce("zero_rate", missing_rate_error)
        )
    return results.select(
        "request_id", "curve_id", "maturity_days", "status", "zero_rate"
    )


def bracket_requests(requests: DataFrame, curve_lookup: CurveLookup) -> DataFrame:
    """Return each request's position on its curve and the bracketing knots, with their rates in percent."""
    return curve_lookup.bracket(deduplicate_requests(requests), "request_id").select(
        "request_id", *BRACKET_COLUMNS
    )


def forward_rates(
    requests: DataFrame, curve_lookup: CurveLookup, term_days: int = 91
) -> DataFrame:
    """Compute the continuously compounded forward rate over ``term_days``, starting at each requested maturity."""
    days = F.col("maturity_days")
    rate = F.col("zero_rate")
    endpoints = F.posexplode(F.array(days, F.try_add(days, F.lit(term_days)))).alias(
        "side", "maturity_days"
    )
    maturities = requests.dropDuplicates(["request_id"]).select(
        "request_id", "curve_id", endpoints
    )
    rates = curve_lookup.interpolate(maturities, "request_id")

    def value_at(side: int, value: Column) -> Column:
        return F.max(F.when(F.col("side") == side, value))

    forward_rate = (value_at(1, rate * days) - value_at(0, rate * days)) / term_days
    return rates.groupBy("request_id").agg(
        value_at(0, rate).alias("start_rate"),
        value_at(1, rate).alias("end_rate"),
        forward_rate.alias("forward_rate"),
    )


def zero_rates_by_file(
    files: DataFrame, curve_lookup: CurveLookup, maturity_days: int = 30
) -> DataFrame:
    """Return each delivered curve's zero rate at one maturity, with the set and date parsed from its path."""
    requests = parse_curve_paths(files).withColumn(
        "maturity_days", F.lit(maturity_days).cast("bigint")
    )
    status = F.when(F.col("status") == "unknown_curve", "no_knots").otherwise(
        F.col("status")
    )
    results = curve_lookup.interpolate(requests, "file_path")
    return results.select(
        "curve_id", "curve_set", "curve_date", status.alias("status"), "zero_rate"
    )
