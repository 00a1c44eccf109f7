"""Stored curve history and constant-maturity rate series for each curve set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import percent_to_fraction
from tickloom.operators.grouping import collect_in_order
from tickloom.plans.curves.interpolation import CurveLookup
from tickloom.plans.curves.quality import (
    validate_knots,
    latest_usable_curves,
    validate_curves,
    parse_curve_paths,
)
from tickloom.scratch import materialize, scratch_scope
from tickloom.sources.store import KeyedTable

# One, three and six months; one, two, three, five, seven and ten years.
STANDARD_MATURITIES = (30, 91, 182, 365, 730, 1095, 1825, 2555, 3650)

_CURVE_KEY = ["curve_set", "curve_date"]


class CurveStore:
    """Stores one sorted, usable curve per set and date, plus an audit log of all deliveries.

    The usable delivery with the highest ``curve_id`` takes precedence, so loads are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._curves = KeyedTable(spark, f"{base_dir}/curves", _CURVE_KEY, ["curve_id"])
        self._deliveries = KeyedTable(spark, f"{base_dir}/deliveries", ["curve_id"])

    @scratch_scope()
    def load(self, files: DataFrame, knots: DataFrame) -> None:
        """Upsert the delivered ``files`` and their ``knots``. Retrying the call completes an interrupted load."""
        # A delivery's IDs are mostly contiguous, so a range filter lets scans skip the knots of other deliveries.
        min_id, max_id = files.agg(F.min("curve_id"), F.max("curve_id")).first()
        knots = knots.filter(F.col("curve_id").between(F.lit(min_id), F.lit(max_id)))
        status = (
            F.when(F.col("curve_date").isNull(), "undated")
            .when(F.col("usable").isNull(), "no_knots")
            .when(~F.col("usable"), "bad_curve")
            .otherwise("ok")
        )
        validated = parse_curve_paths(files).join(
            validate_curves(knots), "curve_id", "left"
        )
        deliveries = materialize(
            validated.select(
                "curve_id", "file_path", *_CURVE_KEY, status.alias("status")
            )
        )
        self._deliveries.merge(deliveries)

        scaled_knots = validate_knots(knots).withColumn(
            "rate", percent_to_fraction(F.col("rate"))
        )
        knot_arrays = collect_in_order(scaled_knots, ["curve_id"], "tenor_days", "rate")
        usable_curves = deliveries.filter(F.col("status") == "ok").join(
            knot_arrays, "curve_id"
        )
        array_cols = [
            F.col("positions").alias("tenors"),
            F.col("items").alias("zero_rates"),
        ]
        self._curves.merge(usable_curves.select(*_CURVE_KEY, "curve_id", *array_cols))

    def read(self) -> DataFrame:
        """Return the current curves, with rates as fractions and a ``deliveries`` count that includes rejected ones."""
        counts = (
            self._deliveries.read()
            .groupBy(*_CURVE_KEY)
            .agg(F.count("*").alias("deliveries"))
        )
        curves = self._curves.read().join(counts, _CURVE_KEY)
        return curves.select(
            *_CURVE_KEY, "curve_id", "deliveries", "tenors", "zero_rates"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected deliveries with their status: ``undated``, ``no_knots`` or ``bad_curve``."""
        return self._deliveries.read().filter(F.col("status") != "ok")


def constant_maturity_rates(
    files: DataFrame, knots: DataFrame, maturities: Sequence[int] = STANDARD_MATURITIES
) -> DataFrame:
    """Return each current curve's rates at ``maturities`` and their change since the set's previous curve.

    A maturity outside the knot range keeps its row, with a null rate. A set has one curve per date, so each
    window partition is bounded by the number of dates.
    """
    requests = latest_usable_curves(files, knots).withColumn(
        "maturity_days", F.explode(F.lit(list(maturities)))
    )
    rates = CurveLookup(knots).interpolate(requests, "curve_date")
    date_window = Window.partitionBy("curve_set", "maturity_days").orderBy("curve_date")
    changes = rates.withColumn(
        "rate_change", F.col("zero_rate") - F.lag("zero_rate").over(date_window)
    )
    return changes.select(
        *_CURVE_KEY,
        F.col("maturity_days").cast("int"),
        "curve_id",
        "zero_rate",
        "rate_change",
    )
