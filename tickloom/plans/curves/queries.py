"""Entry points that run the curve jobs on a directory of input tables. Jobs write any tables to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.arrivals import split_into_batches
from tickloom.plans.curves import history, interpolation, quality, risk, valuation
from tickloom.scratch import create_scratch_folder
from tickloom.sources.tables import load_tables


def _load_with_curve_lookup(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, interpolation.CurveLookup]:
    """Load a table and build a lookup for the curves it references."""
    df, knots = load_tables(spark, data_dir, table_name, "curve_knots")
    return df, interpolation.CurveLookup(knots, wanted=df)


def _load_valued_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.valued_flows(
        *load_tables(spark, data_dir, "cash_flows", "curve_files", "curve_knots")
    )


def curve_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each curve's data quality errors that would invalidate interpolation."""
    return quality.count_curve_errors(
        *load_tables(spark, data_dir, "curve_files", "curve_knots")
    )


def curve_rate_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day zero rate of every delivered curve file, with the date parsed from its name."""
    return interpolation.zero_rates_by_file(
        *_load_with_curve_lookup(spark, data_dir, "curve_files"), 30
    )


def curve_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested maturity's position on its curve and the bracketing knots."""
    return interpolation.bracket_requests(
        *_load_with_curve_lookup(spark, data_dir, "rate_requests")
    )


def curve_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linearly interpolated zero rate for each request, or the reason it is unavailable."""
    return interpolation.interpolate_requests(
        *_load_with_curve_lookup(spark, data_dir, "rate_requests")
    )


def curve_forward_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-month forward rate starting at each requested maturity."""
    return interpolation.forward_rates(
        *_load_with_curve_lookup(spark, data_dir, "rate_requests")
    )


def curve_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered curves into a history table with one sorted, usable curve per set and date."""
    store = history.CurveStore(spark, create_scratch_folder(spark, "curve-store"))
    files, knots = load_tables(spark, data_dir, "curve_files", "curve_knots")
    for batch in split_into_batches(files, files["curve_id"], 2):
        store.load(batch, knots)
    return store.read()


def constant_maturity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate every dated curve at the standard maturities, with each rate's change since the previous curve."""
    return history.constant_maturity_rates(
        *load_tables(spark, data_dir, "curve_files", "curve_knots")
    )


def curve_rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cash flow's zero rate on the latest usable curve of its set as of the valuation date."""
    flows_with_rates = valuation.attach_zero_rates(
        *load_tables(spark, data_dir, "cash_flows", "curve_files", "curve_knots")
    )
    return flows_with_rates.select("flow_id", "curve_id", "curve_date", "zero_rate")


def deal_present_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the present value of each deal's cash flows."""
    return valuation.present_values(_load_valued_flows(spark, data_dir))


def knot_sensitivities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in total present value for a one basis point rise in each curve knot."""
    return valuation.knot_sensitivities(_load_valued_flows(spark, data_dir))


def deal_flat_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flat yield that gives each deal the same present value as its zero rates."""
    return valuation.flat_yields(_load_valued_flows(spark, data_dir))


def deal_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deal's 95% value at risk and expected shortfall from the past year's curve shifts."""
    return risk.value_at_risk(
        *load_tables(spark, data_dir, "cash_flows", "curve_files", "curve_knots")
    )
