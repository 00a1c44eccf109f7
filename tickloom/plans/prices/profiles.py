"""Summary statistics for the feature table, as an alternative to inspecting one chart per ticker.

Features are aggregated in wide format and unpivoted afterwards, to avoid multiplying the input rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null, is_finite
from tickloom.functions.records import explode_records, record
from tickloom.functions.times import parse_local_date
from tickloom.operators.series import OrderedSeries, overall, so_far
from tickloom.operators.skew import HeavyKeys
from tickloom.plans.prices.features import (
    FEATURES,
    VOLUME_FEATURES,
    feature_series,
    price_features,
)
from tickloom.plans.prices.quality import filter_traded_bars
from tickloom.plans.prices.study import DEFAULT_STUDY, StudyFilter
from tickloom.scratch import materialize

CLIPPING_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def _aggregate_by_feature(
    features: DataFrame,
    keys: Sequence[str],
    build_aggs: Callable[[Column], dict[str, Column]],
    feature_columns: Mapping[str, str] = FEATURES,
) -> DataFrame:
    """Aggregate each feature with the expressions from ``build_aggs``, returning one row per key and feature."""
    agg_structs = [
        record(feature=F.lit(label), **build_aggs(F.col(column).cast("double"))).alias(
            label
        )
        for label, column in feature_columns.items()
    ]
    return (
        features.groupBy(*keys)
        .agg(*agg_structs)
        .select(*keys, explode_records(map(F.col, feature_columns)))
    )


def _with_trade_date(features: DataFrame) -> DataFrame:
    return features.filter(F.col("bar_epoch").isNotNull()).withColumn(
        "trade_date", parse_local_date(F.col("date_text"))
    )


def _compute_profiles(features: DataFrame, may_be_long: bool) -> DataFrame:
    """Compute summary statistics per ticker and feature.

    The median is computed by ranking, which can spill to disk and be split across tasks. Spark's built-in
    median holds all of a group's values in memory.
    """
    keys = ("ticker", "feature")
    order_by = ("finite", "row_no")
    value = F.col("feature_value")
    finite = F.col("finite")
    values = feature_series(features).select(
        *keys, "row_no", value, finite_or_null(value).alias("finite")
    )
    series = (
        OrderedSeries.measure(values, keys, order_by)
        if may_be_long
        else OrderedSeries(keys, order_by)
    )
    finite_flag = finite.isNotNull().cast("int")
    ranked = series.accumulate(
        values, place=so_far("sum", finite_flag), size=overall("sum", finite_flag)
    )
    is_median_row = (2 * F.col("place") - F.col("size")).between(0, 2)
    is_constant = (F.count(finite) > 1) & (F.min(finite) == F.max(finite))
    return ranked.groupBy(*keys).agg(
        (F.count("*") - F.count(value)).alias("null_count"),
        (F.count(value) - F.count(finite)).alias("infinite_count"),
        F.count(finite).alias("finite_count"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        F.avg(finite).alias("mean_value"),
        F.avg(F.when(is_median_row, finite)).alias("median_value"),
        F.when(is_constant, 0.0).otherwise(F.stddev_samp(finite)).alias("stddev_value"),
    )


def feature_summary(bars: DataFrame, study: StudyFilter = DEFAULT_STUDY) -> DataFrame:
    """Count null, infinite and finite values per ticker and feature, with exact statistics for the finite ones.

    Non-skewed tickers reuse the partitioning from the feature computation. Only skewed tickers are shuffled again.
    """
    skewed_keys = HeavyKeys.find(bars, ["ticker"])
    if skewed_keys is None:
        return _compute_profiles(price_features(bars, study), may_be_long=False)
    non_skewed = _compute_profiles(
        price_features(skewed_keys.without(bars), study), may_be_long=False
    )
    return non_skewed.unionByName(
        _compute_profiles(
            materialize(price_features(skewed_keys.only(bars), study)), may_be_long=True
        )
    )


def downsample_weekly(features: DataFrame) -> DataFrame:
    """Downsample each series to its first, last, minimum and maximum finite value per week, preserving peaks."""
    sort_key = F.struct("date_text", "row_no")

    def build_weekly_aggs(value: Column) -> dict[str, Column]:
        finite = finite_or_null(value)
        sort_key_if_finite = F.when(is_finite(value), sort_key)
        return {
            "point_count": F.count(finite),
            "first_value": F.min_by(value, sort_key_if_finite),
            "last_value": F.max_by(value, sort_key_if_finite),
            "min_value": F.min(finite),
            "max_value": F.max(finite),
        }

    with_week = _with_trade_date(features).withColumn(
        "week_start", F.trunc("trade_date", "week")
    )
    weekly = _aggregate_by_feature(
        with_week, ["ticker", "week_start"], build_weekly_aggs
    ).filter(F.col("point_count") > 0)
    return weekly.select(
        "ticker",
        "feature",
        "week_start",
        "point_count",
        "first_value",
        "last_value",
        "min_value",
        "max_value",
    )


def return_correlations(features: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Correlate each volume feature with the forward return, per ticker, over the rows where both are finite.

    The correlation is null if there are fewer than ``min_pairs`` pairs or either series is constant.
    """
    fwd_return = F.col("fwd_return")

    def build_correlation_aggs(value: Column) -> dict[str, Column]:
        both_finite = is_finite(value) & is_finite(fwd_return)
        x = F.when(both_finite, value)
        y = F.when(both_finite, fwd_return)
        stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
        coefficient = F.greatest(
            F.lit(-1.0),
            F.least(F.lit(1.0), F.try_divide(F.covar_pop(x, y), stddev_product)),
        )
        # Merging partial aggregates can give a constant series a tiny nonzero variance, so compare min and max instead.
        is_defined = (
            (F.count(x) >= min_pairs) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        )
        return {
            "pair_count": F.count(x),
            "correlation": F.when(is_defined, coefficient),
        }

    return _aggregate_by_feature(
        features, ["ticker"], build_correlation_aggs, VOLUME_FEATURES
    )


def yearly_quantiles(
    features: DataFrame,
    percents: Sequence[int] = CLIPPING_PERCENTS,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate market-wide quantiles of each feature's finite values by year.

    The relative rank error is at most 1 / ``accuracy``.
    """

    def build_quantile_aggs(value: Column) -> dict[str, Column]:
        finite = finite_or_null(value)
        quantiles = F.percentile_approx(
            finite, [percent / 100 for percent in percents], accuracy
        )
        return {
            "value_count": F.count(finite),
            "quantiles": F.map_from_arrays(F.lit(list(percents)), quantiles),
        }

    yearly = _aggregate_by_feature(
        _with_trade_date(features).withColumn("year_no", F.year("trade_date")),
        ["year_no"],
        build_quantile_aggs,
    )
    return yearly.select(
        "*", F.explode("quantiles").alias("percent_no", "quantile_value")
    ).select("feature", "year_no", "percent_no", "value_count", "quantile_value")


def estimate_active_tickers(bars: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct tickers traded in each country by month, by year and overall.

    HyperLogLog sketches are built once per month and merged for longer periods. With 14 bits the standard
    error is 0.8 percent.
    """
    month = F.col("month_start")
    # Hash the ticker first: the sketch ignores empty strings, which count as tickers here.
    monthly = (
        filter_traded_bars(bars.filter(F.col("country").isNotNull()))
        .groupBy("country", F.trunc("trade_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("bar_count"),
            F.hll_sketch_agg(F.xxhash64("ticker"), sketch_bits).alias("tickers"),
        )
    )
    year_label = F.format_string("%04d", F.year(month))
    periods = F.array(
        F.format_string("%s-%02d", year_label, F.month(month)), year_label, F.lit("all")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("tickers"))
    return (
        monthly.withColumn("period_label", F.explode(periods))
        .groupBy("country", "period_label")
        .agg(F.sum("bar_count").alias("bar_count"), estimate.alias("ticker_estimate"))
    )
