from collections import defaultdict
from math import inf, isclose, isfinite, log

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    configured,
    expected_result,
    create_df,
    midnight_bar_time,
    table_to_rows,
    run_sql,
)
from tickloom.plans.prices import queries
from tickloom.plans.prices.features import (
    price_features,
    store_price_features,
    volume_changes,
)
from tickloom.plans.prices.panel import (
    PartitionedPanel,
    smoothed_closes,
    validate_panel,
)
from tickloom.plans.prices.profiles import (
    CLIPPING_PERCENTS,
    estimate_active_tickers,
    return_correlations,
)
from tickloom.plans.prices.study import StudyFilter
from tickloom.settings import MIN_SLICE_ROWS
from tickloom.sources.store import StoredTable
from tickloom.sources.tables import load_table

BARS = [
    (1, midnight_bar_time("1999-12-31"), 10.0, 50, "AAA", "usa"),
    (2, midnight_bar_time("2000-01-01"), 10.0, 100, "AAA", "usa"),
    (3, midnight_bar_time("2000-01-03"), 20.0, 150, "AAA", "usa"),
    (4, "2003-07-01 00:00:00-04:00", 10.0, None, "AAA", "usa"),
    (5, midnight_bar_time("2005-12-29"), 10.0, 0, "AAA", "usa"),
    (6, midnight_bar_time("2006-01-01"), 40.0, 200, "AAA", "usa"),
    (7, midnight_bar_time("2006-01-03"), 80.0, 300, "AAA", "usa"),
    (8, midnight_bar_time("2001-03-01"), 5.0, 10, "BBB", "usa"),
    (9, "2001-03-01 00:00:00+09:00", 7.0, 10, "CCC", "japan"),
    (10, midnight_bar_time("2001-03-01"), 7.0, 10, None, "usa"),
]


def test_computes_returns_before_filter_and_volume_features_after(spark, either_plan):
    features_df = price_features(create_df(spark, "price_bars", BARS))
    assert_rows_equal(
        features_df.select(
            "row_no", "fwd_return", "change_vol", "lag_vol", "change_lag_vol"
        ),
        [
            (2, log(2), None, None, None),
            (3, log(0.5), 0.5, 100, None),
            (4, 0.0, 0.0, 150, 0.5),
            (5, log(4), -1.0, None, 0.0),
            (6, log(2), inf, 0, -1.0),
            (8, None, None, None, None),
        ],
    )


def test_features_span_slices_with_only_null_volumes_or_filtered_bars(spark):
    """Sliced and unsliced results match when runs of null volumes or other countries' bars are longer than a slice."""
    volumes = [None if i % 50 > 3 else i + 1 for i in range(300)]
    countries = ["peru" if i % 70 > 35 else "usa" for i in range(300)]
    rows = [
        (i, midnight_bar_time("2001-01-01"), i + 1.0, volumes[i], "A", countries[i])
        for i in range(300)
    ]
    bars_df = create_df(spark, "price_bars", rows)
    with configured(spark, {MIN_SLICE_ROWS.key: "3"}):
        sliced_dfs = [price_features(bars_df), volume_changes(bars_df, fill=True)]
    for sliced_df, unsliced_df in zip(
        sliced_dfs, [price_features(bars_df), volume_changes(bars_df, fill=True)]
    ):
        assert_rows_equal(sliced_df, table_to_rows(unsliced_df))


def test_rerun_with_different_study_filter_overwrites_table(spark, tmp_path):
    bars_df = create_df(spark, "price_bars", BARS)
    assert_rows_equal(
        store_price_features(
            bars_df, str(tmp_path), StudyFilter(tickers=["BBB", "bbb"])
        ).select("row_no"),
        [(8,)],
    )
    assert_rows_equal(
        store_price_features(
            bars_df, str(tmp_path), StudyFilter("japan", "2001", "2002")
        ).select("row_no"),
        [(9,)],
    )


def test_rejects_missing_columns_and_invalid_study_filters(spark):
    with pytest.raises(ValueError, match=r"lacks the column\(s\) close_price, country"):
        price_features(
            create_df(spark, "price_bars", BARS).drop("country", "close_price")
        )
    with pytest.raises(ValueError, match="before it starts"):
        StudyFilter(start="2005", end="2001")
    with pytest.raises(TypeError, match="must be a list"):
        StudyFilter(tickers="AAA")


def test_validation_report_reconciles_with_input_row_count(
    spark, awkward_dir, tmp_path
):
    bars_df = load_table(spark, awkward_dir, "price_bars")
    table = validate_panel(bars_df, str(tmp_path))
    report = dict(table_to_rows(StoredTable(spark, f"{tmp_path}/report").read()))
    assert set(report) == {"no_ticker", "bad_date", "bad_close", "superseded", "ok"}
    assert (
        sum(report.values())
        == bars_df.count()
        == report["ok"] + table.quarantine().count()
    )
    assert (
        table.accepted().select("ticker", "bar_epoch").distinct().count()
        == report["ok"]
    )


def test_partitioned_read_matches_unpartitioned_filter(spark, awkward_dir, tmp_path):
    bars_df = load_table(spark, awkward_dir, "price_bars")
    panel = PartitionedPanel(spark, str(tmp_path))
    panel.write(bars_df.limit(5))
    panel.write(bars_df)
    for study_filter in (
        StudyFilter("a/b=ø%"),
        StudyFilter("USA", "", "z"),
        StudyFilter("", "2004", "200z"),
        StudyFilter("12"),
    ):
        expected = table_to_rows(
            bars_df.filter(study_filter.in_country_and_period()).select("row_no")
        )
        assert expected
        assert_rows_equal(panel.read(study_filter).select("row_no"), expected)


def _reference_ema(ordered_bars):
    ema_by_ticker = {}
    for row_no, ticker, close in ordered_bars:
        if ticker is not None and close is not None and isfinite(close):
            ema_by_ticker[ticker] = (
                0.1 * close + 0.9 * ema_by_ticker[ticker]
                if ticker in ema_by_ticker
                else close
            )
        yield row_no, ticker, ema_by_ticker.get(ticker)


def test_smoothing_matches_reference_ema(spark, either_data):
    ordered_bars_sql = "SELECT row_no, ticker, close_price FROM price_bars ORDER BY date_text NULLS LAST, row_no"
    bars = run_sql(ordered_bars_sql, either_data)
    assert_rows_equal(
        queries.grouped_transform_smoothing(spark, either_data),
        _reference_ema(table_to_rows(bars)),
    )


def test_sliced_smoothing_handles_extreme_closes_and_long_null_gaps(spark):
    close_expr = "CASE WHEN id % 30000 = 7 THEN 1e300 WHEN id BETWEEN 40000 AND 59000 THEN NULL ELSE 1e-3 * (1 + id % 9) END"
    bars_df = spark.range(100_000).selectExpr(
        "id AS row_no", "'A' AS ticker", f"{close_expr} AS close_price"
    )
    with configured(spark, {MIN_SLICE_ROWS.key: "3000"}):
        smoothed_df = smoothed_closes(bars_df.withColumn("date_text", F.lit("")))
    assert_rows_equal(
        smoothed_df, _reference_ema(table_to_rows(bars_df)), absolute=0, relative=1e-12
    )


def test_correlation_is_null_for_constant_column_across_partitions(spark):
    volumes_df = spark.range(3, 60).selectExpr(
        "string(id) AS ticker", "explode(sequence(1, id * 7)) AS volume"
    )
    volume_features = dict.fromkeys(
        ["change_vol", "lag_vol", "change_lag_vol"], F.col("volume")
    )
    features_df = volumes_df.withColumns(
        {"fwd_return": F.lit(0.1), **volume_features}
    ).repartition(5)
    assert_rows_equal(
        return_correlations(features_df).select("correlation").distinct(), [(None,)]
    )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, either_data):
    values = defaultdict(list)
    for row in expected_result("feature_series", either_data).to_pylist():
        if (
            row["bar_epoch"] is not None
            and row["feature_value"] is not None
            and isfinite(row["feature_value"])
        ):
            values[row["feature"], int(row["date_text"][:4])].append(
                row["feature_value"]
            )
    actual = table_to_rows(queries.approx_feature_quantiles(spark, either_data))
    expected_keys = [(*key, percent) for key in values for percent in CLIPPING_PERCENTS]
    assert sorted(row[:3] for row in actual) == sorted(expected_keys)
    for feature, year, percent, count, quantile in actual:
        sorted_values = sorted(values[feature, year])
        ranks = [
            rank
            for rank, value in enumerate(sorted_values, start=1)
            if isclose(value, quantile, rel_tol=1e-14)
        ]
        assert count == len(sorted_values)
        assert (
            min(abs(rank - percent * count / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def test_ticker_estimates_are_within_tolerance_and_bar_counts_are_exact(
    spark, either_data
):
    traded_tickers = defaultdict(list)
    for bar in expected_result("timed_bars", either_data).to_pylist():
        if (
            None not in (bar["ticker"], bar["country"], bar["bar_epoch"], bar["volume"])
            and bar["volume"] > 0
        ):
            for period in (bar["date_text"][:7], bar["date_text"][:4], "all"):
                traded_tickers[bar["country"], period].append(bar["ticker"])
    actual = table_to_rows(queries.approx_active_tickers(spark, either_data))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(tickers)) for key, tickers in traded_tickers.items()
    )
    for country, period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(traded_tickers[country, period])), rel=0.05
        )


def test_ticker_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    bars_df = spark.range(300_000).selectExpr(
        "string(id) AS ticker", "'usa' AS country", "1 AS volume"
    )
    estimates_df = estimate_active_tickers(
        bars_df.withColumn("date_text", F.lit(midnight_bar_time("2001-01-01")))
    ).select("ticker_estimate")
    assert [estimate for (estimate,) in table_to_rows(estimates_df)] == pytest.approx(
        [300_000] * 3, rel=0.03
    )
