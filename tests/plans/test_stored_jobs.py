"""Check that jobs merging into stored tables are order-independent, idempotent and resumable after interruption."""

from datetime import UTC, datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    expected_result,
    create_df,
    midnight_bar_time,
    table_to_rows,
    rows_scanned,
    stopping_at,
)
from tickloom.catalog import all_queries
from tickloom.plans.curves.history import CurveStore
from tickloom.plans.factors.releases import FactorStore
from tickloom.plans.files.csv_prices import load_price_lines
from tickloom.plans.prices.corrections import (
    BarHistory,
    FeatureStore,
    PricePanel,
    has_bar_key,
)
from tickloom.sources.store import KeyedTable
from tickloom.sources.tables import load_table, load_tables


def _july_timestamp(day):
    return datetime(2006, 7, day, tzinfo=UTC)


def test_panel_upsert_resumes_after_interruption_between_batches(
    spark, awkward_dir, tmp_path
):
    bars_df, updates_df = load_tables(spark, awkward_dir, "price_bars", "price_updates")
    panel = PricePanel(spark, str(tmp_path))
    panel.start(bars_df)
    panel.apply_by_batch(updates_df.filter("batch_no = 2"))
    with stopping_at("bars", commit=3), pytest.raises(InterruptedError):
        panel.apply_by_batch(updates_df)
    for _ in range(2):
        panel.start(bars_df)
        panel.apply_by_batch(updates_df)
    assert_tables_equal(
        panel.read(), expected_result("price_panel_upsert", awkward_dir)
    )
    assert_rows_equal(
        panel.keyless_updates.read(),
        table_to_rows(updates_df.filter(~has_bar_key()).distinct()),
    )
    assert panel.keyless_bars.read().count() == bars_df.filter(~has_bar_key()).count()


def test_redelivered_batch_with_additional_updates_is_fully_applied(
    spark, awkward_dir, tmp_path
):
    bars_df, updates_df = load_tables(spark, awkward_dir, "price_bars", "price_updates")
    panel = PricePanel(spark, str(tmp_path))
    panel.start(bars_df)
    panel.apply_by_batch(updates_df.filter("update_no % 2 = 0"))
    panel.apply_by_batch(updates_df)
    with stopping_at("bars", commit=4):
        panel.apply_by_batch(updates_df)
    assert_tables_equal(
        panel.read(), expected_result("price_panel_upsert", awkward_dir)
    )


@pytest.mark.parametrize(
    ("job_class", "step"), [(FeatureStore, "refresh"), (BarHistory, "record")]
)
def test_single_update_scans_small_fraction_of_stored_bars(
    spark, tmp_path, job_class, step
):
    value_exprs = "1D AS close_price", "5L AS volume", "'usa' AS country"
    key_exprs = (
        "id AS row_no",
        "'2001 ' || id AS date_text",
        "'T' || id % 2000 AS ticker",
    )
    bars_df = spark.range(64_000).selectExpr(*key_exprs, *value_exprs)
    job = job_class(spark, str(tmp_path))
    job.start(bars_df)
    with rows_scanned(spark) as scan_metrics:
        getattr(job, step)(
            create_df(
                spark,
                "price_updates",
                [(1, 1, _july_timestamp(1), "2001 7", 2.0, 5, "T7", "usa", False)],
            )
        )
    assert 0 < scan_metrics.rows < 64_000 / 6


def test_rerun_completes_refresh_interrupted_after_panel_commit(
    spark, awkward_dir, tmp_path
):
    bars_df, updates_df = load_tables(spark, awkward_dir, "price_bars", "price_updates")
    store = FeatureStore(spark, str(tmp_path))
    store.start(bars_df)
    store.refresh(updates_df.filter("batch_no > 0"))
    with stopping_at("features", commit=3), pytest.raises(InterruptedError):
        store.refresh(updates_df.filter("batch_no = 0"))
    store.refresh(updates_df.filter("batch_no = 0"))
    assert_tables_equal(
        store.features.read(), expected_result("price_features_refresh", awkward_dir)
    )


def test_refresh_writes_only_changed_rows(spark, tmp_path):
    days = [midnight_bar_time(f"2001-01-0{day}") for day in range(1, 8)]
    bars = [(i, days[i % 7], 1.0, 5, "AB"[i // 7], "usa") for i in range(14)]
    store = FeatureStore(spark, str(tmp_path))
    store.start(create_df(spark, "price_bars", bars))
    store.refresh(
        create_df(
            spark,
            "price_updates",
            [(1, 1, _july_timestamp(1), days[3], 2.0, 5, "A", "usa", False)],
        )
    )
    written_df = spark.read.parquet(store.features.folders()[-1])
    assert_rows_equal(
        written_df.select("ticker", "date_text"), [("A", days[2]), ("A", days[3])]
    )


def test_history_handles_late_arriving_updates(spark, awkward_dir, tmp_path):
    bars_df, updates_df = load_tables(spark, awkward_dir, "price_bars", "price_updates")
    history = BarHistory(spark, str(tmp_path))
    history.start(bars_df)
    history.record(updates_df.filter(F.col("issued_at") >= _july_timestamp(3)))
    history.record(updates_df.filter(F.col("issued_at") <= _july_timestamp(3)))
    assert_tables_equal(
        history.read(), expected_result("price_bar_history", awkward_dir)
    )


def test_history_returns_point_in_time_snapshots(spark, tmp_path):
    history = BarHistory(spark, str(tmp_path))
    history.start(create_df(spark, "price_bars", [(1, "day", 1.0, 5, "A", "usa")]))
    updates = [
        (1, 1, _july_timestamp(2), "day", 2.0, 5, "A", "usa", False),
        (2, 1, _july_timestamp(4), "day", 3.0, 5, "A", "usa", True),
    ]
    history.record(create_df(spark, "price_updates", updates))
    snapshots = {
        day: table_to_rows(
            history.known_at(F.lit(_july_timestamp(day))).select("close_price")
        )
        for day in (1, 2, 4)
    }
    assert snapshots == {1: [(1.0,)], 2: [(2.0,)], 4: []}


def test_csv_load_is_idempotent(spark, awkward_dir, tmp_path):
    lines_df = load_table(spark, awkward_dir, "price_lines")
    for batch_df in (lines_df.filter("file_path = 'feed/1.csv'"), lines_df, lines_df):
        table = load_price_lines(batch_df, str(tmp_path))
    assert_tables_equal(
        table.read().drop("line_text"), expected_result("price_csv_load", awkward_dir)
    )
    rejected_df = table.quarantine().select(*lines_df.columns)
    assert rejected_df.count() == rejected_df.intersect(lines_df).count() > 0


def test_factor_upsert_is_independent_of_load_order(spark, awkward_dir, tmp_path):
    lines_df = load_table(spark, awkward_dir, "factor_lines")
    store = FactorStore(spark, str(tmp_path))
    store.load(lines_df.filter("file_path >= 'north/3.csv'"))
    store.load(lines_df.filter("file_path <= 'north/3.csv'"))
    assert_tables_equal(store.read(), expected_result("factor_upsert", awkward_dir))


def test_curve_upsert_is_independent_of_load_order(spark, awkward_dir, tmp_path):
    files_df, knots_df = load_tables(spark, awkward_dir, "curve_files", "curve_knots")
    store = CurveStore(spark, str(tmp_path))
    store.load(files_df.filter("curve_id > 15"), knots_df)
    with stopping_at("curves", commit=2), pytest.raises(InterruptedError):
        store.load(files_df.filter("curve_id < 25"), knots_df)
    store.load(files_df.filter("curve_id < 25"), knots_df)
    assert_tables_equal(
        store.read(), expected_result("curve_store_upsert", awkward_dir)
    )
    assert_rows_equal(
        store.quarantine().select("status").distinct(),
        [("undated",), ("no_knots",), ("bad_curve",)],
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("factor_upsert", "factor-store"), ("curve_store_upsert", "/curves")],
)
def test_upsert_queries_merge_into_non_empty_table(spark, data_root, name, table):
    with mock.patch.object(
        KeyedTable, "merge", autospec=True, side_effect=KeyedTable.merge
    ) as mock_merge:
        all_queries()[name](spark, str(data_root / "sf0.001"))
    (target_table,) = {
        call.args[0] for call in mock_merge.call_args_list if table in call.args[0].path
    }
    assert [
        spark.read.parquet(folder).isEmpty() for folder in target_table.folders()
    ] == [False, False]
