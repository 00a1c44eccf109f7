"""Test that each stream recovers from mid-batch failures and matches the batch result however its input arrives."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import serialize_table
from tests.file_by_file import read_files_sequentially
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    expected_result,
    create_df,
    midnight_bar_time,
    rows_scanned,
    stopping_at,
)
from tickloom.scratch import create_scratch_folder
from tickloom.sources.tables import load_table
from tickloom.streaming import queries
from tickloom.streaming.exchanges import PagedGroupLists
from tickloom.streaming.features import FeatureStream
from tickloom.streaming.ingest import FolderIngest, UpdateStream
from tickloom.streaming.market import DailyVolume, LatestPrices, TradingSessions
from tickloom.streaming.rates import RateService


@pytest.mark.parametrize(
    ("query", "job_class", "last_table"),
    [
        ("stream_price_features", FeatureStream, "tails"),
        ("stream_price_updates", UpdateStream, "updates"),
        ("stream_latest_prices", LatestPrices, "board"),
        ("stream_daily_volume", DailyVolume, "totals"),
        ("stream_trading_spells", TradingSessions, "spells"),
        ("stream_rate_requests", RateService, "answers"),
        ("stream_exchange_groups", PagedGroupLists, "pages"),
    ],
)
def test_matches_batch_result_with_out_of_order_input_and_restarts(
    spark, awkward_dir, tmp_path, query, job_class, last_table
):
    static_dfs = (
        [load_table(spark, awkward_dir, "curve_knots")]
        if job_class is RateService
        else []
    )
    job = job_class(spark, str(tmp_path / "job"), *static_dfs)
    table = pq.read_table(f"{awkward_dir}/{job.input_table}.parquet")
    table = table.take(random.Random(8).sample(range(len(table)), len(table)))
    if job_class is FeatureStream:
        table = table.sort_by("row_no")
    landing_dir = tmp_path / "landing"
    batch_size = len(table) // 3 + 1
    landing_dir.mkdir()
    for batch_no in range(3):
        pq.write_table(
            table.slice(batch_no * batch_size, batch_size),
            landing_dir / f"{batch_no}.parquet",
        )
        if batch_no:
            # Fail the second batch just before its final commit, and the third batch just after it.
            with stopping_at(
                last_table, batch_no + 1, committed=batch_no == 2
            ), pytest.raises(StreamingQueryException):
                job.catch_up(str(landing_dir))
        job.catch_up(str(landing_dir))
    assert_tables_equal(job.read(), expected_result(query, awkward_dir))
    if job_class is FeatureStream:
        assert job.read().count() + job.quarantine.read().count() == len(table)


def _process_batch(job, batch_no, *bars):
    job.absorb(create_df(job.spark, "price_bars", bars), batch_no)


def test_resuming_existing_tables_without_checkpoint_raises(spark, tmp_path):
    job = LatestPrices(spark, str(tmp_path / "job"))
    _process_batch(job, 0, (1, midnight_bar_time("2001-01-02"), 3.0, 10, "A", "usa"))
    (tmp_path / "landing").mkdir()
    with pytest.raises(ValueError, match="has no checkpoint"):
        job.catch_up(str(tmp_path / "landing"))


def test_forward_return_is_backfilled_when_next_bar_arrives(spark, tmp_path):
    job = FeatureStream(spark, str(tmp_path))
    _process_batch(job, 0, (1, midnight_bar_time("2001-01-02"), 3.0, 10, "A", "usa"))
    assert_rows_equal(job.read().select("row_no", "fwd_return"), [(1, None)])
    new_bars = [
        (2, "2001-01-01"),
        (3, "2001-01-02"),
        (4, "2001-13-01"),
        (5, "2001-01-03"),
    ]
    _process_batch(
        job,
        1,
        *[
            (row_no, midnight_bar_time(day), 3.0, 20, "A", "usa")
            for row_no, day in new_bars
        ],
    )
    assert_rows_equal(
        job.read().select("row_no", "fwd_return", "change_vol"),
        [(1, 0.0, None), (5, None, 1.0)],
    )
    assert_rows_equal(
        job.quarantine.read().select("row_no", "status"),
        [(2, "late"), (3, "repeated"), (4, "bad_date")],
    )


def test_updated_bar_is_retracted_from_previous_country_and_day(spark, tmp_path):
    job = DailyVolume(spark, str(tmp_path))
    _process_batch(job, 0, (1, "2001-01-01 18:00:00-18:00", 1e15, 7, "A", "usa"))
    _process_batch(job, 1, (2, "2001-01-03 06:00:00+18:00", 0.5, 4, "A", "japan"))
    _process_batch(job, 2, (3, "no date", 1.0, 1, "A", "usa"))
    assert_rows_equal(
        job.read().selectExpr("country", "day(trade_date)", "bar_count", "turnover"),
        [("japan", 3, 1, 2.0)],
    )


def test_recomputed_daily_total_includes_bars_from_adjacent_utc_days(spark, tmp_path):
    job = DailyVolume(spark, str(tmp_path))
    max_offset_time = "2001-01-09 00:00:00+18:00"
    min_offset_time = "2001-01-11 23:00:00-18:00"
    _process_batch(
        job,
        0,
        (1, max_offset_time, 1.0, 1, "A", "usa"),
        (2, min_offset_time, 1.0, 2, "A", "usa"),
    )
    _process_batch(job, 1, (3, "2001-01-10 12:00:00+00:00", 1.0, 4, "A", "usa"))
    assert_rows_equal(
        job.read().selectExpr("day(trade_date)", "total_volume"),
        [(9, 1), (10, 4), (11, 2)],
    )


def test_single_day_batch_scans_only_nearby_partitions(spark, tmp_path):
    date_expr = (
        "date_add(DATE '1990-01-01', int(id % 5000)) || ' 00:00:00-05:00' AS date_text"
    )
    value_exprs = (
        "1D AS close_price",
        "5L AS volume",
        "'T' || id DIV 5000 AS ticker",
        "'usa' AS country",
    )
    job = DailyVolume(spark, str(tmp_path))
    job.absorb(
        spark.range(50_000).selectExpr("id AS row_no", date_expr, *value_exprs), 0
    )
    with rows_scanned(spark) as scan_metrics:
        _process_batch(
            job, 1, (50_000, midnight_bar_time("2001-01-02"), 3.0, 10, "A", "usa")
        )
    assert scan_metrics.rows < 50_000 / 6
    assert_rows_equal(
        job.read().filter("bar_count != 10").select("bar_count", "total_volume"),
        [(11, 60)],
    )


def test_batches_clean_up_scratch_folders(
    spark, awkward_dir, tmp_path, large_data_plans
):
    job = RateService(
        spark, str(tmp_path), load_table(spark, awkward_dir, "curve_knots")
    )
    scratch_root = Path(
        create_scratch_folder(spark, "test").removeprefix("file:")
    ).parent
    existing_dirs = set(scratch_root.glob("tickloom-step-*"))
    responses_df = job.replay(
        load_table(spark, awkward_dir, "rate_requests"), "request_id", 2
    )
    assert set(scratch_root.glob("tickloom-step-*")) == existing_dirs
    assert_tables_equal(
        responses_df, expected_result("stream_rate_requests", awkward_dir)
    )


def test_seven_day_gap_splits_sessions_and_late_bar_merges_them(spark, tmp_path):
    job = TradingSessions(spark, str(tmp_path))
    _process_batch(
        job,
        0,
        *[
            (day, f"1970-01-0{day} 00:00:00+00:00", 1.0, 1, "A", "usa")
            for day in (1, 8)
        ],
    )
    assert_rows_equal(job.read(), [("A", 0, 0, 1), ("A", 604_800, 604_800, 1)])
    _process_batch(job, 1, (9, "1970-01-01 00:00:01+00:00", None, 1, "A", None))
    assert_rows_equal(job.read(), [("A", 0, 604_800, 3)])


def test_file_ingest_keeps_latest_record_per_key(spark, either_data):
    latest_by_key = {}
    for file_id, record_no, day, close, volume, ticker, country in sorted(
        read_files_sequentially(either_data)[1]
    ):
        if ticker is not None and day is not None:
            latest_by_key[ticker, day] = (
                ticker,
                day,
                close,
                volume,
                country,
                file_id,
                record_no,
            )
    assert_rows_equal(
        queries.stream_file_ingest(spark, either_data), latest_by_key.values()
    )


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = FolderIngest(spark, str(tmp_path / "job"))
    landing_dir.mkdir()

    def write_landing_file(name, file_format, tickers, close, mtime):
        table = pa.table(
            {
                "Ticker": tickers,
                "Date": ["day"] * len(tickers),
                "Close": [close] * len(tickers),
            }
        )
        (landing_dir / name).write_bytes(serialize_table(table, file_format))
        os.utime(landing_dir / name, (mtime, mtime))

    write_landing_file("z first.csv", "csv", ["A", "B", "C", None], 1.0, mtime=10**9)
    write_landing_file("a second.feather", "feather", ["B"], 2.0, mtime=10**9 + 1)
    write_landing_file("mislabelled.parquet", "csv", ["A"], 9.0, mtime=10**9 + 2)
    job.catch_up(str(landing_dir))
    write_landing_file("z first.csv", "csv", ["A"], 9.0, mtime=10**9)
    write_landing_file("old but late.parquet", "parquet", ["C"], 3.0, mtime=1)
    with stopping_at("panel", commit=2), pytest.raises(StreamingQueryException):
        job.catch_up(str(landing_dir))
    job.catch_up(str(landing_dir))
    assert_rows_equal(
        job.read().select("ticker", "close_price"), [("A", 1.0), ("B", 2.0), ("C", 3.0)]
    )
    assert_rows_equal(job.failed_files().select("status"), [("unreadable",)])
    assert job.keyless_records.read().count() == 1
    (landing_dir / "no bytes.csv").touch()
    job.catch_up(str(landing_dir))
    failed_names_df = job.failed_files().selectExpr(
        "substring_index(file_path, '/', -1)"
    )
    assert_rows_equal(failed_names_df, [("mislabelled.parquet",), ("no bytes.csv",)])
