from math import nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import serialize_table
from tests.file_by_file import read_files_sequentially
from tests.support import assert_rows_equal, create_df, table_to_rows
from tickloom.plans.files import queries
from tickloom.plans.files.mixed import read_price_files
from tickloom.sources import csv_batches, deliveries
from tickloom.streaming.queries import stream_file_ingest


def test_mixed_format_read_matches_sequential_read(spark, either_data):
    reports, records = read_files_sequentially(either_data)
    assert {report[3] for report in reports} == {
        "ok",
        "unreadable",
        "unknown extension",
        "file does not exist",
    }
    assert_rows_equal(queries.file_read_report(spark, either_data), reports)
    assert_rows_equal(queries.read_files_by_extension(spark, either_data), records)


def test_feather_round_trip_preserves_panel(spark, either_data):
    bars = pq.read_table(f"{either_data}/price_bars.parquet")
    expected = [
        tuple(value if value == value else None for value in row)
        for row in table_to_rows(bars)
    ]
    assert_rows_equal(
        queries.feather_scan(spark, either_data), expected, absolute=0, relative=0
    )


@pytest.mark.parametrize("chunk_rows", [1, 100])
def test_reads_paths_by_extension_and_continues_on_failure(
    spark, tmp_path, monkeypatch, chunk_rows
):
    monkeypatch.setattr(csv_batches, "_CHUNK_ROWS", chunk_rows)
    loosely_typed_table = pa.table(
        {
            "Volume": [3.0, 2.5, nan, 1e30],
            "Close": ["1.5", "x", None, "2"],
            "Ticker": [7] * 4,
        }
    )
    # The corrupt files are synthetic.
    files = {
        "a [1].CSV": b'\xef\xbb\xbfTicker,Close,Volume\r\n"x\ny",1e1,NA\r\n\r\n B ,halted\r\n',
        "b.parquet": serialize_table(loosely_typed_table, "parquet"),
        "long.csv": b"Close\n1\n2,3\n",
        "open.csv": b'Close\n"1\n',
        "latin.csv": b"Ticker\n\xe9\n",
        "cut.feather": serialize_table(loosely_typed_table, "feather")[:-20],
        "c.txt": b"Close\n1\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "folder.csv").mkdir()
    paths = [str(tmp_path / name) for name in [*files, "absent.csv", "folder.csv"]]
    result = read_price_files(spark, paths, str(tmp_path / "store"))
    statuses = [
        "ok",
        "ok",
        *["unreadable"] * 4,
        "unknown extension",
        "file does not exist",
        "unreadable",
    ]
    assert_rows_equal(
        result.report.select("file_id", "status"), enumerate(statuses, start=1)
    )
    assert_rows_equal(
        result.records.drop("date_text", "country"),
        [
            (1, 1, 10.0, None, "x\ny"),
            (1, 2, None, None, " B "),
            (2, 1, 1.5, 3, "7"),
            (2, 2, None, None, "7"),
            (2, 3, None, None, "7"),
            (2, 4, 2.0, None, "7"),
        ],
    )


def test_files_exceeding_buffer_limit_are_read_in_two_passes(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(deliveries, "_HELD_BYTES", 0)
    monkeypatch.setattr(csv_batches, "_CHUNK_ROWS", 3)
    assert_rows_equal(
        queries.read_files_by_extension(spark, awkward_dir),
        read_files_sequentially(awkward_dir)[1],
    )


@pytest.mark.parametrize("kind", ["feather1", "feather"])
def test_single_byte_feather_corruption_does_not_fail_job(spark, tmp_path, kind):
    # The corrupt files are synthetic: each has one byte inverted.
    valid = serialize_table(
        pa.table({"Date": ["day"], "Close": [1.5], "Ticker": ["A"]}), kind
    )
    corrupted = [
        valid[:offset] + bytes([valid[offset] ^ 0xFF]) + valid[offset + 1 :]
        for offset in range(len(valid))
    ]
    files = [
        (file_id, f"{file_id}.feather", content)
        for file_id, content in enumerate([*corrupted, valid])
    ]
    create_df(spark, "price_files", files).write.parquet(
        str(tmp_path / "price_files.parquet")
    )

    statuses = dict(
        table_to_rows(
            queries.file_read_report(spark, str(tmp_path)).select("file_id", "status")
        )
    )
    assert len(statuses) == len(files) and set(statuses.values()) == {
        "ok",
        "unreadable",
    }
    for query in (queries.read_files_by_extension, stream_file_ingest):
        records_df = query(spark, str(tmp_path)).filter(f"file_id = {len(corrupted)}")
        assert_rows_equal(
            records_df.select("date_text", "close_price", "ticker"), [("day", 1.5, "A")]
        )
