"""Tests for decoding a single file within a task. Corrupt contents and failures are synthetic."""

import csv
import random
from unittest import mock

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from tests.awkward import serialize_table
from tests.support import assert_rows_equal, create_df
from tickloom.filesystem import arrow_location
from tickloom.sources import csv_batches, deliveries


def _try_decode(open_reader, content):
    try:
        return open_reader(pa.BufferReader(content)).read_all()
    except (csv.Error, ValueError):
        return None


@pytest.mark.parametrize("block_bytes", [32, 1 << 20])
def test_arrow_reader_matches_strict_parser_on_accepted_input(monkeypatch, block_bytes):
    monkeypatch.setattr(csv_batches, "_BLOCK_BYTES", block_bytes)
    rng, accepted_count = random.Random(1), 0
    fields = ["", "NA", '"NA"', " é ", '""', '"a,""b"""', '"x\r\n\ny"', "\\"] * 5 + [
        '"open',
        'a"b',
        '"a"b',
        "1,2",
    ]
    for _ in range(1500):
        lines = [
            ",".join(rng.choices(fields, k=2))
            + rng.choice(["\n", "\r\n", "\r", "\n\n"])
            for _ in range(5)
        ]
        content = (rng.choice(["", "\ufeff", "\n"]) + "".join(lines)).encode()[
            : rng.choice([None, -1, -3])
        ]
        if (
            table := _try_decode(csv_batches.open_well_formed_csv, content)
        ) is not None:
            accepted_count += 1
            assert table == _try_decode(csv_batches.open_ragged_csv, content), content
    assert accepted_count > 300


def _get_status_on_decode_error(spark, monkeypatch, error):
    def failing_reader(source):
        raise error

    monkeypatch.setitem(deliveries._READERS, "csv", [failing_reader])
    files_df = create_df(spark, "price_files", [(1, "a.csv", b"Close\n1\n")])
    return deliveries.file_reports(deliveries.decode_files(files_df, {})).select(
        "status"
    )


@pytest.mark.parametrize(
    "error",
    [
        MemoryError(),
        pa.ArrowMemoryError("malloc of size 4096 failed"),
        pa.ArrowCapacityError(),
    ],
    ids=repr,
)
def test_out_of_memory_fails_task_instead_of_marking_file_unreadable(
    spark, monkeypatch, error
):
    with pytest.raises(PythonException, match=type(error).__name__):
        _get_status_on_decode_error(spark, monkeypatch, error).collect()


def test_implausible_allocation_size_marks_file_unreadable(spark, monkeypatch):
    error = pa.ArrowMemoryError(f"malloc of size {2**50} failed")
    assert_rows_equal(
        _get_status_on_decode_error(spark, monkeypatch, error), [("unreadable",)]
    )


@pytest.mark.parametrize("kind", ["csv", "parquet", "feather", "feather1"])
def test_storage_error_on_any_read_is_not_reported_as_file_corruption(
    monkeypatch, kind
):
    def validate_with_read_limit(max_reads):
        buffer = pa.BufferReader(serialize_table(pa.table({"Close": [1.5]}), kind))
        remaining_reads = iter(range(max_reads))

        def flaky_read(size):
            if next(remaining_reads, None) is None:
                raise OSError("connection reset")
            return buffer.read(size)

        mock_fs = mock.Mock(
            open_input_file=lambda _: mock.Mock(wraps=buffer, read=flaky_read)
        )
        monkeypatch.setattr(deliveries, "arrow_location", lambda path: (mock_fs, path))
        try:
            return deliveries._check(
                {"file_path": "remote"}, deliveries._READERS[kind.rstrip("1")][0]
            ).record_count
        except RuntimeError as error:
            return str(error)

    assert {validate_with_read_limit(max_reads) for max_reads in range(20)} == {
        "the storage failed: connection reset",
        1,
    }


def test_only_schemeless_and_file_scheme_paths_are_local():
    for path in ("/a/b:c", "file:/a/b:c", "file:///a/b:c"):
        assert arrow_location(path) == (fs.LocalFileSystem(), "/a/b:c")
    with pytest.raises(pa.ArrowInvalid, match="Unrecognized filesystem"):
        arrow_location("elsewhere:/a/b")
