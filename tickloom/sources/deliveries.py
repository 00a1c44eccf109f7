"""Read many delivered files of mixed formats, some of which may be missing or corrupt.

Decoding is all-or-nothing per file: a file yields either all of its records, or none and a failure status. Spark
distributes the files across tasks for decoding. For a single very large file, prefer :func:`readers.read_table`,
which splits the file.
"""

import csv
import io
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.filesystem import FILE_DOES_NOT_EXIST, StoragePath, arrow_location
from tickloom.functions.numbers import nan_to_null, parse_decimal, parse_integer
from tickloom.sources.csv_batches import open_ragged_csv, open_well_formed_csv
from tickloom.sources.feather import open_feather
from tickloom.sources.readers import detect_format

_ReaderFactory = Callable[[pa.NativeFile], pa.RecordBatchReader]

# Upper bound on the compression ratio of any codec these formats use.
_MAX_EXPANSION_RATIO = 1 << 15

# Files whose decoded size exceeds this are validated first and then reread, instead of being buffered in memory.
_HELD_BYTES = 128 << 20

_REPORT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "file_format": pa.string(),
        "status": pa.string(),
        "record_count": pa.int64(),
        "column_names": pa.list_(pa.string()),
    }
)
_NUMBER_TYPES = {"double": pa.float64(), "bigint": pa.int64()}


class FileColumn(NamedTuple):
    """A column to extract: its exact ``header`` in the files and its type (``string``, ``double`` or ``bigint``)."""

    header: str
    kind: str


class _FileContent(NamedTuple):
    """The decoded content of a readable file. ``batches`` rereads the file if it was too large to buffer."""

    names: list[str]
    record_count: int
    batches: Iterable[pa.RecordBatch]


def paths_to_dataframe(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Build the input DataFrame for :func:`decode_files`, assigning each path a 1-based ``file_id``."""
    qualified_paths = pa.array(
        [StoragePath(spark, path).qualified() for path in paths], pa.string()
    )
    return spark.createDataFrame(
        pa.table(
            {
                "file_id": np.arange(len(qualified_paths)) + 1,
                "file_path": qualified_paths,
            }
        )
    )


def decode_files(files: DataFrame, columns: Mapping[str, FileColumn]) -> DataFrame:
    """Decode each file based on its extension. Split the result with :func:`file_reports` and :func:`file_records`.

    ``files`` must have ``file_id`` and ``file_path``. An optional ``file_bytes`` column supplies the content (null
    for a missing file); without it, tasks open the paths. ``columns`` maps output names to file columns. Missing
    columns, NaN and unparseable numbers become null.
    """
    text_fields = [(f"{name}_text", pa.string()) for name in columns]
    number_fields = [
        (f"{name}_number", _NUMBER_TYPES[kind])
        for name, (_, kind) in columns.items()
        if kind != "string"
    ]
    schema = pa.schema(
        [*_REPORT_SCHEMA, ("record_no", pa.int64()), *text_fields, *number_fields]
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files_in_task = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        return _coalesce_batches(
            chain.from_iterable(
                _decode_file(file, columns, schema) for file in files_in_task
            )
        )

    input_df = files.select(
        *[
            name
            for name in ("file_id", "file_path", "file_bytes")
            if name in files.columns
        ]
    )
    decoded = _ensure_parallelism(input_df).mapInArrow(
        decode_partition, from_arrow_schema(schema)
    )
    typed_cols = [
        _typed_column(name, column.kind).alias(name) for name, column in columns.items()
    ]
    return decoded.select(*_REPORT_SCHEMA.names, "record_no", *typed_cols)


def file_reports(decoded: DataFrame) -> DataFrame:
    """One row per file. Its ``status`` is ``file does not exist``, ``unknown extension``, ``unreadable`` or ``ok``."""
    return decoded.where(F.col("record_no").isNull()).select(*_REPORT_SCHEMA.names)


def file_records(decoded: DataFrame) -> DataFrame:
    """Return one row per record of each readable file, numbered from 1 in file order."""
    return decoded.where(F.col("record_no").isNotNull()).drop(*_REPORT_SCHEMA.names[1:])


def _typed_column(name: str, kind: str) -> Column:
    """Return the column as type ``kind``, whether the file stored it as a number or as text."""
    text = F.col(f"{name}_text")
    number = F.col(f"{name}_number")
    if kind == "double":
        return F.coalesce(nan_to_null(number), parse_decimal(text))
    return F.coalesce(number, parse_integer(text)) if kind == "bigint" else text


def _ensure_parallelism(files: DataFrame) -> DataFrame:
    """Repartition input that has too few partitions, since decoding is far more expensive than scanning."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if files.rdd.getNumPartitions() >= parallelism
        else files.repartition(parallelism, "file_id")
    )


def _decode_file(
    file: dict, columns: Mapping[str, FileColumn], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a file's report row, followed by its records."""
    file_format = detect_format(file["file_path"])
    file_type = _get_file_type(file)
    report = {
        "file_id": file["file_id"],
        "file_path": file["file_path"],
        "file_format": file_format,
    }
    readers = _READERS.get(file_format, ()) if file_type == FileType.File else ()
    content = next(filter(None, (_check(file, reader) for reader in readers)), None)
    if content:
        report |= {
            "status": "ok",
            "record_count": content.record_count,
            "column_names": content.names,
        }
    elif file_type == FileType.NotFound:
        report["status"] = FILE_DOES_NOT_EXIST
    else:
        report["status"] = "unreadable" if file_format else "unknown extension"
    yield pa.RecordBatch.from_pylist([report], schema)
    if content and columns:
        yield from _to_record_batches(content.batches, file["file_id"], columns, schema)


def _get_file_type(file: dict) -> FileType:
    """Return the ``FileType``. Unreachable storage raises, so Spark retries the task instead of rejecting the file."""
    if "file_bytes" in file:
        return FileType.NotFound if file["file_bytes"] is None else FileType.File
    filesystem, location = arrow_location(file["file_path"])
    return filesystem.get_file_info(location).type


class _StoredFile(io.RawIOBase):
    """File wrapper that raises ``RuntimeError`` on read failures, as Arrow also uses ``OSError`` for corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seek = file.seek
        self.tell = file.tell
        self.close = file.close

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise RuntimeError(f"the storage failed: {error}") from error


def _open(file: dict) -> pa.NativeFile:
    if "file_bytes" in file:
        return pa.BufferReader(file["file_bytes"])
    filesystem, location = arrow_location(file["file_path"])
    return pa.PythonFile(_StoredFile(filesystem.open_input_file(location)), "r")


def _open_parquet(source: pa.NativeFile) -> pa.RecordBatchReader:
    file = pq.ParquetFile(source)
    return pa.RecordBatchReader.from_batches(
        file.schema_arrow, file.iter_batches(use_threads=False)
    )


# Readers for each format, in fallback order.
_READERS = {
    "csv": [open_well_formed_csv, open_ragged_csv],
    "parquet": [_open_parquet],
    "feather": [open_feather],
}


def _check(file: dict, open_reader: _ReaderFactory) -> _FileContent | None:
    """Decode and validate a whole file, returning None if it is corrupt. Memory and storage errors fail the task."""
    buffered, decoded_bytes, record_count = [], 0, 0
    with _open(file) as source:
        file_bytes = source.size()
        try:
            reader = open_reader(source)
            for batch in reader:
                batch.validate(full=True)
                record_count += batch.num_rows
                decoded_bytes += batch.nbytes
                if decoded_bytes <= _HELD_BYTES:
                    buffered.append(batch)
            names = reader.schema.names
        except (MemoryError, pa.ArrowCapacityError) as error:
            if not _is_implausible_allocation(error, file_bytes):
                raise
            return None
        except (pa.ArrowException, csv.Error, ValueError, OSError):
            return None
    return _FileContent(
        names,
        record_count,
        (
            buffered
            if decoded_bytes <= _HELD_BYTES
            else _reread_batches(file, open_reader)
        ),
    )


def _is_implausible_allocation(error: Exception, file_bytes: int) -> bool:
    """Return whether Arrow requested more memory than a file of this size could need, a sign of a corrupt length."""
    size_match = re.search(r"alloc of size (\d+) failed", str(error))
    return (
        int(size_match[1]) > _MAX_EXPANSION_RATIO * file_bytes + (1 << 30)
        if size_match
        else False
    )


def _reread_batches(
    file: dict, open_reader: _ReaderFactory
) -> Iterator[pa.RecordBatch]:
    with _open(file) as source:
        yield from open_reader(source)


def _to_record_batches(
    batches: Iterable[pa.RecordBatch],
    file_id: int,
    columns: Mapping[str, FileColumn],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Number a file's records and conform them to ``schema``.

    Numeric values of numeric columns stay numeric; all others are passed on as strings for Spark to parse.
    """
    offset = 0
    for batch in batches:
        num_rows, names = batch.num_rows, batch.schema.names
        arrays = {
            "file_id": np.full(num_rows, file_id),
            "record_no": np.arange(offset + 1, offset + num_rows + 1),
        }
        for name, column in columns.items():
            if column.header in names:
                values = batch.column(names.index(column.header))
                if column.kind != "string" and (
                    pa.types.is_integer(values.type)
                    or pa.types.is_floating(values.type)
                ):
                    arrays[f"{name}_number"] = _cast_to_number(
                        values, _NUMBER_TYPES[column.kind]
                    )
                else:
                    arrays[f"{name}_text"] = _cast_to_string(values)
        yield pa.record_batch(
            [
                arrays.get(field.name, pa.nulls(num_rows, field.type))
                for field in schema
            ],
            schema,
        )
        offset += num_rows


def _cast_to_number(values: pa.Array, kind: pa.DataType) -> pa.Array:
    """Cast numbers of any width to ``kind``. For an integer target, values not representable as int64 become null."""
    converted = values.cast(kind, safe=False)
    if values.type == kind or kind == pa.float64():
        return converted
    is_lossless = pc.equal(
        converted.cast(pa.float64(), safe=False), values.cast(pa.float64(), safe=False)
    )
    return pc.if_else(is_lossless, converted, None)


def _cast_to_string(values: pa.Array) -> pa.Array:
    """Cast values of any type to string, returning all nulls if the cast fails."""
    try:
        return values.cast(pa.string())
    except pa.ArrowException:
        return pa.nulls(len(values), pa.string())


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Concatenate the small batches of small files, since each batch sent to the JVM has a fixed overhead."""
    pending, pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        pending_rows += batch.num_rows
        if pending_rows >= rows:
            yield pa.concat_batches(pending)
            pending, pending_rows = [], 0
    if pending:
        yield pa.concat_batches(pending)
