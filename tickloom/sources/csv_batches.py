"""Parse a single UTF-8 CSV file with a header inside a task, reading all columns as strings and skipping empty lines.

Well-formed files use Arrow's parser. It does not validate quoting and cannot pad short records, so other files fall
back to Python's parser, which is ten times slower and returns the same rows for any file that both support.
"""

import csv
import io
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import chain, islice, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

from tickloom.functions.text import MISSING_TOKENS

_CHUNK_ROWS = 10_000
_BLOCK_BYTES = 4 << 20
_QUOTE_ADJACENT_BYTES = list(b'",\r\n')


def open_well_formed_csv(source: pa.NativeFile) -> pa.RecordBatchReader:
    """Read with Arrow's parser. Fails on invalid quoting or a record whose field count differs from the header's."""
    first_block = source.read(_BLOCK_BYTES).decode("utf-8-sig", errors="ignore")
    names = next(filter(None, csv.reader(io.StringIO(first_block, newline=""))), None)
    if names is None or not _has_valid_quoting(source):
        raise csv.Error("the file is not well formed")
    source.seek(0)
    positional_names = [str(index) for index in range(len(names))]
    reader = arrow_csv.open_csv(
        source,
        arrow_csv.ReadOptions(
            column_names=positional_names, use_threads=False, block_size=_BLOCK_BYTES
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(positional_names, pa.string()),
            null_values=MISSING_TOKENS,
            strings_can_be_null=True,
        ),
    )
    batches = (
        (batch if index else batch[1:]).rename_columns(names)
        for index, batch in enumerate(reader)
    )
    return pa.RecordBatchReader.from_batches(_string_schema(names), batches)


def open_ragged_csv(source: pa.NativeFile) -> pa.RecordBatchReader:
    """Read with Python's parser, padding short records with nulls. Fails on extra fields or invalid quoting."""
    csv.field_size_limit(sys.maxsize)
    records = filter(
        None, csv.reader(io.TextIOWrapper(source, "utf-8-sig", newline=""), strict=True)
    )
    names = next(records, None)
    if names is None:
        raise csv.Error("there is no header")
    schema = _string_schema(names)
    null_tokens = pa.array(MISSING_TOKENS)

    def iter_batches() -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(records, _CHUNK_ROWS)):
            arrays = [
                pa.array(column[1:], pa.string())
                for column in zip_longest(names, *chunk)
            ]
            if len(arrays) > len(names):
                raise csv.Error("a record has more fields than the header")
            yield pa.record_batch(
                [
                    pc.if_else(pc.is_in(array, null_tokens), None, array)
                    for array in arrays
                ],
                schema,
            )

    return pa.RecordBatchReader.from_batches(schema, iter_batches())


def _string_schema(names: list[str]) -> pa.Schema:
    return pa.schema([(name, pa.string()) for name in names])


def _has_valid_quoting(source: pa.NativeFile) -> bool:
    """Check that quotes are balanced and each pair is at a field boundary or adjacent to another pair (an escape).

    Also return False if a block ends on a quoted carriage return, because Arrow would drop a following line feed.
    """
    source.seek(0)
    blocks = iter(lambda: source.read(_BLOCK_BYTES), b"")
    prev_tail, in_quotes = b"\n", 0
    for block in chain([next(blocks).removeprefix(BOM_UTF8)], blocks, [b"\n"]):
        data = np.frombuffer(prev_tail + block, np.uint8)
        quote_offsets = np.flatnonzero(data[1:-1] == ord('"')) + 1
        adjacent_bytes = np.append(
            data[quote_offsets[in_quotes::2] - 1],
            data[quote_offsets[1 - in_quotes :: 2] + 1],
        )
        prev_tail = data[-2:].tobytes()
        in_quotes = (in_quotes + len(quote_offsets)) % 2
        if (
            not np.isin(adjacent_bytes, _QUOTE_ADJACENT_BYTES).all()
            or in_quotes
            and block.endswith(b"\r")
        ):
            return False
    return not in_quotes
