"""Reading the ``price_files`` table in plain Python, one file at a time."""

import csv
import io
from math import isfinite

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import feather

_COLUMN_TYPES = {
    "Date": str,
    "Close": float,
    "Volume": int,
    "Ticker": str,
    "Country": str,
}


def _parse_csv_value(text: str, kind: type) -> object:
    if text in ("", "NA", "N/A", "NaN", "NULL", "null"):
        return None
    value = kind(text)
    return None if kind is float and not isfinite(value) else value


def _decode_file(content: bytes, extension: str) -> tuple[list[str], list[dict]]:
    if extension == "csv":
        names, *lines = csv.reader(io.StringIO(content.decode()))
        kinds = [_COLUMN_TYPES.get(name, str) for name in names]
        return names, [
            dict(zip(names, map(_parse_csv_value, line, kinds))) for line in lines
        ]
    table = (pq if extension == "parquet" else feather).read_table(
        pa.BufferReader(content)
    )
    return table.column_names, table.to_pylist()


def read_files_sequentially(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """A report row for each file, and a row for each record."""
    reports, records = [], []
    for file in pq.read_table(f"{data_dir}/price_files.parquet").to_pylist():
        file_id, path, content = file.values()
        extension = next(
            (
                name
                for name in ("csv", "parquet", "feather")
                if path.lower().endswith(f".{name}")
            ),
            None,
        )
        outcome = (
            "file does not exist" if content is None else "unknown extension",
            None,
            None,
        )
        rows = []
        if content is not None and extension:
            try:
                names, rows = _decode_file(content, extension)
                outcome = "ok", len(rows), names
            except (ValueError, OSError):
                outcome = "unreadable", None, None
        reports.append((file_id, path, extension, *outcome))
        for number, row in enumerate(rows, start=1):
            records.append(
                (
                    file_id,
                    number,
                    *[
                        value if value == value else None
                        for value in map(row.get, _COLUMN_TYPES)
                    ],
                )
            )
    return reports, records
