"""A single entry point for reading CSV, Parquet and Feather tables. Large files are split across tasks."""

import re
from collections import defaultdict
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tickloom.filesystem import require_path_exists
from tickloom.functions.text import (
    column_index,
    parse_header,
    missing_to_null,
    split_csv,
    unquote,
)
from tickloom.scratch import cached
from tickloom.sources.feather import read_feather
from tickloom.sources.lines import (
    parse_file_headers,
    number_data_lines,
    plain_path,
    read_lines,
)

FORMATS = ("csv", "parquet", "feather")

_LINE_ENDS = {0: "\n", 1: "\r\n", 2: "\r"}


def detect_format(path: str) -> str | None:
    """Detect the format from the path's last extension (case-insensitive). File content is never inspected."""
    extension = re.search(r"\.([A-Za-z]+)\Z", path)
    return (
        extension[1].lower() if extension and extension[1].lower() in FORMATS else None
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Read a file, directory or glob as ``file_format``, which defaults to the format of its extension.

    With a ``schema``, columns are selected by name and cast; values that fail the cast become null. A missing path
    raises ``FileNotFoundError``, an unknown format ``ValueError``, and a corrupt file the underlying reader's error.
    """
    require_path_exists(spark, path)
    match file_format or detect_format(path.rstrip("/")):
        case "csv":
            return read_csv(spark, path, schema)
        case "parquet":
            df = spark.read.parquet(path)
        case "feather":
            df = read_feather(
                spark, path, _parse_schema(schema).names if schema else None
            )
        case _:
            raise ValueError(
                f"cannot tell the format of {path}: it must be one of {', '.join(FORMATS)}"
            )
    if schema is None:
        return df
    return df.select(
        *[
            _quoted_col(field.name).try_cast(field.dataType).alias(field.name)
            for field in _parse_schema(schema)
        ]
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files using each file's own header. Columns are matched by name and are null where a file lacks them.

    With a ``schema``, common missing-value markers and values that fail the cast become null; dates stay strings
    unless the schema says otherwise. Without one, Spark infers the types. A blank first column name becomes ``_c0``.

    Quoted fields may contain line breaks. Files with multiline records are read by one task; all others are split.
    """
    dfs = [
        spark.read.csv(
            paths,
            header=True,
            escape='"',
            inferSchema=schema is None,
            multiLine=bool(sep),
            lineSep=sep,
        )
        for paths, sep in _group_csv_files_by_header(spark, path)
    ]
    df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        _reconcile_column_types(dfs),
    )
    if schema is None:
        return df
    fields = _parse_schema(schema)
    typed_cols = [
        missing_to_null(_quoted_col(field.name))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in fields
    ]
    return df.select(*typed_cols)


def _group_csv_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[list[str], str | None]]:
    """Group files that share a header and can be read together. Multiline groups also return their line separator.

    This takes one parallel scan. Paths are collected only if the files differ, and Spark lists them on the driver
    anyway.
    """
    line, row_id = F.col("value"), F.col("serial")
    lines = spark.read.text(path, lineSep="\n").select(
        line,
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("serial"),
    )
    header_candidate_id = F.when(
        (F.col("file_block_start") == 0) & ~line.isin("", "\r"), row_id
    )
    line_end = (
        F.when(~line.contains("\r"), 0)
        .when(F.instr(line, "\r") == F.length(line), 1)
        .otherwise(2)
    )
    has_open_quote = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    files = lines.groupBy("file_path").agg(
        F.min_by(
            F.xxhash64(F.substring_index(line, "\r", 1)), header_candidate_id
        ).alias("header"),
        F.when(
            F.bool_or(has_open_quote), F.min_by(line_end, header_candidate_id)
        ).alias("line_end"),
    )
    with cached(files):
        layouts = files.select("header", "line_end").distinct().take(2)
        if len(layouts) < 2:
            return [([path], _LINE_ENDS.get(layouts[0].line_end) if layouts else None)]
        escaped_path = F.regexp_replace(
            plain_path(F.col("file_path")), r"[\\*?\[\]{}]", r"\\$0"
        )
        groups = files.groupBy("header", "line_end").agg(
            F.sort_array(F.collect_list(escaped_path)).alias("paths")
        )
        return sorted(
            (group.paths, _LINE_ENDS.get(group.line_end)) for group in groups.collect()
        )


def _reconcile_column_types(dfs: list[DataFrame]) -> list[DataFrame]:
    """Cast a column to string if its types conflict across DataFrames and numeric widening cannot resolve them."""
    col_types = defaultdict(set)
    for field in chain.from_iterable(df.schema for df in dfs):
        col_types[field.name].add(
            "number"
            if isinstance(field.dataType, NumericType)
            else field.dataType.simpleString()
        )
    casts = [
        {
            name: _quoted_col(name).cast("string")
            for name in df.columns
            if len(col_types[name]) > 1
        }
        for df in dfs
    ]
    return [df.withColumns(string_cols) for df, string_cols in zip(dfs, casts)]


def read_csv_head(
    spark: SparkSession, path: str, num_rows: int, schema: StructType | str
) -> DataFrame:
    """Read the first ``num_rows`` records of each CSV file at or under ``path``. See :func:`parse_head_records`."""
    return parse_head_records(read_lines(spark, path), num_rows, schema)


def parse_head_records(
    lines: DataFrame, num_rows: int, schema: StructType | str
) -> DataFrame:
    """Parse the first ``num_rows`` records of each CSV file using its own header, with ``file_path`` and ``line_no``.

    Blank lines are skipped. Later lines are never parsed, so a trailer with a different layout is ignored.
    A column with a blank name is called ``_c<index>``; a column missing from a file is null.
    """
    fields = _parse_schema(schema).fields

    def find_column_indexes(header: Column) -> dict[str, Column]:
        names = F.transform(
            parse_header(header),
            lambda name, index: F.when(
                name == "", F.concat(F.lit("_c"), index)
            ).otherwise(name),
        )
        return {
            "indexes": F.array(*[column_index(names, field.name) for field in fields])
        }

    head_df = number_data_lines(
        lines, parse_file_headers(lines, find_column_indexes)
    ).filter(F.col("data_no") <= num_rows)
    typed_cols = [
        missing_to_null(unquote(F.get("fields", F.col("indexes")[i])))
        .try_cast(field.dataType)
        .alias(field.name)
        for i, field in enumerate(fields)
    ]
    return head_df.withColumn("fields", split_csv(F.col("line_text"))).select(
        "file_path", "line_no", *typed_cols
    )


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so names containing dots resolve literally."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")
