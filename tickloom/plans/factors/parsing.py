"""Parse monthly factor files from a table of numbered lines.

A file starts with a header whose first column name is blank. Monthly lines follow: ``yyyyMM`` and returns in percent,
padded with spaces and never quoted. The file may end with a block of yearly lines and a footer.
"""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import parse_decimal, percent_to_fraction
from tickloom.functions.records import with_pushdown_barrier
from tickloom.functions.text import column_index
from tickloom.functions.times import month_number, parse_year_month
from tickloom.operators.lookup import Lookup
from tickloom.sources.lines import parse_file_headers, number_data_lines, read_lines
from tickloom.sources.store import ValidatedTable, StoredTable

# Map factor file header names to output column names.
FACTORS = {"Mkt-RF": "mkt_rf", "SMB": "smb", "HML": "hml"}
FILE_COLUMNS = {**FACTORS, "RF": "rf", "Extra": "extra"}

# 99 years of months: the length of the monthly block in a standard file.
DEFAULT_ROW_LIMIT = 1188

_MAX_COLUMNS = 1000
_RESERVED_COLUMNS = (
    "file_path",
    "line_no",
    "line_text",
    "header_no",
    "data_no",
    "month_text",
    "month_start",
    "status",
)


def _fields(line: Column) -> Column:
    return F.split(F.trim(line), " *, *")


def _resolve_layouts(
    lines: DataFrame, columns: Mapping[str, str] = FILE_COLUMNS
) -> Lookup:
    def find_column_indexes(header: Column) -> dict[str, Column]:
        return {
            "_places": F.array(
                *[column_index(_fields(header), name) for name in columns]
            )
        }

    return parse_file_headers(lines, find_column_indexes)


def _extract_fields(
    lines: DataFrame, columns: Mapping[str, str] = FILE_COLUMNS
) -> DataFrame:
    """Add ``month_text`` and each column as trimmed strings, with null where the line or its file lacks the field."""
    indexes = {"month_text": F.lit(0)} | {
        column: F.col("_places")[i] for i, column in enumerate(columns.values())
    }
    split_df = lines.withColumn("_fields", F.split("line_text", ","))
    return split_df.withColumns(
        {column: F.trim(F.get("_fields", index)) for column, index in indexes.items()}
    )


def _parse_values(
    lines: DataFrame,
    rescale: Collection[str] = tuple(FACTORS),
    columns: Mapping[str, str] = FILE_COLUMNS,
) -> DataFrame:
    """Parse each column as a number and add ``month_start``, which is null for non-monthly lines."""
    numeric_cols = {}
    for name, column in columns.items():
        number = parse_decimal(F.col(column))
        numeric_cols[column] = (
            percent_to_fraction(number) if name in rescale else number
        )
    month_start = F.when(
        F.col("line_no") > F.col("header_no"), parse_year_month(F.col("month_text"))
    )
    return (
        _extract_fields(lines, columns)
        .withColumn("month_start", with_pushdown_barrier(month_start))
        .withColumns(numeric_cols)
    )


def _header_names(lines: DataFrame) -> Lookup:
    return parse_file_headers(lines, lambda header: {"names": _fields(header)})


def _discover_columns(lines: DataFrame) -> dict[str, str]:
    """Map header names to unique, normalized column names: the standard columns, then any others in the headers."""
    names_df = _header_names(lines).table.select(
        F.posexplode("names").alias("place", "name")
    )
    name_rows = (
        names_df.filter("place > 0 AND name != ''")
        .select("name")
        .distinct()
        .orderBy("name")
        .take(_MAX_COLUMNS + 1)
    )
    if len(name_rows) > _MAX_COLUMNS:
        raise ValueError(
            f"the headers name over {_MAX_COLUMNS} columns: choose some, or use store_factor_values"
        )
    columns = dict(FILE_COLUMNS)
    for (name,) in name_rows:
        column = re.sub(r"[\W_]+", "_", name.lower()).strip("_") or "factor"
        while column in {*columns.values(), *_RESERVED_COLUMNS}:
            column += "_"
        columns.setdefault(name, column)
    return columns


def monthly_lines(lines: DataFrame) -> DataFrame:
    """Return every line that starts with a valid month, with no row limit and the three factors as fractions."""
    parsed_df = _parse_values(_resolve_layouts(lines).join(lines))
    monthly_df = parsed_df.filter(F.col("month_start").isNotNull())
    return monthly_df.select("file_path", "line_no", "month_start", *FACTORS.values())


def raw_factor_rows(lines: DataFrame, row_bound: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Return the fields of each file's first ``row_bound`` data lines as unparsed strings.

    Useful for debugging nulls in the factor table, which is parsed from these strings. Only absent fields are null here.
    """
    head_df = number_data_lines(lines, _resolve_layouts(lines)).filter(
        F.col("data_no") <= row_bound
    )
    return _extract_fields(head_df).select(
        "file_path", "line_no", "month_text", *FILE_COLUMNS.values()
    )


def store_factor_table(
    lines: DataFrame,
    path: str,
    row_bound: int = DEFAULT_ROW_LIMIT,
    rescale: Collection[str] = tuple(FACTORS),
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse and store the first ``row_bound`` data lines of each file as monthly returns, and return the valid rows.

    ``columns`` maps header names to output column names. It defaults to the standard columns plus all others found in
    the headers. Columns whose header name is in ``rescale`` are converted from percent to fractions. Lines within the
    limit that have an invalid month are quarantined, with their text, in the :class:`ValidatedTable` at ``path``.
    A rerun overwrites both the table and its quarantine.
    """
    columns = columns or _discover_columns(lines)
    if unknown_columns := set(rescale) - set(columns):
        raise ValueError(
            f"cannot rescale {', '.join(sorted(unknown_columns))}: the columns are {', '.join(columns)}"
        )
    head_df = number_data_lines(lines, _resolve_layouts(lines, columns)).filter(
        F.col("data_no") <= row_bound
    )
    is_invalid_month = F.col("month_start").isNull()
    validation_cols = [
        F.when(is_invalid_month, "bad_month").otherwise("ok").alias("status"),
        F.when(is_invalid_month, F.col("line_text")).alias("line_text"),
    ]
    parsed_df = _parse_values(head_df, rescale, columns)
    table = ValidatedTable(lines.sparkSession, path)
    table.replace(
        parsed_df.select(
            "file_path", "line_no", "month_start", *columns.values(), *validation_cols
        )
    )
    return table.accepted().drop("line_text")


def store_factor_values(
    lines: DataFrame, path: str, rescale: Collection[str] = tuple(FACTORS)
) -> DataFrame:
    """Unpivot each file to one row per monthly line and value column, then store and return the rows.

    ``column_no`` is 1-based, with the month as column 1. Columns whose header name is in ``rescale`` are converted from
    percent to fractions. Absent or non-numeric fields are null. A rerun overwrites the table at ``path``.
    """
    monthly_df = _parse_values(_header_names(lines).join(lines), columns={}).filter(
        F.col("month_start").isNotNull()
    )
    cells_df = monthly_df.select(
        "*", F.posexplode("names").alias("place", "factor")
    ).filter("place > 0")
    number = parse_decimal(F.trim(F.get("_fields", "place")))
    value = F.when(
        F.col("factor").isin(*rescale), percent_to_fraction(number)
    ).otherwise(number)
    column_no = (F.col("place") + 1).alias("column_no")
    values_df = cells_df.select(
        "file_path",
        "line_no",
        column_no,
        "month_start",
        "factor",
        value.alias("factor_value"),
    )
    return StoredTable(lines.sparkSession, path).replace(values_df)


def factor_table_from_csv(
    spark: SparkSession,
    csv_path: str,
    path: str,
    row_bound: int = DEFAULT_ROW_LIMIT,
    rescale: Collection[str] = tuple(FACTORS),
) -> DataFrame:
    """Run :func:`store_factor_table` on a factor file or a directory of factor files."""
    return store_factor_table(read_lines(spark, csv_path), path, row_bound, rescale)


def audit_files(lines: DataFrame, row_bound: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Count each file's missing, duplicate and incomplete months, and check whether ``row_bound`` fits the file.

    ``lines_cut`` counts the monthly lines that the limit would drop, and ``stray_lines`` counts the non-monthly lines
    that it would include.
    """
    month = F.col("month_start")
    line_count = F.col("lines")
    is_incomplete = F.array_contains(F.array(*map(F.isnull, FACTORS.values())), True)
    month_counts_df = (
        _parse_values(number_data_lines(lines, _resolve_layouts(lines)))
        .groupBy("file_path", month)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_incomplete).alias("incomplete"),
            F.count_if(F.col("data_no") <= row_bound).alias("covered"),
        )
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    expected_months = month_number(F.max(month)) - month_number(F.min(month)) + 1
    return month_counts_df.groupBy("file_path").agg(
        sum_if(line_count, month.isNotNull()).alias("monthly_lines"),
        sum_if(F.col("incomplete"), month.isNotNull()).alias("incomplete_lines"),
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.zeroifnull(expected_months - F.count(month)).alias("missing_months"),
        sum_if(line_count - 1, month.isNotNull()).alias("repeated_lines"),
        sum_if(line_count - F.col("covered"), month.isNotNull()).alias("lines_cut"),
        sum_if(F.col("covered"), month.isNull()).alias("stray_lines"),
    )
