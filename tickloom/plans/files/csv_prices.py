"""Load CSV price files from a table of numbered lines, resolving columns from each file's own header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import parse_decimal, parse_integer
from tickloom.functions.text import (
    column_index,
    parse_header,
    missing_to_null,
    split_csv,
    unquote,
)
from tickloom.operators.lookup import Lookup
from tickloom.plans.files.layout import PRICE_FILE_COLUMNS
from tickloom.plans.prices.features import price_features
from tickloom.plans.prices.study import DEFAULT_STUDY, StudyFilter
from tickloom.sources.lines import parse_file_headers, read_lines
from tickloom.sources.store import ValidatedTable, StoredTable

_LINE_KEY = ["file_path", "line_no"]


def _is_body_line() -> Column:
    return (F.col("line_no") > F.col("header_no")) & (F.col("line_text") != "")


def _matches_header() -> Column:
    """Check that a line has valid quoting and no more fields than its header."""
    return F.coalesce(F.array_size("fields") <= F.col("width"), F.lit(False))


def _field_value(index: Column) -> Column:
    return missing_to_null(unquote(F.get("fields", index)))


def _price_layout(header: Column) -> dict[str, Column]:
    names = parse_header(header)
    indexes = {
        f"{name}_at": column_index(names, column.header)
        for name, column in PRICE_FILE_COLUMNS.items()
    }
    return {
        "width": F.array_size(names),
        "has_columns": F.least(*indexes.values()) >= 0,
        **indexes,
    }


def _generic_layout(header: Column) -> dict[str, Column]:
    names = parse_header(header)
    return {"width": F.array_size(names), "names": names}


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after a header against the price schema, with the validation result in ``status``.

    The rejection reasons are ``bad_header`` (missing price column), ``bad_shape`` (too many fields or malformed quoting)
    and ``bad_number``. ``ok`` rows hold the parsed values and rejected rows hold ``line_text``. Dates remain strings.
    """
    fields_df = (
        parse_file_headers(lines, _price_layout)
        .join(lines)
        .filter(_is_body_line())
        .withColumn("fields", split_csv(F.col("line_text")))
        .withColumns(
            {name: _field_value(F.col(f"{name}_at")) for name in PRICE_FILE_COLUMNS}
        )
    )
    close = parse_decimal(F.col("close_price"))
    volume = parse_integer(F.col("volume"))
    has_bad_number = (F.col("close_price").isNotNull() & close.isNull()) | (
        F.col("volume").isNotNull() & volume.isNull()
    )
    status = (
        F.when(~F.col("has_columns"), "bad_header")
        .when(~_matches_header(), "bad_shape")
        .when(has_bad_number, "bad_number")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return fields_df.withColumns(
        {"status": status, "close_price": close, "volume": volume}
    ).select(
        *_LINE_KEY,
        "status",
        *[F.when(is_valid, F.col(name)).alias(name) for name in PRICE_FILE_COLUMNS],
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
    )


def load_price_lines(lines: DataFrame, path: str) -> ValidatedTable:
    """Append parsed lines to the table at ``path`` and its quarantine, skipping files that are already loaded."""
    table = ValidatedTable(lines.sparkSession, path)
    if table.exists():
        lines = Lookup(table.read().select("file_path").distinct(), "file_path").join(
            lines, "left_anti"
        )
    table.append(parse_price_lines(lines))
    return table


def features_from_lines(
    lines: DataFrame, output_dir: str, study: StudyFilter = DEFAULT_STUDY
) -> DataFrame:
    """Run the full price pipeline on CSV lines, treating all files as one panel, and return the feature table.

    Valid and rejected lines are written to ``output_dir/lines`` and features to ``output_dir/features``. A rerun
    overwrites both.
    """
    lines_table = ValidatedTable(lines.sparkSession, f"{output_dir}/lines")
    lines_table.replace(parse_price_lines(lines))
    features_df = price_features(lines_table.accepted(), study, tiebreak=_LINE_KEY)
    return StoredTable(lines.sparkSession, f"{output_dir}/features").replace(
        features_df
    )


def features_from_csv(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    study: StudyFilter = DEFAULT_STUDY,
) -> DataFrame:
    """Run :func:`features_from_lines` on a CSV file or a directory of CSV files."""
    return features_from_lines(read_lines(spark, csv_path), output_dir, study)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its well-formed records.

    A column is ``bigint`` if every value is a 64-bit integer and none is missing, ``double`` if every value is
    numeric or missing, and ``string`` otherwise. All columns of a file with no records are ``string``.
    """
    layouts = parse_file_headers(lines, _generic_layout)
    is_record = F.col("is_record")
    value = F.col("value")
    cells_df = (
        layouts.join(lines)
        .withColumn("fields", split_csv(F.col("line_text")))
        .withColumn("is_record", _is_body_line() & _matches_header())
        .withColumn("index", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
        .withColumn("value", F.when(is_record, _field_value(F.col("index"))))
    )
    counts_df = cells_df.groupBy("file_path", "index").agg(
        F.count_if(is_record).alias("record_count"),
        F.count(value).alias("present"),
        F.count(parse_integer(value)).alias("integers"),
        F.count(parse_decimal(value)).alias("numbers"),
    )
    inferred_type = (
        F.when(F.col("record_count") == 0, "string")
        .when(F.col("integers") == F.col("record_count"), "bigint")
        .when(F.col("numbers") == F.col("present"), "double")
        .otherwise("string")
    )
    return counts_df.join(layouts.table, "file_path").select(
        "file_path",
        (F.col("index") + 1).alias("column_no"),
        F.get("names", "index").alias("column_name"),
        inferred_type.alias("inferred_type"),
        "record_count",
        (F.col("record_count") - F.col("present")).alias("missing_count"),
    )
