"""Read delivered curve files into the ``curve_files`` and ``curve_knots`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import parse_decimal, parse_integer
from tickloom.functions.text import column_index, parse_header, split_csv, unquote
from tickloom.operators.lookup import Lookup
from tickloom.operators.numbering import add_row_numbers
from tickloom.sources.lines import parse_file_headers, is_data_line, read_lines

# CSV header names for a knot's days to maturity and its zero rate in percent.
_HEADERS = ("days", "rate")


def read_curves(
    spark: SparkSession, path: str, first_id: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the files and knots of the curves at or below ``path``, with IDs assigned from ``first_id`` in path order.

    A non-numeric value becomes null, which invalidates its curve without affecting the others.
    When loading a later delivery into a store, set ``first_id`` above the highest stored ID.
    """
    lines = read_lines(spark, path)
    layouts = parse_file_headers(
        lines,
        lambda header: {
            name: column_index(parse_header(header), name) for name in _HEADERS
        },
    )
    numbered = add_row_numbers(layouts.table, ["file_path"], "nth")
    file_lookup = Lookup(
        numbered.withColumn("curve_id", F.col("nth") + (first_id - 1)), "file_path"
    )
    days, rate = (F.trim(unquote(F.get("fields", name))) for name in _HEADERS)
    knots = (
        file_lookup.join(lines)
        .filter(is_data_line())
        .withColumn("fields", split_csv(F.col("line_text")))
        .select(
            "curve_id",
            parse_integer(days).alias("tenor_days"),
            parse_decimal(rate).alias("rate"),
        )
    )
    return file_lookup.table.select("curve_id", "file_path"), knots
