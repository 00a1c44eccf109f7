"""Read text files as a DataFrame of numbered lines: ``file_path``, ``line_no`` and ``line_text``.

Spark's CSV reader assumes one layout for all files and does not preserve line order. Jobs that need per-file
headers, the first rows of each file or the line number of a malformed record use this DataFrame instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.filesystem import StoragePath, require_path_exists
from tickloom.operators.lookup import Lookup
from tickloom.operators.series import OrderedSeries, so_far
from tickloom.scratch import materialize


def plain_path(file_uri: Column) -> Column:
    """URL-decode a file URI reported by Spark, such as ``_metadata.file_path``."""
    return F.regexp_replace(
        F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B"))),
        "^file:/+",
        "file:/",
    )


def relative_path(spark: SparkSession, base_dir: str, file_uri: Column) -> Column:
    """Return a decoded ``_metadata.file_path`` relative to ``base_dir``, or the full path if it is outside it."""
    prefix = f"{StoragePath(spark, base_dir).qualified()}/"
    path = plain_path(file_uri)
    return F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every file at or under ``path`` with 1-based line numbers. File paths are relative to that directory.

    Large files are read in parallel splits. Each split counts its own lines, and only those counts are
    accumulated per file.
    """
    require_path_exists(spark, path)
    split_keys = ["_file", "_split"]
    raw_lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_serial"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_line_count = F.sum("_size").over(
        Window.partitionBy("_file").orderBy("_split")
    )
    offsets = (
        raw_lines.groupBy(*split_keys)
        .agg(F.count("*").alias("_size"), F.max("_serial").alias("_last"))
        .withColumn("_offset", cumulative_line_count - F.col("_last"))
        .withColumn("file_path", relative_path(spark, path, F.col("_file")))
    )
    line_no = (F.col("_serial") + F.col("_offset")).alias("line_no")
    return (
        Lookup(offsets, *split_keys)
        .join(raw_lines)
        .select("file_path", line_no, "line_text")
    )


def parse_file_headers(
    lines: DataFrame, header_parser: Callable[[Column], dict[str, Column]]
) -> Lookup:
    """Return each file's first line number, ``header_no``, and the columns ``header_parser`` derives from that line.

    Join the result to the lines so that each header is parsed once per file instead of once per line.
    """
    # Filter by line number first to keep the text of all other lines out of the aggregation.
    header_line_nos = lines.groupBy("file_path").agg(
        F.min("line_no").alias("header_no")
    )
    candidate_lines = lines.filter(
        F.col("line_no") <= header_line_nos.agg(F.max("header_no")).scalar()
    )
    headers = candidate_lines.groupBy("file_path").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header"),
    )
    return Lookup(
        headers.withColumns(header_parser(F.col("header"))).drop("header"), "file_path"
    )


def is_data_line() -> Column:
    """Return a predicate for non-blank lines after the header. The lines must already be joined to their layouts."""
    return (F.col("line_no") > F.col("header_no")) & (F.trim("line_text") != "")


def number_data_lines(lines: DataFrame, layouts: Lookup) -> DataFrame:
    """Join lines to their layouts and add ``data_no``, a per-file row number that is null for non-data lines."""
    series = OrderedSeries.measure(lines, ["file_path"], ["line_no"])
    numbered = series.accumulate(
        layouts.join(lines), data_no=so_far("sum", is_data_line().cast("int"))
    )
    return numbered.withColumn("data_no", F.when(is_data_line(), F.col("data_no")))
