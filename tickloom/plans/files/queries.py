"""Entry points for the file jobs, which read from a data directory and write any tables to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import nan_to_null
from tickloom.plans.files import csv_prices, mixed
from tickloom.scratch import create_scratch_folder
from tickloom.sources.feather import read_feather, write_feather
from tickloom.sources.tables import load_table


def price_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV price files into a typed table, quarantine invalid lines, and return each line with its status."""
    lines = load_table(spark, data_dir, "price_lines")
    return (
        csv_prices.load_price_lines(lines, create_scratch_folder(spark, "csv-prices"))
        .read()
        .drop("line_text")
    )


def price_features_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full price pipeline, from raw CSV lines to a stored feature table."""
    lines = load_table(spark, data_dir, "price_lines")
    return csv_prices.features_from_lines(
        lines, create_scratch_folder(spark, "csv-features")
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types, to expose schema mismatches between files."""
    return csv_prices.infer_column_types(load_table(spark, data_dir, "price_lines"))


def read_files_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a mix of CSV, Parquet and Feather price files into one table, reporting those that fail."""
    files = load_table(spark, data_dir, "price_files")
    return mixed.read_price_files(
        spark, files, create_scratch_folder(spark, "price-files")
    ).records


def file_read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's read status, record count and column names."""
    return mixed.report_files(spark, load_table(spark, data_dir, "price_files"))


def feather_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the full price panel through Feather files with multiple record batches."""
    output_dir = f"{create_scratch_folder(spark, 'feather')}/bars"
    write_feather(load_table(spark, data_dir, "price_bars"), output_dir)
    return read_feather(spark, output_dir).withColumn(
        "close_price", nan_to_null(F.col("close_price"))
    )
