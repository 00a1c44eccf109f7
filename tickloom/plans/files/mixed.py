"""Read CSV, Parquet and Feather price files, detecting the format by extension. Failures are isolated per file.

``files`` is a list of paths, or a DataFrame with ``file_id``, ``file_path`` and optionally ``file_bytes``.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans.files.layout import PRICE_FILE_COLUMNS
from tickloom.sources.deliveries import (
    decode_files,
    file_records,
    file_reports,
    paths_to_dataframe,
)
from tickloom.sources.store import StoredTable


class PriceFileTables(NamedTuple):
    records: DataFrame
    """The five price columns of every record in the readable files, with ``file_id`` and ``record_no``."""
    report: DataFrame
    """The per-file status report, as returned by :func:`report_files`."""


def _to_files_df(spark: SparkSession, files: DataFrame | Iterable[str]) -> DataFrame:
    return files if isinstance(files, DataFrame) else paths_to_dataframe(spark, files)


def read_price_files(
    spark: SparkSession, files: DataFrame | Iterable[str], path: str
) -> PriceFileTables:
    """Decode the files once and write their records and status report to ``path``. A rerun overwrites both."""
    section = F.when(F.col("record_no").isNull(), "report").otherwise("records")
    decoded_df = decode_files(
        _to_files_df(spark, files), PRICE_FILE_COLUMNS
    ).withColumn("section", section)
    stored_df = StoredTable(spark, path, partition_by=["section"]).replace(decoded_df)
    records_df, report_df = (
        stored_df.filter(F.col("section") == name).drop("section")
        for name in PriceFileTables._fields
    )
    return PriceFileTables(file_records(records_df), file_reports(report_df))


def report_files(spark: SparkSession, files: DataFrame | Iterable[str]) -> DataFrame:
    """Report each file's format and status, plus its record count and column names if it is readable."""
    return file_reports(decode_files(_to_files_df(spark, files), {}))
