"""Entry points for the factor jobs, which read from a data directory and write any tables to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.arrivals import split_into_batches
from tickloom.plans.factors import parsing, releases
from tickloom.scratch import create_scratch_folder
from tickloom.sources.tables import load_table


def _load_factor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "factor_lines")


def csv_scan_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of each factor file as unparsed strings, resolving columns from the file's own header."""
    return parsing.raw_factor_rows(_load_factor_lines(spark, data_dir))


def factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first rows of each factor file as monthly fractional returns."""
    path = create_scratch_folder(spark, "factor-table")
    return parsing.store_factor_table(
        _load_factor_lines(spark, data_dir), path, columns=parsing.FILE_COLUMNS
    )


def factor_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every value column of each monthly factor file and store the result as one long-format table."""
    return parsing.store_factor_values(
        _load_factor_lines(spark, data_dir),
        create_scratch_folder(spark, "factor-values"),
    )


def factor_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each factor file's missing and duplicate months, and whether the fixed row limit still fits the file."""
    return parsing.audit_files(_load_factor_lines(spark, data_dir))


def factor_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the releases of each market's factor file into one table of current monthly factors."""
    store = releases.FactorStore(spark, create_scratch_folder(spark, "factor-store"))
    for batch_df in split_into_batches(
        _load_factor_lines(spark, data_dir), releases.release_number(), 2
    ):
        store.load(batch_df)
    return store.read()


def factor_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor values that changed between consecutive releases."""
    return releases.find_revisions(_load_factor_lines(spark, data_dir))


def factor_yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each factor file's monthly returns into yearly returns and cumulative growth."""
    return releases.yearly_returns(_load_factor_lines(spark, data_dir))
