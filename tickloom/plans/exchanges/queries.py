"""Entry points for the exchange jobs, which read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.exchanges import groups, lists
from tickloom.sources.tables import load_table, load_tables


def zip_exchange_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each delivery's two parallel lists into one row per position."""
    return lists.zip_lists(load_table(spark, data_dir, "exchange_lists"))


def exchange_lists_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's exchange groups, with their codes in list order."""
    return lists.group_lists(load_table(spark, data_dir, "exchange_lists"))


def exchange_codes_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the exchange codes by group, preserving input order."""
    return lists.collect_codes_by_group(load_table(spark, data_dir, "exchange_pairs"))


def exchange_code_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each group's ordered codes, for groups too large to fit in one row."""
    return lists.collect_code_pages(
        load_table(spark, data_dir, "exchange_pairs")
    ).withColumnRenamed("items", "codes")


def exchange_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange codes that are listed under more than one group."""
    return groups.find_code_conflicts(load_table(spark, data_dir, "exchange_pairs"))


def exchange_group_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of exchange groups that share codes, directly or transitively."""
    return groups.merge_overlapping_groups(
        load_table(spark, data_dir, "exchange_pairs")
    )


def exchange_group_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly traded value of each exchange group."""
    return groups.monthly_turnover(
        *load_tables(spark, data_dir, "price_bars", "exchange_pairs")
    )
