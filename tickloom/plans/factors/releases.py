"""Upsert and compare successive releases of each market's factor file, and compound their returns.

A file's market is its path up to the first slash. Releases within a market are ordered by path.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.records import explode_records, record
from tickloom.operators.keyed import latest_per_key
from tickloom.operators.series import OrderedSeries, lookback
from tickloom.plans.factors.parsing import FACTORS, monthly_lines
from tickloom.scratch import checkpoint, materialize
from tickloom.sources.store import KeyedTable


def _market_from_path() -> Column:
    return F.substring_index("file_path", "/", 1).alias("market")


def release_number() -> Column:
    """Extract the date in ``<market>/<yyyyMMdd>.factors.csv`` as an integer, or 0 if the path has no date."""
    return F.zeroifnull(
        F.regexp_extract("file_path", "/([0-9]+)", 1).try_cast("bigint")
    )


def _latest_monthly_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate to the last line per file and month, which bounds a file's row count by its number of months."""
    return latest_per_key(
        monthly_lines(lines), ["file_path", "month_start"], ["line_no"]
    ).drop("line_no")


class FactorStore:
    """Table of each market's current monthly factors. Each month keeps its latest release, regardless of load order."""

    def __init__(self, spark: SparkSession, path: str):
        self._months = KeyedTable(
            spark, path, ["market", "month_start"], ["file_path", "line_no"]
        )

    def load(self, lines: DataFrame) -> None:
        """Upsert a batch of releases, inserting new months and updating revised ones."""
        updates_df = monthly_lines(lines).select(_market_from_path(), "*")
        self._months.merge(
            latest_per_key(updates_df, self._months.keys, self._months.precedence)
        )

    def read(self) -> DataFrame:
        return self._months.read().select(
            "market", "month_start", *FACTORS.values(), "file_path"
        )


def find_revisions(lines: DataFrame) -> DataFrame:
    """Return the factor values that changed between consecutive releases, for months present in both."""
    files_df = checkpoint(
        lines.select("file_path").distinct().select(_market_from_path(), "file_path")
    )
    series = OrderedSeries.measure(files_df, ["market"], ["file_path"])
    previous_path = F.lag("file_path").over(series.window)
    release_pairs_df = series.compute(
        files_df, lambda df: df.withColumn("previous_path", previous_path), lookback(1)
    )

    factor_struct = F.struct(*FACTORS.values()).alias("new")
    monthly_df = materialize(
        _latest_monthly_lines(lines).select("file_path", "month_start", factor_struct)
    )
    comparison_df = monthly_df.join(release_pairs_df, "file_path").join(
        monthly_df.toDF("previous_path", "month_start", "old"),
        ["previous_path", "month_start"],
    )
    factor_records = [
        record(
            factor=F.lit(name),
            old_value=F.col("old")[column],
            new_value=F.col("new")[column],
        )
        for name, column in FACTORS.items()
    ]
    return (
        comparison_df.select("*", explode_records(factor_records))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "file_path",
            "month_start",
            "factor",
            "previous_path",
            "old_value",
            "new_value",
        )
    )


def yearly_returns(lines: DataFrame) -> DataFrame:
    """Compound non-null monthly returns into calendar-year returns and cumulative growth, per file and factor."""
    factor_records = [
        record(factor=F.lit(name), value=F.col(column))
        for name, column in FACTORS.items()
    ]
    yearly_df = (
        _latest_monthly_lines(lines)
        .repartition("file_path")
        .select(
            "file_path",
            F.year("month_start").alias("year_no"),
            explode_records(factor_records),
        )
        .filter(F.col("value").isNotNull())
        .groupBy("file_path", "factor", "year_no")
        .agg(
            F.count("*").cast("int").alias("month_count"),
            F.product(1 + F.col("value")).alias("gross"),
        )
    )
    cumulative_window = Window.partitionBy("file_path", "factor").orderBy("year_no")
    return_cols = {
        "year_return": F.col("gross") - 1,
        "growth": F.product("gross").over(cumulative_window),
    }
    return yearly_df.withColumns(return_cols).drop("gross")
