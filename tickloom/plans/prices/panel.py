"""Sort, validate, store and smooth the raw price panel."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import nan_to_null
from tickloom.functions.times import (
    bar_epoch,
    offset_minutes,
    utc_day_number,
    parse_local_date,
)
from tickloom.operators.numbering import add_row_numbers
from tickloom.operators.recurrences import RUNNING_SUM, exponential_smoothing
from tickloom.operators.series import OrderedSeries, overall
from tickloom.operators.transform import Recurrence, grouped_transform
from tickloom.plans.prices.quality import has_valid_close, has_ticker, valid_volume
from tickloom.plans.prices.study import DEFAULT_STUDY, StudyFilter
from tickloom.sources.store import ValidatedTable, StoredTable
from tickloom.sources.tables import PRICE_COLUMNS


def select_panel_columns(bars: DataFrame) -> DataFrame:
    """Select the row number and the five price columns, converting NaN closes to null."""
    return bars.select("row_no", *PRICE_COLUMNS).withColumn(
        "close_price", nan_to_null(F.col("close_price"))
    )


def sort_bars(bars: DataFrame) -> DataFrame:
    """Select the panel columns, sort by ticker, date text and row number, and add a 1-based ``sort_pos``."""
    numbered = add_row_numbers(
        select_panel_columns(bars), ["ticker", "date_text", "row_no"], "sort_pos"
    )
    return numbered.select("row_no", "sort_pos", *PRICE_COLUMNS)


def bar_times(bars: DataFrame) -> DataFrame:
    """Parse each bar's epoch time, UTC offset, local trade date and UTC date; all null for a malformed timestamp."""
    date_text = F.col("date_text")
    epoch = F.col("bar_epoch")
    return bars.withColumn("bar_epoch", bar_epoch(date_text)).select(
        "row_no",
        epoch.isNotNull().alias("well_formed"),
        epoch,
        F.when(epoch.isNotNull(), offset_minutes(date_text)).alias("offset_minutes"),
        F.when(epoch.isNotNull(), parse_local_date(date_text)).alias("trade_date"),
        F.date_from_unix_date(utc_day_number(epoch)).alias("utc_date"),
    )


def validate_bars(bars: DataFrame) -> DataFrame:
    """Assign each bar a ``status``: ``no_ticker``, ``bad_date``, ``bad_close``, ``superseded`` or ``ok``.

    Among valid bars with the same ticker and timestamp, the last to arrive is ``ok``; ``kept_row_no`` references it.
    """
    reject_reason = (
        F.when(~has_ticker(), "no_ticker")
        .when(F.col("bar_epoch").isNull(), "bad_date")
        .when(~has_valid_close(), "bad_close")
    )
    with_epoch = bars.select(
        "row_no", *PRICE_COLUMNS, bar_epoch(F.col("date_text")).alias("bar_epoch")
    )
    duplicate_groups = OrderedSeries.measure(
        with_epoch, ["ticker", "bar_epoch"], ["row_no"]
    )
    is_valid = reject_reason.isNull()
    with_latest = duplicate_groups.accumulate(
        with_epoch, kept_row_no=overall("max", F.when(is_valid, F.col("row_no")))
    )
    return with_latest.withColumns(
        {
            "status": reject_reason.when(
                F.col("row_no") < F.col("kept_row_no"), "superseded"
            ).otherwise("ok"),
            "kept_row_no": F.when(is_valid, F.col("kept_row_no")),
            "volume_known": valid_volume().isNotNull(),
        }
    )


def validate_panel(bars: DataFrame, base_dir: str) -> ValidatedTable:
    """Write the valid and quarantined bars to ``base_dir/bars``, and the counts by status to ``base_dir/report``."""
    table = ValidatedTable(bars.sparkSession, f"{base_dir}/bars")
    table.replace(validate_bars(bars))
    StoredTable(bars.sparkSession, f"{base_dir}/report").replace(table.counts())
    return table


class PartitionedPanel:
    """The full panel stored as Parquet, partitioned by country and year to allow partition pruning.

    Partition values use a sanitized ASCII form of the country, since the raw value may be null, empty, very
    long or invalid in a path. The original country stays in the data files and determines which rows match.
    """

    _UNDATED = -1
    _LEADING_YEAR = r"\A[0-9]{4}"

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, partition_by=["country_folder", "year_folder"]
        )

    def write(self, bars: DataFrame) -> None:
        """Overwrite the table with ``bars``. The rebalance hint splits large partitions across multiple tasks."""
        year = F.regexp_extract("date_text", self._LEADING_YEAR, 0).try_cast("int")
        partition_columns = {
            "country_folder": self._folder_name(F.col("country")),
            "year_folder": F.coalesce(year, F.lit(self._UNDATED)),
        }
        self._table.replace(
            select_panel_columns(bars)
            .withColumns(partition_columns)
            .hint("rebalance", *partition_columns)
        )

    def read(self, study: StudyFilter = DEFAULT_STUDY) -> DataFrame:
        """Read the bars for the study's country and period. Null tickers are included unless it specifies tickers."""
        start_match, end_match = (
            re.match(self._LEADING_YEAR, bound) for bound in (study.start, study.end)
        )
        year = F.col("year_folder")
        year_filter = year.between(
            int(start_match[0]) if start_match else 0,
            int(end_match[0]) if end_match else 9999,
        ) | (year == self._UNDATED)
        partition_filter = (
            F.col("country_folder") == self._folder_name(F.lit(study.country))
        ) & year_filter
        bars = self._table.read().filter(
            partition_filter & study.in_country_and_period()
        )
        return (
            bars if study.tickers is None else bars.filter(study.has_ticker())
        ).select("row_no", *PRICE_COLUMNS)

    @staticmethod
    def _folder_name(country: Column) -> Column:
        name = F.lower(
            F.regexp_replace(F.substring(country, 1, 64), "[^A-Za-z0-9]", "_")
        )
        return F.when(name != "", name).otherwise("unknown")


def _transform_by_ticker(
    bars: DataFrame,
    input_column: str,
    recurrence: Recurrence,
    output_column: str,
    output_type: str,
) -> DataFrame:
    projected = bars.select("row_no", "ticker", "date_text", input_column)
    transformed = grouped_transform(
        projected,
        "ticker",
        ["date_text", "row_no"],
        input_column,
        recurrence,
        output_column,
        output_type,
    )
    return transformed.select("row_no", "ticker", output_column)


def smoothed_closes(bars: DataFrame, weight: float = 0.1) -> DataFrame:
    """Exponentially smooth each ticker's closes; a missing or infinite close carries the previous value forward."""
    return _transform_by_ticker(
        bars, "close_price", exponential_smoothing(weight), "smoothed_close", "double"
    )


def running_volumes(bars: DataFrame) -> DataFrame:
    """Compute each ticker's exact cumulative volume; null before its first volume and wherever it overflows 64 bits."""
    return _transform_by_ticker(bars, "volume", RUNNING_SUM, "running_volume", "bigint")
