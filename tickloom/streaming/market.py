"""Incrementally maintained market views. Results are independent of arrival order and batch boundaries."""

from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import log_ratio
from tickloom.functions.times import SECONDS_PER_DAY, utc_day_number
from tickloom.plans.prices.quality import (
    valid_volume,
    filter_valid_bars,
    filter_traded_bars,
    deduplicate_bars,
)
from tickloom.sources.store import BUCKET, KeyedTable
from tickloom.streaming.job import StreamJob


class LatestPrices(StreamJob):
    """Maintain each ticker's latest close and last return. The state is its two most recent valid bars."""

    input_table = "price_bars"
    _BAR = ("bar_epoch", "row_no", "close_price", "volume")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._board = KeyedTable(spark, f"{folder}/board", ["ticker"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        bars = filter_valid_bars(batch_df).select("ticker", *self._BAR)
        if self._board.exists():
            state_df = self._board.read().join(
                batch_df.select("ticker").distinct(), "ticker", "left_semi"
            )
            bars = bars.unionByName(state_df.select("ticker", F.inline("bars")))
        recency_rank = F.row_number().over(
            Window.partitionBy("ticker").orderBy(F.desc("bar_epoch"))
        )
        latest_bars = (
            deduplicate_bars(bars)
            .withColumn("nth", recency_rank)
            .filter(F.col("nth") <= 2)
        )
        newest_first = F.sort_array(F.collect_list(F.struct(*self._BAR)), asc=False)
        self._board.merge(
            latest_bars.groupBy("ticker").agg(newest_first.alias("bars")), batch_id
        )

    def read(self) -> DataFrame:
        latest = F.col("bars")[0]
        previous_close = F.get("bars", 1)["close_price"]
        return self._board.read().select(
            "ticker",
            *[
                latest[name].alias(name)
                for name in ("row_no", "bar_epoch", "close_price", "volume")
            ],
            previous_close.alias("previous_close"),
            log_ratio(latest["close_price"], previous_close).alias("last_return"),
        )


class DailyVolume(StreamJob):
    """Aggregate bar count, volume and turnover by country and local date, deduplicating re-sent bars.

    A re-sent bar may have a different country, or a different local date if its UTC offset changed. The job
    therefore stores the current bars and recomputes totals for the dates affected by each batch. This avoids the
    rounding error that would accumulate from subtracting previous contributions.
    """

    input_table = "price_bars"
    _MAX_STRETCHES = 12
    _FOLDER_DAYS = 91

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        quarter = f"floor(utc_day / {self._FOLDER_DAYS})"
        self._bars = KeyedTable(
            spark,
            f"{folder}/bars",
            ["utc_day", "ticker", "bar_epoch"],
            ["row_no"],
            bucket=quarter,
        )
        self._totals = KeyedTable(spark, f"{folder}/totals", ["country", "trade_date"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        bars = filter_valid_bars(batch_df).withColumns(
            {"utc_day": utc_day_number(F.col("bar_epoch")), "volume": valid_volume()}
        )
        self._bars.merge(
            bars.select(
                *self._bars.keys, "row_no", *self._totals.keys, "close_price", "volume"
            ),
            batch_id,
        )

        # UTC offsets are under 24 hours, so a bar's local date is within one day of its UTC date. The predicates
        # use literals to enable partition pruning by quarter and file skipping by day.
        is_affected = scan_filter = F.lit(False)
        for first_day, last_day in self._stretches(
            bars.agg(F.collect_set("utc_day")).first()[0]
        ):
            date_bounds = [
                F.date_from_unix_date(F.lit(day))
                for day in (first_day - 1, last_day + 1)
            ]
            is_affected |= F.col("trade_date").between(*date_bounds)
            in_buckets = F.col(BUCKET).between(
                (first_day - 2) // self._FOLDER_DAYS,
                (last_day + 2) // self._FOLDER_DAYS,
            )
            scan_filter |= in_buckets & F.col("utc_day").between(
                first_day - 2, last_day + 2
            )
        totals = (
            self._bars.read(scan_filter)
            .filter(is_affected & F.col("country").isNotNull())
            .groupBy(*self._totals.keys)
            .agg(
                F.count("*").alias("bar_count"),
                F.zeroifnull(F.sum("volume")).alias("total_volume"),
                F.zeroifnull(F.sum(F.col("close_price") * F.col("volume"))).alias(
                    "turnover"
                ),
            )
        )
        self._totals.replace_part(
            lambda: self.read().filter(is_affected), totals, batch_id
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    @classmethod
    def _stretches(cls, days: list[int]) -> list[tuple[int, int]]:
        """Cover ``days`` with at most ``_MAX_STRETCHES`` inclusive ranges, splitting at the widest gaps.

        The list has at most one entry per calendar day, so it is small enough to process on the driver.
        """
        days = sorted(days)
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in pairwise(days)
            if next_day - prev_day > 1
        ]
        widest_gaps = sorted(
            nlargest(cls._MAX_STRETCHES - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        bounds = [*days[:1], *chain.from_iterable(widest_gaps), *days[-1:]]
        return list(zip(bounds[::2], bounds[1::2]))


class TradingSessions(StreamJob):
    """Sessionize each ticker's trading activity. A gap of ``gap_seconds`` or more starts a new session.

    Bars in the same tumbling window of ``gap_seconds`` always share a session, so they are pre-aggregated to one
    interval per window. This bounds the intervals per ticker by the time range rather than the bar count. They are
    then merged with the ticker's stored sessions; a late-arriving bar may extend a session or merge two.
    """

    input_table = "price_bars"

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 7 * SECONDS_PER_DAY
    ):
        super().__init__(spark, folder)
        self._gap = gap_seconds
        self._spells = KeyedTable(spark, f"{folder}/spells", ["ticker", "start_epoch"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def read_affected_sessions() -> DataFrame:
            return self.read().join(
                batch_df.select("ticker").distinct(), "ticker", "left_semi"
            )

        epoch = F.col("bar_epoch")
        bars = filter_traded_bars(batch_df).withColumns(
            {"start_epoch": epoch, "end_epoch": epoch, "bar_count": F.lit(1)}
        )
        intervals = self._joined(bars, F.floor(epoch / self._gap))
        if self._spells.exists():
            intervals = intervals.unionByName(read_affected_sessions())
        by_start = Window.partitionBy("ticker").orderBy("start_epoch")
        gap = F.col("start_epoch") - F.max("end_epoch").over(
            by_start.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = intervals.withColumn("breaks", gap >= self._gap)
        sessionized = flagged.withColumn("spell", F.count_if("breaks").over(by_start))
        self._spells.replace_part(
            read_affected_sessions, self._joined(sessionized, F.col("spell")), batch_id
        )

    def read(self) -> DataFrame:
        return self._spells.read()

    @staticmethod
    def _joined(intervals: DataFrame, group_key: Column) -> DataFrame:
        agg_exprs = [
            F.min("start_epoch").alias("start_epoch"),
            F.max("end_epoch").alias("end_epoch"),
            F.sum("bar_count").alias("bar_count"),
        ]
        return (
            intervals.groupBy("ticker", group_key.alias("_group"))
            .agg(*agg_exprs)
            .drop("_group")
        )
