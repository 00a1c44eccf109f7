"""Streaming job that incrementally computes return and volume features from price bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import bar_epoch
from tickloom.operators.series import OrderedSeries, before_now
from tickloom.plans.prices.features import FEATURE_LOOKBACK, FEATURES, with_features
from tickloom.scratch import cached
from tickloom.sources.store import KeyedTable, StoredTable
from tickloom.sources.tables import PRICE_COLUMNS
from tickloom.streaming.job import StreamJob

_TAIL_FIELDS = ["bar_epoch", "row_no", "close_price", "volume"]


class FeatureStream(StreamJob):
    """Compute a feature row for each bar that is newer than all bars previously received for its ticker.

    A bar's return is null until the next bar arrives, and is then backfilled. Rejected bars go to ``quarantine``
    with a ``status`` of ``no_ticker``, ``bad_date``, ``repeated`` or ``late``. Within a batch, ``row_no`` defines
    arrival order. The state is each ticker's tail: the most recent bars, needed as lookback for its next features.
    """

    input_table = "price_bars"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self._features = KeyedTable(spark, f"{folder}/features", ["row_no"])
        self._tails = KeyedTable(spark, f"{folder}/tails", ["ticker"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        helper_cols = {
            "bar_epoch": bar_epoch(F.col("date_text")),
            "is_new": F.lit(True),
            "unsettled": F.lit(True),
        }
        bars = batch_df.select("row_no", *PRICE_COLUMNS).withColumns(helper_cols)
        by_arrival = OrderedSeries.measure(bars, ["ticker"], ["is_new", "row_no"])
        with cached(self._screen(bars, by_arrival)) as classified_bars:
            is_valid = F.col("status") == "ok"
            self.quarantine.append(
                classified_bars.filter(~is_valid).select(
                    "row_no", *PRICE_COLUMNS, "status"
                ),
                batch_id,
            )
            valid_bars = classified_bars.filter(is_valid).select(
                "ticker", *_TAIL_FIELDS, "unsettled"
            )
            by_time = by_arrival.reordered(valid_bars, ["bar_epoch"])
            features = with_features(valid_bars, by_time, kept=F.lit(True)).filter(
                "unsettled"
            )
            self._features.merge(
                features.select("row_no", "ticker", "bar_epoch", *FEATURES.values()),
                batch_id,
            )
            self._tails.merge(self._tails_of(valid_bars), batch_id)

    def read(self) -> DataFrame:
        return self._features.read()

    def _screen(self, bars: DataFrame, by_arrival: OrderedSeries) -> DataFrame:
        """Prepend the stored tails of the batch's tickers and assign each bar a validation ``status``.

        ``unsettled`` flags the bars whose features need to be computed or recomputed.
        """
        epoch = F.col("bar_epoch")
        max_epoch = F.col("newest")
        if self._tails.exists():
            tails = self._tails.read().join(
                bars.select("ticker").distinct(), "ticker", "left_semi"
            )
            tail_bars = tails.select(
                "ticker",
                F.array_max("bars.bar_epoch").alias("newest"),
                F.inline("bars"),
            )
            tail_bars = tail_bars.withColumns(
                {"is_new": F.lit(False), "unsettled": epoch == max_epoch}
            ).drop("newest")
            bars = bars.unionByName(tail_bars, allowMissingColumns=True)
        status = (
            F.when(~F.col("is_new"), "ok")
            .when(F.col("ticker").isNull(), "no_ticker")
            .when(epoch.isNull(), "bad_date")
            .when(epoch == max_epoch, "repeated")
            .when(epoch < max_epoch, "late")
            .otherwise("ok")
        )
        return by_arrival.accumulate(bars, newest=before_now("max", epoch)).withColumn(
            "status", status
        )

    @staticmethod
    def _tails_of(bars: DataFrame) -> DataFrame:
        """Collect enough recent bars per ticker to recompute its last feature row.

        Bars with null and non-null volume are ranked separately, and the latest of each are retained.
        """
        newest_first = Window.partitionBy("ticker", F.isnull("volume")).orderBy(
            F.desc("bar_epoch")
        )
        tail_bars = bars.withColumn("nth", F.row_number().over(newest_first)).filter(
            F.col("nth") <= FEATURE_LOOKBACK + 1
        )
        return tail_bars.groupBy("ticker").agg(
            F.collect_list(F.struct(*_TAIL_FIELDS)).alias("bars")
        )
