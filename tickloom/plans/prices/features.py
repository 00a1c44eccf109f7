"""Forward returns and volume features for every ticker of a price panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import log_ratio, relative_change
from tickloom.functions.records import explode_records, record
from tickloom.functions.times import bar_epoch
from tickloom.functions.windows import fill_forward, lag_value
from tickloom.operators.series import OrderedSeries, lookahead, lookback
from tickloom.plans.prices.study import DEFAULT_STUDY, StudyFilter
from tickloom.sources.store import StoredTable
from tickloom.sources.tables import PRICE_COLUMNS, require_columns

# Maps each feature's display label to its column name, in chart order.
FEATURES = {
    "Return": "fwd_return",
    "Volume": "volume",
    "ChangeVol": "change_vol",
    "LagVol": "lag_vol",
    "ChangeLagVol": "change_lag_vol",
}
VOLUME_FEATURES = {
    label: column for label, column in FEATURES.items() if column != "fwd_return"
}

# change_lag_vol compares the two previous rows, which is the longest lookback of any feature.
FEATURE_LOOKBACK = 2


def _with_forward_return(bars: DataFrame, window: WindowSpec) -> DataFrame:
    fwd_return = log_ratio(F.col("_next_close"), F.col("close_price"), infinities=True)
    with_next_close = bars.withColumn("_next_close", F.lead("close_price").over(window))
    return with_next_close.withColumn("fwd_return", fwd_return).drop("_next_close")


def _with_volume_features(
    bars: DataFrame, window: WindowSpec, fill: bool, infinities: bool
) -> DataFrame:
    volume = F.col("volume")
    lag1 = F.col("_previous")
    lag2 = F.col("_earlier")
    lag_fn = fill_forward if fill else lag_value
    lag_columns = {
        "lag_vol": lag_value(volume, window),
        "_previous": lag_fn(volume, window, 1),
        "_earlier": lag_fn(volume, window, 2),
    }
    change_columns = {
        "change_vol": relative_change(
            F.coalesce(volume, lag1) if fill else volume, lag1, infinities
        ),
        "change_lag_vol": relative_change(lag1, lag2, infinities),
    }
    features = bars.withColumns(lag_columns).withColumns(change_columns)
    return features.select(*bars.columns, "change_vol", "lag_vol", "change_lag_vol")


def with_features(bars: DataFrame, series: OrderedSeries, kept: Column) -> DataFrame:
    """Add feature columns to each ticker's ``series`` of bars and return the rows matching the ``kept`` filter.

    The forward return is computed before filtering, so the last matching bar still has one. Volume features are
    computed after filtering and restart at the first matching bar. Both steps share one shuffle and one sort.
    """
    window = series.window

    def add_features(df: DataFrame) -> DataFrame:
        return _with_volume_features(
            _with_forward_return(df, window).filter(kept),
            window,
            fill=True,
            infinities=True,
        )

    kept_with_volume = kept & F.col("volume").isNotNull()
    return series.compute(
        bars,
        add_features,
        lookahead(1),
        lookback(FEATURE_LOOKBACK, kept, kept_with_volume),
    )


def price_features(
    bars: DataFrame,
    study: StudyFilter = DEFAULT_STUDY,
    tiebreak: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Compute one row of features for each bar in the ``study``.

    Each ticker's bars are sorted lexicographically by ``date_text``, then by the ``tiebreak`` columns, which
    represent file order. Duplicate bars are retained, and lag and lead offsets are row-based.

    * ``fwd_return``: ln(next close / current close); the next bar may fall outside the study.
    * ``change_vol``: volume / previous volume - 1, with missing volumes forward-filled.
    * ``lag_vol``: the previous volume, without forward fill.
    * ``change_lag_vol``: the previous ``change_vol``.

    Division by zero and ln 0 produce infinities; a missing or undefined result is null.
    """
    columns = [*tiebreak, *PRICE_COLUMNS]
    require_columns(bars, columns, "the price panel")
    # Returns only look ahead and volume features only use bars in the study, so earlier bars can be skipped.
    date_prefilter = F.col("date_text").isNull() | (F.col("date_text") >= study.start)
    panel = bars.select(*columns).filter(study.has_ticker() & date_prefilter)
    series = OrderedSeries.measure(panel, ["ticker"], ["date_text", *tiebreak])
    features = with_features(panel, series, study.in_country_and_period())
    epoch = bar_epoch(F.col("date_text")).alias("bar_epoch")
    return features.select(*tiebreak, "ticker", "date_text", epoch, *FEATURES.values())


def store_price_features(
    bars: DataFrame, path: str, study: StudyFilter = DEFAULT_STUDY
) -> DataFrame:
    """Overwrite the table at ``path`` with the output of :func:`price_features` and return it."""
    return StoredTable(bars.sparkSession, path).replace(price_features(bars, study))


def forward_returns(bars: DataFrame) -> DataFrame:
    """Compute the next-bar log return for every bar. Bars with a null ticker get a null return."""
    bars = bars.select("row_no", "ticker", "date_text", "close_price")
    series = OrderedSeries.measure(bars, ["ticker"], ["date_text", "row_no"])
    returns = series.compute(
        bars, lambda df: _with_forward_return(df, series.window), lookahead(1)
    )
    fwd_return = F.when(F.col("ticker").isNotNull(), F.col("fwd_return")).alias(
        "fwd_return"
    )
    return returns.select("row_no", "ticker", "date_text", fwd_return)


def volume_changes(
    bars: DataFrame, fill: bool = False, infinities: bool = False
) -> DataFrame:
    """Compute the three volume features in chronological order for bars with a ticker and a valid timestamp.

    With ``fill``, missing volumes are forward-filled; otherwise they propagate as nulls. With ``infinities``, a
    change from zero is infinite; otherwise it is null.
    """
    with_epoch = bars.select(
        "row_no", "ticker", bar_epoch(F.col("date_text")).alias("bar_epoch"), "volume"
    )
    series = OrderedSeries.measure(with_epoch, ["ticker"], ["bar_epoch", "row_no"])
    lookback_filters = (F.lit(True), F.col("volume").isNotNull()) if fill else ()
    return series.compute(
        with_epoch.filter(F.col("ticker").isNotNull() & F.col("bar_epoch").isNotNull()),
        lambda df: _with_volume_features(df, series.window, fill, infinities),
        lookback(FEATURE_LOOKBACK, *lookback_filters),
    )


def feature_series(features: DataFrame) -> DataFrame:
    """Unpivot the five features into labelled series of equal length, one per chart panel. Nulls are retained."""
    feature_structs = [
        record(
            feature=F.lit(label),
            panel_no=F.lit(panel_no),
            feature_value=F.col(column).cast("double"),
        )
        for panel_no, (label, column) in enumerate(FEATURES.items(), start=1)
    ]
    id_columns = [name for name in features.columns if name not in FEATURES.values()]
    return features.select(*id_columns, explode_records(feature_structs))
