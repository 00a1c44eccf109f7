"""Price jobs that run on a directory of input tables. Jobs that persist tables write to a scratch directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans.prices import corrections, features, panel, profiles
from tickloom.plans.prices.study import StudyFilter
from tickloom.scratch import create_scratch_folder
from tickloom.sources.tables import load_table


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "price_bars")


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store forward returns and volume features for every ticker in one country and period."""
    return features.store_price_features(
        _bars(spark, data_dir), create_scratch_folder(spark, "price-features")
    )


def ticker_feature_series(
    spark: SparkSession,
    data_dir: str,
    ticker: str = "QUVORZ",
    country: str = StudyFilter.country,
    start: str = StudyFilter.start,
    end: str = StudyFilter.end,
) -> DataFrame:
    """Return one ticker's five features as labelled series for a five-panel chart."""
    ticker_features = features.price_features(
        _bars(spark, data_dir), StudyFilter(country, start, end, [ticker])
    )
    series = features.feature_series(ticker_features)
    return series.select(
        "row_no", "feature", "panel_no", "date_text", "bar_epoch", "feature_value"
    )


def feature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ticker's five features as labelled series, for charting tools that filter by ticker."""
    return features.feature_series(features.price_features(_bars(spark, data_dir)))


def forward_log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-bar log return for every bar, across all countries and years."""
    return features.forward_returns(_bars(spark, data_dir))


def volume_changes_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume features for the full panel in chronological order, without forward fill or infinities."""
    return features.volume_changes(_bars(spark, data_dir))


def volume_changes_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume features for the full panel in chronological order, forward-filling missing volumes."""
    return features.volume_changes(_bars(spark, data_dir), fill=True)


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's five columns sorted by ticker and date, with each bar's sort position."""
    return panel.sort_bars(_bars(spark, data_dir))


def parse_bar_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bar's epoch time, UTC offset and local trade date."""
    return panel.bar_times(_bars(spark, data_dir))


def grouped_transform_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each ticker's closes with a pandas function."""
    return panel.smoothed_closes(_bars(spark, data_dir))


def grouped_transform_running_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's exact cumulative volume with a pandas function that depends on all preceding rows."""
    return panel.running_volumes(_bars(spark, data_dir))


def parquet_country_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel partitioned by country and year, then read back one country and period."""
    table = panel.PartitionedPanel(
        spark, create_scratch_folder(spark, "partitioned-panel")
    )
    table.write(_bars(spark, data_dir))
    return table.read()


def price_panel_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the panel into valid and quarantined bars, and return each bar's validation status."""
    table = panel.validate_panel(
        _bars(spark, data_dir), create_scratch_folder(spark, "validated-panel")
    )
    return table.read().select("row_no", "status", "kept_row_no", "volume_known")


def price_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel and merge in batches of corrections, new bars and withdrawals."""
    table = corrections.PricePanel(spark, create_scratch_folder(spark, "price-panel"))
    table.start(_bars(spark, data_dir))
    table.apply_by_batch(load_table(spark, data_dir, "price_updates"))
    return table.read()


def price_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature table and refresh it after corrections, recomputing only the affected tickers."""
    store = corrections.FeatureStore(
        spark, create_scratch_folder(spark, "feature-store")
    )
    store.start(_bars(spark, data_dir))
    store.refresh(load_table(spark, data_dir, "price_updates"))
    return store.features.read()


def _build_bar_history(spark: SparkSession, data_dir: str) -> corrections.BarHistory:
    history = corrections.BarHistory(spark, create_scratch_folder(spark, "bar-history"))
    history.start(_bars(spark, data_dir))
    history.record(load_table(spark, data_dir, "price_updates"))
    return history


def price_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each bar with its validity interval (SCD Type 2)."""
    return _build_bar_history(spark, data_dir).read()


def price_panel_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2006, 7, 6, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of the panel as of ``moment``, read from the stored bar history."""
    return _build_bar_history(spark, data_dir).known_at(F.lit(moment))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each ticker's five features."""
    return profiles.feature_summary(_bars(spark, data_dir))


def feature_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each ticker's feature series to weekly points, preserving peaks."""
    return profiles.downsample_weekly(features.price_features(_bars(spark, data_dir)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each volume feature with the forward return, per ticker."""
    return profiles.return_correlations(features.price_features(_bars(spark, data_dir)))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide quantiles of each feature by year, for use as outlier clipping bounds."""
    return profiles.yearly_quantiles(features.price_features(_bars(spark, data_dir)))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers traded in each country by month, by year and overall."""
    return profiles.estimate_active_tickers(_bars(spark, data_dir))
