"""Queries that replay a stored input table through each streaming job in several batches, using a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.scratch import create_scratch_folder
from tickloom.sources.tables import load_table
from tickloom.streaming.exchanges import PagedGroupLists
from tickloom.streaming.features import FeatureStream
from tickloom.streaming.ingest import FileIngest, UpdateStream
from tickloom.streaming.job import StreamJob
from tickloom.streaming.market import DailyVolume, LatestPrices, TradingSessions
from tickloom.streaming.rates import RateService


def _replay(job: StreamJob, data_dir: str, arrival_col: str) -> DataFrame:
    return job.replay(load_table(job.spark, data_dir, job.input_table), arrival_col)


def stream_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute return and volume features, quarantining out-of-order bars."""
    return _replay(
        FeatureStream(spark, create_scratch_folder(spark, "feature-stream")),
        data_dir,
        "row_no",
    )


def stream_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of corrections and withdrawals to a stored table, regardless of arrival order."""
    return _replay(
        UpdateStream(spark, create_scratch_folder(spark, "update-stream")),
        data_dir,
        "batch_no",
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each ticker's latest close and last return."""
    return _replay(
        LatestPrices(spark, create_scratch_folder(spark, "latest-prices")),
        data_dir,
        "row_no",
    )


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily volume and turnover by country, deduplicating re-sent bars."""
    return _replay(
        DailyVolume(spark, create_scratch_folder(spark, "daily-volume")),
        data_dir,
        "row_no",
    )


def stream_trading_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ticker's trading activity to identify suspensions and feed outages."""
    return _replay(
        TradingSessions(spark, create_scratch_folder(spark, "trading-spells")),
        data_dir,
        "row_no",
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV, Parquet and Feather price files as they arrive and upsert them into a single stored panel."""
    return _replay(
        FileIngest(spark, create_scratch_folder(spark, "file-ingest")),
        data_dir,
        "file_id",
    )


def stream_rate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate rates from the stored curves for a stream of maturity requests, deduplicating retries."""
    service = RateService(
        spark,
        create_scratch_folder(spark, "rate-service"),
        load_table(spark, data_dir, "curve_knots"),
    )
    return _replay(service, data_dir, "request_id")


def stream_exchange_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each exchange group's ordered list of codes as new pairs arrive."""
    return _replay(
        PagedGroupLists(spark, create_scratch_folder(spark, "group-lists")),
        data_dir,
        "pos",
    )
