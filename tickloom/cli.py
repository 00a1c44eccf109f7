"""Command-line interface. Run ``python -m tickloom COMMAND``, or pass the same arguments to ``spark-submit``."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.catalog import all_queries
from tickloom.plans.curves.interpolation import CurveLookup, zero_rates_by_file
from tickloom.plans.curves.reading import read_curves
from tickloom.plans.factors.parsing import (
    FACTORS,
    DEFAULT_ROW_LIMIT,
    factor_table_from_csv,
)
from tickloom.plans.files.csv_prices import features_from_csv
from tickloom.plans.prices.features import store_price_features
from tickloom.plans.prices.study import StudyFilter
from tickloom.session import build_session
from tickloom.sources.readers import FORMATS, read_table
from tickloom.sources.tables import conform_to_schema
from tickloom.streaming.exchanges import PagedGroupLists
from tickloom.streaming.features import FeatureStream
from tickloom.streaming.ingest import FolderIngest, UpdateStream
from tickloom.streaming.market import DailyVolume, LatestPrices, TradingSessions
from tickloom.streaming.rates import RateService

STREAM_JOBS = {
    "features": FeatureStream,
    "updates": UpdateStream,
    "latest-prices": LatestPrices,
    "daily-volume": DailyVolume,
    "trading-spells": TradingSessions,
    "files": FolderIngest,
    "exchange-groups": PagedGroupLists,
    "rates": RateService,
}


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return all_queries()[args.query](spark, args.tables)


def _read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a CSV, Parquet or Feather table by its extension."""
    return read_table(spark, args.path, args.schema, args.format)


def _price_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store forward returns and volume features, from CSV price files or a Parquet panel."""
    study_filter = StudyFilter(args.country, args.start, args.end, args.tickers)
    if args.format == "csv":
        return features_from_csv(spark, args.path, args.store, study_filter)
    bars = conform_to_schema(
        read_table(spark, args.path, file_format=args.format), "price_bars"
    )
    return store_price_features(bars, args.store, study_filter)


def _factor_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store monthly factor files as dated fractional returns."""
    return factor_table_from_csv(spark, args.path, args.store, args.rows, args.rescale)


def _curve_rates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Interpolate every curve file's zero rate at one maturity."""
    files, knots = read_curves(spark, args.path)
    rates = zero_rates_by_file(files, CurveLookup(knots), args.maturity)
    return files.join(rates, "curve_id").drop("curve_id")


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume a streaming job, process new files in its landing folder, and stop."""
    if (args.job == "rates") != bool(args.knots):
        raise ValueError("the rates job, and no other, needs --knots")
    static_dfs = (
        [conform_to_schema(read_table(spark, args.knots), "curve_knots")]
        if args.knots
        else []
    )
    job = STREAM_JOBS[args.job](spark, args.store, *static_dfs)
    job.catch_up(args.landing)
    return job.read()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tickloom", description="Market-data preparation on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], DataFrame]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, some rows are shown",
        )
        subparser.set_defaults(run=handler)
        return subparser

    run = add_command("run", _run)
    run.add_argument(
        "query",
        choices=all_queries(),
        metavar="query",
        help="a name from the list command",
    )
    run.add_argument("tables", help="the folder that holds <table>.parquet")

    read = add_command("read", _read)
    read.add_argument("path")
    read.add_argument(
        "--format",
        choices=FORMATS,
        help="needed for a folder or a glob without an extension",
    )
    read.add_argument(
        "--schema", help='the columns to take, such as "Date string, Close double"'
    )

    features = add_command("price-features", _price_features)
    features.add_argument("path")
    features.add_argument("store", help="the folder of the stored tables")
    features.add_argument(
        "--format",
        choices=FORMATS,
        default="csv",
        help="other than csv: a price_bars table",
    )
    features.add_argument("--country", default=StudyFilter.country)
    features.add_argument("--start", default=StudyFilter.start)
    features.add_argument("--end", default=StudyFilter.end)
    features.add_argument("--tickers", nargs="+")

    factors = add_command("factor-table", _factor_table)
    factors.add_argument("path")
    factors.add_argument("store", help="the folder of the stored table")
    factors.add_argument(
        "--rows",
        type=int,
        default=DEFAULT_ROW_LIMIT,
        help="how many data lines of each file to read",
    )
    factors.add_argument(
        "--rescale",
        nargs="*",
        default=list(FACTORS),
        help="the columns that are in percent",
    )

    curves = add_command("curve-rates", _curve_rates)
    curves.add_argument(
        "path", help="a curve file, or a folder of <set>/<yyyyMMdd>.zero_rate.csv"
    )
    curves.add_argument("--maturity", type=int, default=30, help="in days")

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("landing")
    stream.add_argument("store", help="the folder of the job's tables and checkpoint")
    stream.add_argument("--knots", help="the curve_knots table")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32} {query.__doc__}")
        return 0
    try:
        result = args.run(spark or build_session(), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"tickloom: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
    return 0
