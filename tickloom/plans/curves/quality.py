"""Curve validation and file path parsing.

A curve is usable if it has knots and, after removing exact duplicate rows, has no null or duplicate tenors and
only finite rates. Unsorted knots and negative rates are allowed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.functions.times import parse_compact_date

_CURVE_PATH_PATTERN = r"\A([^/]+)/([0-9]{8})\.zero_rate\.csv\z"


def parse_curve_paths(files: DataFrame) -> DataFrame:
    """Add ``curve_set`` and ``curve_date`` from paths ``<set>/<yyyyMMdd>.zero_rate.csv``; null for other paths."""
    curve_date = parse_compact_date(
        F.regexp_extract("file_path", _CURVE_PATH_PATTERN, 2)
    )
    curve_set = F.when(
        curve_date.isNotNull(), F.regexp_extract("file_path", _CURVE_PATH_PATTERN, 1)
    )
    return files.withColumns({"curve_set": curve_set, "curve_date": curve_date})


def validate_knots(knots: DataFrame) -> DataFrame:
    """Deduplicate knots by curve and tenor. ``sound`` flags a non-null tenor with one distinct, finite ``rate``."""
    is_valid = (
        F.col("tenor_days").isNotNull()
        & F.bool_and(is_finite(F.col("rate")))
        & (F.min("rate") == F.max("rate"))
    )
    return knots.groupBy("curve_id", "tenor_days").agg(
        F.min("rate").alias("rate"), is_valid.alias("sound")
    )


def validate_curves(knots: DataFrame) -> DataFrame:
    """Return a ``usable`` flag for each curve that has knots."""
    return (
        validate_knots(knots)
        .groupBy("curve_id")
        .agg(F.bool_and("sound").alias("usable"))
    )


def latest_usable_curves(files: DataFrame, knots: DataFrame) -> DataFrame:
    """Return the ``curve_id`` of the latest usable delivery for each set and date."""
    usable_curves = validate_curves(knots).filter("usable")
    dated_curves = (
        parse_curve_paths(files)
        .filter(F.col("curve_date").isNotNull())
        .join(usable_curves, "curve_id", "left_semi")
    )
    return dated_curves.groupBy("curve_set", "curve_date").agg(
        F.max("curve_id").alias("curve_id")
    )


def count_curve_errors(files: DataFrame, knots: DataFrame) -> DataFrame:
    """Count the duplicate rows, invalid knots and conflicting tenors of every curve that has a file or knots."""
    tenor = F.col("tenor_days")
    version_count = F.col("versions")
    distinct_knots = knots.groupBy("curve_id", "tenor_days", "rate").agg(
        F.count("*").alias("copies")
    )
    tenor_stats = distinct_knots.groupBy("curve_id", "tenor_days").agg(
        F.count("*").alias("versions"),
        F.sum("copies").alias("copies"),
        F.count_if(tenor.isNull() | ~is_finite(F.col("rate"))).alias("bad"),
    )
    file_flags = files.select("curve_id", F.lit(True).alias("listed"))
    curve_stats = (
        tenor_stats.unionByName(file_flags, allowMissingColumns=True)
        .groupBy("curve_id")
        .agg(
            (F.count("listed") > 0).alias("has_file"),
            F.zeroifnull(F.sum(version_count)).alias("knot_count"),
            F.zeroifnull(F.sum(F.col("copies") - version_count)).alias("repeated_rows"),
            F.zeroifnull(F.sum("bad")).alias("bad_knots"),
            F.count_if(tenor.isNotNull() & (version_count > 1)).alias(
                "clashing_tenors"
            ),
            F.min(tenor).alias("first_tenor"),
            F.max(tenor).alias("last_tenor"),
        )
    )
    has_no_errors = (F.col("bad_knots") == 0) & (F.col("clashing_tenors") == 0)
    return curve_stats.withColumn("usable", (F.col("knot_count") > 0) & has_no_errors)
