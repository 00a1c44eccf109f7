"""As-of joins: match each row to the nearest preceding or following reference row with the same key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.windows import fill_forward
from tickloom.operators.series import OrderedSeries, lookahead, lookback
from tickloom.scratch import checkpoint


def nearest_marks(
    rows: DataFrame, marks: DataFrame, key: str, at: str, row_id: str
) -> DataFrame:
    """Add the last ``marks`` row strictly ``below`` each row and the first at or ``above`` it, as struct columns.

    Both tables have the columns ``key`` and ``at``, on which ``marks`` is unique; ``row_id`` uniquely identifies
    each row. The tables are unioned and sorted rather than joined, so the cost does not multiply with the
    number of marks per key. A key that is skewed in either table is processed in slices.
    """
    marks = marks.select(key, at, F.struct(*marks.columns).alias("_mark"))
    # Marks have a null row_id and nulls sort last, so a mark sorts after rows with the same `at` value.
    combined_df = checkpoint(rows.unionByName(marks, allowMissingColumns=True))
    series = OrderedSeries.measure(combined_df, [key], [at, row_id])
    nearest_cols = {
        "below": fill_forward(F.col("_mark"), series.window),
        "above": F.expr("lead(_mark) IGNORE NULLS").over(series.window),
    }
    is_mark = F.col("_mark").isNotNull()
    matched_df = series.compute(
        combined_df,
        lambda df: df.withColumns(nearest_cols),
        lookback(1, is_mark),
        lookahead(1, is_mark),
    )
    return matched_df.filter(~is_mark).drop("_mark")


def asof_join(
    dates_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_col: str,
    effective_col: str,
) -> DataFrame:
    """For each distinct ``key`` and ``date_col``, return the latest version with ``effective_col`` on or before it.

    ``versions_df`` has one row per key and date, so the number of dates bounds each window partition. Dates
    before a key's first version are dropped.
    """
    value_cols = [name for name in versions_df.columns if name != key]
    lookup_keys_df = dates_df.select(key, date_col).dropna().distinct()
    version_structs_df = versions_df.select(
        key,
        F.col(effective_col).alias(date_col),
        F.struct(*value_cols).alias("_edition"),
    )
    date_window = Window.partitionBy(key).orderBy(date_col, F.isnull("_edition"))
    return (
        lookup_keys_df.unionByName(version_structs_df, allowMissingColumns=True)
        .withColumn("_in_force", fill_forward(F.col("_edition"), date_window))
        .filter(F.col("_edition").isNull() & F.col("_in_force").isNotNull())
        .select(key, date_col, "_in_force.*")
    )
