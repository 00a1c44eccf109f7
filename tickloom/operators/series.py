"""Skew-tolerant window calculations over ordered series.

A standard window sends an entire series to one task. Here an oversized series is split into slices at sampled
boundaries in its sort order, and the window runs on each slice. A slice needs little data from the others:

* for ``lag``, ``lead`` and fills, a few overlap rows copied from neighbouring slices (:meth:`OrderedSeries.compute`);
* for running sums, minima and maxima, one partial aggregate per slice (:meth:`OrderedSeries.accumulate`).

In both cases the rows are shuffled once and the result matches the standard window. If no series is
oversized, the standard window is used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.keyed import join_null_safe
from tickloom.operators.search import with_insertion_point
from tickloom.operators.sizing import spread
from tickloom.operators.skew import (
    broadcast_collected,
    prefilter_by_keys,
    get_sample_fraction,
    sample_rows,
    estimate_slice_size,
)
from tickloom.scratch import cached, checkpoint

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINERS = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "min": F.least,
    "max": F.greatest,
}


@dataclass(frozen=True)
class WindowExtent:
    """The rows a window calculation needs in one direction. Create with :func:`lookback` or :func:`lookahead`."""

    rows: int
    forward: bool
    among: tuple[Column, ...]


def lookback(rows: int, *conditions: Column) -> WindowExtent:
    """Cover the nearest ``rows`` preceding rows or, given ``conditions``, that many matches for each condition."""
    return WindowExtent(rows, False, conditions)


def lookahead(rows: int, *conditions: Column) -> WindowExtent:
    """Cover the nearest ``rows`` following rows or, given ``conditions``, that many matches for each condition."""
    return WindowExtent(rows, True, conditions)


@dataclass(frozen=True)
class RunningAggregate:
    """A ``sum``, ``min`` or ``max`` from the start of a series to ``until``, a row offset as in ``rowsBetween``."""

    how: str
    value: Column
    until: int


def so_far(how: str, value: Column) -> RunningAggregate:
    """Aggregate over the current row and all preceding rows."""
    return RunningAggregate(how, value, Window.currentRow)


def before_now(how: str, value: Column) -> RunningAggregate:
    """Aggregate over all preceding rows; null for the first row."""
    return RunningAggregate(how, value, -1)


def overall(how: str, value: Column) -> RunningAggregate:
    """Aggregate over the entire series."""
    return RunningAggregate(how, value, Window.unboundedFollowing)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _sort_key(order: Sequence[str]) -> Column:
    """Build a struct that sorts like the ``order`` columns with nulls last."""
    return F.struct(
        *[
            field
            for name in order
            for field in (F.isnull(name).alias(f"{name}_missing"), F.col(name))
        ]
    )


@dataclass(frozen=True)
class OrderedSeries:
    """The keys and sort order of a table's series, with slice boundaries for oversized ones. Create with :meth:`measure`.

    ``order`` is ascending with nulls last and must be unique within a series. A null key forms its own
    series. The estimated total ``row_count`` determines the number of tasks.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: pa.Table | None = None
    row_count: float = 0

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Choose slice boundaries from a single sample of ``rows``, which is read again later and should be cheap to scan.

        The number of boundaries is limited by ``skew.MAX_SLICES``. They are collected here so that a retried task
        assigns every row to the same slice.
        """
        with cached(
            sample_rows(rows.select(*keys, _sort_key(order).alias("_place")))
        ) as sample_df:
            slice_size = estimate_slice_size(sample_df, keys)
            row_count = sample_df.count() / get_sample_fraction(rows.sparkSession)
            if slice_size is None:
                return cls(tuple(keys), tuple(order), None, row_count)
            boundaries_df = (
                sample_df.withColumn(
                    "_nth",
                    F.row_number().over(Window.partitionBy(*keys).orderBy("_place")),
                )
                .filter(
                    F.col("_nth")
                    % round(slice_size * get_sample_fraction(rows.sparkSession))
                    == 0
                )
                .groupBy(*keys)
                .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
            )
            return cls(tuple(keys), tuple(order), boundaries_df.toArrow(), row_count)

    def reordered(self, rows: DataFrame, order: Sequence[str]) -> Self:
        """Return these series with a new sort order, resampling only if any series is split.

        Each series should be about the same size in ``rows`` as when it was measured.
        """
        return (
            replace(self, order=tuple(order))
            if self.cuts is None
            else self.measure(rows, self.keys, order)
        )

    @property
    def most_cuts(self) -> int:
        """The maximum number of slice boundaries in any series."""
        return (
            0
            if self.cuts is None
            else pc.max(pc.list_value_length(self.cuts["_cuts"])).as_py() or 0
        )

    @property
    def partition(self) -> tuple[str, ...]:
        """The partition columns that identify a slice, for use inside :meth:`compute`."""
        return self.keys if self.cuts is None else (*self.keys, "_slice")

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice, for use inside :meth:`compute`."""
        return Window.partitionBy(*self.partition).orderBy(
            *map(F.asc_nulls_last, self.order)
        )

    def slices(self, rows: DataFrame, only_cut: bool = False) -> DataFrame:
        """Add the :attr:`partition` columns, keeping only split series if ``only_cut``. Requires ``cuts`` to be set."""
        return self._sliced(rows, "inner" if only_cut else "left").drop("_last_slice")

    def compute(
        self,
        rows: DataFrame,
        func: Callable[[DataFrame], DataFrame],
        *extents: WindowExtent,
    ) -> DataFrame:
        """Apply ``func``, a calculation that uses :attr:`window` and reads no rows beyond ``extents``.

        ``func`` may add columns and filter rows, but must keep its input columns.
        """
        if self.cuts is None:
            return func(self._spread(rows))
        padded_df = self.slices(rows).withColumn("_borrowed", F.lit(False))
        if extents:
            overlap_df = self._lent_rows(self._sliced(rows, "inner"), extents)
            overlap_df = overlap_df.dropDuplicates(
                [*self.partition, *self.order]
            ).withColumn("_borrowed", F.lit(True))
            padded_df = padded_df.unionByName(overlap_df)
        return (
            func(self._spread(padded_df))
            .filter(~F.col("_borrowed"))
            .drop("_slice", "_borrowed")
        )

    def accumulate(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per named :class:`RunningAggregate`."""
        within_slice_cols = {
            name: _AGGREGATES[agg.how](agg.value).over(
                _cumulative_window(self.window, agg.until)
            )
            for name, agg in aggregates.items()
        }
        if self.cuts is None:
            return self._spread(rows).withColumns(within_slice_cols)
        carry_df = F.broadcast(self._carried_totals(rows, aggregates))
        combined_cols = {}
        for name, agg in aggregates.items():
            combine = (
                F.coalesce
                if agg.until == Window.unboundedFollowing
                else _COMBINERS[agg.how]
            )
            combined_cols[name] = combine(
                F.col("_carried")[name], within_slice_cols[name]
            )
        joined_df = join_null_safe(
            self._spread(self._sliced(rows, "left")), carry_df, self.partition, "left"
        )
        return joined_df.withColumns(combined_cols).drop(
            "_slice", "_last_slice", "_carried"
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        return spread(rows, self.row_count, *self.partition)

    def _sliced(self, rows: DataFrame, how: str) -> DataFrame:
        """Add each row's zero-based slice index. An inner join keeps only the series that are split."""
        if how == "inner":
            rows = prefilter_by_keys(rows, self.keys[0], self.cuts[0])
        joined_df = join_null_safe(
            rows, broadcast_collected(rows.sparkSession, self.cuts), self.keys, how
        )
        joined_df = joined_df.withColumns(
            {"_place": _sort_key(self.order), "_last_slice": F.array_size("_cuts")}
        )
        sliced_df = with_insertion_point(
            joined_df, "_slice", F.col("_cuts"), F.col("_place"), self.most_cuts
        )
        return sliced_df.drop("_cuts", "_place")

    def _lent_rows(
        self, sliced_df: DataFrame, extents: Sequence[WindowExtent]
    ) -> DataFrame:
        """Copy the boundary rows of each slice to every other slice whose window extents include them.

        Each condition of each extent gets its own ``_kind`` ID, so one pass finds the boundary rows for all of them.
        """
        kind_ids = count()
        extent_conditions = [
            (extent, {next(kind_ids): cond for cond in extent.among or [F.lit(True)]})
            for extent in extents
        ]
        matching_kinds = F.array(
            *[
                F.when(cond, kind)
                for _, conditions in extent_conditions
                for kind, cond in conditions.items()
            ]
        )
        is_forward = F.col("_kind").isin(
            [
                kind
                for extent, conditions in extent_conditions
                if extent.forward
                for kind in conditions
            ]
        )
        boundary_order = [
            F.when(is_forward, F.col(name)).asc_nulls_last() for name in self.order
        ]
        boundary_order += map(F.desc_nulls_first, self.order)
        source_keys = [*self.partition, "_kind"]
        boundary_rows_df = checkpoint(
            sliced_df.withColumn("_kind", F.explode(matching_kinds))
            .filter(F.col("_kind").isNotNull())
            .withColumn(
                "_nth",
                F.row_number().over(
                    Window.partitionBy(*source_keys).orderBy(*boundary_order)
                ),
            )
            .filter(F.col("_nth") <= max(extent.rows for extent in extents))
        )
        copy_plans = [
            self._loans(
                boundary_rows_df.filter(F.col("_kind").isin(*conditions)), extent
            )
            for extent, conditions in extent_conditions
        ]
        overlap_df = join_null_safe(
            boundary_rows_df, reduce(DataFrame.union, copy_plans), source_keys
        ).filter(F.col("_nth") <= F.col("_quota"))
        return (
            overlap_df.withColumn("_slice", F.col("_borrower"))
            .select(*sliced_df.columns)
            .drop("_last_slice")
        )

    def _loans(self, boundary_rows_df: DataFrame, extent: WindowExtent) -> DataFrame:
        """Compute how many boundary rows to copy from each source slice to each target slice, using per-slice counts.

        Usually all of them go to the adjacent slice only. If that slice has too few rows to cover the extent, the
        remainder is also copied to the slices beyond it.
        """
        direction, final_slice = (
            (-1, F.lit(0)) if extent.forward else (1, F.col("_last_slice"))
        )
        series_window = Window.partitionBy(*self.keys, "_kind")
        slice_window = series_window.orderBy(F.col("_slice") * direction)
        extent_window = series_window.orderBy("_passed").rangeBetween(
            1 - extent.rows, Window.currentRow
        )
        row_limit = extent.rows - (F.col("_passed") - F.col("_lender._passed"))
        return (
            boundary_rows_df.groupBy(*self.partition, "_kind", "_last_slice")
            .agg(F.count("*").alias("_rows"))
            .withColumn("_passed", F.sum("_rows").over(slice_window))
            .withColumn(
                "_next_lender",
                F.coalesce(F.lead("_slice").over(slice_window), final_slice),
            )
            .withColumn(
                "_lenders",
                F.collect_list(F.struct("_slice", "_passed")).over(extent_window),
            )
            .filter(F.col("_next_lender") != F.col("_slice"))
            .withColumn(
                "_borrower",
                F.explode(F.sequence(F.col("_slice") + direction, "_next_lender")),
            )
            .withColumn("_lender", F.explode("_lenders"))
            .select(
                *self.keys,
                "_kind",
                "_lender._slice",
                "_borrower",
                row_limit.alias("_quota"),
            )
        )

    def _carried_totals(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per slice of a split series, with aggregates over the preceding slices or the entire series."""
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        partial_aggs, carry_cols = [], []
        for name, agg in aggregates.items():
            agg_func = _AGGREGATES[agg.how]
            frame_end = agg.until if agg.until == Window.unboundedFollowing else -1
            partial_aggs.append(agg_func(agg.value).alias(name))
            carry_cols.append(
                agg_func(name)
                .over(_cumulative_window(slice_window, frame_end))
                .alias(name)
            )
        per_slice_df = (
            self._sliced(rows, "inner").groupBy(*self.partition).agg(*partial_aggs)
        )
        return per_slice_df.select(
            *self.partition, F.struct(*carry_cols).alias("_carried")
        )
