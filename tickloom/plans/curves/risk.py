"""Value at risk by historical simulation: revalue each deal under recent shifts in its curves.

Each cash flow pairs with a year of rate shifts, so these pairs are never materialized or shuffled. Flows are
partitioned into tiles by curve set, valuation period, maturity band and deal hash bucket (``lot``). Each tile
receives the knots it needs and outputs only the loss per deal and date.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.operators.lookup import Lookup
from tickloom.operators.sizing import spread
from tickloom.plans.curves.interpolation import zero_rates
from tickloom.plans.curves.quality import validate_knots, latest_usable_curves
from tickloom.plans.curves.valuation import valued_flows
from tickloom.scratch import materialize

# These limits bound the tile size, regardless of the number of flows per deal or knots per curve.
_PERIOD_DAYS = 128
_BAND_BITS = 12
_LOT_FLOWS = 16_384

_FLOWS_PER_BATCH = 1024

_CELL_KEY = ["curve_set", "period", "band"]
_TILE_KEY = [*_CELL_KEY, "lot"]
_LOSS_SCHEMA = pa.schema(
    {"deal_id": pa.int64(), "day": pa.list_(pa.int32()), "loss": pa.list_(pa.float64())}
)


def value_at_risk(
    flows: DataFrame,
    files: DataFrame,
    knots: DataFrame,
    history_days: int = 365,
    tail_divisor: int = 20,
) -> DataFrame:
    """Compute each deal's value at risk and expected shortfall over its worst ``1 / tail_divisor`` of scenarios.

    A scenario is a date with a shift in a flow's curve, within the ``history_days`` up to its valuation date. A deal
    without scenarios keeps its row, with null metrics. A deal has one scenario per date, so each window partition
    is bounded by the number of dates.
    """
    losses = scenario_losses(
        valued_flows(flows, files, knots),
        latest_usable_curves(files, knots),
        knots,
        history_days,
    )
    deal_window = Window.partitionBy("deal_id")
    in_tail = F.row_number().over(deal_window.orderBy(F.desc("loss"))) <= F.ceil(
        F.count("*").over(deal_window) / tail_divisor
    )
    risk_metrics = (
        losses.withColumn("tail", F.when(in_tail, F.col("loss")))
        .groupBy("deal_id")
        .agg(
            F.count("*").alias("scenario_count"),
            F.min("tail").alias("value_at_risk"),
            F.avg("tail").alias("expected_shortfall"),
        )
    )
    return (
        flows.select("deal_id")
        .distinct()
        .join(risk_metrics, "deal_id", "left")
        .fillna({"scenario_count": 0})
    )


def scenario_losses(
    valued_df: DataFrame, curves: DataFrame, knots: DataFrame, history_days: int
) -> DataFrame:
    """Compute each deal's ``loss`` under the rate shifts of each ``curve_date``, pre-aggregating equivalent flows."""
    exposure_key = [
        "deal_id",
        "curve_set",
        F.unix_date("value_date").alias("day"),
        "maturity_days",
        "years",
    ]
    exposures = (
        valued_df.dropna(subset="value")
        .groupBy(*exposure_key)
        .agg(F.sum("value").alias("value"))
    )
    exposures = materialize(
        exposures.withColumns(
            {
                "period": _period_index(F.col("day")),
                "band": _band_index("maturity_days"),
            }
        )
    )

    size_aggs = F.ceil(F.count("*") / _LOT_FLOWS).alias(
        "lots"
    ), F.approx_count_distinct("deal_id").alias("deals")
    cells = Lookup(exposures.groupBy(*_CELL_KEY).agg(*size_aggs), *_CELL_KEY)
    estimated_scenarios = history_days * (
        cells.table.agg(F.sum("deals")).first()[0] or 0
    )
    flows = cells.join(exposures).select(
        *exposures.columns, F.pmod(F.xxhash64("deal_id"), "lots").alias("lot")
    )
    pages = _build_tile_pages(cells.table, curves, knots, history_days)

    row_count = exposures.count() + knots.count()
    flows, pages = (
        spread(df.toDF(*df.columns), row_count, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (flows, pages)
    )
    tile_losses = flows.cogroup(pages).applyInArrow(
        partial(_compute_tile_losses, history_days), from_arrow_schema(_LOSS_SCHEMA)
    )
    daily_losses = spread(tile_losses, estimated_scenarios, "deal_id").select(
        "deal_id", F.inline(F.arrays_zip("day", "loss"))
    )
    return daily_losses.groupBy(
        "deal_id", F.date_from_unix_date("day").alias("curve_date")
    ).agg(F.sum("loss").alias("loss"))


def _period_index(day: Column) -> Column:
    return F.floor(day / _PERIOD_DAYS)


def _band_index(days_col: str) -> Column:
    return F.shiftright(days_col, _BAND_BITS)


def _build_tile_pages(
    cells: DataFrame, curves: DataFrame, knots: DataFrame, history_days: int
) -> DataFrame:
    """Return the knots each tile needs, as pages that each hold one curve's knots in one maturity band.

    A curve is needed from its own date until the shift to the next curve leaves the lookback window. A tile gets
    the page for its band and the nearest page on either side, so every curve is present even if it has no rate there.
    """
    next_day = F.coalesce(
        F.lead("day").over(Window.partitionBy("curve_set").orderBy("day")), "day"
    )
    date_ranges = curves.withColumn("day", F.unix_date("curve_date")).withColumn(
        "last_day", next_day + history_days - 1
    )

    pages = validate_knots(knots).groupBy(
        "curve_id", _band_index("tenor_days").alias("page")
    )
    pages = pages.agg(
        F.sort_array(F.collect_list(F.struct("tenor_days", "rate"))).alias("knots")
    )
    curve_window = Window.partitionBy("curve_id").orderBy("page")
    band = F.col("band")
    return (
        pages.withColumns(
            {
                "below": F.lag("page").over(curve_window),
                "above": F.lead("page").over(curve_window),
            }
        )
        .join(date_ranges, "curve_id")
        .withColumns(
            {"tenors": F.col("knots.tenor_days"), "rates": F.col("knots.rate")}
        )
        .withColumn(
            "period",
            F.explode(
                F.sequence(
                    _period_index(F.col("day")), _period_index(F.col("last_day"))
                )
            ),
        )
        .join(cells, ["curve_set", "period"])
        .where(band.between(F.coalesce("below", band), F.coalesce("above", band)))
        .withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
        .select(*_TILE_KEY, "day", "page", "tenors", "rates")
    )


def _compute_rate_shifts(
    pages: pa.Table, maturities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the day of each shift between a tile's consecutive curves and the rate decreases, one row per maturity."""
    pages = pages.sort_by([("day", "ascending"), ("page", "ascending")])
    days, curve_starts = np.unique(pages["day"].to_numpy(), return_index=True)
    list_arrays = [pages[name].combine_chunks() for name in ("tenors", "rates")]
    tenors, rates = (
        np.split(arr.values.to_numpy(), arr.offsets.to_numpy()[curve_starts[1:]])
        for arr in list_arrays
    )
    rate_matrix = np.column_stack(
        [zero_rates(*curve, maturities) for curve in zip(tenors, rates)]
    )
    return days[1:], rate_matrix[:, :-1] - rate_matrix[:, 1:]


def _compute_tile_losses(
    history_days: int, flows: pa.Table, pages: pa.Table
) -> pa.Table:
    """Revalue a tile's flows under its rate shifts. A deal may span several rows, whose losses must be summed by day."""
    if not len(flows) or not len(pages):
        return _LOSS_SCHEMA.empty_table()
    maturities = np.unique(flows["maturity_days"].to_numpy())
    shift_days, rate_drops = _compute_rate_shifts(pages, maturities)
    loss_batches = []
    sorted_flows = flows.select(
        ["deal_id", "day", "maturity_days", "years", "value"]
    ).sort_by("deal_id")
    for batch in sorted_flows.to_batches(_FLOWS_PER_BATCH):
        day, maturity, years, value = (
            column.to_numpy() for column in batch.columns[1:]
        )
        rate_drop = rate_drops[np.searchsorted(maturities, maturity)]
        age_days = day[:, None] - shift_days
        is_applicable = (
            (0 <= age_days) & (age_days < history_days) & ~np.isnan(rate_drop)
        )
        deals = batch["deal_id"].dictionary_encode(null_encoding="encode")
        deal_starts = np.unique(deals.indices.to_numpy(), return_index=True)[1]
        with np.errstate(over="ignore", invalid="ignore"):
            losses = np.add.reduceat(
                np.where(
                    is_applicable,
                    -value[:, None] * np.expm1(rate_drop * years[:, None]),
                    0,
                ),
                deal_starts,
            )
        is_scenario = np.logical_or.reduceat(is_applicable, deal_starts)
        offsets = np.append(0, is_scenario.sum(axis=1).cumsum()).astype(np.int32)
        flat_arrays = shift_days[is_scenario.nonzero()[1]], losses[is_scenario]
        columns = [
            deals.dictionary,
            *(pa.ListArray.from_arrays(offsets, items) for items in flat_arrays),
        ]
        loss_batches.append(pa.record_batch(columns, _LOSS_SCHEMA))
    return pa.Table.from_batches(loss_batches, _LOSS_SCHEMA)
