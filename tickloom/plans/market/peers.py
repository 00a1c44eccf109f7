"""Find each ticker's most correlated peers.

The full table of ticker pairs is never materialized. Tickers are partitioned into blocks of bounded size, each
task compares its blocks by matrix multiplication, and only the top-k candidates per ticker are emitted.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.windows import log_return
from tickloom.operators.lookup import Lookup
from tickloom.operators.series import OrderedSeries, overall, so_far
from tickloom.operators.sizing import spread, get_task_count
from tickloom.plans.market.bars import daily_bars, monthly_returns, ticker_day_window
from tickloom.scratch import checkpoint
from tickloom.sources.tables import require_columns

_MONTHS_PER_YEAR = 12
_DATES_AT_ONCE = 2048
_SIGNATURE_BITS = 48
_PROJECTION_SEED = 12

# A one-pass variance below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4


def correlated_peers(
    bars: DataFrame, count: int = 3, min_days: int = 20, block_size: int = 1024
) -> DataFrame:
    """Return each ticker's exact top ``count`` peers on the same exchange, ranked by daily return correlation.

    Each pair is compared on its overlapping dates, and is skipped if there are fewer than ``min_days`` or either
    series is constant on them. A ticker's exchange is the latest non-null one in its bars. Each pair of blocks
    within an exchange is processed separately, so a large exchange is distributed across the cluster, but the
    total cost is still quadratic. See :func:`find_similar_tickers` for an approximate, linear-time alternative.
    """
    require_columns(bars, ["exchange_code"], "the price panel")
    listing = F.when(
        F.col("exchange_code").isNotNull(), F.struct("bar_epoch", "exchange_code")
    )
    dated_return = F.when(
        F.col("day_return").isNotNull(), F.struct("trade_date", "day_return")
    )
    return_series = checkpoint(
        daily_bars(bars, {"listing": listing})
        .withColumn("day_return", log_return(F.col("close_price"), ticker_day_window()))
        .groupBy("ticker")
        .agg(
            F.max("listing")["exchange_code"].alias("exchange_code"),
            F.collect_list(dated_return).alias("returns"),
        )
        .filter(
            F.col("exchange_code").isNotNull() & (F.array_size("returns") >= min_days)
        )
    )
    block_counts = return_series.groupBy("exchange_code").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    tiles = (
        Lookup(block_counts, "exchange_code")
        .join(return_series)
        .withColumn("block", F.pmod(F.xxhash64("ticker"), F.col("blocks")))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "tile_row": F.least("block", "facing"),
                "tile_column": F.greatest("block", "facing"),
            }
        )
    )

    def find_top_k_in_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ticker")
        tickers = tile["ticker"]
        returns = tile["returns"].combine_chunks()
        left, right = (
            np.flatnonzero(pc.equal(tile["block"], tile[side]))
            for side in ("tile_row", "tile_column")
        )
        correlation, overlap_counts = _pairwise_correlations(
            returns.take(left), returns.take(right), min_days
        )
        directions = [(left, right, correlation, overlap_counts)]
        if np.array_equal(left, right):
            np.fill_diagonal(correlation, np.nan)
        else:
            directions.append((right, left, correlation.T, overlap_counts.T))
        results = []
        for ticker_indices, peer_indices, scores, shared_days in directions:
            top_k = _top_k_indices(scores, count)
            pairs = [
                tickers.take(ticker_indices[top_k[0]]),
                tickers.take(peer_indices[top_k[1]]),
            ]
            columns = [*pairs, shared_days[top_k].astype(np.int64), scores[top_k]]
            results.append(
                pa.table(columns, ["ticker", "peer", "shared_days", "correlation"])
            )
        return pa.concat_tables(results)

    candidates = tiles.groupBy("exchange_code", "tile_row", "tile_column").applyInArrow(
        find_top_k_in_tile,
        "ticker string, peer string, shared_days bigint, correlation double",
    )
    return _top_k_peers(candidates, ["ticker"], count).select(
        "ticker", "peer_rank", "peer", "shared_days", "correlation"
    )


def find_similar_tickers(
    bars: DataFrame, count: int = 5, block_size: int = 1024, num_orderings: int = 12
) -> DataFrame:
    """Return the approximate top ``count`` market-wide peers per ticker and year, by monthly return correlation.

    A ticker is included in a year if it has all twelve returns and they are not constant. Each year's tickers are
    sorted by random-hyperplane LSH signature (Charikar, 2002), which places similar tickers close together, and
    are then compared within equal-sized blocks. Repeating this for ``num_orderings`` independent orderings
    recovers most neighbours split by a block boundary. The cost is linear in the number of tickers, even if many
    are identical. Results are exact for a year that fits in one block.
    """
    return_vectors = checkpoint(
        monthly_returns(bars)
        .groupBy("ticker", F.year("month_start").alias("year_no"))
        .agg(
            F.sort_array(F.collect_list(F.struct("month_start", "month_return")))[
                "month_return"
            ].alias("returns")
        )
        .filter(
            (F.array_size("returns") == _MONTHS_PER_YEAR)
            & (F.array_min("returns") < F.array_max("returns"))
        )
    )

    def compute_signatures(returns: pa.Array) -> pa.Array:
        planes = np.random.default_rng(_PROJECTION_SEED).normal(
            size=(_MONTHS_PER_YEAR, num_orderings * _SIGNATURE_BITS)
        )
        bits = (_normalize_returns(returns) @ planes > 0).reshape(-1, _SIGNATURE_BITS)
        offsets = np.arange(len(returns) + 1, dtype=np.int32) * num_orderings
        return pa.ListArray.from_arrays(
            offsets, bits @ (1 << np.arange(_SIGNATURE_BITS))
        )

    def find_top_k_in_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("ticker")
        vectors = _normalize_returns(block["returns"].combine_chunks())
        correlation = np.clip(vectors @ vectors.T, -1, 1)
        np.fill_diagonal(correlation, np.nan)
        rows, columns = _top_k_indices(correlation, count)
        pairs = (
            block.select(["ticker", "year_no"])
            .take(rows)
            .append_column("peer", block["ticker"].take(columns))
        )
        return pairs.append_column("correlation", pa.array(correlation[rows, columns]))

    signature_udf = F.arrow_udf(compute_signatures, "array<bigint>")
    hashed = return_vectors.select(
        "*", F.posexplode_outer(signature_udf("returns")).alias("ordering", "signature")
    )
    series = OrderedSeries.measure(
        hashed, ["year_no", "ordering"], ["signature", "ticker"]
    )
    blocks = (
        series.accumulate(
            hashed, place=so_far("sum", F.lit(1)), size=overall("sum", F.lit(1))
        )
        .withColumn("blocks", F.ceil(F.col("size") / block_size))
        .filter((F.col("blocks") > 1) | (F.col("ordering") == 0))
        .withColumn("block", F.expr("(place - 1) * blocks DIV size"))
        .transform(spread, series.row_count, "year_no", "ordering", "block")
        .groupBy("year_no", "ordering", "block")
    )
    candidates = blocks.applyInArrow(
        find_top_k_in_block,
        "ticker string, year_no int, peer string, correlation double",
    )
    num_partitions = get_task_count(bars.sparkSession, series.row_count * count)
    deduplicated = candidates.repartition(
        num_partitions, "ticker", "year_no"
    ).dropDuplicates(["ticker", "year_no", "peer"])
    ranked = _top_k_peers(deduplicated, ["ticker", "year_no"], count)
    return ranked.select("ticker", "year_no", "peer_rank", "peer", "correlation")


def _top_k_peers(
    candidates: DataFrame, partition_keys: list[str], count: int
) -> DataFrame:
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("correlation"), "peer"
    )
    return candidates.withColumn("peer_rank", F.row_number().over(rank_window)).filter(
        F.col("peer_rank") <= count
    )


def _top_k_indices(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``count`` non-NaN scores. Ties go to the first column."""
    remaining = np.fmax(scores, -np.inf, order="C")
    rows = np.arange(len(scores))
    selected = [np.empty((2, 0), int)]
    for _ in range(min(count, scores.shape[1])):
        columns = remaining.argmax(axis=1)
        selected.append(
            np.array([rows, columns])[:, remaining[rows, columns] > -np.inf]
        )
        remaining[rows, columns] = -np.inf
    return tuple(np.concatenate(selected, axis=1))


def _normalize_returns(returns: pa.Array) -> np.ndarray:
    """Mean-centre and L2-normalize each return vector, so the dot product of two rows is their correlation."""
    vectors = returns.flatten().to_numpy().reshape(-1, _MONTHS_PER_YEAR)
    centred = vectors - vectors.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _align_by_date(series: pa.Array, dates: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pivot return series to one column per date, returning a 0/1 presence mask and a zero-filled return matrix."""
    entries = series.flatten()
    columns = pc.index_in(entries.field("trade_date"), dates).fill_null(-1).to_numpy()
    indices = (
        pc.list_parent_indices(series).to_numpy()[columns >= 0],
        columns[columns >= 0],
    )
    mask, returns = np.zeros((2, len(series), len(dates)))
    mask[indices], returns[indices] = (
        1,
        entries.field("day_return").to_numpy()[columns >= 0],
    )
    return mask, returns


def _pairwise_correlations(
    left: pa.Array, right: pa.Array, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlation of each left/right pair over its overlapping dates, and the number of those dates."""
    left, right = _subtract_medians(left), _subtract_medians(right)
    left_dates, right_dates = (
        side.flatten().field("trade_date").unique() for side in (left, right)
    )
    dates = left_dates.filter(pc.is_in(left_dates, right_dates))
    sums = np.zeros((6, len(left), len(right)))
    for start in range(0, len(dates), _DATES_AT_ONCE):
        (has_x, x), (has_y, y) = (
            _align_by_date(side, dates.slice(start, _DATES_AT_ONCE))
            for side in (left, right)
        )
        sums += [
            has_x @ has_y.T,
            x @ has_y.T,
            has_x @ y.T,
            x**2 @ has_y.T,
            has_x @ y.T**2,
            x @ y.T,
        ]
    shared_days, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums

    is_valid = (shared_days >= min_days) & (sum_xx > 0) & (sum_yy > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        m2_x = sum_xx - sum_x**2 / shared_days
        m2_y = sum_yy - sum_y**2 / shared_days
        correlation = np.where(
            is_valid,
            (sum_xy - sum_x * sum_y / shared_days) / np.sqrt(m2_x * m2_y),
            np.nan,
        )
    is_unstable = is_valid & (
        (m2_x < _CANCELLATION_TOLERANCE * sum_xx)
        | (m2_y < _CANCELLATION_TOLERANCE * sum_yy)
    )
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        correlation[row, is_unstable[row]] = _careful_correlations(
            left[row].values, right.filter(is_unstable[row])
        )
    return np.clip(correlation, -1, 1), shared_days


def _subtract_medians(series: pa.Array) -> pa.Array:
    """Subtract each series' median return. This reduces rounding error in the sums without changing correlations."""
    entries = series.flatten()
    lengths = pc.list_value_length(series).to_numpy()
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    returns = entries.field("day_return").to_numpy()
    medians = [
        np.partition(values, len(values) // 2)[len(values) // 2]
        for values in np.split(returns, offsets[1:])[:-1]
    ]
    centred = [entries.field("trade_date"), returns - np.repeat(medians, lengths)]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(centred, ["trade_date", "day_return"])
    )


def _careful_correlations(series: pa.StructArray, peer_series: pa.Array) -> np.ndarray:
    """Correlate one series with each peer series using a numerically stable two-pass method.

    Each pair is centred on its overlapping dates. The result is NaN if either series is constant on those dates.
    """
    mask, y = _align_by_date(peer_series, series.field("trade_date"))
    stacked = np.array([mask * series.field("day_return").to_numpy(), y])
    stacked = (
        stacked - stacked[:, np.arange(len(peer_series)), mask.argmax(axis=1), None]
    ) * mask
    x, y = (
        stacked - stacked.sum(axis=2, keepdims=True) / mask.sum(axis=1, keepdims=True)
    ) * mask
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
