"""Connect the members of arbitrarily large groups using a pairwise predicate, without materializing all pairs.

Only the connected components are needed, so pairs that are already connected are never tested, and a task emits at
most one edge per input member.

Large groups are split into tiles. A few members, the tile pivots, are replicated to every tile, so a group of
duplicates resolves to one component in linear time. Members left outside a group's largest component are outliers.
Only these are then probed against all other tiles, which makes the result exact.

In a group of dissimilar members, such as pages that share a footer, every member would be an outlier and probing
would be quadratic. When the outliers exceed one tile, members therefore first go through a linear-time candidate
filter with no false negatives. It only considers edges between *families*: the components found so far by the tiles
of all groups.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import find_run_starts, runs
from tickloom.llm.tables import get_shuffle_partitions
from tickloom.llm.workers import map_text_batches
from tickloom.operators.components import connected_components, union_find
from tickloom.operators.lookup import skew_join
from tickloom.operators.skew import HeavyKeys
from tickloom.scratch import materialize

# Takes a table of members and returns a vectorized predicate that tests which pairs of row indices are linked.
PairPredicateFactory = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Takes nodes with their ``family`` and returns those that may have an edge to an input node in another family.
# ``is_pivot`` is true for at least one endpoint of each such edge. It is unrelated to the tile pivots.
CandidateFilter = Callable[[DataFrame], DataFrame]

# Every group has at least one tile pivot. Additional pivots take up about this fraction of a tile.
_PIVOT_FRACTION = 1 / 32

_COMPONENT_SCHEMA = "group bigint, tiles bigint, tile bigint, node bigint, root bigint"


@dataclass(frozen=True)
class TilingConfig:
    """Soft limits on the member count and payload bytes per tile. Neither affects the result."""

    members: int = 512
    bytes: int = 4 << 20


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    test: PairPredicateFactory,
    candidate_filter: CandidateFilter,
    tiling: TilingConfig,
) -> DataFrame:
    """Return edges (``node``, ``root``) that transitively connect every pair within a group that passes ``test``.

    ``members`` has the columns ``group``, ``node`` and ``size`` (payload size in bytes). ``payloads`` has one row per
    ``node``, with the columns that ``test`` reads.
    """
    count = F.col("count")
    num_tiles = F.ceil(
        F.least(
            count, F.greatest(count / tiling.members, F.col("bytes") / tiling.bytes)
        )
    )
    grouped = (
        _add_group_stats(members)
        .filter(count > 1)
        .select("group", "node", "count", num_tiles.alias("tiles"), "first")
    )

    num_extra_pivots = F.floor(_PIVOT_FRACTION * F.col("count") / F.col("tiles"))
    is_tile_pivot = (F.col("node") == F.col("first")) | (
        _hash_bucket("guide", "count") < num_extra_pivots
    )
    assigned_tiles = F.when(is_tile_pivot, _all_buckets("tiles")).otherwise(
        F.array(_hash_bucket("tile", "tiles"))
    )
    tiled = grouped.join(payloads, "node").withColumn("tile", F.explode(assigned_tiles))
    tiled = tiled.withColumns(
        {
            "cell": F.xxhash64("group", "tile"),
            "leads": is_tile_pivot,
            "root": F.col("node"),
        }
    )
    tile_components = materialize(_connect(tiled, test, across=False))

    edges = tile_components.select("node", "root")
    multi_tile = tile_components.filter("tiles > 1")
    if not multi_tile.isEmpty():
        probe_cells = _assign_probes_to_cells(
            _select_probe_members(multi_tile, edges, candidate_filter), payloads
        )
        edges = edges.union(
            _connect(probe_cells, test, across=True).select("node", "root")
        )
    return edges.filter("node != root").distinct()


def _add_group_stats(members: DataFrame) -> DataFrame:
    """Add the group's ``count``, ``bytes`` and ``first`` node to each member.

    Nearly all groups are singletons, so an aggregate table would be as large as the input, whereas a window only
    shuffles the members. Skewed groups are aggregated separately so that their members stay spread across partitions.
    """
    aggregates = {"count": F.count("*"), "bytes": F.sum("size"), "first": F.min("node")}
    windowed = {
        name: agg.over(Window.partitionBy("group")) for name, agg in aggregates.items()
    }
    skewed_keys = HeavyKeys.find(members, ["group"])
    if skewed_keys is None:
        return members.withColumns(windowed)
    skewed_members = skewed_keys.only(members)
    group_stats = skewed_members.groupBy("group").agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return (
        skewed_keys.without(members)
        .withColumns(windowed)
        .unionByName(skewed_members.join(F.broadcast(group_stats), "group"))
    )


def _join_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    return skew_join(members, groups, ["group"])


def _hash_bucket(salt: str, choices: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "group", "node"), F.col(choices))


def _all_buckets(choices: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(choices) - 1)


def _select_probe_members(
    multi_tile: DataFrame, known_edges: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Return members of groups with outliers. ``visits`` flags the probes, which cover an end of every missing edge."""
    members = multi_tile.filter(F.col("tile") == _hash_bucket("tile", "tiles"))
    components = members.groupBy("group", "root").count()
    largest = F.max(F.struct("count", "root"))
    groups = components.groupBy("group").agg(
        largest.alias("main"), F.sum("count").alias("count")
    )
    num_outliers = F.col("count") - F.col("main.count")
    flagged = _join_groups(members, groups.filter(num_outliers > 0)).select(
        *members.columns,
        "count",
        (F.col("root") != F.col("main.root")).alias("visits"),
        (num_outliers * F.col("tiles") > F.col("count")).alias("is_mixed"),
    )
    flagged = materialize(flagged)
    mixed = flagged.filter("is_mixed")
    if mixed.isEmpty():
        return flagged
    node_roots = (
        mixed.select("node")
        .distinct()
        .join(connected_components(known_edges.filter("node != root")), "node", "left")
    )
    families = node_roots.select("node", F.coalesce("root", "node").alias("family"))
    candidates = materialize(mixed.join(candidate_filter(families), "node"))
    probe_strategy = candidates.groupBy("group").agg(
        (F.count_if("is_pivot") < F.count_if("visits")).alias("pivots_are_fewer")
    )
    selected = _join_groups(candidates, probe_strategy).withColumn(
        "visits", F.expr("if(pivots_are_fewer, is_pivot, visits)")
    )
    return flagged.filter("NOT is_mixed").union(selected.select(*flagged.columns))


def _assign_probes_to_cells(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Split each group's probes into roughly tile-sized buckets and create one cell per (bucket, tile) pair."""
    num_buckets = F.ceil(F.count_if("visits") * F.max("tiles") / F.max("count")).alias(
        "parties"
    )
    probed_groups = members.groupBy("group").agg(num_buckets).filter("parties > 0")

    def build_assignment(bucket: Column, tile: Column, is_probe: bool) -> Column:
        return F.struct(
            F.xxhash64("group", bucket, tile).alias("cell"),
            F.lit(is_probe).alias("leads"),
        )

    target_cells = F.transform(
        _all_buckets("parties"),
        lambda bucket: build_assignment(bucket, F.col("tile"), False),
    )
    probe_cells = F.transform(
        _all_buckets("tiles"),
        lambda tile: build_assignment(_hash_bucket("party", "parties"), tile, True),
    )
    assignments = F.when(
        F.col("visits"), F.concat(target_cells, probe_cells)
    ).otherwise(target_cells)
    return (
        _join_groups(members, probed_groups)
        .join(payloads, "node")
        .select("*", F.inline(assignments))
    )


def _connect(cells: DataFrame, test: PairPredicateFactory, across: bool) -> DataFrame:
    """Find each cell's connected components. If ``across``, only test probes (``leads``) against non-probe rows."""
    sorted_cells = cells.repartition(
        get_shuffle_partitions(cells), "cell"
    ).sortWithinPartitions("cell", F.desc("leads"), "node")
    return map_text_batches(
        sorted_cells,
        partial(_find_cell_components, test=test, across=across),
        _COMPONENT_SCHEMA,
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no cell is split across tables. A table can hold many small cells."""
    buffer = []
    for batch in batches:
        last_cell_start = find_run_starts(batch["cell"].to_numpy())[-1]
        if last_cell_start:
            yield pa.Table.from_batches([*buffer, batch[:last_cell_start]])
            buffer = []
        buffer.append(batch[last_cell_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_cell_components(
    batches: Iterator[pa.RecordBatch], test: PairPredicateFactory, across: bool
) -> Iterator[pa.RecordBatch]:
    """Test row pairs at offsets 1, 2, 3, ..., vectorized across cells, skipping pairs that are already connected."""
    for rows in _rebatch_by_cell(batches):
        is_linked = test(rows)
        leads, known_roots, nodes, num_tiles = (
            rows[name].to_numpy() for name in ("leads", "root", "node", "tiles")
        )
        starts, lengths = runs(rows["cell"].to_numpy())
        ends = np.repeat(starts + lengths, lengths)
        roots = _first_index_per_label(ends, known_roots)
        active = np.flatnonzero(leads) if across else np.arange(len(rows))
        for offset in range(1, lengths.max()):
            active = active[active + offset < ends[active]]
            left = active[roots[active] != roots[active + offset]]
            if across:
                left = left[~leads[left + offset]]
            if len(left):
                left = left[is_linked(left, left + offset)]
                roots = union_find(roots, left, left + offset)
        components = rows.select(["group", "tiles", "tile", "node"]).append_column(
            "root", pa.array(known_roots[roots])
        )
        should_emit = (
            known_roots[roots] != known_roots
            if across
            else (known_roots[roots] != nodes) | (num_tiles > 1)
        )
        yield from components.filter(should_emit).to_batches()


def _first_index_per_label(cells: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each row, return the index of the first row with the same cell and label."""
    order = np.lexsort((labels, cells))
    starts = np.union1d(find_run_starts(cells[order]), find_run_starts(labels[order]))
    first_indices = np.empty(len(order), np.int64)
    first_indices[order] = np.repeat(order[starts], np.diff(starts, append=len(order)))
    return first_indices
