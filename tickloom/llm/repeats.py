"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

A *window* is a substring of ``min_bytes`` bytes. A corpus is too large for one suffix array, so windows are
partitioned such that equal windows always land in the same shard, and each shard builds its own array:

1. Documents are hash-partitioned into blocks of a few megabytes. This is the only shuffle of the full text.
2. A window's *anchor* (minimizer) is the minimum hash of its substrings of about half its length, so equal windows
   have equal anchors. Each block emits each of its distinct anchors once.
3. An anchor found in several documents is assigned a *shard key* (the ``home`` column), derived from one of its
   occurrences. The windows of a copied passage therefore share a key and are shuffled as one *segment* of text.
   Other windows cannot be duplicates and are not shuffled.
4. Each shard builds a suffix array over its segments, finds duplicates from the longest common prefix (LCP) array,
   and sends their spans back to the blocks.

To avoid skew from frequent passages, their anchors get dedicated shard keys, frequent segments are deduplicated to the
earliest copy before the shuffle, and the windows of a very frequent anchor are hash-partitioned individually.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from xxhash import xxh32_intdigest

from tickloom.llm.arrays import (
    split_by_size,
    flatten_texts,
    merge_spans,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    runs,
)
from tickloom.llm.suffix_array import permuted_lcp_array, build_suffix_array
from tickloom.llm.tables import group_by_partition_id, get_shuffle_partitions
from tickloom.llm.workers import lean_memory

_MAX_DOC_ID = np.iinfo(np.int64).max
_NO_ANCHOR = 0
_NO_SHARD_KEY = -1
_SCATTERED_SHARD_KEY = -2
_WINDOW_BATCH_SIZE = 1 << 15
_BYTES_PER_SHARD_KEY = 1 << 15
_SEGMENT_WINDOWS = 1 << 13

_ANCHOR_COUNTS_SCHEMA = "to int, block array<int>, anchor array<bigint>, home array<int>, holders array<int>"
_SHARD_KEYS_SCHEMA = "to int, anchor array<bigint>, home array<int>"
_SEGMENTS_SCHEMA = (
    "to int, block array<int>, start array<bigint>, end array<bigint>, id array<bigint>, home array<int>, "
    "text array<binary>"
)
_SPANS_SCHEMA = "to int, start array<bigint>, end array<bigint>"
_ADDED_COLUMNS_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text string"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and skew settings. None of them affects the result.

    An anchor found in more than ``crowd`` documents gets a dedicated shard key. If it is found in more than
    ``multitude`` documents, its windows are hash-partitioned individually instead.
    """

    block_bytes: int = 8 << 20
    array_bytes: int = 3 << 18
    crowd: int = 8
    multitude: int = 1 << 15


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, always against the original input. Three columns are added: ``removed``, the
    maximal removed spans as byte offsets; ``kept_bytes``; and ``kept_text``, which also drops any partial characters.

    Returns one row per input row. A null text is treated as empty, and duplicates within a single text are kept. Rows
    with the same id are not deduplicated against each other. Null ids sort last. Each text must fit in one task,
    although long texts are searched in segments.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    input_fields = [
        field for field in docs.schema if field.name.lower() not in added_schema.names
    ]
    input_names = [field.name for field in input_fields]
    aliased_fields = [
        StructField(f"c{i}", field.dataType) for i, field in enumerate(input_fields)
    ]
    df = docs.drop(*added_schema.names).toDF(*[field.name for field in aliased_fields])
    id_col = df.columns[input_names.index(id_col)]
    text_col = df.columns[input_names.index(text_col)]

    total_bytes = (
        df.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 8)).first()[0]
        or 0
    )
    n_partitions = max(
        get_shuffle_partitions(docs), math.ceil(total_bytes / sharding.block_bytes)
    )
    search = _RepeatSearch(min_bytes, n_partitions, sharding, id_col, text_col)

    blocks_df = df.withColumn(
        "to", F.pmod(F.xxhash64(id_col, text_col), F.lit(n_partitions)).cast("int")
    )

    def apply_per_partition(
        input_df: DataFrame, step: Callable, schema: str
    ) -> DataFrame:
        return group_by_partition_id(input_df, "to", n_partitions).applyInArrow(
            lambda table: _run_step(step, table), schema
        )

    def cogroup_with_blocks(
        input_df: DataFrame, step: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = group_by_partition_id(blocks_df, "to", n_partitions).cogroup(
            group_by_partition_id(input_df, "to", n_partitions)
        )
        return cogrouped.applyInArrow(
            lambda block, table: _run_step(step, block, table), schema
        )

    anchor_counts_df = apply_per_partition(
        blocks_df, search.report_anchors, _ANCHOR_COUNTS_SCHEMA
    )
    shard_keys_df = apply_per_partition(
        anchor_counts_df, search.choose_homes, _SHARD_KEYS_SCHEMA
    )
    segments_df = cogroup_with_blocks(
        shard_keys_df, search.send_stretches, _SEGMENTS_SCHEMA
    )
    spans_df = apply_per_partition(segments_df, search.search_shard, _SPANS_SCHEMA)
    deduplicated_df = cogroup_with_blocks(
        spans_df, search.cut_block, StructType([*aliased_fields, *added_schema])
    )
    return deduplicated_df.toDF(*input_names, *added_schema.names)


def _run_step(step: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    with lean_memory():
        return step(*tables)


@dataclass(frozen=True)
class _DocumentBlock:
    """A block's rows and concatenated texts, in an order that is deterministic across passes and task retries."""

    rows: pa.Table
    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


@dataclass(frozen=True)
class _RepeatSearch:
    """The five deduplication passes. Blocks, anchor buckets and shards are each numbered from 0 to ``parts`` - 1."""

    width: int
    parts: int
    sharding: ShardingConfig
    id: str
    text: str

    def _open(self, rows: pa.Table) -> _DocumentBlock:
        rows = rows.drop_columns("to").sort_by(
            [(self.id, "ascending"), (self.text, "ascending")]
        )
        ids = rows[self.id].cast(pa.int64()).fill_null(_MAX_DOC_ID).to_numpy()
        return _DocumentBlock(
            rows, ids, *flatten_texts(rows[self.text].combine_chunks())
        )

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit each distinct anchor in a block with its document count and a candidate shard key."""
        block = self._open(rows)
        block_id = rows["to"][0].as_py()
        starts, anchors = _find_anchor_runs(block, self.width)
        row_idx = block.row_at(starts)
        candidate_keys = _hash_to_shard_key(
            mix64(row_idx + (block_id << 32))
            + ((starts - block.offsets[row_idx]) // _BYTES_PER_SHARD_KEY).view(
                np.uint64
            )
        )

        order = np.argsort(anchors, kind="stable")
        order = order[anchors[order] != _NO_ANCHOR]
        anchors, row_idx = anchors[order], row_idx[order]
        group_starts = find_run_starts(anchors)
        is_new_doc = row_idx != np.roll(row_idx, 1)
        is_new_doc[group_starts] = True
        anchor_counts = {
            "block": np.full(len(group_starts), block_id, np.int32),
            "anchor": anchors[group_starts],
            "home": np.minimum.reduceat(candidate_keys[order], group_starts),
            "holders": np.add.reduceat(is_new_doc, group_starts, dtype=np.int32),
        }
        return _pack_by_destination(
            pa.table(anchor_counts), mix64(anchors[group_starts]) % self.parts
        )

    def choose_homes(self, packed_counts: pa.Table) -> pa.Table:
        """Assign a shard key to each anchor found in several documents, and send it to the blocks containing it."""
        block_ids, anchors, candidate_keys, doc_counts = (
            column.to_numpy() for column in _unpack_rows(packed_counts).columns
        )
        order = np.argsort(anchors)
        group_starts, group_sizes = runs(anchors[order])
        doc_counts = np.add.reduceat(doc_counts[order], group_starts, dtype=np.int64)
        shard_keys = np.select(
            [
                doc_counts == 1,
                doc_counts > self.sharding.multitude,
                doc_counts > self.sharding.crowd,
            ],
            [
                _NO_SHARD_KEY,
                _SCATTERED_SHARD_KEY,
                _hash_to_shard_key(anchors[order[group_starts]]),
            ],
            np.minimum.reduceat(candidate_keys[order], group_starts),
        )
        shard_keys = np.repeat(shard_keys.astype(np.int32), group_sizes)
        shared_idx = order[shard_keys != _NO_SHARD_KEY]
        return _pack_by_destination(
            pa.table(
                {
                    "anchor": anchors[shared_idx],
                    "home": shard_keys[shard_keys != _NO_SHARD_KEY],
                }
            ),
            block_ids[shared_idx],
        )

    def send_stretches(self, rows: pa.Table, packed_keys: pa.Table) -> pa.Table:
        """Extract each run of windows with the same shard key as a segment, and route it to that key's shard."""
        block = self._open(rows)
        block_id = rows["to"][0].as_py()
        key_lookup = _unpack_rows(packed_keys)
        starts, anchors = _find_anchor_runs(block, self.width)
        shard_keys = (
            key_lookup["home"]
            .take(pc.index_in(anchors, key_lookup["anchor"]))
            .fill_null(_NO_SHARD_KEY)
            .to_numpy()
        )
        run_starts = find_run_starts(shard_keys)
        bounds, shard_keys = (
            np.append(starts[run_starts], len(block.data)),
            shard_keys[run_starts],
        )

        def extract_segments(
            starts: np.ndarray, ends: np.ndarray, shard_keys: np.ndarray | None = None
        ) -> pa.Table:
            data = block.data.tobytes()
            texts = [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            shard_keys = pa.array(
                (
                    [xxh32_intdigest(text) >> 1 for text in texts]
                    if shard_keys is None
                    else shard_keys
                ),
                pa.int32(),
            )
            location = {
                "block": np.full(len(starts), block_id, np.int32),
                "start": starts,
                "end": ends,
            }
            content = {
                "id": block.ids[block.row_at(starts)],
                "home": shard_keys,
                "text": pa.array(texts, pa.binary()),
            }
            return self._thin_copies(pa.table(location | content))

        # Split long runs so that a long, self-repeating text yields only a few distinct segments to sort.
        n_segments = -(-np.diff(bounds) // _SEGMENT_WINDOWS) * (
            shard_keys != _NO_SHARD_KEY
        )
        starts = np.repeat(bounds[:-1], n_segments) + _SEGMENT_WINDOWS * concat_ranges(
            0, n_segments
        )
        ends = (
            np.minimum(starts + _SEGMENT_WINDOWS, np.repeat(bounds[1:], n_segments))
            + self.width
            - 1
        )
        segments = extract_segments(starts, ends, np.repeat(shard_keys, n_segments))

        is_scattered = (pc.field("home") == _SCATTERED_SHARD_KEY) & pc.field(
            "text"
        ).is_valid()
        starts, ends = (
            segments.filter(is_scattered)[name].to_numpy() for name in ("start", "end")
        )
        window_starts = concat_ranges(starts, ends - starts - self.width + 1)
        segments = pa.concat_tables(
            [
                segments.filter(~is_scattered),
                extract_segments(window_starts, window_starts + self.width),
            ]
        )
        is_known_duplicate = segments["text"].is_null().to_numpy()
        return _pack_by_destination(
            segments,
            np.where(
                is_known_duplicate, block_id, segments["home"].to_numpy() % self.parts
            ),
        )

    def _thin_copies(self, segments: pa.Table) -> pa.Table:
        """Null out the text of later copies of segments that occur more than ``crowd`` times.

        Only the earliest copies need suffix sorting. A null text marks the whole segment for removal.
        """
        text_codes = (
            segments["text"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        ids = segments["id"].to_numpy()
        counts = np.bincount(text_codes)
        min_ids = np.full(len(counts), _MAX_DOC_ID)
        np.minimum.at(min_ids, text_codes, ids)
        is_redundant = (counts[text_codes] > self.sharding.crowd) & (
            ids > min_ids[text_codes]
        )
        return segments.drop_columns("text").append_column(
            "text", pc.if_else(is_redundant, None, segments["text"])
        )

    def search_shard(self, packed_segments: pa.Table) -> pa.Table:
        """Find a shard's duplicate windows, batching as many shard keys as fit into each suffix array."""
        segments = self._thin_copies(_unpack_rows(packed_segments))
        distinct = segments.drop_null().group_by(
            ["home", "id", "text"], use_threads=False
        )
        distinct = distinct.aggregate([("block", "list"), ("start", "list")]).sort_by(
            "home"
        )
        bounds = np.append(find_run_starts(distinct["home"].to_numpy()), len(distinct))
        sizes = np.diff(
            lengths_to_offsets(pc.binary_length(distinct["text"]).to_numpy())[bounds]
        )

        span_tables = [
            segments.filter(pc.field("text").is_null()).select(
                ["block", "start", "end"]
            )
        ]
        for batch_start, batch_end in split_by_size(sizes, self.sharding.array_bytes):
            span_tables.append(
                _find_repeated_spans(
                    distinct[bounds[batch_start] : bounds[batch_end]], self.width
                )
            )
        spans = pa.concat_tables(span_tables)
        return _pack_by_destination(
            spans.drop_columns("block"), spans["block"].to_numpy()
        )

    def cut_block(self, rows: pa.Table, packed_spans: pa.Table) -> pa.Table:
        """Merge the duplicate spans found by the shards and remove them from the block's texts."""
        block = self._open(rows)
        spans = _unpack_rows(packed_spans)
        starts = spans["start"].to_numpy()
        ends = spans["end"].to_numpy()
        # Shift each text by its row index, leaving one-byte gaps so that spans of adjacent texts are not merged.
        shift = block.row_at(starts)
        shifted_offsets = block.offsets + np.arange(len(block.offsets))
        starts, ends = merge_spans(starts + shift, ends + shift)
        bounds = np.searchsorted(starts, shifted_offsets)
        base_offsets = np.repeat(shifted_offsets[:-1], np.diff(bounds))
        starts = starts - base_offsets
        ends = ends - base_offsets

        data = block.data.tobytes()
        kept_bytes = []
        kept_text = []
        for (text_start, text_end), (lo, hi) in zip(
            pairwise(block.offsets.tolist()), pairwise(bounds.tolist())
        ):
            kept_ranges = zip(
                [0, *ends[lo:hi].tolist()],
                [*starts[lo:hi].tolist(), text_end - text_start],
            )
            chunks = [
                data[text_start + start : text_start + end]
                for start, end in kept_ranges
            ]
            kept_bytes.append(b"".join(chunks))
            kept_text.append("".join(chunk.decode(errors="ignore") for chunk in chunks))
        removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return (
            block.rows.append_column(
                "removed", pa.ListArray.from_arrays(bounds.astype(np.int32), removed)
            )
            .append_column("kept_bytes", pa.array(kept_bytes, pa.binary()))
            .append_column("kept_text", pa.array(kept_text, pa.string()))
        )


def _hash_to_shard_key(values: np.ndarray) -> np.ndarray:
    return (mix64(values) >> 33).astype(np.int32)


def _window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions in concatenated texts where a full window fits within a single text."""
    is_start = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    is_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_start


def _find_anchor_runs(
    block: _DocumentBlock, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor of each run of windows sharing an anchor. Text tails get ``_NO_ANCHOR``."""
    is_start = _window_start_mask(block.offsets, width)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for batch_start in range(0, len(block.data), _WINDOW_BATCH_SIZE):
        batch_mask = is_start[batch_start : batch_start + _WINDOW_BATCH_SIZE]
        data = np.append(
            block.data[batch_start : batch_start + len(batch_mask) + width],
            np.zeros(width, np.uint8),
        )
        min_hashes = (
            _window_min_hashes(data, width)[: len(batch_mask)] | 1
        ) * batch_mask
        run_starts = find_run_starts(min_hashes)
        starts.append(run_starts + batch_start)
        anchors.append(min_hashes[run_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    run_starts = find_run_starts(anchors)
    return starts[run_starts], anchors[run_starts]


def _window_min_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    n_words = max(1, width // 16)
    word_hashes = mix64(sliding_uint64(data))
    n_positions = len(data) - 8 * n_words + 1
    multipliers = mix64(np.arange(n_words)) | 1
    min_hashes = sum(
        word_hashes[8 * i : 8 * i + n_positions] * multipliers[i]
        for i in range(n_words)
    ).view(np.int64)
    n_covered = 1
    n_substrings = width - 8 * n_words + 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes


def _find_repeated_spans(segments: pa.Table, width: int) -> pa.Table:
    """Return the spans of the segments covered by windows that also occur in a document with a smaller id.

    Equal windows are adjacent in the suffix array, with an LCP of at least ``width``. Each segment lists its source
    locations, and its spans are emitted once per location.
    """
    data, offsets = flatten_texts(segments["text"].combine_chunks(), after=b"\0")
    suffixes = build_suffix_array(data)
    group_starts = np.flatnonzero(permuted_lcp_array(data, suffixes)[suffixes] < width)

    is_start = _window_start_mask(offsets, width + 1)
    ids = np.where(
        is_start, np.repeat(segments["id"].to_numpy(), np.diff(offsets)), _MAX_DOC_ID
    )[suffixes]
    min_ids = np.repeat(
        np.minimum.reduceat(ids, group_starts), np.diff(group_starts, append=len(ids))
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes[ids > min_ids]] = True
    duplicate_starts = np.flatnonzero(is_duplicate & is_start)

    starts, ends = merge_spans(duplicate_starts, duplicate_starts + width)
    segment_idx = np.searchsorted(offsets, starts, side="right") - 1
    block_ids, source_starts = (
        segments[name].combine_chunks().take(segment_idx)
        for name in ("block_list", "start_list")
    )
    span_idx = pc.list_parent_indices(source_starts).to_numpy()
    shift = source_starts.flatten().to_numpy() - offsets[segment_idx[span_idx]]
    return pa.table(
        {
            "block": block_ids.flatten(),
            "start": starts[span_idx] + shift,
            "end": ends[span_idx] + shift,
        }
    )


def _pack_by_destination(table: pa.Table, destinations: np.ndarray) -> pa.Table:
    """Pack rows into one row of list columns per destination, so Spark shuffles a few large rows, not many tiny ones."""
    order = np.argsort(destinations)
    group_starts = find_run_starts(destinations[order])
    bounds, table = np.append(group_starts, len(order)).astype(np.int32), table.take(
        order
    )
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, table[name].combine_chunks())
        for name in table.column_names
    }
    return pa.table(
        {"to": destinations[order[group_starts]].astype(np.int32), **list_columns}
    )


def _unpack_rows(packed: pa.Table) -> pa.Table:
    return pa.table(
        {
            name: pc.list_flatten(packed[name])
            for name in packed.column_names
            if name != "to"
        }
    )
