"""NumPy views of Arrow string arrays, and array utilities shared by the operators' tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Processing this much text at a time keeps a task's temporary arrays within the CPU cache.
SLICE_BYTES = 1 << 18

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split items into consecutive index ranges, each totalling at most ``target_size`` plus one item."""
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return list(
        pairwise([*find_run_starts(start_offsets // target_size).tolist(), len(sizes)])
    )


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes`` each, without splitting any text."""
    for start, end in split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    ):
        yield texts[start:end]


def flatten_texts(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each wrapped in ``before`` and ``after``, and the n + 1 offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if before or after:
        prefix, suffix, separator = pa.array([before, after, b""], pa.large_binary())
        texts = pc.binary_join_element_wise(prefix, texts, suffix, separator)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset from 0 to ``len(data)`` inclusive."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = find_run_starts(values)
    return starts, np.diff(starts, append=len(values))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert n item lengths to n + 1 cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, and return their starts and ends in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_gap[:-1]], max_ends[is_gap[1:]]
