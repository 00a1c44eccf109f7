"""Build the suffix array and permuted longest common prefix (PLCP) array of a single shard.

Sorting uses SA-IS (Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting", 2009).
The PLCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from tickloom.llm.arrays import sliding_uint64, lengths_to_offsets, concat_ranges, runs

_UNFILLED = -1
_NO_BUCKET = -1

# With fewer consecutive filled slots than this, a scan falls back to a scalar loop for the next _SCALAR_STEPS slots.
_MIN_VECTORIZED_BATCH = 96
_SCALAR_STEPS = 256

_COMPARISON_BATCH_SIZE = 1 << 16


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order of the suffixes."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a string of small integers terminated by a unique 0 sentinel."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        return np.argsort(text).astype(np.int32)

    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    sorter = _InducedSorter(text, is_s_type, bucket_sizes)

    approx_order = sorter.induce(lms_positions[np.argsort(text[lms_positions])])
    reduced_text = _rank_lms_substrings(
        text, lms_positions, approx_order[is_lms[approx_order]]
    )
    return sorter.induce(lms_positions[_sort_suffixes(reduced_text)])


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return True for S-type suffixes and False for L-type. Suffixes in a run of one symbol share the last one's type."""
    starts, lengths = runs(text)
    symbols = text[starts]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), lengths)


class _InducedSorter:
    """Induces the order of all suffixes of a string from the order of its leftmost S-type (LMS) suffixes."""

    def __init__(
        self, text: np.ndarray, is_s_type: np.ndarray, bucket_sizes: np.ndarray
    ):
        self._text = text
        self._bounds = lengths_to_offsets(bucket_sizes)
        self._larger_slots = concat_ranges(
            self._bounds[:-1],
            np.bincount(text[~is_s_type], minlength=len(bucket_sizes)),
        )
        dtype = np.int16 if len(bucket_sizes) <= np.iinfo(np.int16).max else np.int32
        prev_symbols = np.roll(text, 1).astype(dtype)
        prev_is_s_type = np.roll(is_s_type, 1)
        prev_symbols[0] = _NO_BUCKET
        self._larger_bucket = np.where(prev_is_s_type, dtype(_NO_BUCKET), prev_symbols)
        self._smaller_bucket = np.where(prev_is_s_type, prev_symbols, dtype(_NO_BUCKET))

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the suffix order from ``lms_suffixes``, which must be sorted by first symbol.

        Slots that the first scan must skip hold 0, which induces nothing.
        """
        size = len(self._text)
        symbols = self._text[lms_suffixes]
        starts, counts = runs(symbols)
        forward_order = np.zeros(size, np.int32)
        forward_order[self._larger_slots] = _UNFILLED
        forward_order[
            concat_ranges(self._bounds[symbols[starts] + 1] - counts, counts)
        ] = lms_suffixes
        _scan(forward_order, self._bounds[:-1].copy(), self._larger_bucket)

        reverse_order = np.full(size, _UNFILLED, np.int32)
        reverse_order[size - 1 - self._larger_slots] = forward_order[self._larger_slots]
        reverse_order[-1] = size - 1
        _scan(reverse_order, size - self._bounds[1:], self._smaller_bucket)
        return reverse_order[::-1]


def _scan(
    order: np.ndarray, bucket_heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan ``order``, writing each suffix's predecessor to the next free slot of its bucket.

    Only unfilled slots are ever written, so all slots before the next unfilled one can be processed as one batch.
    """
    order_view = memoryview(order)
    heads_view = memoryview(bucket_heads)
    buckets_view = memoryview(predecessor_buckets)
    pos, lookahead = 0, _SCALAR_STEPS
    while pos < len(order):
        batch = order[pos : pos + lookahead]
        min_idx = batch.argmin()
        if batch[min_idx] == _UNFILLED:
            batch = batch[:min_idx]
        lookahead = 4 * max(len(batch), _SCALAR_STEPS)
        if len(batch) >= _MIN_VECTORIZED_BATCH:
            _induce_batch(order, bucket_heads, batch, predecessor_buckets.take(batch))
            pos += len(batch)
            continue
        for suffix in order_view[pos : pos + _SCALAR_STEPS]:
            bucket = buckets_view[suffix]
            if bucket != _NO_BUCKET:
                order_view[heads_view[bucket]] = suffix - 1
                heads_view[bucket] += 1
        pos += _SCALAR_STEPS


def _induce_batch(
    order: np.ndarray, bucket_heads: np.ndarray, batch: np.ndarray, buckets: np.ndarray
) -> None:
    active_indices = (buckets != _NO_BUCKET).nonzero()[0]
    active_indices = active_indices.take(
        buckets.take(active_indices).argsort(kind="stable")
    )
    buckets = buckets.take(active_indices).astype(np.intp)
    positions = np.arange(len(buckets))
    bucket_starts = positions.copy()
    bucket_starts[1:] *= buckets[1:] != buckets[:-1]
    slots = (
        bucket_heads.take(buckets) + positions - np.maximum.accumulate(bucket_starts)
    )
    order[slots] = batch.take(active_indices) - 1
    np.add.at(bucket_heads, buckets, 1)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced string: the dense rank of each LMS substring, in text order."""
    by_position = np.empty(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[sorted_lms]

    differs_from_prev = np.append(False, lengths[1:] != lengths[:-1])
    same_length_indices = np.flatnonzero(~differs_from_prev)[1:]
    if len(same_length_indices):
        positions = concat_ranges(
            sorted_lms[same_length_indices], lengths[same_length_indices]
        )
        shift = np.repeat(
            sorted_lms[same_length_indices - 1] - sorted_lms[same_length_indices],
            lengths[same_length_indices],
        )
        mismatches = text.take(positions) != text.take(positions + shift)
        differs_from_prev[same_length_indices] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(lengths[same_length_indices])[:-1]
        )
    by_position[sorted_lms] = np.cumsum(differs_from_prev)
    return by_position[lms_positions]


def permuted_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each text position, the LCP length in bytes of its suffix and the previous one in the suffix array.

    If both suffixes are preceded by the same byte, the length is the previous position's length minus one. Only the
    remaining, irreducible lengths are computed by direct comparison.
    """
    size = len(data)
    prev_suffix = np.empty(size, np.int64)
    prev_suffix[suffix_array] = np.append(size, suffix_array)[:-1]
    is_reducible = (
        (np.roll(data, 1) == data[prev_suffix - 1])
        & (prev_suffix > 0)
        & (prev_suffix < size)
    )
    is_reducible[:1] = False
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, prev_suffix[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing 8-byte words. Steps widen as fewer pairs still match."""
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.flatnonzero(max_lengths)
    while len(active):
        words_per_step = max(1, _COMPARISON_BATCH_SIZE // len(active))
        offsets = np.minimum(
            lengths[active, None] + 8 * np.arange(words_per_step),
            max_lengths[active, None],
        )
        diff = (
            words[left_starts[active, None] + offsets]
            ^ words[right_starts[active, None] + offsets]
        )
        first_mismatch = (diff != 0).argmax(axis=1)
        diff_word = diff[np.arange(len(active)), first_mismatch]
        equal_low_bytes = np.bitwise_count(~diff_word & (diff_word - np.uint64(1))) >> 3
        lengths[active] += np.where(
            diff_word == 0, 8 * words_per_step, 8 * first_mismatch + equal_low_bytes
        )
        active = active[(diff_word == 0) & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
