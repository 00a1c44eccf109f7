"""Word shingling, MinHash sampling and odd sketches for estimating Jaccard similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014)
flips one bit per sample. Samples shared by two documents cancel in the XOR of their sketches, so the result encodes
only their difference, and the estimate becomes more accurate as similarity increases.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_texts,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    slices,
)

Counts = TypeVar("Counts", np.ndarray, Column)

SIGNATURE_SCHEMA = (
    "n_shingles bigint, set_digest binary, sketch binary, buckets array<bigint>"
)

# A candidate pair is pruned only if its estimate is this many standard deviations below the threshold.
_MARGIN_STDDEVS = 5.5

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words yields a single
    shingle, and a text with no words yields none.
    """
    return [
        shingles
        for batch in slices(texts)
        for shingles in _compute_shingle_batch(batch, width)
    ]


def _compute_shingle_batch(texts: pa.Array, width: int) -> list[np.ndarray]:
    data, offsets = flatten_texts(pc.ascii_lower(texts), before=b" ", after=b" ")
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_bounds = find_run_starts(is_space)[1:]
    text_bounds = np.searchsorted(word_bounds[::2], offsets)
    # Zero-pad each text's word hashes so that a short text still yields one full shingle.
    word_hashes = np.insert(
        _hash_spans(data, word_bounds[::2], word_bounds[1::2]),
        np.repeat(text_bounds[1:], width),
        0,
    )
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for i in range(width):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[i : i + len(hashes)]
    hashes = mix64(hashes)

    counts = np.diff(text_bounds)
    counts = np.maximum(counts - width + 1, counts > 0)
    shingle_sets = []
    for start, count in zip(
        (text_bounds[:-1] + width * np.arange(len(counts))).tolist(), counts.tolist()
    ):
        sorted_hashes = np.sort(hashes[start : start + count])
        shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span to 64 bits by summing its 8-byte chunks, each mixed with its position. Spans must be non-empty."""
    n_chunks = (ends - starts + 7) // 8
    positions = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining = np.repeat(ends, n_chunks) - positions
    chunks = sliding_uint64(data)[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_chunks)[:-1],
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 1 in 1.3 million at the threshold and 1 in
    900 million at a similarity of 0.8. A lower threshold needs more ``bands`` or fewer ``band_samples``.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 52
    band_samples: int = 5
    sketch_words: int = 16

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_words

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``SIGNATURE_SCHEMA`` struct per text: shingle count, set digest, sketch and LSH bucket per band."""
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        samples = self._min_hashes(np.concatenate(shingle_sets), sizes)

        bit_indices = (samples % self.sketch_bits).view(
            np.int64
        ) + self.sketch_bits * np.arange(len(shingle_sets))[:, None]
        parity = np.zeros(len(shingle_sets) * self.sketch_bits, np.uint8)
        np.add.at(parity, bit_indices.ravel(), np.uint8(1))
        sketches = np.packbits(parity & 1).reshape(len(shingle_sets), -1)
        buckets = samples.reshape(-1, self.band_samples).sum(axis=1).view(np.int64)
        columns = {
            "n_shingles": pa.array(sizes),
            "set_digest": pa.array(
                [xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
            ),
            "sketch": pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                self.bands * np.arange(len(shingle_sets) + 1, dtype=np.int32), buckets
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _min_hashes(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum element under each permutation, hashed together with the permutation index."""
        elements = shingles.astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        permuted = np.empty_like(elements)
        minima = np.empty((self.samples, len(starts)), np.uint32)
        for multiplier, row in zip(
            mix64(np.arange(self.samples)).astype(np.uint32) | 1, minima
        ):
            np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts, out=row
            )
        samples = np.zeros((len(sizes), self.samples), np.int64)
        samples[sizes > 0] = minima.T
        return mix64(samples + (np.arange(self.samples) << 32))

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of sketches. A sketch is a row of 64-bit words."""
        hamming_distance = np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int32)
        symmetric_diff_size = (
            -self.sketch_bits
            / 2
            * np.log(np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-9))
        )
        return np.maximum(1 - symmetric_diff_size / (2 * self.samples), 0)

    @property
    def least_estimate(self) -> float:
        """The lowest plausible estimate for a pair at the threshold, allowing for MinHash and sketch variance."""
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        load = 8 * self.samples * (1 - self.threshold) / self.sketch_bits
        sketch_variance = (
            self.sketch_bits / 4 * (math.expm1(load) - load) / (2 * self.samples) ** 2
        )
        return self.threshold - _MARGIN_STDDEVS * math.sqrt(
            sampling_variance + sketch_variance
        )

    def is_reached(self, intersection: Counts, union: Counts) -> Counts:
        """Check whether the Jaccard similarity meets the threshold, using integers so that an exact tie passes."""
        threshold = Fraction(str(self.threshold))
        return intersection * threshold.denominator >= union * threshold.numerator
