"""Document fingerprints by content-defined chunking (Xia et al., "FastCDC", 2016).

A rolling gear hash determines the chunk boundaries, so an insertion shifts them along with the text and changes only
the chunks it touches. Chunking is normalised: a boundary is unlikely before the target size and likely after it.

A fingerprint is the sorted array of a text's distinct chunks. Each chunk is a 64-bit integer: the high 48 bits hold
its digest, and the low 16 bits hold its length in bytes, which is its weight in comparisons.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickloom.llm.arrays import (
    flatten_texts,
    mix64,
    lengths_to_offsets,
    find_run_starts,
)
from tickloom.llm.workers import text_udf

_GEAR_WINDOW_BYTES = 16
_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
_LENGTH_MASK = 0xFFFF


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum, target and maximum chunk sizes in bytes. The defaults suit documents of a few sentences or more."""

    least: int = 16
    target: int = 40
    most: int = 160

    def __post_init__(self) -> None:
        if (
            not _GEAR_WINDOW_BYTES
            <= self.least
            <= self.target
            <= self.most
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must ascend, from at least {_GEAR_WINDOW_BYTES} to at most {_LENGTH_MASK}"
            )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Return the chunk boundaries of concatenated texts. Each depends only on the bytes of its own chunk."""
        hashes = _gear_hashes(data)
        find_strict = (hashes < (1 << 16) // (2 * self.target)).tobytes().find
        find_lenient = (hashes < (4 << 16) // self.target).tobytes().find
        min_offset = self.least - 1
        target_offset = self.target - 1
        max_size = self.most
        boundaries = [0]
        for pos, end in pairwise(offsets.tolist()):
            while pos < end:
                pos = (
                    find_strict(1, pos + min_offset, pos + target_offset) + 1
                    or find_lenient(1, pos + target_offset, pos + max_size) + 1
                    or pos + max_size
                )
                boundaries.append(pos if pos < end else end)
        return boundaries

    def fingerprints(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_texts(texts)
        boundaries = self.cuts(data, offsets)
        raw_bytes = data.tobytes()
        digests = np.array(
            [
                xxh3_64_intdigest(raw_bytes[start:end])
                for start, end in pairwise(boundaries)
            ],
            np.uint64,
        )
        chunks = digests.view(np.int64) & ~_LENGTH_MASK | np.diff(boundaries)
        sorted_chunks = map(
            np.sort, np.split(chunks, np.searchsorted(boundaries, offsets[1:-1]))
        )
        chunk_sets = [
            doc_chunks[find_run_starts(doc_chunks)] for doc_chunks in sorted_chunks
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(doc_chunks) for doc_chunks in chunk_sets]).astype(
                np.int32
            ),
            np.concatenate(chunk_sets),
        )


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` modulo 2^16 at each byte. Each iteration doubles the window size."""
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < _GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def fingerprint(text: Column, config: ChunkingConfig = ChunkingConfig()) -> Column:
    """Compute the fingerprint of each full text, independently of other rows. Null or empty text has no chunks."""
    return text_udf(config.fingerprints, "array<bigint>")(text.cast("string"))


def fingerprint_to_hex(chunks: Column) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per chunk."""
    return F.lower(
        F.array_join(
            F.transform(chunks, lambda chunk: F.lpad(F.hex(chunk), 16, "0")), ""
        )
    )


def containment(chunks: Column, other_chunks: Column) -> Column:
    """Return the byte-weighted fraction of ``chunks`` in ``other_chunks``. Empty text is contained only in itself."""
    fraction = F.try_divide(
        _total_chunk_bytes(F.array_intersect(chunks, other_chunks)),
        _total_chunk_bytes(chunks),
    )
    return F.coalesce(fraction, (F.size(other_chunks) == 0).cast("double"))


def _total_chunk_bytes(chunks: Column) -> Column:
    return F.aggregate(
        chunks,
        F.lit(0).cast("bigint"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )
