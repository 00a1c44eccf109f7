"""Byte-level BPE encoding and decoding of whole columns, without a shuffle.

Token ids are packed in a binary column as little-endian unsigned 32-bit integers, the format used by training shards.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickloom.llm.arrays import flatten_texts
from tickloom.llm.memo import CACHE_SLICE_BYTES, WordEncodingCache
from tickloom.llm.transducer import MergeTransducer
from tickloom.llm.utf8_stream import Utf8StreamDecoder
from tickloom.llm.workers import share, text_udf

# Pre-tokenisation pattern of the public byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_BATCH_SIZE = 1 << 14


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class _BpeEncoder:
    """BPE encoder that is broadcast once per worker, so later tasks reuse the states built by earlier ones."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._transducer = MergeTransducer(ranks)
        self._pattern = regex.compile(pattern)
        self._memo = WordEncodingCache(self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [self._transducer.encode(piece.encode()) for piece in pieces]

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = [
            pa.array([self._pattern.findall(text or "")], pa.list_(pa.string()))
            for text in texts.to_pylist()
        ]
        return self._memo.encode(pa.concat_arrays(pieces))


class StreamDecoder:
    """Incremental decoder for token ids. Out-of-vocabulary ids decode to U+FFFD."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank, "�".encode()) for rank in range(max(tokens) + 2)],
            pa.binary(),
        )

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the decoded text for each chunk of ids, then flush any incomplete UTF-8 sequence."""
        utf8_decoder = Utf8StreamDecoder()
        for ids in chunks:
            yield utf8_decoder.feed(
                flatten_texts(
                    self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
                )[0].tobytes()
            )
        yield utf8_decoder.finish()

    def decode_column(self, packed_ids: pa.Array) -> pa.Array:
        texts = []
        for packed in packed_ids.to_pylist():
            ids = np.frombuffer(packed or b"", "<u4")
            texts.append(
                "".join(
                    self.decode(
                        ids[i : i + _ID_BATCH_SIZE]
                        for i in range(0, len(ids), _ID_BATCH_SIZE)
                    )
                )
            )
        return pa.array(texts, pa.string())


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add ``ids_col`` with the packed token ids of each text, encoding each match of ``pattern`` separately.

    There are no special tokens. Null or empty text produces no ids. Runtime is linear in the text length, even for a
    single very long word. Rows are encoded independently, so duplicate rows are preserved.
    """
    broadcast = share(docs.sparkSession, _BpeEncoder(ranks, pattern))
    encode_udf = text_udf(
        lambda texts: broadcast.value.encode(texts), "binary", CACHE_SLICE_BYTES
    )
    # Mark the UDF nondeterministic, or Spark inlines it into downstream Python UDFs and encodes every text twice.
    return docs.withColumn(
        ids_col, encode_udf.asNondeterministic()(docs[text_col].cast("string"))
    )


def decode_ids(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode ``ids_col`` into ``text_col``. Null ids decode to an empty string, and invalid UTF-8 to U+FFFD."""
    broadcast = share(docs.sparkSession, StreamDecoder(ranks))
    return docs.withColumn(
        text_col,
        text_udf(lambda packed: broadcast.value.decode_column(packed), "string")(
            docs[ids_col]
        ),
    )


def encode_and_decode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids`` as in :func:`encode_texts` and ``decoded`` as in :func:`decode_ids`, using one Python worker."""
    broadcast = share(
        docs.sparkSession, (_BpeEncoder(ranks, pattern), StreamDecoder(ranks))
    )

    def round_trip(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = broadcast.value
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode_column(ids)], ["ids", "decoded"]
        )

    result = text_udf(round_trip, "ids binary, decoded string", CACHE_SLICE_BYTES)(
        docs[text_col].cast("string")
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
