"""Pack tokenised documents into fixed-capacity training sequences with little padding.

``tokenize_and_split`` produces the pieces, ``pack_pieces`` assigns them to sequences, and ``assemble_sequences``
builds the sequences. A document is split only if it is longer than a sequence. Token ids are stored as little-endian
unsigned 32-bit integers.
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.cutting_stock import select_length_classes, plan_patterns
from tickloom.llm.memo import CACHE_SLICE_BYTES, WordEncodingCache
from tickloom.llm.tables import get_shuffle_partitions
from tickloom.llm.transducer import pack_ids
from tickloom.llm.workers import share, text_udf
from tickloom.scratch import materialize

_WORD_BATCH_SIZE = 64
_MAX_SORT_BUCKET_ROWS = 50_000
_SLOT_COLUMNS = ("class", "first_rank", "end_rank", "per_sequence", "first_sequence")


class _WordEncoder:
    """Tokenizer wrapper that caches per-word encodings if the tokenizer drops whitespace, making words independent."""

    _SEPARATOR = " \x01 "

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._memo = WordEncodingCache(self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        probe = " One word,\tand  another.\r\n1\x0b2\x0c3 "
        return self._encode(probe) == b"".join(map(self._encode, probe.split()))

    def _encode(self, text: str) -> bytes:
        return pack_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in batches, joining them with a separator and splitting the result on the separator's ids.

        Batching amortises the per-call overhead, which is as high as the cost of encoding a word. If the separator's
        ids also occur elsewhere, the split yields too many parts and the batch falls back to one call per word.
        """
        separator = self._encode(self._SEPARATOR)
        encoded = []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            parts = (
                self._encode(self._SEPARATOR.join(batch)).split(separator)
                if separator
                else []
            )
            is_valid_split = len(parts) == len(batch) and not any(
                len(part) % 4 for part in parts
            )
            encoded += parts if is_valid_split else map(self._encode, batch)
        return encoded

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._drops_white_space:
            return self._memo.encode(pc.ascii_split_whitespace(texts.fill_null("")))
        return pa.array(
            [self._encode(text or "") for text in texts.to_pylist()], pa.binary()
        )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the ids into pieces of ``capacity`` tokens plus any remainder.

    Each output row has the document id, the piece's ``start`` offset in the document, its ``length``, the document's
    total ``doc_tokens``, and the piece's ``ids``. A null or empty text yields only ``end_id``. Every input row is
    treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    shared_encoder = share(
        docs.sparkSession,
        _WordEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )
    encode_udf = text_udf(
        lambda texts: shared_encoder.value.encode(texts), "binary", CACHE_SLICE_BYTES
    )
    ids = F.concat(encode_udf(docs[text_col].cast("string")), F.lit(pack_ids([end_id])))
    encoded_df = docs.select(docs[id_col].alias("id"), ids.alias("ids")).withColumn(
        "doc_tokens", F.expr("length(ids) div 4")
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("doc_tokens") - 1, F.lit(capacity)
    )
    # A plain explode would make Spark add a non-empty filter on the array, which would run the tokenizer twice.
    return encoded_df.withColumn("start", F.explode_outer(starts)).select(
        F.col("id").alias(id_col),
        "start",
        F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity)).alias("length"),
        "doc_tokens",
        F.substring(
            "ids", (4 * F.col("start") + 1).cast("int"), F.lit(4 * capacity)
        ).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    length_col: str = "length",
    max_classes: int = 256,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Only the length histogram is collected to the driver. The packing plan is broadcast, and each piece is matched to
    a slot by its rank within its length class. ``max_classes`` trades planning time for padding: 256 classes leave
    about 0.5% padding.

    Pieces of equal length are ranked by row hash, so the result does not depend on partitioning, and duplicate rows
    each get their own slot. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    df = materialize(
        pieces.select(
            pieces[length_col].cast("int").alias("length"), F.struct("*").alias("piece")
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} piece(s) do not have a length from 1 to {capacity}"
            )
        histogram[length] = count

    class_lengths = select_length_classes(histogram, max_classes)
    demand = np.diff(np.cumsum(histogram)[class_lengths], prepend=0)
    length_to_class = np.searchsorted(class_lengths, np.arange(capacity + 1))
    rows_per_bucket = min(
        _MAX_SORT_BUCKET_ROWS, histogram.sum() // get_shuffle_partitions(df) + 1
    )
    n_buckets = np.append(demand, 0)[length_to_class] // rows_per_bucket + 1
    classes_df = spark.createDataFrame(
        pa.table(
            {
                "length": np.arange(capacity + 1),
                "class": length_to_class,
                "lots": n_buckets,
            }
        )
    )
    slots_df = spark.createDataFrame(
        _build_slot_table(
            plan_patterns(class_lengths, demand, capacity), len(class_lengths)
        )
    )

    ranked_df = _rank_within_class(df.join(F.broadcast(classes_df), "length"))
    matched_df = ranked_df.join(F.broadcast(slots_df), "class").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned_df = matched_df.withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
    )
    return assigned_df.withColumn("offset", cumulative_length - F.col("length")).select(
        "piece.*", "sequence_id", "offset"
    )


def _rank_within_class(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each class.

    A large class is split into hash buckets (``lot``) that are sorted separately. Each bucket's ranks are offset by
    the row count of the preceding buckets.
    """
    bucketed_df = df.withColumn("hash", F.xxhash64("piece")).withColumn(
        "lot", F.pmod("hash", "lots")
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("class").orderBy("lot"))
    offsets_df = (
        bucketed_df.groupBy("class", "lot")
        .count()
        .select("class", "lot", (cumulative_count - F.col("count")).alias("before"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("class", "lot").orderBy("hash")) - 1
    )
    return bucketed_df.join(offsets_df, ["class", "lot"]).withColumn(
        "rank", F.col("before") + rank_in_bucket
    )


def _build_slot_table(plan: list[tuple[np.ndarray, int]], n_classes: int) -> pa.Table:
    """Build one row per pattern and class, with the rank range of its pieces and the pattern's first sequence id."""
    slots = []
    next_rank = np.zeros(n_classes, np.int64)
    next_sequence = 0
    for pattern, n_sequences in plan:
        end_rank = next_rank + n_sequences * pattern
        for class_id in np.flatnonzero(pattern):
            slots.append(
                (
                    class_id,
                    next_rank[class_id],
                    end_rank[class_id],
                    pattern[class_id],
                    next_sequence,
                )
            )
        next_rank = end_rank
        next_sequence = next_sequence + n_sequences
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, ``n_tokens`` and the ``offsets`` of its pieces."""
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pack_ids([pad_id]).hex()), (capacity - F.col("n_tokens")).cast("int")
        )
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )
