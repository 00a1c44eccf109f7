"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language whose tree
compresses it best. Each byte is predicted from the longest known context, escaping to shorter ones using method C
with exclusions. Counts are frozen after training, so a text's code length is independent of other texts.

There is always a best-scoring tree, even for noise or a language missing from the training data. Such texts can be
detected because even the best tree encodes them in more bits than their uncompressed size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import flatten_texts, sliding_uint64, runs
from tickloom.llm.workers import map_text_batches, share, text_udf
from tickloom.scratch import materialize

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it can pad the context at the start of a text.
_START_BYTE = 0xFF
_CHUNK_BYTES = 1 << 20
_MAX_ORDER = 6
_MAX_BUFFERED_COUNTS = 500_000
_UNCOMPRESSED_BITS = 8.0
_SINGLETON_RATIO_THRESHOLD = 0.75

_PREDICTION_COLUMNS = {
    "lang_pred": "string",
    "score": "double",
    "bits_per_byte": "double",
}


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-grams in bounded chunks, each with the offsets of all texts clipped to that chunk.

    An n-gram is a byte and the ``order`` bytes before it, packed into a little-endian integer. N-grams that end in
    ``_START_BYTE`` are padding between two texts.
    """
    data, offsets = flatten_texts(texts, before=bytes([_START_BYTE] * order))
    data = np.append(data, np.full(order, _START_BYTE, np.uint8))
    for start in range(0, offsets[-1], _CHUNK_BYTES):
        count = min(_CHUNK_BYTES, offsets[-1] - start)
        ngrams = sliding_uint64(data[start : start + count + order])[
            :count
        ] & np.uint64((1 << 8 * order + 8) - 1)
        yield ngrams.view(np.int64), np.clip(offsets - start, 0, count)


def _path(ngrams: np.ndarray, order: int, depth: int) -> np.ndarray:
    """Return each n-gram's tree path: its last ``depth`` context bytes, nearest first, then the predicted byte."""
    context = (ngrams & ((1 << 8 * order) - 1)) >> 8 * (order - depth)
    return context << 8 | ngrams >> 8 * order


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries


class _Level:
    """The nodes at one depth of a context tree, stored as sorted arrays."""

    def __init__(self, paths: np.ndarray, counts: np.ndarray, parent: "_Level | None"):
        self.paths, inverse = np.unique(paths, return_inverse=True)
        self.counts = np.bincount(inverse, counts)
        context_starts, self.variety = runs(self.paths >> 8)
        self.contexts = self.paths[context_starts] >> 8
        self.totals = np.add.reduceat(self.counts, context_starts) + self.variety
        # Counts excluded from the parent after escaping from each node. In the order -1 fallback, each byte counts once.
        self.excludes = self.variety
        if parent is not None:
            parent_indices, _ = _search_sorted_keys(
                parent.paths, self.paths >> 16 << 8 | self.paths & 0xFF
            )
            self.excludes = np.add.reduceat(
                parent.counts[parent_indices], context_starts
            )


class ContextTree:
    """Frozen PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._order = order
        self._levels: list[_Level] = []
        for depth in range(order + 1):
            self._levels.append(
                _Level(
                    _path(ngrams, order, depth),
                    counts,
                    self._levels[-1] if depth else None,
                )
            )

    @property
    def is_barely_trained(self) -> bool:
        """Whether most n-grams are singletons, in which case unseen text in this language would also score as noise."""
        return bool(np.mean(self._levels[-1].counts == 1) > _SINGLETON_RATIO_THRESHOLD)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given its context."""
        probability = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            paths = _path(ngrams[pending], self._order, depth)
            node, has_context = _search_sorted_keys(level.contexts, paths >> 8)
            leaf, has_byte = _search_sorted_keys(level.paths, paths)
            weight = np.where(has_byte, level.counts[leaf], level.variety[node])[
                has_context
            ]
            matched = pending[has_context]
            node = node[has_context]
            probability[matched] *= weight / (level.totals[node] - excluded[matched])
            excluded[matched] = level.excludes[node]
            pending = pending[~has_byte]
        probability[pending] /= 256 - excluded[pending]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngrams(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            text_indices = np.flatnonzero(np.diff(offsets))
            distinct = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            for column, tree in enumerate(self.trees.values()):
                costs = tree.bits(distinct) * (
                    distinct >> 8 * self.order != _START_BYTE
                )
                bits[text_indices, column] += np.add.reduceat(
                    costs.take(inverse), offsets[text_indices]
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.trees and has_letter.any():
            bits = self.code_lengths(texts)[has_letter]
            languages[has_letter] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[has_letter] = 1 / np.exp2(
                bits.min(axis=1, keepdims=True) - bits
            ).sum(axis=1)
            bits_per_byte[has_letter] = (
                bits.min(axis=1) / pc.binary_length(texts).filter(has_letter).to_numpy()
            )
        columns = [
            pa.array(languages, pa.string()),
            scores,
            pa.array(bits_per_byte, mask=np.isnan(bits_per_byte)),
        ]
        return pa.StructArray.from_arrays(columns, list(_PREDICTION_COLUMNS))


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    max_grams: int | None = None,
    model_grams: int | None = None,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a model from the n-gram counts of labelled texts. Rows with a null label or empty text are ignored.

    ``order`` is the maximum context length in bytes. Duplicate rows are counted each time. By default the model keeps
    every n-gram, so it grows with the number of distinct n-grams, and it is collected to the driver and broadcast.
    To limit its size, all orders can be built from only the most frequent n-grams of each language: at most
    ``max_grams`` per language, or ``model_grams`` split evenly across languages.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
    labelled = docs.select(
        docs[label].cast("string").alias("lang"),
        docs[text].cast("string").alias("text"),
    ).dropna()
    counts = map_text_batches(
        labelled,
        partial(_count_ngrams, order=order),
        "lang string, gram bigint, count bigint",
    )
    counts = materialize(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    if model_grams is not None:
        per_language_limit = model_grams // max(
            1, counts.select("lang").distinct().count()
        )
        max_grams = (
            per_language_limit
            if max_grams is None
            else min(max_grams, per_language_limit)
        )
    table = (
        counts if max_grams is None else _select_top_ngrams(counts, max_grams)
    ).toArrow()
    by_lang = table.group_by("lang", use_threads=False).aggregate(
        [("gram", "list"), ("count", "list")]
    )
    trees = {
        lang.as_py(): ContextTree(
            ngrams.values.to_numpy(), ngram_counts.values.to_numpy(), order
        )
        for lang, ngrams, ngram_counts in zip(
            by_lang["lang"], by_lang["gram_list"], by_lang["count_list"]
        )
    }
    return LanguageModel(order, dict(sorted(trees.items())))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, pre-aggregated across batches in a bounded buffer."""
    buffer = []
    for batch in batches:
        for lang in batch["lang"].unique():
            for ngrams, _ in _iter_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                ngrams, counts = pc.value_counts(ngrams).flatten()
                chunk_counts = pa.table(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
                buffer.append(
                    chunk_counts.filter(ngrams.to_numpy() >> 8 * order != _START_BYTE)
                )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            yield from _merge_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(count_tables: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(count_tables)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"}).to_batches()


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent n-grams. A histogram gives the cutoff, so no task sorts a whole language."""
    tier = F.floor(16 * F.log2("count")) * 256 + F.pmod(F.xxhash64("gram"), F.lit(256))
    tiered = counts.withColumn("tier", tier)
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("tier"))
    )
    histogram = tiered.groupBy("lang", "tier").count()
    within_limit = histogram.withColumn("so_far", running_total).filter(
        F.col("so_far") <= max_grams
    )
    cutoffs = within_limit.groupBy("lang").agg(F.min("tier").alias("cut"))
    return (
        tiered.join(F.broadcast(cutoffs), "lang")
        .filter("tier >= cut")
        .select("lang", "gram", "count")
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language (``lang_pred``), its ``score`` and the text's ``bits_per_byte`` in that language.

    The score is the posterior probability under a uniform prior. Each row is classified independently on its full text.
    Ties go to the first language in alphabetical order. The prediction is ``und``, with a score of 0 and null
    ``bits_per_byte``, if the text is null or has no letters, or if the model is empty.
    """
    shared_model = share(docs.sparkSession, model)
    schema = ", ".join(map(" ".join, _PREDICTION_COLUMNS.items()))
    predict_udf = text_udf(
        lambda texts: shared_model.value.predict(texts), schema, 4 * _CHUNK_BYTES
    )
    prediction = predict_udf(docs[text].cast("string"))
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_COLUMNS})


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = _UNCOMPRESSED_BITS,
    text: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language meets both ``min_score`` and ``max_bits_per_byte``.

    Both thresholds are inclusive. Rows with an undetermined language are dropped. An undertrained language cannot
    compress its texts, so its rows are filtered on score only.
    """
    predictions = identify_language(
        docs.select(docs[text].alias("text"), F.struct("*").alias("row")), model
    )
    undertrained = [
        lang for lang, tree in model.trees.items() if tree.is_barely_trained
    ]
    passes_compression = (F.col("bits_per_byte") <= max_bits_per_byte) | F.col(
        "lang_pred"
    ).isin(undertrained)
    is_confident = (F.col("score") >= min_score) & passes_compression
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & is_confident
    ).select("row.*")
