"""Redact personal data and the terms that could disclose it (Sánchez and Batet, "C-sanitized", 2016).

The protected *entities* are pattern-matched identifiers plus any terms the caller specifies. An entity c has
information content IC(c) = -log p(c), of which a term t reveals PMI(c; t) = log p(c | t) / p(c). The ratio PMI / IC is
the term's *disclosure* score: 1 if the term identifies the entity with certainty, as a rare surname may an address.

Probabilities are estimated from the corpus itself. A term that reaches the threshold is replaced everywhere, even
where the entity is not mentioned, with its nearest safe generalisation or, if there is none, a placeholder.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Set
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.near_duplicates import find_near_duplicate_groups
from tickloom.llm.personal_data import Span, canonical_entity_name, find_identifiers
from tickloom.llm.workers import map_text_batches, text_udf
from tickloom.operators.lookup import Lookup, skew_join
from tickloom.scratch import materialize, scratch_scope
from tickloom.settings import MAX_BROADCAST_ROWS

TERM_KIND = "term"

_WORD_PATTERN = re.compile(r"\w+")
_MAX_BUFFERED_TERMS = 500_000
_MAX_BUFFERED_OCCURRENCES = 100_000

_COUNTS_SCHEMA = pa.schema(
    {
        "entity": pa.string(),
        "term": pa.string(),
        "group": pa.int64(),
        "documents": pa.int64(),
    }
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SANITISED_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint>>, sanitised string"
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected terms and disclosure thresholds for sanitisation. Terms are single lowercase words.

    A term co-occurs with an entity if they are at most ``window`` words apart. It is replaced if its disclosure score
    is at least ``threshold`` and the pair occurs in at least ``min_witnesses`` independent documents. ``broader`` maps
    a term to its immediate generalisation.
    """

    threshold: float = 0.9
    window: int = 50
    min_witnesses: int = 3
    protected: Set[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)

    def generalisations(self, term: str) -> list[str]:
        """Return the term's generalisations from most to least specific, stopping at a cycle."""
        chain = [term]
        while (term := self.broader.get(term, term)) not in chain:
            chain.append(term)
        return chain[1:]

    def terms(self, words: list[str]) -> set[str]:
        """Return the distinct lowercased words and their generalisations, so a town also counts as its region."""
        terms = set(" ".join(words).lower().split())
        return (
            terms.union(*map(self.generalisations, self.broader.keys() & terms))
            if self.broader
            else terms
        )


def compute_disclosure_scores(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text: str = "text",
) -> DataFrame:
    """Return ``pmi`` (in bits) and ``disclosure`` for each ``entity`` and ``term`` pair with enough ``witnesses``.

    Duplicates must not strengthen or weaken an association, so every count treats a group of exact or near duplicates
    as one document containing the union of its members' entities and terms.
    """
    texts_df = _group_near_duplicate_texts(
        docs.select(F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    )
    raw_counts_df = materialize(
        map_text_batches(
            texts_df,
            partial(_count_cooccurrences, policy=policy),
            from_arrow_schema(_COUNTS_SCHEMA),
        )
    )
    counts_df = raw_counts_df.where("group IS NULL").union(
        raw_counts_df.where("group IS NOT NULL").distinct()
    )
    total_docs = (
        counts_df.where("entity IS NULL AND term IS NULL")
        .agg(F.sum("documents"))
        .first()[0]
        or 0
    )

    pair_counts_df = (
        counts_df.where("entity IS NOT NULL")
        .groupBy("entity", "term")
        .agg(F.sum("documents").alias("witnesses"))
    )
    pair_counts_df = pair_counts_df.where(F.col("witnesses") >= policy.min_witnesses)
    entity_counts_df = pair_counts_df.where("term IS NULL").select(
        "entity", F.col("witnesses").alias("with_entity")
    )
    term_counts_df = (
        counts_df.where("entity IS NULL")
        .groupBy("term")
        .agg(F.sum("documents").alias("with_term"))
    )

    information_content = F.log2(total_docs / F.col("with_entity"))
    pmi = information_content + F.log2(F.col("witnesses") / F.col("with_term"))
    pairs_df = pair_counts_df.join(entity_counts_df, "entity").join(
        term_counts_df, "term"
    )
    disclosure = F.try_divide(pmi, information_content)
    return pairs_df.select(
        "entity", "term", "witnesses", pmi.alias("pmi"), disclosure.alias("disclosure")
    )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text: str = "text",
) -> DataFrame:
    """Add the ``spans`` of personal data, as code point offsets, and the ``sanitised`` text.

    Identifier spans come first, ordered by kind and start, followed by ``term`` spans for revealing words outside them.
    Null text is treated as empty. The threshold is inclusive. All rows are preserved, and no id column is required.
    """
    spark = docs.sparkSession
    text_col = docs[text].cast("string")
    revealing_terms_df = compute_disclosure_scores(docs, policy, text).where(
        F.col("disclosure") >= policy.threshold
    )
    revealing_terms_df = materialize(revealing_terms_df.select("term").distinct())
    df = docs.select(text_col.alias("text"), F.struct("*").alias("row"))

    if revealing_terms_df.count() <= MAX_BROADCAST_ROWS.get(spark):
        broadcast_terms = spark.sparkContext.broadcast(
            {*revealing_terms_df.toArrow()["term"].to_pylist(), *policy.protected}
        )
        result = text_udf(
            lambda texts: _sanitise_batch(
                texts, lambda _: broadcast_terms.value, policy
            ),
            _SANITISED_SCHEMA,
        )("text")
    else:
        df = _join_revealing_terms(df, revealing_terms_df, policy)

        def sanitise_with_row_terms(texts: pa.Array, terms: pa.Array) -> pa.Array:
            return _sanitise_batch(
                texts,
                lambda row_idx: {*(terms[row_idx].as_py() or ()), *policy.protected},
                policy,
            )

        result = F.arrow_udf(sanitise_with_row_terms, _SANITISED_SCHEMA)(
            "text", "terms"
        )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.drop("spans", "sanitised").columns
    ]
    return df.withColumn("result", result).select(*passthrough_cols, "result.*")


def _join_revealing_terms(
    df: DataFrame, revealing_terms_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Add the revealing ``terms`` found in each row's text. Used when there are too many terms to broadcast."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        terms = [
            list(policy.terms(_WORD_PATTERN.findall(text or "")))
            for text in texts.to_pylist()
        ]
        return pa.array(terms, pa.list_(pa.string()))

    keyed_df = df.withColumn("digest", F.md5("text"))
    doc_terms_df = materialize(
        keyed_df.select(
            "digest", text_udf(extract_terms, "array<string>")("text").alias("terms")
        )
    )
    matched_df = skew_join(
        doc_terms_df.select("digest", F.explode("terms").alias("term")),
        revealing_terms_df,
        ["term"],
    )
    terms_by_digest_df = materialize(
        matched_df.groupBy("digest").agg(F.collect_set("term").alias("terms"))
    )
    return skew_join(
        keyed_df, terms_by_digest_df, ["digest"], "left", skewed_like=doc_terms_df
    )


def _group_near_duplicate_texts(texts_df: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its near-duplicate ``group``, which is null if it has no near duplicates."""
    keyed_df = texts_df.select(F.xxhash64("text").alias("id"), "text")
    duplicate_ids = Lookup(
        keyed_df.groupBy("id").count().where("count > 1").select("id"), "id"
    )
    distinct_df = duplicate_ids.join(keyed_df, "left_anti").union(
        materialize(duplicate_ids.join(keyed_df, "left_semi").distinct())
    )

    with scratch_scope():
        near_duplicates_df = (
            find_near_duplicate_groups(distinct_df, id="id")
            .where("NOT kept")
            .withColumnRenamed("component_id", "group")
        )
        group_lookup = Lookup(
            near_duplicates_df.select(
                F.explode(F.array("id", "group")).alias("id"), "group"
            ).distinct(),
            "id",
        )
    return group_lookup.join(distinct_df, "left").select("text", "group")


def _count_cooccurrences(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Count documents in total (null term) and per term, both corpus-wide (null entity) and per entity.

    A near-duplicate group may span partitions, so its occurrences are emitted with the group id and deduplicated later.
    """
    term_counts, occurrences = Counter(), Counter()
    for batch in batches:
        for text, group in zip(batch["text"].to_pylist(), batch["group"].to_pylist()):
            terms, spans = {
                None,
                *policy.terms(_WORD_PATTERN.findall(text)),
            }, find_identifiers(text)
            has_entity = spans or not terms.isdisjoint(policy.protected)
            pairs = (
                _find_entity_term_pairs(text, spans, policy) if has_entity else set()
            )
            if group is None:
                term_counts.update(terms)
            else:
                pairs.update((None, term) for term in terms)
            occurrences.update((*pair, group) for pair in pairs)
            if len(occurrences) > _MAX_BUFFERED_OCCURRENCES:
                yield _occurrences_to_batch(occurrences)
                occurrences.clear()
        if len(term_counts) > _MAX_BUFFERED_TERMS:
            yield _term_counts_to_batch(term_counts)
            term_counts.clear()
    yield _term_counts_to_batch(term_counts)
    if occurrences:
        yield _occurrences_to_batch(occurrences)


def _term_counts_to_batch(term_counts: Counter) -> pa.RecordBatch:
    nulls = [None] * len(term_counts)
    return pa.record_batch(
        [nulls, list(term_counts), nulls, list(term_counts.values())], _COUNTS_SCHEMA
    )


def _occurrences_to_batch(occurrences: Counter) -> pa.RecordBatch:
    doc_counts = [
        count if group is None else 1 for (_, _, group), count in occurrences.items()
    ]
    return pa.record_batch([*zip(*occurrences), doc_counts], _COUNTS_SCHEMA)


def _find_entity_term_pairs(
    text: str, identifiers: list[Span], policy: SanitisationPolicy
) -> set[tuple[str, str | None]]:
    words = _find_words_outside_spans(text, identifiers)
    word_starts = [word.start() for word in words]
    mentions = [(canonical_entity_name(text, span), span.start) for span in identifiers]
    if policy.protected:
        protected_words = [
            word for word in words if word[0].lower() in policy.protected
        ]
        mentions += [
            (f"{TERM_KIND}:{word[0].lower()}", word.start()) for word in protected_words
        ]
    pairs = set()
    for entity, start in mentions:
        word_idx = bisect_left(word_starts, start)
        context_words = [
            word[0]
            for word in words[
                max(0, word_idx - policy.window) : word_idx + policy.window
            ]
        ]
        pairs.update((entity, term) for term in [None, *policy.terms(context_words)])
    return pairs


def _find_words_outside_spans(text: str, spans: list[Span]) -> list[re.Match]:
    words, pos = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        words += _WORD_PATTERN.finditer(text, pos, span.start)
        pos = max(pos, span.end)
    return words + list(_WORD_PATTERN.finditer(text, pos))


def _sanitise_batch(
    texts: pa.Array,
    get_unsafe_terms: Callable[[int], Set[str]],
    policy: SanitisationPolicy,
) -> pa.StructArray:
    all_spans, sanitised = [], []
    for row_idx, text in enumerate(texts.fill_null("").to_pylist()):
        spans, unsafe_terms = find_identifiers(text), get_unsafe_terms(row_idx)
        if unsafe_terms and not policy.terms(_WORD_PATTERN.findall(text)).isdisjoint(
            unsafe_terms
        ):
            spans += [
                Span(TERM_KIND, *word.span())
                for word in _find_words_outside_spans(text, spans)
                if word[0].lower() in unsafe_terms
            ]
        all_spans.append([vars(span) for span in spans])
        sanitised.append(_generalise_spans(text, spans, unsafe_terms, policy))
    columns = [
        pa.array(all_spans, pa.list_(_SPAN_TYPE)),
        pa.array(sanitised, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "sanitised"])


def _generalise_spans(
    text: str, spans: list[Span], unsafe_terms: Set[str], policy: SanitisationPolicy
) -> str:
    """Replace each term with its first safe generalisation, and any other span with a ``[KIND]`` placeholder."""
    parts, pos = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= pos:
            generalisations = (
                policy.generalisations(text[span.start : span.end].lower())
                if span.kind == TERM_KIND
                else []
            )
            replacement = next(
                (term for term in generalisations if term not in unsafe_terms),
                f"[{span.kind.upper()}]",
            )
            parts += [text[pos : span.start], replacement]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])
