"""Detect keys, tokens and passwords in text. Runs entirely in the JVM and never shuffles document text.

Three regexes match secrets with a recognisable format. Any other long token goes through a suite of randomness tests
and is reported unless they reject the hypothesis that it is random. A character run that mixes symbols from two
encodings, as a path may, is split into subtokens that are tested separately.

A corpus has millions of such tokens, and the tests' power grows with token length. The rejection cutoff is therefore
set per length bucket with the Benjamini-Hochberg procedure (1995), over the corpus's distinct tokens. Among the tokens
dismissed as non-random, the expected fraction that are truly random is at most ``false_discovery_rate``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.records import record
from tickloom.llm.randomness import run_randomness_tests
from tickloom.llm.spans import find_matches, replace_spans

# An assignment to a credential-like name, an access key id, and a long hexadecimal string.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
RANDOM_KIND = "random"

_MIN_ASSIGNED_VALUE_LENGTH = 8
_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# No encoding uses symbols from both pairs. In a run that does, either pair or both may be delimiters around a key.
_SEPARATOR_PATTERNS = ("[+/]", "[_-]")
_SUBTOKEN_PATTERNS = [
    rf"(?<![A-Za-z0-9{symbols}])[A-Za-z0-9{symbols}]{{20,}}"
    for symbols in ("", "+/", "_-")
]

# P-values are binned on a log scale, which keeps the histogram small and errs towards reporting a token.
_BINS_PER_LOG_UNIT = 20
_MAX_SCORE_BIN = 1000


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.001, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of spans (``kind``, ``start``, ``end``), sorted by start and then by kind.

    Kinds are ordered as in ``SECRET_PATTERNS``, whose spans cover the full match, followed by ``random``. Spans may
    overlap. Null or empty text has no spans. Duplicate rows get the same spans and do not affect the cutoffs.
    """
    text_col = docs[text].cast("string")
    cutoffs = compute_rejection_cutoffs(
        docs.select(text_col.alias("text")), false_discovery_rate
    )

    def should_report(kind: str, value: Column) -> Column:
        if kind == "assign":
            return (
                F.length(F.regexp_extract(value, SECRET_PATTERNS[kind], 2))
                >= _MIN_ASSIGNED_VALUE_LENGTH
            )
        return (
            _nonrandomness_score(value) < _cutoff_for(value, cutoffs)
            if kind == RANDOM_KIND
            else F.lit(True)
        )

    def find_spans(order: int, kind: str, pattern: str) -> Column:
        matches = find_matches(text_col, pattern)
        if kind == RANDOM_KIND:
            matches = F.flatten(F.transform(matches, _tokens_with_offsets))
        matches = F.filter(matches, lambda match: should_report(kind, match["value"]))
        return F.transform(
            matches,
            lambda match: record(
                start=match["start"],
                order=F.lit(order),
                end=match["end"],
                kind=F.lit(kind),
            ),
        )

    patterns_by_kind = {**SECRET_PATTERNS, RANDOM_KIND: _TOKEN_PATTERN}
    sorted_spans = F.sort_array(
        F.concat(
            *(
                find_spans(order, *item)
                for order, item in enumerate(patterns_by_kind.items())
            )
        )
    )
    secrets = F.transform(
        sorted_spans,
        lambda span: record(kind=span["kind"], start=span["start"], end=span["end"]),
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    false_discovery_rate: float = 0.001,
    text: str = "text",
) -> DataFrame:
    """Replace each secret with ``placeholder``, keeping all rows and columns. Null or secret-free text is unchanged."""
    scanned_df = find_secrets(
        docs.select(docs[text].alias("text"), F.struct("*").alias("row")),
        false_discovery_rate,
    )
    redacted = replace_spans(F.col("text"), F.col("secrets"), placeholder)
    return scanned_df.select(
        *(
            (redacted if name == text else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def compute_rejection_cutoffs(
    texts_df: DataFrame, false_discovery_rate: float
) -> dict[int, int]:
    """Return the minimum score that marks a token as non-random, per length bucket. Collects at most 62 rows."""
    runs_df = texts_df.select(
        F.explode_outer(F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)).alias(
            "run"
        )
    )
    tokens_df = runs_df.select(
        F.explode_outer(_tokens(F.col("run"))).alias("token")
    ).distinct()
    scored_df = tokens_df.select(
        _length_bucket(F.col("token")).alias("lengths"),
        _nonrandomness_score(F.col("token")).alias("evidence"),
    )
    scored_count = F.when(F.col("evidence").isNotNull(), F.col("count"))
    bucket_window = Window.partitionBy("lengths")
    cumulative_fraction = F.sum(scored_count).over(
        bucket_window.orderBy(F.desc("evidence"))
    ) / F.sum(scored_count).over(bucket_window)
    is_discovery = (
        F.exp(-F.col("evidence") / _BINS_PER_LOG_UNIT)
        <= false_discovery_rate * cumulative_fraction
    )
    histogram_df = (
        scored_df.groupBy("lengths", "evidence")
        .count()
        .withColumn("is_discovery", is_discovery)
    )
    return dict(
        histogram_df.filter("is_discovery")
        .groupBy("lengths")
        .agg(F.min("evidence"))
        .collect()
    )


def _has_mixed_separators(run: Column) -> Column:
    return run.rlike(_SEPARATOR_PATTERNS[0]) & run.rlike(_SEPARATOR_PATTERNS[1])


def _tokens(run: Column) -> Column:
    """Return the run itself if it fits one encoding, otherwise its long subtokens for each choice of separators."""
    subtokens = F.concat(
        *(
            F.regexp_extract_all(run, F.lit(pattern), 0)
            for pattern in _SUBTOKEN_PATTERNS
        )
    )
    return F.when(_has_mixed_separators(run), subtokens).otherwise(F.array(run))


def _tokens_with_offsets(run: Column) -> Column:
    """Like ``_tokens``, but take a match struct and return distinct matches with offsets into the full text."""

    def to_absolute_offsets(subtoken: Column) -> Column:
        return record(
            start=run["start"] + subtoken["start"],
            end=run["start"] + subtoken["end"],
            value=subtoken["value"],
        )

    subtokens = F.array_distinct(
        F.concat(
            *(find_matches(run["value"], pattern) for pattern in _SUBTOKEN_PATTERNS)
        )
    )
    return F.when(
        _has_mixed_separators(run["value"]), F.transform(subtokens, to_absolute_offsets)
    ).otherwise(F.array(run))


def _length_bucket(token: Column) -> Column:
    """Return the token's log-scale length bucket, with two buckets per doubling."""
    return F.floor(2 * F.log2(F.length(token))).cast("int")


def _nonrandomness_score(token: Column) -> Column:
    """Return the randomness tests' negative log p-value as a 0-based bin, or null if the encoding is unknown."""
    neg_log_p = -run_randomness_tests(token)["log_p"]
    return (
        F.width_bucket(
            neg_log_p,
            F.lit(0.0),
            F.lit(_MAX_SCORE_BIN / _BINS_PER_LOG_UNIT),
            F.lit(_MAX_SCORE_BIN),
        )
        - 1
    )


def _cutoff_for(token: Column, cutoffs: Mapping[int, int]) -> Column:
    return F.lit([cutoffs.get(bucket, _MAX_SCORE_BIN + 1) for bucket in range(63)])[
        _length_bucket(token)
    ]
