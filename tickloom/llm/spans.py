"""Find, format and replace text spans using only built-in Spark functions.

A span is a struct with a ``kind``, a ``start`` and an exclusive ``end``, given as 0-based code point offsets. All
functions run in near-linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does no subexpression elimination in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function, doubling the stride at each step."""

    def step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(initial) + 1))), initial, step
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for each leftmost, non-overlapping match. Matches must be non-empty."""

    def add_offsets(values: Column) -> Column:
        segment_lengths = F.zip_with(
            F.split(text, pattern),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        ends = prefix_scan(
            F.slice(segment_lengths, 1, F.size(values)), lambda acc, x: acc + x
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: _match_struct(end - F.length(value), end, value),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        matches,
        lambda values: F.when(F.size(values) > 0, add_offsets(values)).otherwise(
            F.array()
        ),
    )


def _match_struct(start: Column, end: Column, value: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each group of overlapping spans with a single ``placeholder``. Spans must be sorted by start."""

    def join_gaps(characters: Column, running_max_ends: Column) -> Column:
        gap_starts = F.concat(F.array(F.lit(0)), running_max_ends)
        gap_ends = F.concat(spans["start"], F.array(F.size(characters)))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.when(
                start <= end, F.slice(characters, start + 1, end - start)
            ),
        )
        return F.array_join(
            F.transform(gaps, lambda gap: F.array_join(gap, "")), placeholder
        )

    replaced = let(
        F.split(text, ""),
        lambda characters: join_gaps(characters, prefix_scan(spans["end"], F.greatest)),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
