"""Helpers for building structs and exploding values into rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def record(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs into one row each, with a column per field. Use in a ``select`` for a multi-value unpivot."""
    return F.inline(F.array(*records))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive column in a single-row generator to block predicate pushdown.

    Spark pushes down a filter on a regular column by inlining the column's full expression into the predicate.
    Filters on generator output are not pushed down, so the expression is not evaluated again.
    """
    return F.explode(F.array(value))
