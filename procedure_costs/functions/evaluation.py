"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a `select` so that downstream filters do not recompute them.

    Predicate pushdown moves a filter below a projection by inlining the projected expression
    at every reference, which would parse the same text many times. The optimizer does not
    push a filter below the generator that produces its columns.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
