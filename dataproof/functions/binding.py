"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches, so a
    parsed document or sorted array used there would be recomputed for every reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator so downstream filters read it instead of recomputing it.

    Predicate pushdown moves a filter below a projection by inlining the projected expressions.
    Spark does not do this for generator output.
    """
    return F.explode(F.array(value))
