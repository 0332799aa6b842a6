"""Row-level checks. Only the completeness checks fail on null values."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dataproof.functions.time import is_late_arrival
from dataproof.functions.values import (
    is_blank,
    is_missing,
    matches_fully,
    matching_condition_names,
    quoted,
)
from dataproof.operators.quality.checks import RowCheck

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}"


def not_null(column: str) -> RowCheck:
    """Check that no value is null or NaN."""
    return RowCheck(
        name=f"{column}_not_null",
        dimension="completeness",
        details={"column": column},
        condition=lambda df: is_missing(df, column),
    )


def required_fields(columns: Sequence[str]) -> RowCheck:
    """Check that no row has a null or blank value in any of `columns`."""
    return RowCheck(
        name="required_fields",
        dimension="completeness",
        details={"columns": ",".join(columns)},
        condition=lambda _: F.size(missing_fields(columns)) > 0,
    )


def missing_fields(columns: Sequence[str]) -> Column:
    """Return an array with the names of the `columns` that are null or blank in each row."""
    return matching_condition_names(
        {column: is_blank(quoted(column)) for column in columns}
    )


def accepted_values(column: str, values: Sequence[Any]) -> RowCheck:
    """Check that every value exactly matches one of `values`."""
    return RowCheck(
        name=f"{column}_accepted",
        dimension="validity",
        details={"column": column, "accepted": ",".join(map(str, values))},
        condition=lambda df: ~is_missing(df, column)
        & ~quoted(column).isin(_drop_nulls(values)),
    )


def in_range(column: str, low: Any = None, high: Any = None) -> RowCheck:
    """Check that every value is between `low` and `high`, inclusive. None means unbounded."""
    return RowCheck(
        name=f"{column}_in_range",
        dimension="validity",
        details={"column": column, "low": str(low), "high": str(high)},
        condition=lambda df: (
            ~is_missing(df, column) & ((quoted(column) < low) | (quoted(column) > high))
        ),
    )


def has_format(column: str, pattern: str) -> RowCheck:
    """Check that every string fully matches the regex `pattern`, without trimming."""
    return RowCheck(
        name=f"{column}_format",
        dimension="validity",
        details={"column": column, "pattern": pattern},
        condition=lambda _: ~matches_fully(quoted(column), pattern),
    )


def arrives_within(
    event_time_column: str, arrival_time_column: str, max_delay: timedelta
) -> RowCheck:
    """Check that every record arrives at most `max_delay` after its event time."""
    return RowCheck(
        name=f"{arrival_time_column}_on_time",
        dimension="timeliness",
        details={"column": arrival_time_column, "limit": str(max_delay)},
        condition=lambda _: is_late_arrival(
            event_time_column, arrival_time_column, max_delay
        ),
    )


def rule(name: str, dimension: str, failure_condition: Column) -> RowCheck:
    """Build a custom check from an expression that is true for failing rows."""
    return RowCheck(
        name=name, dimension=dimension, condition=lambda _: failure_condition
    )


def value_check(
    name: str, column: str, is_valid: Callable[[Any], bool], dimension: str = "validity"
) -> RowCheck:
    """Build a custom check from a Python predicate, which is only called on non-null values.

    The predicate runs in an Arrow UDF, once per distinct value in each batch.
    Prefer `rule` when the logic can be written as a column expression.
    """

    def flag_invalid(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        invalid_flags = [
            not is_valid(value) for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(invalid_flags, pa.bool_()).take(encoded.indices)

    return RowCheck(
        name=name,
        dimension=dimension,
        details={"column": column},
        condition=lambda _: F.arrow_udf(flag_invalid, "boolean")(quoted(column)),
    )


def _drop_nulls(values: Sequence[Any]) -> list[Any]:
    """Drop nulls, which would make IN return null on a mismatch so the check could never fail."""
    return [value for value in values if value is not None]
