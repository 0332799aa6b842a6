"""Value-level predicates and strict type conversions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
)


def is_missing(df: DataFrame, column: str) -> Column:
    """Check whether a column of `df` is null or, for floating-point types, NaN."""
    value = quoted(column)
    if isinstance(df.schema[column].dataType, FloatType | DoubleType):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def quoted(column: str) -> Column:
    """Reference a top-level column by its exact name, even if the name contains a dot."""
    return F.col("`" + column.replace("`", "``") + "`")


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def is_true(condition: Column) -> Column:
    """Evaluate `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def parse_strictly(
    text: Column, data_type: DataType, pattern: str | None = None
) -> Column:
    """Cast `text` to `data_type`, returning null unless it matches the type's strict format.

    A plain cast would trim padding, drop excess decimals and accept '2024' as a date. `pattern`
    overrides the default format.
    """
    pattern = pattern or _strict_pattern(data_type)
    value = text.try_cast(data_type)
    return F.when(matches_fully(text, pattern), value) if pattern else value


def _strict_pattern(data_type: DataType) -> str | None:
    match data_type:
        case IntegralType():
            return "-?[0-9]+"
        case DecimalType(precision=precision, scale=scale):
            fraction = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
            return f"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
        case FractionalType():
            return r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
        case DateType():
            return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
        case BooleanType():
            return "(?i:true|false)"
        case _:
            return None
