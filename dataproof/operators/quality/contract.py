"""Validate a table's schema against the data contract between its producer and consumers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dataproof.functions.values import parse_strictly, quoted
from dataproof.operators.quality.checks import TableCheck


def compare_with_contract(df: DataFrame, contract: str) -> DataFrame:
    """Compare `df` with the DDL string `contract`, returning one row per column in either.

    `status` is 'absent', 'extra', 'mistyped' or 'ok'. For a mistyped column, `bad_values` counts
    the values that cannot be converted to the expected type, which shows whether the mismatch is
    harmless. Only mistyped columns are read. Column order and nullability are ignored.
    """
    expected = {field.name: field.dataType for field in StructType.fromDDL(contract)}
    actual = {field.name: field.dataType for field in df.schema}
    findings = []
    for column in expected | actual:
        status = _column_status(expected.get(column), actual.get(column))
        cast_failed = F.lit(False)
        if status == "mistyped":
            converted = _convert(quoted(column), actual[column], expected[column])
            cast_failed = quoted(column).isNotNull() & converted.isNull()
        findings.append(
            F.struct(
                F.lit(column).alias("column_name"),
                _type_name(expected.get(column)).alias("expected_type"),
                _type_name(actual.get(column)).alias("actual_type"),
                F.lit(status).alias("status"),
                F.count_if(cast_failed).alias("bad_values"),
            )
        )
    return df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def matches_contract(contract: str) -> TableCheck:
    """Check that columns and types match `contract` exactly. Each mismatch is one failure."""
    return TableCheck(
        name="schema_matches_contract",
        dimension="validity",
        details={"test": "contract"},
        find=lambda df: compare_with_contract(df, contract).filter(
            F.col("status") != "ok"
        ),
    )


def _column_status(expected: DataType | None, actual: DataType | None) -> str:
    if actual is None:
        return "absent"
    if expected is None:
        return "extra"
    return "ok" if expected.simpleString() == actual.simpleString() else "mistyped"


def _convert(value: Column, actual: DataType, expected: DataType) -> Column:
    if not (isinstance(actual, AtomicType) and isinstance(expected, AtomicType)):
        return F.lit(None)
    if isinstance(actual, FractionalType) and isinstance(expected, IntegralType):
        return F.when(value % 1 == 0, value.try_cast(expected))
    for type_family in (NumericType, DateType | TimestampType | TimestampNTZType):
        if isinstance(actual, type_family) and isinstance(expected, type_family):
            return value.try_cast(expected)
    return parse_strictly(value.cast("string"), expected)


def _type_name(data_type: DataType | None) -> Column:
    return F.lit(None if data_type is None else data_type.simpleString()).cast("string")
