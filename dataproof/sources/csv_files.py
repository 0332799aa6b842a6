"""Lossless CSV export and typed parsing of CSV files from external systems."""

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from dataproof.functions.binding import with_pushdown_barrier
from dataproof.functions.csv import split_record
from dataproof.functions.values import parse_strictly, quoted
from dataproof.sources.sinks import validate_target_path

# Strings that represent null in delivered files.
NULL_TOKENS = ("", "NA", "NaN", "null")
INFERRED_TYPES = (LongType(), DoubleType(), BooleanType(), DateType(), StringType())

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "timeZone": "UTC",
    "escape": '"',
    # The default is the NUL character, which would then be dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
}
_LOSSLESS_CSV_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(rows: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write `rows` losslessly as CSV with a header, overwriting any previous export.

    File size is capped because multiline CSV files are not splittable on read.
    """
    if len(rows.columns) == 1 and not rows.filter(rows[0].isNull()).isEmpty():
        raise ValueError(
            "A null in the only column would be an empty line, which readers skip."
        )
    validate_target_path(rows.sparkSession, path)
    writer = rows.write.options(
        **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`, failing if a header or value does not match `schema`."""
    # Unquoted empty fields are null regardless of `nullValue`. Setting it to a token that matches
    # no value preserves quoted empty fields as empty strings.
    reader = spark.read.options(**_LOSSLESS_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(
        path, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def read_delivered_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read CSV files that share a header, selecting the columns of `schema` by name.

    Null tokens and unparseable values become null. Without a schema, an extra pass infers each
    column's type as the first of `INFERRED_TYPES` that parses all its values. An unnamed index
    column is dropped.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True).drop("_c0")
    columns = {
        name: _nullify_tokens(quoted(name), null_tokens) for name in raw_df.columns
    }
    fields = StructType.fromDDL(schema) if schema else _infer_schema(raw_df, columns)
    return raw_df.select(
        *(
            parse_strictly(columns[field.name], field.dataType).alias(field.name)
            for field in fields
        )
    )


def parse_lines(
    lines: DataFrame,
    schema: str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    index_fields: int = 0,
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each row's CSV `line`, adding the typed columns of `schema` and a `status` column.

    The first `index_fields` fields are dropped, and `patterns` restricts the accepted format of
    individual columns. `status` is 'malformed' for invalid CSV or a wrong field count,
    'bad_value' if a field fails to parse as its type and becomes null, and 'ok' otherwise. Lines
    are parsed independently, so an unclosed quote does not affect subsequent lines.
    """
    fields = StructType.fromDDL(schema).fields
    record = F.col("_record")
    typed_columns, error_flags = {}, []
    for position, field in enumerate(fields, start=index_fields):
        text = _nullify_tokens(record[position], null_tokens)
        typed_columns[field.name] = parse_strictly(
            text, field.dataType, (patterns or {}).get(field.name)
        )
        error_flags.append(text.isNotNull() & quoted(field.name).isNull())
    status = (
        F.when(record.isNull(), "malformed")
        .when(reduce(or_, error_flags), "bad_value")
        .otherwise("ok")
    )
    raw_fields = split_record(F.col("line"), index_fields + len(fields))
    return (
        lines.withColumn("_record", with_pushdown_barrier(raw_fields))
        .withColumns(typed_columns)
        .withColumn("status", status)
        .drop("_record")
    )


def _infer_schema(raw_df: DataFrame, columns: Mapping[str, Column]) -> StructType:
    def count_parse_errors(text: Column) -> Column:
        parsed_counts = (
            F.count(parse_strictly(text, data_type)) for data_type in INFERRED_TYPES
        )
        return F.array(*(F.count(text) - count for count in parsed_counts))

    error_counts = zip(
        columns,
        raw_df.agg(*map(count_parse_errors, columns.values())).first(),
        strict=True,
    )
    return StructType(
        [
            StructField(name, INFERRED_TYPES[counts.index(0)])
            for name, counts in error_counts
        ]
    )


def _nullify_tokens(text: Column, null_tokens: Sequence[str]) -> Column:
    return F.when(~text.isin(list(null_tokens)), text)
