"""Strict parsing of a single CSV line.

Spark's CSV reader silently repairs stray and unclosed quotes, which quality checks need to detect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dataproof.functions.values import matches_fully

# A quoted or unquoted RFC 4180 field. Possessive quantifiers prevent a JVM stack overflow on long
# fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def split_record(line: Column, num_fields: int) -> Column:
    """Split `line` into unquoted fields; null unless it is a valid record of `num_fields` fields."""
    is_valid = matches_fully(
        line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}"
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted = F.when(line.contains('"'), F.transform(fields, _unquote))
    return F.when(is_valid, unquoted.otherwise(F.split(line, ",")))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
