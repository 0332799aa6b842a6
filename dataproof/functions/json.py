"""Strict parsing of JSON objects.

Spark's JSON functions stop after the first value, so they accept `{} junk`. To detect trailing
content, the text is parsed as the first element of an array whose second element is a random
sentinel. The sentinel ends up at that index only if the text was exactly one value.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from dataproof.functions.binding import bind
from dataproof.functions.values import matches_fully

JSON_TYPES = ("string", "integer", "number", "boolean", "array", "object")

_SENTINEL_KEY = "_seal"
_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column) -> Column:
    """Parse `text` as a variant; null unless it is a single JSON object with no duplicate keys."""

    def unwrap(wrapped: Column) -> Column:
        has_sentinel = (
            F.try_variant_get(wrapped, f"$[1].{_SENTINEL_KEY}", "string") == _SENTINEL
        )
        return F.when(has_sentinel, F.try_variant_get(wrapped, "$[0]", "variant"))

    return bind(F.try_parse_json(_wrap_with_sentinel(text)), unwrap)


def object_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the named members as a struct of variants; null unless `text` is one JSON object.

    Other members are skipped without being materialized. Duplicate keys resolve to the last value.
    """
    fields = [StructField(name, VariantType()) for name in names]
    schema = StructType([*fields, StructField(_SENTINEL_KEY, StringType())])

    def unwrap(wrapped: Column) -> Column:
        return F.when(
            F.get(wrapped, 1)[_SENTINEL_KEY] == _SENTINEL,
            F.get(wrapped, 0).dropFields(_SENTINEL_KEY),
        )

    return bind(
        F.from_json(_wrap_with_sentinel(text), ArrayType(schema), _STRICT_JSON_OPTIONS),
        unwrap,
    )


def string_value(member: Column) -> Column:
    """Return the decoded value of a variant if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(member) == "STRING", member.cast("string"))


def member_type(document: Column, text: Column, path: str) -> Column:
    """Return the `JSON_TYPES` name of the member at a dotted `path`; null if missing or JSON null.

    `document` must be `parse_object(text)`. An integer is a number literal with no fraction or
    exponent. Variants lose that distinction for `6.0` and for very large integers, so only those
    cases are checked against the raw text.
    """

    def to_json_type(schema: Column) -> Column:
        is_integer_literal = matches_fully(
            F.get_json_object(text, f"$.{path}"), "-?[0-9]+"
        )
        return (
            F.when(schema.isNull() | (schema == "VOID"), F.lit(None))
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema.startswith("OBJECT"), "object")
            .when((schema == "BIGINT") | is_integer_literal, "integer")
            .otherwise("number")
        )

    return bind(
        F.schema_of_variant(F.try_variant_get(document, f"$.{path}", "variant")),
        to_json_type,
    )


def _wrap_with_sentinel(text: Column) -> Column:
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":"{_SENTINEL}"}}]')
    )
    return F.when(text.rlike(r"\A[ \t\r\n]*\{"), wrapped)
