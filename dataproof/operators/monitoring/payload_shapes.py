"""Infer the nested schema of stored JSON payloads."""

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FIELD_LIST_TYPE = pa.list_(
    pa.struct([("path", pa.string()), ("json_type", pa.string())])
)
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "number",
    type(None): "null",
}


def discover_fields(responses: DataFrame, payload: str, time_column: str) -> DataFrame:
    """Return the response count, `share` and first/last seen times per `path` and `json_type`.

    Paths use `$` for the root, `.name` for an object member and `[]` for any array element. A
    number is an 'integer' if it is written without a fraction or exponent. A payload that is not a
    single JSON object, or has duplicate keys, yields only `$` with type 'malformed'. `prevailing`
    flags each path's most frequent type, with ties broken alphabetically.
    """

    def extract_fields(payloads: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_field_types, payloads.to_pylist()), _FIELD_LIST_TYPE
        )

    # Parse in Python because Spark's variant type does not preserve a number's original notation.
    fields = F.arrow_udf(
        extract_fields, "array<struct<path string, json_type string>>"
    )(payload)
    by_frequency = Window.partitionBy("path").orderBy(F.desc("responses"), "json_type")
    return (
        responses.select(time_column, F.inline(fields))
        .groupBy("path", "json_type")
        .agg(
            F.count("*").alias("responses"),
            F.try_divide(F.count("*"), F.lit(responses.count())).alias("share"),
            F.min(time_column).alias("first_seen_at"),
            F.max(time_column).alias("last_seen_at"),
        )
        .withColumn("prevailing", F.row_number().over(by_frequency) == 1)
    )


def _extract_field_types(payload: str | None) -> list[tuple[str, str]]:
    try:
        document = json.loads(
            payload or "",
            object_pairs_hook=_reject_duplicate_keys,
            parse_constant=_refuse,
            parse_int=lambda digits: 0,
        )
    except (ValueError, RecursionError):
        document = None
    return (
        [*{*_walk_json(document)}]
        if isinstance(document, dict)
        else [("$", "malformed")]
    )


def _walk_json(document: dict[str, Any]) -> Iterator[tuple[str, str]]:
    stack = [("$", document)]
    while stack:
        path, value = stack.pop()
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        yield path.encode(errors="replace").decode(), _JSON_TYPE_NAMES[type(value)]
        if isinstance(value, dict):
            stack += ((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)


def _reject_duplicate_keys(members: list[tuple[str, Any]]) -> dict[str, Any]:
    return (
        obj if len(obj := dict(members)) == len(members) else _refuse("a repeated name")
    )


def _refuse(what: str):
    raise ValueError(f"A payload must not hold {what}.")
