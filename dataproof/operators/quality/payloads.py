"""Validate stored API responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.functions.binding import with_pushdown_barrier
from dataproof.functions.json import JSON_TYPES, member_type, parse_object
from dataproof.functions.values import matching_condition_names
from dataproof.operators.quality.checks import TableCheck


def json_payload(column: str, required: Mapping[str, str]) -> TableCheck:
    """Check that each payload is a JSON object whose `required` dotted paths have the given types.

    Each violation is a row with a `problem`: 'malformed' if the payload is not a single JSON object
    or has duplicate keys, otherwise 'invalid', with `missing_fields` and `mistyped_fields` arrays.
    JSON null counts as missing, and an integer is accepted as a number.
    """
    if unknown_types := set(required.values()) - set(JSON_TYPES):
        raise ValueError(
            f"Unknown JSON types {sorted(unknown_types)}; choose from {JSON_TYPES}."
        )

    def find_violations(df: DataFrame) -> DataFrame:
        document = F.col("_document")
        raw_json = F.col(column)
        types_expr = F.array(
            *(member_type(document, raw_json, path) for path in required)
        )
        types = F.col("_types")
        missing, mistyped = {}, {}
        for index, (path, expected) in enumerate(required.items()):
            accepted_types = (
                [expected, "integer"] if expected == "number" else [expected]
            )
            missing[path] = types[index].isNull()
            mistyped[path] = ~types[index].isin(accepted_types)
        parsed_df = df.withColumn(
            "_document", with_pushdown_barrier(parse_object(raw_json))
        )
        typed_df = parsed_df.withColumn(
            "_types", with_pushdown_barrier(F.when(document.isNotNull(), types_expr))
        )
        checked_df = typed_df.withColumns(
            {
                "problem": F.when(types.isNull(), "malformed").otherwise("invalid"),
                "missing_fields": F.when(
                    types.isNotNull(), matching_condition_names(missing)
                ),
                "mistyped_fields": F.when(
                    types.isNotNull(), matching_condition_names(mistyped)
                ),
            }
        )
        error_count = F.size("missing_fields") + F.size("mistyped_fields")
        return checked_df.filter(types.isNull() | (error_count > 0)).drop(
            "_document", "_types"
        )

    return TableCheck(
        name=f"{column}_valid_json",
        dimension="validity",
        details={"column": column, "required": ",".join(required)},
        find=find_violations,
    )
