"""Tests declared per column in a YAML model.

    name: payments
    columns:
      - name: payment_id
        tests: [unique, not_null]
      - name: currency
        tests:
          - accepted_values: {values: [EUR, USD], severity: warn}
      - name: payer_id
        tests:
          - relationships: {to: ref('customers'), field: customer_id}

A model in which every column has a `type` is also a data contract.
"""

import re
from collections.abc import Mapping
from dataclasses import replace
from typing import Any

import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataproof.operators.quality.checks import ERROR, Check
from dataproof.operators.quality.contract import matches_contract
from dataproof.operators.quality.keys import relationship, unique
from dataproof.operators.quality.rows import accepted_values, not_null
from dataproof.operators.quality.suite import run_suite

_REF_PATTERN = re.compile(r"""ref\(\s*['"](.+)['"]\s*\)""")


class ModelError(ValueError):
    """Raised when a model is incomplete or references an unknown test, table or column."""


def run_model(model_yaml: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run every declared test and return the results with `column_name` and `test_name`.

    The whole model is validated against `tables` before any data is read.
    """
    model = yaml.safe_load(model_yaml)
    name = _require_key(model, "name")
    df = _table(tables, name)
    checks = []
    for spec in _require_key(model, "columns"):
        column = _require_column(df, _require_key(spec, "name"))
        checks += [
            _build_declared_check(column, test, tables)
            for test in spec.get("tests") or []
        ]
    if not checks:
        raise ModelError(f"The model {name!r} declares no test.")
    metadata = F.col("metadata")
    return run_suite(df, name, checks).withColumns(
        {"column_name": metadata["column"], "test_name": metadata["test"]}
    )


def contract_checks(
    model: Mapping[str, Any], df: DataFrame, tables: Mapping[str, DataFrame]
) -> list[Check]:
    """Build the checks that `df` must pass to be published as a typed model's table.

    A missing or mistyped column fails the schema check, and its column tests are skipped.
    """
    schema = declared_schema(model)
    expected = {
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    }
    checks = [matches_contract(schema)]
    valid_columns = dict(expected.intersection(df.dtypes))
    for spec in model["columns"]:
        tests = [
            _build_declared_check(spec["name"], test, tables)
            for test in spec.get("tests") or []
        ]
        checks += tests if spec["name"] in valid_columns else []
    return checks


def declared_schema(model: Mapping[str, Any]) -> str:
    """Return the model's schema as a DDL string."""
    columns = _require_key(model, "columns")
    return ", ".join(
        f"`{_require_key(spec, 'name')}` {_require_key(spec, 'type')}"
        for spec in columns
    )


def _build_declared_check(
    column: str, test: Any, tables: Mapping[str, DataFrame]
) -> Check:
    if isinstance(test, Mapping) and len(test) == 1:
        [(test_type, arguments)] = test.items()
    else:
        test_type, arguments = test, None
    arguments = arguments or {}
    name = f"{test_type}_{column}"
    match test_type:
        case "unique":
            check = unique(column)
        case "not_null":
            check = not_null(column)
        case "accepted_values":
            check = accepted_values(column, _require_key(arguments, "values"))
        case "relationships":
            target = _require_key(arguments, "to")
            parent_name = (
                ref_match[1]
                if (ref_match := _REF_PATTERN.fullmatch(target))
                else target
            )
            parent_df = _table(tables, parent_name)
            check = relationship(
                column,
                parent_df,
                _require_column(parent_df, _require_key(arguments, "field")),
            )
            name = f"{name}_{parent_name}"
        case _:
            raise ModelError(f"Unknown test {test_type!r} on column {column!r}.")
    severity = arguments.get("severity", ERROR).upper()
    return replace(
        check,
        name=name,
        severity=severity,
        details={**check.details, "test": test_type},
    )


def _require_key(section: Any, key: str) -> Any:
    if not isinstance(section, Mapping) or section.get(key) is None:
        raise ModelError(f"Expected {key!r} in {section!r}.")
    return section[key]


def _table(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    if name not in tables:
        raise ModelError(
            f"Unknown table {name!r}; the known ones are {sorted(tables)}."
        )
    return tables[name]


def _require_column(df: DataFrame, name: str) -> str:
    if name not in df.columns:
        raise ModelError(f"Unknown column {name!r}; the table has {df.columns}.")
    return name
