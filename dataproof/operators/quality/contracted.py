"""Enforce data contracts when overwriting published tables."""

from collections import Counter
from typing import NamedTuple

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataproof.operators.quality.checks import ERROR
from dataproof.operators.quality.declared import (
    ModelError,
    contract_checks,
    declared_schema,
)
from dataproof.operators.quality.gates import publish_if_passing, with_failure_reasons
from dataproof.sources.sinks import read_table_or_empty, replace_partitions

OUTCOME_SCHEMA = """
    source_table string, target string, total_count bigint, schema_faults bigint,
    null_keys bigint, duplicate_keys bigint, orphan_rows bigint, published boolean,
    target_rows bigint
"""


class PublishOutcome(NamedTuple):
    """Result of a publish attempt. A row missing several parents counts once in `orphan_rows`."""

    source_table: str
    target: str
    total_count: int
    schema_faults: int
    null_keys: int
    duplicate_keys: int
    orphan_rows: int
    published: bool
    target_rows: int


class ContractedTables:
    """Target tables under `folder`, declared by a YAML list of typed models.

    Relationship tests use the currently published version of the parent table; an unpublished
    parent is treated as empty. Each publish attempt's results are stored in the `results` table.
    """

    def __init__(self, spark: SparkSession, contracts_yaml: str, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._models = {
            model["name"]: model for model in yaml.safe_load(contracts_yaml)
        }

    def read(self, target: str) -> DataFrame:
        """Read the published rows of `target`."""
        schema = StructType.fromDDL(declared_schema(self._models[target]))
        return read_table_or_empty(self._spark, self._path(target), schema)

    def offer(self, df: DataFrame, source: str, target: str) -> PublishOutcome:
        """Overwrite `target` with `df` if all blocking tests pass; otherwise leave it unchanged."""
        if target not in self._models:
            raise ModelError(f"No contract declares {target!r}.")
        published_tables = {name: self.read(name) for name in self._models}
        checks = contract_checks(self._models[target], df, published_tables)
        results_df = publish_if_passing(df, target, checks, self._path(target))
        audit_df = results_df.withColumn("source_table", F.lit(source))
        replace_partitions(
            audit_df, f"{self._folder}/results", "asset_key", "source_table"
        )

        results = results_df.collect()
        failure_counts = Counter()
        for result in results:
            failure_counts[result.metadata["test"]] += result.failed_count
        failed_names = {result.check_name for result in results if not result.passed}
        failed_fk_checks = [
            c
            for c in checks
            if c.details["test"] == "relationships" and c.name in failed_names
        ]
        if len(failed_fk_checks) > 1:
            orphans_df = with_failure_reasons(df, failed_fk_checks).filter(
                F.size("reasons") > 0
            )
            failure_counts["relationships"] = orphans_df.count()
        return PublishOutcome(
            source,
            target,
            results[0].total_count,
            *(
                failure_counts[test]
                for test in ("contract", "not_null", "unique", "relationships")
            ),
            all(result.passed or result.severity != ERROR for result in results),
            self.read(target).count(),
        )

    def _path(self, target: str) -> str:
        return f"{self._folder}/published/{target}"
