"""Run data quality checks and report their results.

A result has the columns `asset_key`, `check_name`, `dimension`, `severity`, `total_count` (the
table's row count), `failed_count`, `passed` (no failures, so an empty table passes) and
`metadata`.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.operators.quality.checks import Check, RowCheck, TableCheck
from dataproof.operators.quality.rows import rule
from dataproof.sources.sinks import replace_table


@dataclass(frozen=True)
class CheckOutcome:
    """The result of a single check and its violations."""

    result: DataFrame
    violations: DataFrame


def run_suite(df: DataFrame, asset_key: str, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check. All row checks are evaluated in a single scan of `df`."""
    count_dfs = [df.agg(*row_count_aggregates(df, checks))]
    for index, check in enumerate(checks):
        if isinstance(check, TableCheck):
            failures = F.sum(check.weight) if check.weight else F.count("*")
            count_dfs.append(
                check.violations(df).agg(failures.alias(_failure_count_name(index)))
            )
    return results_from_counts(_combine_single_rows(count_dfs), asset_key, checks)


def run_suite_by(
    df: DataFrame,
    asset_key: str,
    checks: Sequence[RowCheck],
    by: Sequence[str],
    expected_groups: DataFrame | None = None,
) -> DataFrame:
    """Return one result per row check and `by` group, such as a load or a file.

    If `expected_groups` is given, an extra 'has_data' check fails for each group with no rows.
    """
    counts = df.groupBy(*by).agg(*row_count_aggregates(df, checks))
    if expected_groups is not None:
        count_columns = counts.columns[len(by) :]
        counts = (
            expected_groups.select(*by)
            .distinct()
            .join(counts, [*by], "left")
            .fillna(0, count_columns)
        )
        counts = counts.withColumn(
            _failure_count_name(len(checks)), (F.col("total_count") == 0).cast("long")
        )
        checks = [*checks, rule("has_data", "completeness", F.lit(False))]
    return results_from_counts(counts, asset_key, checks, by)


def run_and_store(
    df: DataFrame, asset_key: str, check: Check, output_dir: str
) -> CheckOutcome:
    """Run a check and write its `violations` and `result` tables under `output_dir`.

    The result is computed from the stored violations, so the two agree and the check runs once.
    """
    violations = replace_table(check.violations(df), f"{output_dir}/violations")
    result = run_suite(df, asset_key, [_with_precomputed_violations(check, violations)])
    return CheckOutcome(replace_table(result, f"{output_dir}/result"), violations)


def row_count_aggregates(df: DataFrame, checks: Sequence[Check]) -> list[Column]:
    """Build aggregate expressions for the total row count and each row check's failure count."""
    names = [check.name for check in checks]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"A suite needs one or more checks with distinct names, not {names}."
        )
    return [F.count("*").alias("total_count")] + [
        F.count_if(check.fails(df)).alias(_failure_count_name(index))
        for index, check in enumerate(checks)
        if isinstance(check, RowCheck)
    ]


def results_from_counts(
    counts: DataFrame, asset_key: str, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Expand each row of counts from `row_count_aggregates` into one result row per check."""
    results = (
        _result_struct(
            asset_key, check, F.coalesce(_failure_count_name(index), F.lit(0))
        )
        for index, check in enumerate(checks)
    )
    return counts.select(*by, F.inline(F.array(*results)))


def _result_struct(asset_key: str, check: Check, failed_count: Column) -> Column:
    percent = (
        F.try_divide(failed_count * 100, "total_count")
        .cast("decimal(20,2)")
        .cast("string")
    )
    metadata = F.map_from_arrays(
        F.lit([*check.details, "failed_percent"]),
        F.array(*map(F.lit, check.details.values()), percent),
    )
    return F.struct(
        F.lit(asset_key).alias("asset_key"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.dimension).alias("dimension"),
        F.lit(check.severity).alias("severity"),
        F.col("total_count"),
        failed_count.alias("failed_count"),
        (failed_count == 0).alias("passed"),
        metadata.alias("metadata"),
    )


def _failure_count_name(index: int) -> str:
    return f"failed_{index}"


def _combine_single_rows(dfs: list[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames into one row containing all of their columns."""
    if len(dfs) == 1:
        return dfs[0]
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def _with_precomputed_violations(check: Check, violations: DataFrame) -> TableCheck:
    if isinstance(check, TableCheck):
        return replace(check, find=lambda _: violations)
    return TableCheck(
        name=check.name,
        dimension=check.dimension,
        severity=check.severity,
        details=check.details,
        find=lambda _: violations,
    )
