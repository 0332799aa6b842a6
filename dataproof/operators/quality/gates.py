"""Quality gates that block or quarantine bad data at the table, batch or row level."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.values import matching_condition_names
from dataproof.operators.quality.checks import ERROR, WARN, Check, RowCheck
from dataproof.operators.quality.suite import (
    results_from_counts,
    row_count_aggregates,
    run_suite,
)
from dataproof.sources.keyed_table import KeyedTable, upsert_by_keys
from dataproof.sources.sinks import replace_partitions, replace_table
from dataproof.sources.workspace import stage


class RowCountMismatchError(RuntimeError):
    """Raised when a job's total output row count differs from its input row count."""


@dataclass(frozen=True)
class QuarantineResult:
    """The stored `clean` rows, and the `quarantined` rows with their failure `reasons`."""

    clean: DataFrame
    quarantined: DataFrame


def publish_if_passing(
    df: DataFrame, asset_key: str, checks: Sequence[Check], path: str
) -> DataFrame:
    """Overwrite the table at `path` with `df` unless an ERROR check fails; return the results.

    The input is staged first, because re-evaluating a lazy plan could write different rows from
    those that were validated.
    """
    staged_df = stage(df)
    results_df = stage(run_suite(staged_df, asset_key, checks))
    if results_df.filter(~F.col("passed") & (F.col("severity") == ERROR)).isEmpty():
        replace_table(staged_df, path)
    return results_df


def publish_passing_batches(
    df: DataFrame,
    asset_key: str,
    checks: Sequence[RowCheck],
    batch_column: str,
    published_path: str,
    results_path: str,
) -> DataFrame:
    """Publish each batch as a `batch_column` partition unless any of its rows fails an ERROR check.

    The same staged rows are validated and published. A passing batch overwrites its own
    partition, so reruns are idempotent; a failing batch leaves the table unchanged. Results for
    all batches are stored before anything is published.

    Returns `total_count`, `error_rows`, `warn_rows` and `published` for each batch.
    """
    staged_df = stage(df)

    def count_failing_rows(severity: str) -> Column:
        conditions = (
            check.fails(staged_df) for check in checks if check.severity == severity
        )
        return F.count_if(reduce(or_, conditions, F.lit(False)))

    counts_df = stage(
        staged_df.groupBy(batch_column).agg(
            *row_count_aggregates(staged_df, checks),
            count_failing_rows(ERROR).alias("error_rows"),
            count_failing_rows(WARN).alias("warn_rows"),
            (count_failing_rows(ERROR) == 0).alias("published"),
        )
    )
    results_df = results_from_counts(counts_df, asset_key, checks, [batch_column])
    results_table = KeyedTable(
        df.sparkSession, results_path, results_df.schema, [batch_column]
    )
    results_table.upsert(results_df, upsert_by_keys(batch_column))
    passing_batches_df = counts_df.filter("published").select(
        F.col(batch_column).alias("_batch")
    )
    accepted_df = staged_df.join(
        passing_batches_df, F.col(batch_column).eqNullSafe(F.col("_batch")), "left_semi"
    )
    replace_partitions(accepted_df, published_path, batch_column)
    return counts_df.select(
        batch_column, "total_count", "error_rows", "warn_rows", "published"
    )


def with_failure_reasons(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add a `reasons` array with the names of the checks that each row fails.

    Table checks must define `keys`. Their violations are staged so that Spark knows their size and
    broadcasts them when small, which is the usual case. This avoids shuffling the wide input rows.
    """
    flagged_df, failure_conditions = df, {}
    for index, check in enumerate(checks):
        if isinstance(check, RowCheck):
            failure_conditions[check.name] = check.fails(df)
        elif check.keys:
            flag = f"_breaks_{index}"
            failed_keys_df = stage(check.violations(df).select(*check.keys))
            flagged_df = flagged_df.join(
                failed_keys_df.withColumn(flag, F.lit(True)), list(check.keys), "left"
            )
            failure_conditions[check.name] = F.col(flag)
        else:
            raise ValueError(
                f"The check {check.name!r} cannot point to the rows that break it."
            )
    return flagged_df.select(
        *df.columns, matching_condition_names(failure_conditions).alias("reasons")
    )


def quarantine_failing_rows(
    df: DataFrame, checks: Sequence[Check], clean_path: str, quarantine_path: str
) -> QuarantineResult:
    """Split `df` by whether rows pass all ERROR checks, overwriting both output tables."""
    checked_df = stage(with_failure_reasons(df, checks))
    blocking_names = [check.name for check in checks if check.severity == ERROR]
    is_clean = ~F.arrays_overlap("reasons", F.lit(blocking_names).cast("array<string>"))
    clean_df = replace_table(checked_df.filter(is_clean).drop("reasons"), clean_path)
    quarantined_df = replace_table(checked_df.filter(~is_clean), quarantine_path)
    input_count = df.count()
    output_count = clean_df.unionByName(quarantined_df.drop("reasons")).count()
    if output_count != input_count:
        raise RowCountMismatchError(
            f"Stored {output_count} rows for an input of {input_count}."
        )
    return QuarantineResult(clean_df, quarantined_df)
