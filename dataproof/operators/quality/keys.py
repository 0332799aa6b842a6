"""Key uniqueness, referential integrity and custom table-level checks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.operators.quality.checks import TableCheck


def unique(*columns: str, evidence: Sequence[Column] = ()) -> TableCheck:
    """Check that `columns` form a unique key. Keys containing a null are ignored.

    Each violation is a duplicate key with its `occurrences`, `surplus_rows` and any `evidence`
    aggregates. It counts as one failure regardless of how many rows share the key.
    """

    def find_violations(df: DataFrame) -> DataFrame:
        occurrences = F.count("*")
        return (
            df.dropna(subset=columns)
            .groupBy(*columns)
            .agg(
                occurrences.alias("occurrences"),
                (occurrences - 1).alias("surplus_rows"),
                *evidence,
            )
            .filter(F.col("occurrences") > 1)
        )

    return TableCheck(
        name=f"{'_'.join(columns)}_unique",
        dimension="uniqueness",
        details={"column": ",".join(columns)},
        find=find_violations,
        keys=columns,
    )


def relationship(
    column: str, parent_df: DataFrame, parent_key: str, evidence: Sequence[Column] = ()
) -> TableCheck:
    """Check that every non-null value of `column` exists in the parent table's `parent_key`.

    Each violation is a missing key with its `orphan_rows` count and any `evidence` aggregates.
    Every orphan row counts as a failure. Rows are aggregated by key before the join to avoid skew.
    """

    def find_violations(df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count("*").alias("orphan_rows"), *evidence)
            .join(
                parent_df.select(F.col(parent_key).alias(column)).distinct(),
                column,
                "left_anti",
            )
        )

    return TableCheck(
        name=f"{column}_has_parent",
        dimension="consistency",
        details={"column": column, "field": parent_key},
        find=find_violations,
        weight="orphan_rows",
        keys=(column,),
    )


def table_check(
    name: str,
    dimension: str,
    find_violations: Callable[..., DataFrame],
    **tables: DataFrame,
) -> TableCheck:
    """Build a custom check where `find_violations(df, **tables)` returns the failing rows."""
    return TableCheck(
        name=name, dimension=dimension, find=lambda df: find_violations(df, **tables)
    )
