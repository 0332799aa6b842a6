"""Accuracy checks against a ground truth table, which must have unique keys.

Each row is validated independently. A row whose key is missing from the ground truth fails with
the reason 'no_truth'. Both sides are joined directly from their scans, so adaptive query execution
can split skewed partitions.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.geo import great_circle_m, is_valid_position
from dataproof.functions.values import is_missing
from dataproof.operators.quality.checks import TableCheck


def categorical_accuracy(
    truth_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> TableCheck:
    """Check that `columns` match the ground truth exactly, using null-safe equality.

    Each violation has the row's keys, a `reason` ('no_truth' or 'mismatch') and `mismatches`, an
    array of structs with the `column_name` and its `observed` and `expected` values as strings.
    """

    def find_violations(df: DataFrame) -> DataFrame:
        observed = F.col("observed")
        expected = F.col("expected")
        mismatches = (
            F.when(
                expected.isNotNull() & ~observed[column].eqNullSafe(expected[column]),
                F.struct(
                    F.lit(column).alias("column_name"),
                    observed[column].cast("string").alias("observed"),
                    expected[column].cast("string").alias("expected"),
                ),
            )
            for column in columns
        )
        return (
            _join_ground_truth(df, truth_df, keys, columns)
            .filter(~observed.eqNullSafe(expected))
            .select(
                *keys,
                F.when(expected.isNull(), "no_truth")
                .otherwise("mismatch")
                .alias("reason"),
                F.array_compact(F.array(*mismatches)).alias("mismatches"),
            )
        )

    return _accuracy_check(columns, {}, find_violations)


def numeric_accuracy(
    truth_df: DataFrame, keys: Sequence[str], column: str, tolerance: Decimal | float
) -> TableCheck:
    """Check that `column` is within `tolerance` of the ground truth. Two missing values match.

    Each violation has the row's keys, the `observed` and `expected` values, their `difference` and
    a `reason`: 'no_truth', 'one_sided' (only one value is missing) or 'too_far'.
    """

    def nan_to_null(df: DataFrame) -> DataFrame:
        return df.withColumn(column, F.when(~is_missing(df, column), F.col(column)))

    def find_violations(df: DataFrame) -> DataFrame:
        observed = F.col("observed")[column]
        expected = F.col("expected")[column]
        reason = _violation_reason(
            one_sided=observed.isNull() != expected.isNull(),
            too_far=(observed != expected) & (F.abs(observed - expected) > tolerance),
        )
        return (
            _join_ground_truth(nan_to_null(df), nan_to_null(truth_df), keys, [column])
            .filter(reason.isNotNull())
            .select(
                *keys,
                observed.alias("observed"),
                expected.alias("expected"),
                (observed - expected).alias("difference"),
                reason.alias("reason"),
            )
        )

    return _accuracy_check([column], {"tolerance": str(tolerance)}, find_violations)


def position_accuracy(
    truth_df: DataFrame, keys: Sequence[str], lat: str, lon: str, tolerance_m: float
) -> TableCheck:
    """Check that each position is within `tolerance_m` metres of the ground truth.

    Two invalid positions match. Each violation has the row's keys, a `reason` ('no_truth',
    'one_sided' or 'too_far') and, if both positions are valid, `distance_m`.
    """

    def find_violations(df: DataFrame) -> DataFrame:
        observed = F.col("observed")[lat], F.col("observed")[lon]
        expected = F.col("expected")[lat], F.col("expected")[lon]
        has_observed = is_valid_position(*observed)
        has_expected = is_valid_position(*expected)
        distance = F.when(
            has_observed & has_expected, great_circle_m(*observed, *expected)
        )
        reason = _violation_reason(
            one_sided=has_observed != has_expected, too_far=distance > tolerance_m
        )
        return (
            _join_ground_truth(df, truth_df, keys, [lat, lon])
            .filter(reason.isNotNull())
            .select(*keys, reason.alias("reason"), distance.alias("distance_m"))
        )

    return _accuracy_check(
        [lat, lon], {"tolerance_m": str(tolerance_m)}, find_violations
    )


def _join_ground_truth(
    df: DataFrame, truth_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys with `observed` and `expected` structs; `expected` is null if unmatched."""
    observed_df = df.select(*keys, F.struct(*columns).alias("observed"))
    expected_df = truth_df.select(*keys, F.struct(*columns).alias("expected"))
    return observed_df.join(expected_df, list(keys), "left")


def _violation_reason(one_sided: Column, too_far: Column) -> Column:
    return (
        F.when(F.col("expected").isNull(), "no_truth")
        .when(one_sided, "one_sided")
        .when(too_far, "too_far")
    )


def _accuracy_check(
    columns: Sequence[str], details: dict[str, str], find_violations
) -> TableCheck:
    return TableCheck(
        name=f"{'_'.join(columns)}_accurate",
        dimension="accuracy",
        details={"columns": ",".join(columns), **details},
        find=find_violations,
    )
