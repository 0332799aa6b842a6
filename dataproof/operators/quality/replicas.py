"""Compare a replica with its source table and repair differences.

Rows are compared exactly on the source's columns: null equals null and NaN equals NaN. Extra
columns in the replica are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.operators.quality.checks import TableCheck
from dataproof.sources.keyed_table import KeyedTable
from dataproof.sources.workspace import stage

_CHECKSUM_SEEDS = (1, 2)


class RepairError(RuntimeError):
    """Raised when a replica still differs from its source after a repair."""


def matches_source(source_df: DataFrame) -> TableCheck:
    """Check that the table has exactly the same rows as `source_df`, including duplicates.

    Each violation is a distinct row, the `side` with more copies ('source' or 'replica') and that
    side's `surplus`. A single signed count avoids computing a set difference in each direction.
    """

    def find_violations(replica_df: DataFrame) -> DataFrame:
        count_diff = F.col("_balance")
        return (
            _signed_union(source_df, replica_df)
            .groupBy(*source_df.columns)
            .agg(F.sum("_sign").alias("_balance"))
            .filter(count_diff != 0)
            .select(
                *source_df.columns,
                F.when(count_diff > 0, "source").otherwise("replica").alias("side"),
                F.abs(count_diff).alias("surplus"),
            )
        )

    return TableCheck(
        name="matches_source",
        dimension="consistency",
        find=find_violations,
        weight="surplus",
    )


def compare_partitions(
    source_df: DataFrame, target_df: DataFrame, *partition_by: Column | str
) -> DataFrame:
    """Return `source_rows`, `target_rows`, `counts_match` and `contents_match` per partition.

    Contents are compared using exact sums of two 64-bit row hashes, so each task shuffles only one
    row per partition. Unlike XOR, a sum also detects duplicated rows.
    """
    # xxhash64 skips nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    hash_inputs = [
        expr for name in source_df.columns for expr in (F.isnull(name), F.col(name))
    ]
    sign = F.col("_sign")
    counts_match = F.count_if(sign > 0) == F.count_if(sign < 0)
    contents_match = counts_match
    for seed in _CHECKSUM_SEEDS:
        checksum = F.sum(
            F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20,0)") * sign
        )
        contents_match &= F.coalesce(checksum, F.lit(0)) == 0
    return (
        _signed_union(source_df, target_df)
        .groupBy(*partition_by)
        .agg(
            F.count_if(sign > 0).alias("source_rows"),
            F.count_if(sign < 0).alias("target_rows"),
            counts_match.alias("counts_match"),
            contents_match.alias("contents_match"),
        )
    )


def plan_repair(
    source_df: DataFrame, replica_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys to repair, each with an `action` and its replica row count, `rows_before`.

    `source_df` must have unique keys. The action is 'insert', 'delete', 'update' (at least one
    replica row differs) or 'deduplicate' (the replica has multiple copies of the correct row).
    """
    sign = F.col("_sign")
    row_struct = F.struct(*source_df.columns)
    key_stats_df = (
        _signed_union(source_df, replica_df)
        .groupBy(*keys)
        .agg(
            F.bool_or(sign > 0).alias("in_source"),
            F.count_if(sign < 0).alias("rows_before"),
            (F.min(row_struct) != F.max(row_struct)).alias("differs"),
        )
    )
    action = (
        F.when(F.col("rows_before") == 0, "insert")
        .when(~F.col("in_source"), "delete")
        .when(F.col("differs"), "update")
        .when(F.col("rows_before") > 1, "deduplicate")
    )
    return key_stats_df.select(*keys, action.alias("action"), "rows_before").dropna(
        subset="action"
    )


def repair_replica(
    source_df: DataFrame,
    replica: KeyedTable,
    keys: Sequence[str],
    stamps: Mapping[str, Column],
) -> DataFrame:
    """Merge only the differences into `replica`, verify the result and return the applied plan.

    `stamps` supplies the replica's extra columns for rewritten rows. Other rows keep their existing
    values, and buckets with no differences are not rewritten.
    """
    keys = list(keys)
    plan_df = stage(plan_repair(source_df, replica.read(), keys))

    def merge(existing_df: DataFrame, changed_keys_df: DataFrame) -> DataFrame:
        corrected_df = source_df.join(changed_keys_df, keys, "left_semi").withColumns(
            dict(stamps)
        )
        return existing_df.join(changed_keys_df, keys, "left_anti").unionByName(
            corrected_df
        )

    replica.upsert(plan_df.select(*keys), merge)
    if not compare_partitions(source_df, replica.read()).first().contents_match:
        raise RepairError(f"{replica.path} still differs from its source.")
    return plan_df


def _signed_union(source_df: DataFrame, replica_df: DataFrame) -> DataFrame:
    """Union both tables, setting `_sign` to 1 for source rows and -1 for replica rows."""
    return source_df.withColumn("_sign", F.lit(1)).unionByName(
        replica_df.select(*source_df.columns).withColumn("_sign", F.lit(-1))
    )
