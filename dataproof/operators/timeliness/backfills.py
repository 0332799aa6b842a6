"""Partition-level freshness checks that find the daily partitions to backfill."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.functions.time import utc_date
from dataproof.operators.skew import skew_safe_join
from dataproof.operators.timeliness.events import updates_until


def partitions_to_recompute(
    assets: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the partitions of daily assets that are missing or outdated relative to a parent.

    Each row has `built_at`, the latest `parent_built_at` and a `reason` ('missing' or 'outdated').
    Dates before an asset's creation are excluded. The event log is aggregated to one row per asset
    and date before any join.
    """
    builds = (
        updates_until(events, as_of)
        .filter(F.col("partition_date").isNotNull())
        .groupBy("asset_key", "partition_date")
        .agg(F.max("event_time").alias("built_at"))
    )
    dependencies = (
        assets.filter(F.col("delivery_period") == "day")
        .select(
            "asset_key",
            "created_at",
            F.explode(F.array_distinct("parents")).alias("parent"),
        )
        .filter("parent != asset_key")
    )
    expected_partitions = (
        skew_safe_join(
            dependencies,
            builds.withColumnRenamed("asset_key", "parent"),
            "parent",
            "inner",
        )
        .filter(F.col("partition_date") >= utc_date("created_at"))
        .groupBy("asset_key", "partition_date")
        .agg(F.max("built_at").alias("parent_built_at"))
    )
    built_at = F.col("built_at")
    reason = F.when(built_at.isNull(), "missing").when(
        built_at < F.col("parent_built_at"), "outdated"
    )
    return (
        expected_partitions.join(builds, ["asset_key", "partition_date"], "left")
        .select(
            "asset_key",
            "partition_date",
            built_at,
            "parent_built_at",
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )
