"""Jobs that trace failures and delays transitively through the lineage graph."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.operators.graphs import lineage
from dataproof.operators.monitoring.history import check_status
from dataproof.operators.quality.checks import ERROR
from dataproof.operators.timeliness.freshness import last_update_freshness
from dataproof.plans.common import AS_OF
from dataproof.sources.tables import read_table


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and depth of downstream assets affected by a defect in each asset."""
    return lineage.compute_downstream_impact(read_table(spark, data_dir, "assets"))


def blocked_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the assets that must not run because a blocking check is failing upstream."""
    status = check_status(read_table(spark, data_dir, "check_history"))
    blockers = status.filter(~F.col("passed") & (F.col("severity") == ERROR))
    return lineage.find_blocked_downstream(
        read_table(spark, data_dir, "assets"), blockers
    )


def stale_root_causes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Trace each stale asset upstream to the stale assets that are the root cause of its delay."""
    assets = read_table(spark, data_dir, "assets")
    results = last_update_freshness(
        assets, read_table(spark, data_dir, "asset_events"), as_of
    )
    stale_assets = assets.join(
        results.filter(~F.col("passed")), "asset_key", "left_semi"
    )
    return lineage.find_root_causes(stale_assets)


def lineage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort assets into stages and report dependency cycles."""
    return lineage.build_stages(read_table(spark, data_dir, "assets"))


def lineage_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid parent references that other lineage jobs ignore, so they can be fixed."""
    return lineage.find_invalid_parent_entries(read_table(spark, data_dir, "assets"))
