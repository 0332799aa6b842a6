"""Trace how defects and delays propagate to downstream assets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.operators.graphs.cycles import topological_layers, find_cycle_nodes
from dataproof.operators.graphs.paths import (
    shortest_paths_from,
    count_reachable_by_hops,
)
from dataproof.sources.workspace import stage


def build_lineage_edges(assets: DataFrame) -> DataFrame:
    """Return the distinct `(parent, child)` edges between `assets`, excluding self-loops.

    The edges are staged because every traversal step joins them, and Spark uses their stored size
    to decide whether to broadcast them.
    """
    declared_edges = assets.select(
        F.explode(F.array_distinct("parents")).alias("parent"),
        F.col("asset_key").alias("child"),
    )
    known_keys = assets.select(F.col("asset_key").alias("parent"))
    return stage(
        declared_edges.filter("parent != child").join(known_keys, "parent", "left_semi")
    )


def find_invalid_parent_entries(assets: DataFrame) -> DataFrame:
    """Return the `parents` entries that `build_lineage_edges` drops or deduplicates.

    `problem` is the first that applies: 'null', 'self', 'unknown' or 'repeated'.
    """
    parent = F.col("parent")
    entry_counts = (
        assets.select("asset_key", F.explode("parents").alias("parent"))
        .groupBy("asset_key", "parent")
        .agg(F.count("*").alias("entries"))
    )
    known_keys = assets.select(
        F.col("asset_key").alias("parent"), F.lit(True).alias("known")
    )
    problem = (
        F.when(parent.isNull(), "null")
        .when(parent == F.col("asset_key"), "self")
        .when(F.col("known").isNull(), "unknown")
        .when(F.col("entries") > 1, "repeated")
    )
    return (
        entry_counts.join(known_keys, "parent", "left")
        .select("asset_key", parent, "entries", problem.alias("problem"))
        .dropna(subset="problem")
    )


def compute_downstream_impact(assets: DataFrame) -> DataFrame:
    """Count each asset's `children` and `descendants`, and the `max_hops` to any descendant."""
    impact = (
        count_reachable_by_hops(build_lineage_edges(assets))
        .groupBy(F.col("node").alias("asset_key"))
        .agg(
            F.sum(F.when(F.col("hops") == 1, F.col("reached"))).alias("children"),
            F.sum("reached").alias("descendants"),
            F.max("hops").alias("max_hops"),
        )
    )
    return assets.select("asset_key").join(impact, "asset_key", "left").fillna(0)


def find_blocked_downstream(assets: DataFrame, blockers: DataFrame) -> DataFrame:
    """Return each asset downstream of `blockers`, with its nearest blocker and distance in `hops`.

    An asset cannot block itself, so its two nearest blockers are tracked in case one is the asset
    itself. The cost therefore scales with the lineage graph, not the number of upstream blockers.
    """
    sources = blockers.select(F.col("asset_key").alias("node")).distinct()
    nearest = F.min(F.struct("hops", "source"))
    return (
        shortest_paths_from(sources, build_lineage_edges(assets), nearest=2)
        .filter("hops > 0")
        .groupBy(F.col("node").alias("asset_key"))
        .agg(nearest["source"].alias("blocked_by"), nearest["hops"].alias("hops"))
    )


def find_root_causes(affected: DataFrame) -> DataFrame:
    """Map each `affected` asset to every `root_key` that reaches it through affected assets only.

    A root is an affected asset with no affected parent. It is its own root cause, at 0 `hops`.
    """
    affected = stage(affected.select("asset_key", "parents"))
    edges = build_lineage_edges(affected)
    roots = affected.select(F.col("asset_key").alias("node")).join(
        edges, F.col("node") == F.col("child"), "left_anti"
    )
    return shortest_paths_from(roots, edges).select(
        F.col("node").alias("asset_key"), F.col("source").alias("root_key"), "hops"
    )


def build_stages(assets: DataFrame) -> DataFrame:
    """Assign each asset with `status` 'ok' a build `stage` later than those of all its parents.

    Assets that are 'on_cycle' or 'after_cycle' have no topological order, so their stage is null.
    """
    edges = build_lineage_edges(assets)
    layers = topological_layers(edges)
    cycle_nodes = find_cycle_nodes(edges, layers.endless)
    is_unbounded = F.col("endless")
    status = (
        F.when(F.col("on_cycle"), "on_cycle")
        .when(is_unbounded, "after_cycle")
        .otherwise("ok")
    )
    return (
        assets.select(F.col("asset_key").alias("node"))
        .join(layers.depths, "node", "left")
        .join(layers.endless.withColumn("endless", F.lit(True)), "node", "left")
        .join(cycle_nodes.withColumn("on_cycle", F.lit(True)), "node", "left")
        .select(
            F.col("node").alias("asset_key"),
            status.alias("status"),
            F.when(is_unbounded.isNull(), F.coalesce("depth", F.lit(0))).alias("stage"),
        )
    )
