"""Topological layers and cycle detection for directed `(parent, child)` edges with no self-loops."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.operators.graphs.paths import shortest_paths_from
from dataproof.sources.workspace import checkpoint, stage


@dataclass(frozen=True)
class TopologicalLayers:
    """`depths` holds the longest path length to each non-root node, excluding `endless` nodes.

    `endless` holds the nodes on or downstream of a cycle, whose depth is unbounded.
    """

    depths: DataFrame
    endless: DataFrame


def topological_layers(edges: DataFrame) -> TopologicalLayers:
    """Compute node depths by iteratively removing layers, starting from the roots.

    The nodes that end a path of n + 1 edges are the children of those that end a path of n edges.
    These sets only shrink, and any nodes left at convergence are on or downstream of a cycle.
    """
    frontiers = [checkpoint(_child_nodes(edges))]
    previous_size, size = None, frontiers[-1].count()
    while size not in (0, previous_size):
        frontiers.append(checkpoint(_child_nodes(_leaving(edges, frontiers[-1]))))
        previous_size, size = size, frontiers[-1].count()
    layers = (
        nodes.withColumn("depth", F.lit(depth))
        for depth, nodes in enumerate(frontiers, 1)
    )
    depths = (
        reduce(DataFrame.unionByName, layers)
        .groupBy("node")
        .agg(F.max("depth").alias("depth"))
        .filter(F.col("depth") < len(frontiers))
    )
    return TopologicalLayers(depths, frontiers[-1])


def find_cycle_nodes(edges: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each `node` on a cycle, given `topological_layers(edges).endless` as `candidates`.

    Uses the colouring algorithm for strongly connected components (Orzan, 2004). After trimming
    nodes that cannot reach a cycle, each node is coloured with the smallest node that reaches it.
    Nodes that can also reach that node form its component, and the rest are recoloured. This keeps
    one row per node, even if most of the graph is a single component.
    """
    cycle_nodes = candidates.limit(0)
    edges = stage(_leaving(edges, candidates))
    while not edges.isEmpty():
        reversed_edges = _reverse_edges(edges)
        trimmed_edges = stage(
            _reverse_edges(
                _leaving(reversed_edges, topological_layers(reversed_edges).endless)
            )
        )
        colours = _propagate_min_colour(trimmed_edges)
        for endpoint in ("parent", "child"):
            trimmed_edges = trimmed_edges.join(
                colours.toDF(endpoint, f"{endpoint}_colour"), endpoint
            )
        same_colour_edges = stage(
            trimmed_edges.filter("parent_colour = child_colour").select(
                "parent", "child"
            )
        )
        members = shortest_paths_from(
            colours.filter("node = colour"), _reverse_edges(same_colour_edges)
        )
        new_cycle_nodes = members.filter("hops > 0").select(
            F.explode(F.array("source", "node"))
        )
        cycle_nodes = cycle_nodes.union(new_cycle_nodes)
        # Within a colour, every edge into the component starts at one of its members.
        edges = stage(
            same_colour_edges.join(
                members, F.col("parent") == F.col("node"), "left_anti"
            )
        )
        if not edges.isEmpty():
            edges = stage(_leaving(edges, topological_layers(edges).endless))
    return cycle_nodes.distinct()


def _propagate_min_colour(edges: DataFrame) -> DataFrame:
    """Assign each `node` a `colour`: the smallest node that can reach it, including itself."""
    nodes = edges.select(F.explode(F.array("parent", "child")).alias("node")).distinct()
    colours = checkpoint(
        nodes.withColumns({"colour": F.col("node"), "changed": F.lit(True)})
    )
    while not (changed := colours.filter("changed")).isEmpty():
        messages = changed.join(edges, F.col("node") == F.col("parent")).select(
            F.col("child").alias("node"), "colour", "changed"
        )
        colours = checkpoint(
            colours.withColumn("changed", F.lit(False))
            .unionByName(messages)
            .groupBy("node")
            .agg(F.min(F.struct("colour", "changed")).alias("best"))
            .select("node", "best.*")
        )
    return colours.drop("changed")


def _child_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("child").alias("node")).distinct()


def _leaving(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return edges.join(nodes.toDF("parent"), "parent")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("child").alias("parent"), F.col("parent").alias("child"))
