"""Breadth-first search in a directed graph given as edges `(parent, child)`.

Depth is unlimited and cycles are allowed. Each level materializes only its newly discovered rows,
so query plans stay short and losing an executor recomputes at most one level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.operators.skew import skew_safe_join, top_per_group
from dataproof.sources.workspace import AppendOnlyStagingTable, stage

# Node sets are stored in blocks. Each block is a bitmask with one 64-bit word per column.
_MASK_COLUMNS = [f"word_{index}" for index in range(8)]
_NODES_PER_BLOCK = 64 * len(_MASK_COLUMNS)


def count_reachable_by_hops(edges: DataFrame) -> DataFrame:
    """Count the other nodes reachable from each node, by distance.

    Returns partial counts `(node, hops, reached)`. Sum `reached` by node and hops for the totals.

    Uses multi-source BFS on bitmasks (Then et al., 2014): a node's frontier at n hops is the union
    of its children's frontiers at n - 1, minus the nodes it has already visited. Siblings get
    adjacent ids, so one row represents up to 512 node pairs.
    """
    node_ids = (
        edges.groupBy("child")
        .agg(F.min("parent").alias("parent"))
        .orderBy("parent", "child")
    )
    node_ids = stage(
        node_ids.select("child", F.monotonically_increasing_id().alias("number"))
    )
    block = F.expr(f"number div {_NODES_PER_BLOCK}").alias("block")
    reachable = AppendOnlyStagingTable(
        node_ids.select(
            F.col("child").alias("node"),
            block,
            *_initial_bitmasks(),
            F.lit(0).alias("hops"),
        )
    )
    keys = ["node", "block"]
    hops = 0
    bit_count = sum(F.bit_count(word) for word in _MASK_COLUMNS)
    is_candidate = F.col("hops").isNull()
    new_bits = [
        _bit_or_where(word, is_candidate)
        .bitwiseAND(F.bitwise_not(_bit_or_where(word, ~is_candidate)))
        .alias(word)
        for word in _MASK_COLUMNS
    ]
    while not reachable.latest.isEmpty():
        hops += 1
        candidates = edges.join(
            reachable.latest, F.col("child") == F.col("node")
        ).select(F.col("parent").alias("node"), "block", *_MASK_COLUMNS)
        visited = reachable.read().join(
            candidates.select(*keys).distinct(), keys, "left_semi"
        )
        level = (
            candidates.unionByName(visited, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*new_bits)
        )
        reachable.add(level.filter(bit_count > 0).withColumn("hops", F.lit(hops)))
    return (
        reachable.read()
        .filter("hops > 0")
        .select("node", "hops", bit_count.alias("reached"))
    )


def shortest_paths_from(
    sources: DataFrame, edges: DataFrame, nearest: int | None = None
) -> DataFrame:
    """Return the shortest distances `(source, node, hops)` from each `node` in `sources`.

    A source reaches itself in 0 hops. If `nearest` is set, each node keeps and propagates only that
    many sources, ranked by distance and then by source id. This pruning is exact: a source that is
    outranked at a node is outranked by the same sources on every path through that node.
    """
    paths = AppendOnlyStagingTable(
        sources.select("node", "node", F.lit(0)).toDF("source", "node", "hops")
    )
    hops = 0
    while not paths.latest.isEmpty():
        hops += 1
        candidates = paths.latest.join(edges, F.col("node") == F.col("parent")).select(
            "source", F.col("child").alias("node"), F.lit(hops).alias("hops")
        )
        visited = skew_safe_join(
            paths.read(), candidates.select("node").distinct(), "node", "left_semi"
        )
        level = (
            candidates.unionByName(visited)
            .groupBy("source", "node")
            .agg(F.min("hops").alias("hops"))
        )
        if nearest:
            level = top_per_group(level, ["node"], ["hops", "source"], nearest).drop(
                "place"
            )
        paths.add(level.filter(F.col("hops") == hops))
    return paths.read()


def _initial_bitmasks() -> list[Column]:
    word_index = F.expr(f"number % {_NODES_PER_BLOCK} div 64")
    bit = F.expr("shiftleft(1L, int(number % 64))")
    return [
        F.when(word_index == i, bit).otherwise(0).alias(word)
        for i, word in enumerate(_MASK_COLUMNS)
    ]


def _bit_or_where(mask_column: str, condition: Column) -> Column:
    return F.bit_or(F.when(condition, F.col(mask_column)).otherwise(0))
