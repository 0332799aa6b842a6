"""Clique detection in dense vector clusters, inferring edges from the triangle inequality."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.llm.support.scratch import StageFn
from dataproof.operators.similarity.encoders import l2_normalize
from dataproof.operators.skew import skew_safe_join

_CELL_KEYS = ["space", "cell"]
_ROUNDING_MARGIN = 1e-9


def find_cliques(
    nodes: DataFrame, max_cell_size: int, threshold: float, stage: StageFn
) -> DataFrame:
    """Return `(node, clique, links)` for nodes close to the centroid of a dense cell.

    `nodes` has the columns `node`, `space`, `copies`, `vector` and `cells` (primary cell first). A
    cell is dense if it is the primary cell of more than `max_cell_size` nodes.

    Vectors within an angle of `acos(threshold) / 2` from the same centroid are all pairwise
    similar. `clique` is their lowest node id, and `links` is the sum of `copies` over the other
    members. A cluster that spans a cell boundary is assigned to the centroid of its largest cell.
    """
    assignments = nodes.select("space", F.col("cells")[0].alias("cell"), "vector")
    dense_cells = stage(
        assignments.groupBy(*_CELL_KEYS).count().filter(F.col("count") > max_cell_size)
    )
    if dense_cells.isEmpty():
        return nodes.selectExpr("node", "node as clique", "copies as links").limit(0)

    unit_vector = l2_normalize(F.col("vector"))
    sum_vector = F.sort_array(F.collect_list(F.struct("axis", "total")))["total"]
    centroids = (
        assignments.join(dense_cells, _CELL_KEYS)
        .select(*_CELL_KEYS, "count", F.posexplode(unit_vector).alias("axis", "value"))
        .groupBy(*_CELL_KEYS, "count", "axis")
        .agg(F.sum("value").alias("total"))
        .groupBy(*_CELL_KEYS, "count")
        .agg(l2_normalize(sum_vector).alias("centre"))
    )
    cosine = F.aggregate(
        F.zip_with(unit_vector, "centre", lambda a, b: a * b), F.lit(0.0), F.try_add
    )
    members = stage(
        nodes.select("node", "space", F.explode("cells").alias("cell"))
        .join(stage(centroids), _CELL_KEYS)
        .join(nodes.select("node", "copies", "vector"), "node")
        .filter(cosine >= math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN)
        .groupBy("node", "copies")
        .agg(F.max(F.struct("count", *_CELL_KEYS)).alias("crowd"))
    )
    clique_totals = members.groupBy("crowd").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("total")
    )
    return skew_safe_join(members, clique_totals, "crowd").selectExpr(
        "node", "clique", "total - copies as links"
    )
