"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.operators.skew import skew_safe_join
from dataproof.sources.workspace import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `id` in `links (id, other)` with its connected `component`.

    Each iteration contracts the graph by mapping every node to the lowest-hash node among itself
    and its neighbours (Lacki, Mirrokni and Wlodarczyk, 2018). Reseeding the hash each time shrinks
    any graph by a constant factor, so even a long chain takes O(log n) iterations. The label is the
    id of an arbitrary member of the component.
    """
    contractions = []
    edges = stage(links.select("id", "other"))
    while not edges.isEmpty():
        mapping = stage(_min_neighbour(edges, seed=len(contractions)))
        contractions.append(mapping)
        mapped_edges = edges.join(mapping.toDF("id", "a"), "id").join(
            mapping.toDF("other", "b"), "other"
        )
        edges = stage(
            mapped_edges.filter("a != b")
            .select(F.least("a", "b").alias("id"), F.greatest("a", "b").alias("other"))
            .distinct()
        )
    labels = contractions.pop() if contractions else edges.toDF("id", "component")
    for mapping in reversed(contractions):
        labels = skew_safe_join(
            mapping, labels.toDF("component", "merged"), "component"
        ).select("id", F.coalesce("merged", "component").alias("component"))
    return labels


def _min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str):
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    return (
        edges.select(
            F.explode(F.array("id", "other")).alias("end"),
            F.least(sort_key("id"), sort_key("other")).alias("lowest"),
        )
        .groupBy(F.col("end").alias("id"))
        .agg(F.min("lowest")["node"].alias("component"))
    )
