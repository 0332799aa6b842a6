"""Nearest-neighbour search within bursts of near-duplicates, avoiding all-pairs comparison.

A burst typically consists of a few variants of one text, plus rare terms such as ids and
timestamps. If two members share no rare term, their similarity comes only from their variants.
Each variant is therefore covered by a few representatives, and its other members are compared
only with those that share a rare term. This does not reduce recall.

Bursts with dense vectors or very many variants still have too many representatives. These are
partitioned into a forest of search trees (Muja and Lowe, 2014) by how members differ from the
centroid. Any tree can separate a close pair, so a member's own leaves give only a lower bound on
its neighbours' similarity. It then probes every other leaf that the triangle inequality cannot
prune. This also preserves recall, but an unstructured burst degrades to all-pairs comparison.
"""

from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.operators.similarity.index import VectorIndex, hash_postings
from dataproof.operators.similarity.kernels import mix64
from dataproof.operators.similarity.tiles import (
    TILE_SIZE,
    Tile,
    compare_probes_to_targets,
)
from dataproof.operators.skew import (
    skew_safe_join,
    running_top_k_candidates,
    top_per_group,
)
from dataproof.sources.workspace import checkpoint, stage

# Approximate first-pass targets per member, in one bucket or across its leaves in all trees.
TARGETS_PER_MEMBER = 8_192
_NUM_TREES = 8
_MAX_BRANCHES = 32
_NUM_SHARDS = 256
_NEAR_DUPLICATE_TABLES = 8
_NEAR_DUPLICATE_EXTRA_HASHES = 5
_SAMPLES_PER_BUCKET = 16
# In radians. The arc cosine magnifies the rounding errors of cosines near 1.
_ANGLE_TOLERANCE = 1e-5


def mark_hot_buckets(index: VectorIndex, size: int, threshold: float) -> VectorIndex:
    """Flag near-duplicates in buckets above `size`, excluding members that only share a common term.

    In buckets with many near-duplicates, `crowded` flags them and `crowd` holds their count.
    `largest_bucket` becomes the size of the largest such bucket. The flags affect only the
    search strategy used for a pair.
    """
    members = index.members.withColumns({"crowded": F.lit(False), "crowd": F.lit(0)})
    max_hot_size = None
    if index.largest_bucket > size:
        near_duplicates = stage(
            _find_near_duplicates(index, size // _NEAR_DUPLICATE_TABLES, threshold)
        )
        hot_buckets = stage(
            index.members.filter(F.col("size") > size)
            .join(near_duplicates, "id")
            .groupBy("bucket", "size")
            .agg(F.count("*").alias("crowd"))
            .filter(F.col("crowd") > size // 2)
        )
        if max_hot_size := hot_buckets.agg(F.max("size")).first()[0]:
            flagged = index.members.join(
                near_duplicates.withColumn("crowded", F.lit(True)), "id", "left"
            )
            with_counts = skew_safe_join(
                flagged, hot_buckets.drop("size"), "bucket"
            ).fillna(0, "crowd")
            members = stage(
                with_counts.withColumn(
                    "crowded", F.expr("crowded is true and crowd > 0")
                )
            )
    return replace(index, members=members, largest_bucket=max_hot_size or 0)


def _find_near_duplicates(index: VectorIndex, size: int, threshold: float) -> DataFrame:
    """Rehash with longer keys and return ids in buckets above `size` that match a sampled member."""
    postings = hash_postings(
        index.vectors,
        index.key_length + _NEAR_DUPLICATE_EXTRA_HASHES,
        _NEAR_DUPLICATE_TABLES,
    )
    large_buckets = postings.groupBy("bucket").count().filter(F.col("count") > size)
    is_sampled = (
        F.pmod(F.xxhash64("bucket", "id"), F.col("count")) < _SAMPLES_PER_BUCKET
    )
    members = skew_safe_join(postings, large_buckets, "bucket", "inner")
    matches = compare_probes_to_targets(
        index.vectors, members, F.lit(True), is_sampled, threshold, _select_any_match
    )
    return matches.select("id").distinct()


def burst_roles(
    burst_members: DataFrame, vectors: DataFrame, count: int, earlier_only: bool = False
) -> DataFrame:
    """Build the `(bucket, id, target)` rows used to find each member's `count` nearest neighbours.

    With `earlier_only`, neighbours are the nearest among the members preceding any given id. For
    buckets that were split, `route_to_leaves` must complete the search, so the leaves of the first
    tree record their `root` bucket and `pivot`.
    """
    members = checkpoint(merge_buckets_across_tables(burst_members))
    if "terms" in vectors.schema["vector"].dataType.names:
        roles = _select_variant_representatives(members, vectors, count, earlier_only)
    else:
        roles = members.withColumn("target", F.lit(True))
    return _split_into_leaves(roles, vectors, count, earlier_only)


def route_to_leaves(
    leaves: DataFrame, vectors: DataFrame, lower_bounds: DataFrame
) -> DataFrame:
    """Build `(bucket, id, target)` rows that route members to the other `leaves` of their `root`.

    A leaf is pruned only if none of its targets can reach the member's cosine lower bound, `floor`.
    The angle to any target is at least the angle to the pivot minus the leaf's radius.
    """
    pivots = leaves.select(
        "root", F.col("pivot").alias("id"), F.lit(True).alias("is_pivot")
    )
    members = skew_safe_join(
        leaves.select("root", "id"), pivots.distinct(), ["root", "id"]
    )
    members = members.withColumnRenamed("root", "bucket")
    is_pivot = F.col("is_pivot").isNotNull()
    angles = checkpoint(
        compare_probes_to_targets(
            vectors, members, F.lit(True), is_pivot, -1, _select_all_pairs
        )
        .groupBy("id", F.col("other").alias("pivot"))
        .agg(F.acos(F.greatest(F.max("similarity"), F.lit(-1.0))).alias("angle"))
    )
    targets = leaves.filter("target")
    radii = (
        targets.join(angles, ["id", "pivot"])
        .groupBy("root", "bucket", "pivot")
        .agg(F.max("angle").alias("radius"))
    )
    assigned_leaves = leaves.select("root", "id", F.col("bucket").alias("home")).join(
        lower_bounds, "id"
    )
    within_bound = (
        F.col("angle") - F.col("radius") <= F.acos("floor") + _ANGLE_TOLERANCE
    )
    return (
        skew_safe_join(angles, radii, "pivot", "inner")
        .join(assigned_leaves, ["root", "id"])
        .filter(within_bound & (F.col("bucket") != F.col("home")))
        .select("bucket", "id", F.lit(False).alias("target"))
        .union(targets.select("bucket", "id", "target"))
    )


def _select_representatives(
    members: DataFrame, keys: list[str], count: int, earlier_only: bool
) -> DataFrame:
    """Return each group's top-k by `merit` (running top-k if `earlier_only`), with `is_delegate` set."""
    if earlier_only:
        top_members = running_top_k_candidates(
            members, keys, "id", "merit", count, _NUM_SHARDS
        )
    else:
        top_members = top_per_group(members, keys, [F.desc("merit"), "id"], count)
    return top_members.select("bucket", "id", F.lit(True).alias("is_delegate"))


def _select_variant_representatives(
    members: DataFrame, vectors: DataFrame, count: int, earlier_only: bool
) -> DataFrame:
    """Assign search roles, representing each variant by its members with the least rare-term
    weight. No other member can score higher against any vector on the variant's terms alone.
    """
    entries = F.inline(F.arrays_zip("vector.terms", "vector.weights")).alias(
        "term", "weight"
    )
    term_weights = members.join(vectors, "id").select("bucket", "id", entries)
    doc_freqs = term_weights.groupBy("bucket", "term").agg(
        F.count("*").alias("holders")
    )
    term_weights = checkpoint(
        skew_safe_join(term_weights, doc_freqs, ["bucket", "term"])
    )
    is_common = F.col("holders") > TILE_SIZE

    representatives = _select_representatives(
        _compute_variants(term_weights, is_common),
        ["bucket", "variant"],
        count,
        earlier_only,
    )
    is_representative = F.col("is_delegate").isNotNull()
    by_variant = skew_safe_join(members, representatives, ["bucket", "id"]).select(
        "bucket", "id", is_representative.alias("target")
    )
    shared_rare_terms = term_weights.filter(~is_common & (F.col("holders") > 1))
    by_rare_term = skew_safe_join(
        shared_rare_terms, representatives, ["bucket", "id"]
    ).select(
        F.xxhash64("bucket", "term").alias("bucket"),
        "id",
        (~is_representative).alias("target"),
    )
    return by_variant.unionByName(by_rare_term)


def _split_into_leaves(
    roles: DataFrame, vectors: DataFrame, count: int, earlier_only: bool
) -> DataFrame:
    """Split buckets with too many targets, level by level, around pivots sampled from the targets.

    Targets nearest a bucket's centroid are close to all members and remain its representatives.
    """
    final_roles = []
    max_targets = TARGETS_PER_MEMBER
    num_trees = _NUM_TREES
    leaf_size = 2 * TARGETS_PER_MEMBER // _NUM_TREES
    null_tree_columns = {name: F.lit(None).cast("long") for name in ("root", "pivot")}
    roles = roles.withColumns(null_tree_columns)
    root = F.when(F.col("tree") == 0, F.col("bucket"))
    while True:
        target_counts = roles.groupBy("bucket").agg(
            F.count_if("target").alias("targets")
        )
        with_counts = checkpoint(skew_safe_join(roles, target_counts, "bucket"))
        final_roles.append(
            with_counts.filter(F.col("targets") <= max_targets).drop("targets")
        )
        if (oversized := with_counts.filter(F.col("targets") > max_targets)).isEmpty():
            return reduce(DataFrame.unionByName, final_roles)
        oversized = oversized.withColumn("tree", F.explode(F.lit([*range(num_trees)])))
        oversized = oversized.withColumn("root", root).withColumn(
            "bucket", F.xxhash64("bucket", "tree")
        )
        sample_order = [F.xxhash64("bucket", "id")]
        pivots = top_per_group(
            oversized.filter("target"), ["bucket"], sample_order, _MAX_BRANCHES
        )
        pivots = pivots.filter(
            F.col("place") <= F.ceil(2 * F.col("targets") / leaf_size)
        )
        with_pivot_rank = skew_safe_join(
            oversized, pivots.select("bucket", "id", "place"), ["bucket", "id"]
        )
        nearest_pivots = compare_probes_to_targets(
            vectors,
            with_pivot_rank,
            F.lit(True),
            F.col("place").isNotNull(),
            -1,
            _select_pivot,
        )
        assignments = checkpoint(
            nearest_pivots.toDF("id", "pivot", "merit")
            .join(pivots.select("bucket", F.col("id").alias("pivot")), "pivot")
            .join(oversized.drop("pivot"), ["bucket", "id"])
            .dropDuplicates(["bucket", "id"])
        )
        representatives = _select_representatives(
            assignments.filter("target"), ["bucket"], count, earlier_only
        )
        flagged = skew_safe_join(assignments, representatives, ["bucket", "id"])
        is_representative = F.col("is_delegate").isNotNull().alias("target")
        final_roles.append(
            flagged.select("bucket", "id", is_representative).withColumns(
                null_tree_columns
            )
        )
        child_bucket = F.xxhash64("bucket", "pivot").alias("bucket")
        roles = assignments.select(child_bucket, "id", "target", "root", "pivot")
        max_targets = leaf_size
        num_trees = 1
        root = F.col("root")


def _select_all_pairs(tile: Tile) -> pa.Table:
    return tile.links(*np.indices(tile.cosines.shape).reshape(2, -1))


def _select_any_match(tile: Tile) -> pa.Table:
    rows = np.flatnonzero(tile.matches.any(axis=1))
    return tile.links(rows, tile.matches[rows].argmax(axis=1))


def _select_pivot(tile: Tile) -> pa.Table:
    """Return each probe's best pivot by cosine z-score, and its mean cosine over all pivots.

    A small jitter evenly distributes probes that have no clear best pivot.
    """
    z_scores = (tile.cosines - tile.cosines.mean(0)) / (tile.cosines.std(0) + 1e-9)
    jitter = mix64(
        mix64(tile.probes.view(np.uint64))[:, None] + tile.targets.view(np.uint64)
    )
    pivots = tile.targets[(z_scores + jitter / 2.0**66).argmax(1)]
    return pa.table(
        {"id": tile.probes, "other": pivots, "similarity": tile.cosines.mean(1)}
    )


def merge_buckets_across_tables(burst_members: DataFrame) -> DataFrame:
    """Merge buckets that have the same minimum member hash. This can only add candidate pairs.

    A burst fills one bucket in every hash table of the index, each with nearly the same members.
    """
    labels = burst_members.groupBy("bucket").agg(F.min(F.xxhash64("id")).alias("label"))
    return (
        skew_safe_join(burst_members, labels, "bucket")
        .select(F.col("label").alias("bucket"), "id")
        .distinct()
    )


def _compute_variants(term_weights: DataFrame, is_common: Column) -> DataFrame:
    """Return the L2 norm (`merit`) and direction hash (`variant`) of each member's common terms."""
    subvectors = term_weights.groupBy("bucket", "id").agg(
        F.sort_array(
            F.collect_list(F.when(is_common, F.struct("term", "weight")))
        ).alias("part"),
        F.sqrt(F.sum(F.when(is_common, F.col("weight") ** 2))).alias("length"),
    )
    direction = F.transform(
        "part.weight", lambda weight: (weight / F.col("length")).cast("float")
    )
    variant = F.xxhash64("part.term", direction).alias("variant")
    return subvectors.select(
        "bucket", "id", F.zeroifnull("length").alias("merit"), variant
    )
