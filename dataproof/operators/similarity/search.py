"""Duplicate detection, clustering and nearest-neighbour search by cosine similarity of `embedding`.

All reported similarities are exact. The only approximation is that a matching pair may share no
index bucket, which happens with probability `miss_rate` for a pair exactly at the threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.operators.graphs.components import connected_components
from dataproof.operators.similarity.bursts import (
    burst_roles,
    route_to_leaves,
    mark_hot_buckets,
)
from dataproof.operators.similarity.index import VectorIndex, build_index
from dataproof.operators.similarity.tiles import (
    Tile,
    compare_all_pairs,
    compare_probes_to_targets,
)
from dataproof.operators.skew import (
    skew_safe_join,
    running_top_k_candidates,
    top_per_group,
)
from dataproof.sources.workspace import checkpoint, stage

# Buckets above this size are checked for bursts of near-duplicates. Each search has its own
# strategy for pruning the comparisons in a hot bucket that cannot affect the result.
CROWDED = 8_192
_INITIAL_TARGETS = 64
_RANGE_GROWTH_FACTOR = 16
_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1


def find_earliest_duplicates(
    records: DataFrame,
    id_column: str,
    threshold: float,
    scope: str | None = None,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Add `duplicate_of` (lowest matching earlier id) and its `similarity`, or nulls if none."""
    index = build_index(records, id_column, threshold, miss_rate, scope)
    earliest = _earliest_matches(index, threshold).withColumnRenamed("id", "original")
    links = (
        skew_safe_join(index.copies, earliest, "original")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("other", "original").alias("duplicate_of"),
            F.coalesce("similarity", F.lit(1.0)).alias("similarity"),
        )
        .filter(F.col("duplicate_of") < F.col(id_column))
    )
    return records.join(links, id_column, "left")


def find_duplicate_groups(
    records: DataFrame,
    id_column: str,
    threshold: float,
    scope: str | None = None,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Cluster matches transitively and return `group_id` (min id) and `group_size` per record."""
    index = build_index(records, id_column, threshold, miss_rate, scope)
    components = _match_components(index, threshold).withColumnRenamed("id", "original")
    labelled = checkpoint(
        skew_safe_join(index.copies, components, "original").select(
            F.col("id").alias(id_column),
            F.coalesce("component", "original").alias("component"),
        )
    )
    groups = labelled.groupBy("component").agg(
        F.min(id_column).alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_safe_join(labelled, groups, "component").drop("component")


def nearest_neighbours(
    index: VectorIndex, count: int, threshold: float, earlier_only: bool = False
) -> DataFrame:
    """Return up to `count` nearest `other` records per `id`, with `similarity` and rank (`place`).

    Exact duplicates share their neighbours, so one list is built per original and joined to all
    its copies. The list has `count + 1` entries because it may contain the copy itself. With
    `earlier_only`, neighbours must have a lower id, and each group of exact duplicates is
    represented by its first record.
    """
    if earlier_only:
        predecessors = skyband_predecessors(index, count, threshold)
        return top_per_group(
            predecessors, ["id"], [F.desc("similarity"), "other"], count
        )
    matches = _nearest_matches(index, count, threshold, earlier_only=False)
    first_copies = top_per_group(index.copies, ["original"], ["id"], count + 1).select(
        F.col("original").alias("other"), F.col("id").alias("copy")
    )
    candidates = skew_safe_join(matches, first_copies, "other", "inner")
    entry = F.struct("place", F.col("copy").alias("other"), "similarity")
    neighbour_lists = (
        top_per_group(candidates, ["id"], [F.desc("similarity"), "copy"], count + 1)
        .groupBy(F.col("id").alias("original"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    neighbours = F.slice(
        F.filter("entries", lambda x: x["other"] != F.col("id")), 1, count
    )
    return (
        skew_safe_join(index.copies, neighbour_lists, "original")
        .select("id", F.posexplode(neighbours).alias("position", "entry"))
        .select(
            "id",
            "entry.other",
            "entry.similarity",
            (F.col("position") + 1).alias("place"),
        )
    )


def skyband_predecessors(index: VectorIndex, count: int, threshold: float) -> DataFrame:
    """Return the k-skyband of earlier matches per `id`, as `other` and `similarity`.

    A match is dropped if at least `count` older matches are equally or more similar. The result
    contains the top `count` for any weighting of age against similarity. Each group of exact
    duplicates is represented by its first record.
    """
    matches = _nearest_matches(index, count, threshold, earlier_only=True)
    candidate_lists = (
        running_top_k_candidates(matches, ["id"], "other", "similarity", count)
        .groupBy(F.col("id").alias("original"))
        .agg(
            F.sort_array(F.collect_list(F.struct("other", "similarity"))).alias(
                "entries"
            )
        )
    )

    def is_in_skyband(entry: Column, position: Column) -> Column:
        older_scores = F.slice("entries", 1, position)["similarity"]
        return (
            F.size(F.filter(older_scores, lambda score: score >= entry["similarity"]))
            < count
        )

    skyband = candidate_lists.withColumn("entries", F.filter("entries", is_in_skyband))
    links = skew_safe_join(index.copies, skyband, "original").select(
        "id", F.inline("entries")
    )
    return links.filter("other < id")


def _earliest_matches(index: VectorIndex, threshold: float) -> DataFrame:
    """Return the lowest earlier match (`other`, `similarity`) of each original `id` that has one.

    Hot buckets are searched oldest first, in geometrically growing id ranges. A member is no
    longer probed once it has a match below the current range, so a burst of near-duplicates is
    resolved by the range that contains its first record.
    """

    def keep_earliest(links: DataFrame) -> DataFrame:
        return links.groupBy("id").agg(
            F.min("other").alias("other"),
            F.min_by("similarity", "other").alias("similarity"),
        )

    index = mark_hot_buckets(index, CROWDED, threshold)
    links = compare_all_pairs(index, threshold, _select_earliest)
    if index.largest_bucket <= CROWDED:
        return keep_earliest(links)

    hot_members = index.members.filter(_is_crowded())
    bounds = _range_boundaries(index.largest_bucket)
    ranges = hot_members.groupBy("bucket").agg(F.array(*bounds).alias("limits"))
    hot_members = stage(skew_safe_join(hot_members, ranges, "bucket"))
    for step in range(len(bounds) - 1):
        earliest = stage(keep_earliest(links))
        low = F.col("limits")[step]
        high = F.col("limits")[step + 1]
        candidates = hot_members.filter(low < high).join(earliest, "id", "left")
        is_probe = F.coalesce("other", "id") > low
        is_target = (F.col("id") >= low) & (F.col("id") < high)
        links = earliest.unionByName(
            compare_probes_to_targets(
                index.vectors,
                candidates,
                is_probe,
                is_target,
                threshold,
                _select_earliest,
            )
        )
    return keep_earliest(links)


def _range_boundaries(largest_bucket: int) -> list[Column]:
    """Return aggregate expressions for the ascending boundaries of a bucket's id ranges.

    The minimum id of a 1-in-n sample has about n members before it, which avoids sorting buckets.
    """
    bounds = [F.lit(_LOWEST_ID)]
    approx_rank = _INITIAL_TARGETS
    while approx_rank < largest_bucket:
        bounds.append(
            F.min(
                F.when(_sample_one_in(F.lit(approx_rank)), F.col("id")).otherwise(
                    _HIGHEST_ID
                )
            )
        )
        approx_rank *= _RANGE_GROWTH_FACTOR
    return [*bounds, F.lit(_HIGHEST_ID)]


def _match_components(index: VectorIndex, threshold: float) -> DataFrame:
    """Return the connected components of the matches between originals.

    Members of a hot bucket are first compared with a small sample of it, which is enough to
    connect a burst. Members outside the bucket's largest component are then compared with all
    members, so only pairs that are already connected are skipped.
    """
    vectors, match_all = index.vectors, F.lit(True)
    index = mark_hot_buckets(index, CROWDED, threshold)
    links = compare_all_pairs(index, threshold, _select_spanning_links)
    if index.largest_bucket <= CROWDED:
        return connected_components(links)

    hot_members = index.members.filter(_is_crowded())
    is_sampled = _sample_one_in(F.ceil(F.col("size") / _INITIAL_TARGETS))
    sample_links = compare_probes_to_targets(
        vectors, hot_members, match_all, is_sampled, threshold, _select_spanning_links
    )
    components = stage(connected_components(links.unionByName(sample_links)))
    hot_members = hot_members.join(components, "id", "left")
    hot_members = hot_members.withColumn("component", F.coalesce("component", "id"))
    largest_components = (
        hot_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    is_outside_largest = F.col("component") != F.col("largest")
    remaining_links = compare_probes_to_targets(
        vectors,
        skew_safe_join(hot_members, largest_components, "bucket"),
        is_outside_largest,
        match_all,
        threshold,
        _select_spanning_links,
    )
    return connected_components(
        components.toDF("id", "other").union(remaining_links.select("id", "other"))
    )


def _nearest_matches(
    index: VectorIndex, count: int, threshold: float, earlier_only: bool
) -> DataFrame:
    """Return distinct links from each original to itself and at least its `count` nearest matches.

    With `earlier_only`, the links include the nearest matches preceding each of its copies.
    """
    selector = partial(
        _select_running_top_k if earlier_only else _select_nearest, count=count
    )
    index = mark_hot_buckets(index, CROWDED, threshold)
    links = compare_all_pairs(index, threshold, selector)
    vectors = index.vectors
    is_target = F.col("target")
    if index.largest_bucket > CROWDED:
        roles = burst_roles(
            index.members.filter(_is_crowded()), vectors, count + 1, earlier_only
        )
        new_links = compare_probes_to_targets(
            vectors, roles, F.lit(True), is_target, threshold, selector
        )
        links = links.unionByName(new_links)
        if not (leaves := roles.dropna(subset="root")).isEmpty():
            links = checkpoint(_deduplicate_links(links))
            # With `earlier_only`, an old record can qualify however low its similarity, so
            # existing links must not raise the lower bound.
            lower_bounds = _similarity_lower_bounds(
                vectors, links.limit(0) if earlier_only else links, count, threshold
            )
            routed_members = route_to_leaves(leaves, vectors, lower_bounds)
            new_links = compare_probes_to_targets(
                vectors, routed_members, ~is_target, is_target, threshold, selector
            )
            links = links.unionByName(new_links)
    self_links = vectors.select(
        "id", F.col("id").alias("other"), F.lit(1.0).alias("similarity")
    )
    return _deduplicate_links(links.unionByName(self_links))


def _deduplicate_links(links: DataFrame) -> DataFrame:
    return links.groupBy("id", "other").agg(F.max("similarity").alias("similarity"))


def _similarity_lower_bounds(
    vectors: DataFrame, links: DataFrame, count: int, threshold: float
) -> DataFrame:
    """Return the minimum similarity (`floor`) needed to enter the top `count` `links` per `id`."""
    top_links = top_per_group(links, ["id"], [F.desc("similarity")], count)
    lower_bound = F.coalesce("similarity", F.lit(max(threshold, -1.0))).alias("floor")
    return vectors.join(top_links.filter(F.col("place") == count), "id", "left").select(
        "id", lower_bound
    )


def _is_crowded() -> Column:
    return F.col("crowded")


def _sample_one_in(count: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "id"), count) == 0


def _select_earliest(tile: Tile) -> pa.Table:
    earlier_matches = tile.matches & (tile.targets < tile.probes[:, None])
    rows = np.flatnonzero(earlier_matches.any(axis=1))
    return tile.links(rows, earlier_matches[rows].argmax(axis=1))


def _select_nearest(tile: Tile, count: int) -> pa.Table:
    count = min(count, len(tile.targets))
    distances = np.where(tile.matches, -tile.cosines, np.inf)
    top_columns = np.argpartition(distances, count - 1, axis=1)[:, :count]
    rows, ranks = np.nonzero(np.take_along_axis(tile.matches, top_columns, axis=1))
    return tile.links(rows, top_columns[rows, ranks])


def _select_running_top_k(tile: Tile, count: int) -> pa.Table:
    """Select each probe's `running_top_k_candidates` among the targets preceding its last copy."""
    eligible = tile.matches & (tile.targets < tile.lasts[:, None])
    remaining = np.where(eligible, tile.cosines, -2.0)
    for _ in range(count):
        remaining[
            np.diff(np.maximum.accumulate(remaining, axis=1), axis=1, prepend=-2.0) > 0
        ] = -2.0
    return tile.links(*np.nonzero(eligible & (remaining == -2.0)))


def _select_spanning_links(tile: Tile) -> pa.Table:
    """Link each member to the lowest id in its connected component within the tile (union-find)."""
    ids = np.union1d(tile.probes, tile.targets)
    rows, columns = np.nonzero(tile.matches)
    left = np.searchsorted(ids, tile.probes)[rows]
    right = np.searchsorted(ids, tile.targets)[columns]
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_child = ids[root] != ids
    null_scores = pa.nulls(is_child.sum(), pa.float64())
    return pa.table(
        {"id": ids[is_child], "other": ids[root][is_child], "similarity": null_scores}
    )
