"""An exact self-join of texts on the Jaccard similarity of their word n-grams.

Texts are split on ASCII whitespace, with A to Z lower-cased. Each text becomes a set of hashed
shingles of `words` words; a shorter text is a single shingle. Similar sets must share one of their
rarest shingles, so only those prefixes are joined (prefix filtering). Length, positional and
suffix filters prune the candidates, and each remaining pair is verified once.

Duplicate groups are never expanded into intermediate pairs. Identical sets are deduplicated into
one node. Nodes that share a prefix token are clustered into a *family* around the most typical
one, the *hub*. Prefixes are joined with families, whose members are then compared bucket by bucket.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.values import quoted
from dataproof.llm.prefix_index import PrefixIndex
from dataproof.llm.shingles import build_shingle_sets
from dataproof.llm.support.arrays import from_lists, union_components
from dataproof.llm.support.packs import home_bucket, union_build_and_probe, visit_packs
from dataproof.llm.support.scratch import StageFn, materialize, scratch_tables
from dataproof.llm.support.tally import BLOCK_BYTES
from dataproof.llm.support.tasks import as_text_column
from dataproof.operators.graphs.components import connected_components
from dataproof.operators.skew import skew_safe_join

_BUCKET_KEYS = ("family", "pack")


class SimilarityConfig(NamedTuple):
    """Shingle length and Jaccard threshold, plus the block and bucket sizes used by tasks."""

    words: int = 5
    threshold: float = 0.8
    block_bytes: int = BLOCK_BYTES
    pack_tokens: int = 1 << 17

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at it."""
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )
        return Fraction(self.threshold).limit_denominator(1_000_000)


class SimilarPairs(NamedTuple):
    """Matches between classes of texts with identical shingle sets. `members` maps each matchable
    id to its `class_id`. `pairs` has one row per match, with `class_id`, `other_class_id`,
    `overlap` and `jaccard`."""

    members: DataFrame
    pairs: DataFrame


def find_similar_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Group texts into connected components of pairs that meet the similarity threshold.

    Returns each row's id, `n_shingles`, `component_id` (the minimum id in its group) and `kept`,
    which is true for exactly one row per group: the one with that id. Sets that match the same hub
    are not compared with each other, so a near-duplicate cluster costs about one comparison per
    member.

    A text that is null or has no words has an empty set and never matches. Texts are never
    truncated. Duplicate rows each get an output row. A null id sorts last and is the `component_id`
    only if the group has no other id. Empty input returns no rows.
    """
    grouped = _build_groups(docs, id_column, text_column, similarity)
    return grouped.select(
        F.col("key.id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the unchanged rows of `docs` that `find_similar_groups` keeps, one per id and text."""
    kept_keys = (
        _build_groups(docs, id_column, text_column, similarity)
        .filter("kept")
        .select("key")
    )
    # Match the stored type exactly, so the join adds no cast and dropDuplicates reuses its shuffle.
    key = _row_key(id_column, text_column).cast(kept_keys.schema["key"].dataType)
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return (
        keyed.join(kept_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> SimilarPairs:
    """Return all matching pairs of distinct sets. A `class_id` is the minimum id in its class.

    Edge cases are handled as in `find_similar_groups`.
    """
    with scratch_tables(docs) as stage:
        rows, sets = _build_rows_and_sets(
            docs, id_column, text_column, similarity, stage
        )
        unverified = _assign_hubs(sets, similarity.ratio).selectExpr(
            "node", "hub", "load", "false as tested", "false as settled"
        )
        bucketed = _assign_buckets(sets, unverified, similarity, stage)
        compare = partial(_all_links, threshold=similarity.ratio)
        edges = visit_packs(
            bucketed, _BUCKET_KEYS, compare, ["node", "other", "overlap"]
        )
        node_attrs = sets.select("node", "first.key.id", "size")
        enriched_edges = edges.join(node_attrs, "node").join(
            node_attrs.toDF("other", "other_id", "more"), "other"
        )
        pairs = enriched_edges.selectExpr(
            "least(id, other_id) as class_id",
            "greatest(id, other_id) as other_class_id",
            "overlap",
            "overlap / (size + more - overlap) as jaccard",
        )
        members = rows.join(sets.select("digest", "first"), "digest").select(
            F.col("rank.key.id").alias(id_column),
            F.col("first.key.id").alias("class_id"),
        )
        return SimilarPairs(materialize(members), materialize(pairs))


def _build_groups(
    docs: DataFrame, id_column: str, text_column: str, similarity: SimilarityConfig
) -> DataFrame:
    with scratch_tables(docs) as stage:
        rows, sets = _build_rows_and_sets(
            docs, id_column, text_column, similarity, stage
        )
        members = stage(
            _verify_hub_links(
                sets, _assign_hubs(sets, similarity.ratio), similarity.ratio
            )
        )
        bucketed = _assign_buckets(sets, members, similarity, stage)
        compare = partial(_spanning_links, threshold=similarity.ratio)
        edges = visit_packs(bucketed, _BUCKET_KEYS, compare, ["id", "other"])
        hub_edges = members.filter("settled and node != hub").select("node", "hub")
        components = connected_components(edges.union(hub_edges)).toDF(
            "node", "component"
        )
        labelled = sets.join(components, "node", "left").select(
            "digest", "first", F.coalesce("component", "node").alias("component")
        )
        representatives = labelled.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        representative_by_digest = skew_safe_join(
            labelled, representatives, "component"
        ).select("digest", "leader")
        singletons = rows.filter("digest is null").withColumn("leader", F.col("rank"))
        results = rows.join(representative_by_digest, "digest").unionByName(singletons)
        return materialize(
            results.selectExpr(
                "rank.key",
                "size as n_shingles",
                "leader.key.id as component_id",
                "rank.row = leader.row as kept",
            )
        )


def _row_key(id_column: str, text_column: str) -> Column:
    text_hash = F.xxhash64(as_text_column(text_column)).alias("text_hash")
    return F.struct(quoted(id_column).alias("id"), text_hash).alias("key")


def _build_rows_and_sets(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    similarity: SimilarityConfig,
    stage: StageFn,
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their deduplication `rank`, and one node per distinct matchable set."""
    keyed = docs.select(_row_key(id_column, text_column), as_text_column(text_column))
    rank = F.struct(
        F.isnull("id").alias("unnamed"),
        F.struct("id", "text_hash").alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    with scratch_tables(docs) as stage_counts:
        shingled = build_shingle_sets(
            keyed.select("key.*", "text"),
            similarity.words,
            similarity.ratio,
            stage_counts,
            similarity.block_bytes,
        )
        rows = stage(shingled.select(rank.alias("rank"), "size", "digest", "tokens"))
    by_digest = rows.filter("digest is not null").groupBy("digest", "size")
    sets = by_digest.agg(
        F.min("rank").alias("first"), F.first("tokens").alias("tokens")
    )
    return rows.drop("tokens"), stage(
        sets.withColumn("node", F.monotonically_increasing_id())
    )


def _prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix and a `typical` score, higher if its rarest shingles are common."""
    numerator, denominator = threshold.as_integer_ratio()
    suffix_length = F.expr(
        f"(size * {numerator} + {denominator - 1}) div {denominator} - 1"
    )
    prefix = F.slice("tokens", 1, (F.size("tokens") - suffix_length).cast("int"))
    mean = F.aggregate("prefix", F.lit(0.0), lambda acc, x: acc + x) / (
        F.col("size") - suffix_length
    )
    prefixes = sets.select(
        "node", "size", F.size("tokens").alias("load"), prefix.alias("prefix")
    )
    return prefixes.withColumn("typical", mean)


def _postings(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode prefixes into one row per token. `reach` combines the length and positional filters:
    it is the size of the largest set that can match if this is the first shared token.
    """
    numerator, denominator = threshold.as_integer_ratio()
    exploded = prefixes.select("*", F.posexplode("prefix").alias("place", "token"))
    max_match_size = F.expr(
        f"(load - place) * {numerator + denominator}L div {numerator} - size"
    )
    return exploded.withColumn("reach", max_match_size).drop("prefix", "place")


def _assign_hubs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a hub to each node that shares a prefix token, and flag pairs passing the filters."""
    postings = _postings(_prefix_tokens(sets, threshold), threshold)
    most_typical = F.max(F.struct("typical", "node", "size", "reach")).alias("head")
    hub_candidates = postings.groupBy("token").agg(
        most_typical, F.count("*").alias("sets")
    )
    passes_filters = F.expr("head.size <= reach and size <= head.reach").alias(
        "plausible"
    )
    return (
        skew_safe_join(
            postings.drop("typical"),
            hub_candidates.filter("sets > 1"),
            "token",
            "inner",
        )
        .groupBy("node", "load")
        .agg(F.max(F.struct(passes_filters, "head.typical", "head.node")).alias("best"))
        .select("node", "load", "best.plausible", F.col("best.node").alias("hub"))
    )


def _verify_hub_links(
    sets: DataFrame, hubs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify each node against its hub. A node is `settled` if it matches the hub or is the hub."""
    numerator, denominator = threshold.as_integer_ratio()
    full_sets = sets.select("node", "size", "tokens")
    overlap = F.size(F.array_intersect("tokens", "hub_tokens")).cast("long")
    is_match = (
        overlap * (numerator + denominator)
        >= (F.col("size") + F.col("hub_size")) * numerator
    )
    matches_hub = (F.col("node") == F.col("hub")) | (F.col("plausible") & is_match)
    return (
        hubs.join(full_sets, "node")
        .join(full_sets.toDF("hub", "hub_size", "hub_tokens"), "hub")
        .select(
            "node",
            "hub",
            "load",
            F.col("plausible").alias("tested"),
            matches_hub.alias("settled"),
        )
    )


def _assign_families(members: DataFrame, pack_tokens: int) -> DataFrame:
    """Add each member's `family`, the family's bucket count (`packs`) and its `home` bucket.

    Members that match their hub form one family, and the hub's remaining members form another.
    """
    with_family = members.withColumn(
        "family", 2 * F.col("hub") + F.col("settled").cast("long")
    )
    n_buckets = F.ceil(F.sum("load") / pack_tokens).alias("packs")
    with_bucket_count = skew_safe_join(
        with_family, with_family.groupBy("family").agg(n_buckets), "family"
    )
    return with_bucket_count.withColumn("home", home_bucket("node", "packs")).drop(
        "load"
    )


def _find_candidate_families(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join on prefix tokens to pair each `node` with every `host` family that may contain a match.

    The smaller of two families probes the larger, and a `settled` family does not probe itself.
    `token` is set if the host has fewer sets containing it than buckets, and is null otherwise.
    """
    family_rank = F.struct("packs", "family").alias("standing")
    prefixes = _prefix_tokens(sets, threshold).join(
        assignments.select("node", "settled", family_rank), "node"
    )
    postings = _postings(prefixes, threshold)
    family_stats = postings.groupBy("token", F.col("standing").alias("host")).agg(
        F.min("size").alias("least"),
        F.max("reach").alias("farthest"),
        F.count("*").alias("sets"),
    )
    rare_token = F.when(F.col("sets") < F.col("host.packs"), F.col("token"))
    return (
        postings.join(family_stats, "token")
        .filter("least <= reach and size <= farthest")
        .filter("standing < host or standing = host and not settled and sets > 1")
        .select(
            "node",
            F.col("host.family").alias("host"),
            "host.packs",
            rare_token.alias("token"),
        )
        .distinct()
    )


def _find_probe_buckets(
    sets: DataFrame, assignments: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the buckets to probe: for a rare token only those that contain it, and for a common
    token every bucket of the candidate family."""
    multi_bucket_members = assignments.filter("packs > 1").selectExpr(
        "node", "family as host", "home as pack"
    )
    postings = _postings(
        _prefix_tokens(sets, threshold).join(multi_bucket_members, "node"), threshold
    )
    token_buckets = postings.select("token", "host", "pack").distinct()
    rare_probes = candidates.join(token_buckets, ["token", "host"]).select(
        "node", "host", "pack"
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("packs") - 1))
    return rare_probes.union(
        candidates.filter("token is null").select("node", "host", all_buckets)
    ).distinct()


def _assign_buckets(
    sets: DataFrame, members: DataFrame, similarity: SimilarityConfig, stage: StageFn
) -> DataFrame:
    """Assign sets to buckets so that each unresolved candidate pair is compared in exactly one.

    Within its own family, a node probes its home bucket (`own_pack`) and the later ones. `known`
    is the hub it has already been verified against.
    """
    assignments = stage(_assign_families(members, similarity.pack_tokens))
    candidates = stage(_find_candidate_families(sets, assignments, similarity.ratio))
    probe_buckets = _find_probe_buckets(sets, assignments, candidates, similarity.ratio)
    is_own_family = F.col("host") == F.col("family")
    verified_hub = F.when(F.col("tested"), F.col("hub")).otherwise(-1).alias("known")
    is_home_bucket = (is_own_family & (F.col("pack") == F.col("home"))).alias(
        "own_pack"
    )
    probe_side = probe_buckets.join(assignments, "node").filter(
        ~is_own_family | (F.col("pack") >= F.col("home"))
    )
    build_side = assignments.withColumns(
        {"pack": F.col("home"), "own_pack": F.lit(True)}
    )
    return union_build_and_probe(
        build_side.select(*_BUCKET_KEYS, "node", verified_hub, "own_pack"),
        probe_side.select(
            F.col("host").alias("family"), "pack", "node", verified_hub, is_home_bucket
        ),
        _BUCKET_KEYS,
    ).join(sets.select("node", "size", "tokens"), "node")


def _find_matches(
    residents: pa.RecordBatch, visitors: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each matched probe-side node, its matches' indices in `residents`, and the overlaps."""
    index = PrefixIndex(
        residents["size"].to_numpy(), *from_lists(residents["tokens"]), threshold
    )
    nodes = residents["node"].to_numpy()
    build_hubs = residents["known"].to_numpy()
    for batch in visitors:
        tokens, offsets = from_lists(batch["tokens"])
        columns = (
            batch[name].to_pylist() for name in ("node", "known", "size", "own_pack")
        )
        for node, verified_hub, size, is_home_bucket, probe_tokens in zip(
            *columns, np.split(tokens, offsets[1:-1])
        ):
            candidate_mask = (nodes != verified_hub) & (build_hubs != node)
            if is_home_bucket:
                candidate_mask &= nodes > node
            matches, overlaps = index.matches(size, probe_tokens, candidate_mask)
            if len(matches):
                yield node, matches, overlaps


def _all_links(
    residents: pa.RecordBatch, visitors: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    nodes = residents["node"].to_numpy()
    for node, matches, overlaps in _find_matches(residents, visitors, threshold):
        yield np.full(len(matches), node), nodes[matches], overlaps


def _spanning_links(
    residents: pa.RecordBatch, visitors: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield at most one edge per input row, preserving the bucket's connected components."""
    nodes = residents["node"].to_numpy()
    roots = np.arange(len(nodes))
    for node, matches, _ in _find_matches(residents, visitors, threshold):
        union_components(roots, matches, np.full(len(matches), matches[0]))
        yield np.array([node]), nodes[matches[:1]]
    is_non_root = roots != np.arange(len(nodes))
    yield nodes[is_non_root], nodes[roots[is_non_root]]
