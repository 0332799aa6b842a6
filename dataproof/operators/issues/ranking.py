"""Rank duplicate candidates for new issues with a model trained on maintainers' labels."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.text import words
from dataproof.operators.issues.ingest import issue_text
from dataproof.operators.similarity.bursts import merge_buckets_across_tables
from dataproof.operators.similarity.encoders import tf_idf, l2_normalize
from dataproof.operators.similarity.index import VectorIndex, build_index
from dataproof.operators.similarity.kernels import intersection_sizes
from dataproof.operators.similarity.tiles import Tile, plan_comparison
from dataproof.operators.skew import (
    skew_safe_join,
    running_top_k_candidates,
    top_per_group,
)
from dataproof.sources.workspace import stage

# The index is tuned for the default cosine threshold, or a lower one if the labeled pairs need it.
# Candidates found down to _MIN_COSINE are kept because they serve as negative training examples.
_DEFAULT_INDEX_THRESHOLD = 0.65
_MIN_COSINE = 0.05
_MISS_RATE = 0.02
_FEATURES = ("similarity", "lead", "lead_over_older", "title_overlap", "size_gap")
_POOL_SCHEMA = "cell long, " + ", ".join(
    f"{name} double" for name in ("examples", "label", *_FEATURES)
)
# Examples are pooled if they have the same label and fall into the same bin for every feature.
_FEATURE_BIN_WIDTH = 1 / 64
_BITS_PER_FEATURE = 12

ScoreFn = Callable[[list[np.ndarray]], np.ndarray]


def rank_duplicate_candidates(
    issues: DataFrame, is_new: Column, count: int = 5
) -> DataFrame:
    """Return up to `count` older issues from the same repo that each new issue may duplicate.

    Each candidate has an `original_id`, a `score` and a rank in `place`. Issues are compared by
    TF-IDF, since rare words tend to survive rewording. Every older issue found by the index is a
    candidate, and exact duplicates are represented by the first in their group. A logistic
    regression scores all candidates within each tile. It is trained on all candidates of existing
    issues that have a `marked_duplicate_of`; labels on new issues are ignored. Without both
    positive and negative examples, the score falls back to the raw similarity.

    The number of examples is quadratic in repo size, so near-identical examples are replaced by
    their mean and weighted by their count. No examples are dropped.
    """
    staged_issues = stage(
        issues.select(
            "issue_id",
            "repo",
            "title",
            "body",
            is_new.alias("is_new"),
            F.when(~is_new, F.col("marked_duplicate_of")).alias("mark"),
        )
    )
    search_candidates = _build_candidate_search(staged_issues)
    pools = search_candidates(
        _select_training_examples, _POOL_SCHEMA, _sum_by_cell, F.col("mark").isNotNull()
    )
    means = (
        (F.sum(name) / F.sum("examples")).alias(name) for name in ("label", *_FEATURES)
    )
    examples = stage(
        pools.groupBy("cell").agg(F.sum("examples").alias("weight"), *means)
    )
    scored = search_candidates(
        partial(_score_candidates, score=_learned_score(examples)),
        "issue_id long, original_id long, score double",
        partial(_top_candidates, count=count),
        F.col("is_new"),
    )
    return top_per_group(scored, ["issue_id"], [F.desc("score"), "original_id"], count)


def _learned_score(examples: DataFrame) -> ScoreFn:
    """Fit a function that maps a candidate's features to its probability of being the original."""
    if examples.select("label").distinct().count() < 2:
        return lambda features: features[0]
    examples = examples.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    estimator = LogisticRegression(
        regParam=0.01, maxIter=20, tol=1e-3, weightCol="weight"
    )
    model = estimator.fit(examples)
    intercept = model.intercept
    weights = model.coefficients.toArray()
    return lambda features: 1 / (
        1 + np.exp(-intercept - sum(map(np.multiply, weights, features)))
    )


def _build_candidate_search(issues: DataFrame) -> Callable[..., DataFrame]:
    """Return a function that maps the candidates of new or labeled issues to a given schema.

    Two features depend on competing candidates in other tiles, so a first pass finds each issue's
    `leaders` (candidates more similar than all older ones) and joins them to its vector.
    """
    embeddings = stage(tf_idf(issues, ["issue_id", "repo"], issue_text()))
    threshold = _estimate_index_threshold(issues, embeddings)
    index = build_index(
        embeddings, "issue_id", threshold, _MISS_RATE, scope="repo", shortest_key=0
    )
    vectors = stage(_vectors_with_metadata(issues, index))
    # An original must be compared with its exact duplicates even if it shares no index bucket.
    self_buckets = index.vectors.filter("id < last").select(
        F.xxhash64("id").alias("bucket"), "id"
    )
    buckets = merge_buckets_across_tables(
        index.members.select("bucket", "id").union(self_buckets)
    )
    members = skew_safe_join(
        vectors, buckets.withColumnRenamed("id", "original"), "original", "inner"
    )
    plan = plan_comparison(
        members, _is_query_issue(), F.expr("id = original"), index.block_side
    )
    compare = partial(plan, older_only=True)

    vectors_only = vectors.select("id", "last", "scope", "vector")
    links = compare(
        vectors_only, _MIN_COSINE, _select_candidates, condense=_running_max_links
    )
    leaders = (
        running_top_k_candidates(links, ["id"], "other", "similarity", 1)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("other", "similarity"))).alias(
                "leaders"
            )
        )
    )
    return partial(compare, stage(vectors.join(leaders, "id", "left")), _MIN_COSINE)


def _estimate_index_threshold(issues: DataFrame, embeddings: DataFrame) -> float:
    """Estimate a cosine threshold met by all but `_MISS_RATE` of the eligible labeled pairs.

    The index's miss rate only holds down to this threshold. Below it, recall drops as the table
    grows.
    """
    unit_vector = F.map_from_arrays(
        F.map_keys("embedding"), l2_normalize(F.map_values("embedding"))
    )
    labeled = (
        issues.filter("mark < issue_id")
        .select("issue_id", "mark")
        .join(embeddings, "issue_id")
    )
    duplicate_vectors = labeled.select(
        F.col("mark").alias("issue_id"), "repo", unit_vector.alias("own")
    )
    products = F.map_zip_with("own", unit_vector, lambda _, a, b: F.zeroifnull(a * b))
    cosine = F.aggregate(F.map_values(products), F.lit(0.0), lambda acc, x: acc + x)
    pairs = duplicate_vectors.join(embeddings, ["issue_id", "repo"]).select(
        cosine.alias("cosine")
    )
    eligible_cosine = F.when(F.col("cosine") >= _MIN_COSINE, F.col("cosine"))
    lower_quantile = F.percentile_approx(eligible_cosine, _MISS_RATE)
    return pairs.agg(F.least(lower_quantile, F.lit(_DEFAULT_INDEX_THRESHOLD))).first()[
        0
    ]


def _vectors_with_metadata(issues: DataFrame, index: VectorIndex) -> DataFrame:
    """Return vectors and feature inputs for originals and their new or labeled exact duplicates."""
    title_tokens = F.array_distinct(words(F.col("title")))
    metadata = issues.withColumn("size", F.log1p(F.length(issue_text()))).fillna(
        {"title": ""}
    )
    metadata = metadata.select(
        F.col("issue_id").cast("long").alias("id"),
        F.col("is_new").eqNullSafe(True).alias("is_new"),
        F.col("mark").cast("long"),
        F.transform(title_tokens, lambda token: F.xxhash64(token)).alias("title"),
        "size",
    )
    required_issues = index.copies.join(metadata, "id").filter(
        _is_query_issue() | F.expr("id = original")
    )
    return skew_safe_join(
        required_issues,
        index.vectors.withColumnRenamed("id", "original"),
        "original",
        "inner",
    )


def _is_query_issue() -> Column:
    return F.col("is_new") | F.col("mark").isNotNull()


def _candidate_indices(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    return tile.first_meetings(tile.matches & (tile.targets < tile.probes[:, None]))


def _select_candidates(tile: Tile) -> pa.Table:
    return tile.links(*_candidate_indices(tile))


def _running_max_links(links: pa.Table) -> pa.Table:
    """Keep links with a higher similarity than all of the same issue's links to older issues."""
    links = links.take(np.lexsort((links["other"].to_numpy(), links["id"].to_numpy())))
    issue_idx, rank = (
        np.unique(links[name], return_inverse=True)[1] for name in ("id", "similarity")
    )
    running_max = np.maximum.accumulate(issue_idx * len(links) + rank)
    return links.filter(np.diff(running_max, prepend=-1) > 0)


def _select_training_examples(tile: Tile) -> pa.Table:
    """Return one example of weight 1 per candidate, labeled positive for the marked original."""
    rows, columns = _candidate_indices(tile)
    marked_ids = tile.members["mark"].take(tile.probe_rows).to_numpy()
    labels = marked_ids[rows] == tile.targets[columns]
    features = _compute_features(tile, rows, columns)
    cells = labels.astype(np.int64)
    for feature in features:
        cells = (cells << _BITS_PER_FEATURE) + np.rint(
            feature / _FEATURE_BIN_WIDTH
        ).astype(np.int64)
    values = [cells, np.ones(len(rows)), labels.astype(float), *features]
    return pa.table(values, ["cell", "examples", "label", *_FEATURES])


def _sum_by_cell(pools: pa.Table) -> pa.Table:
    """Group by `cell` and sum the remaining columns."""
    cells, cell_idx = np.unique(pools["cell"], return_inverse=True)
    sums = (
        np.bincount(cell_idx, column.to_numpy()).astype(float)
        for column in pools.columns[1:]
    )
    return pa.table([cells, *sums], pools.column_names)


def _score_candidates(tile: Tile, score: ScoreFn) -> pa.Table:
    rows, columns = _candidate_indices(tile)
    values = [
        tile.probes[rows],
        tile.targets[columns],
        score(_compute_features(tile, rows, columns)),
    ]
    return pa.table(values, ["issue_id", "original_id", "score"])


def _top_candidates(scored: pa.Table, count: int) -> pa.Table:
    """Return the `count` highest-scoring candidates per issue, breaking ties oldest first."""
    issue_ids, original_ids, scores = (column.to_numpy() for column in scored.columns)
    order = np.lexsort((original_ids, -scores, issue_ids))
    ranks = np.arange(len(order)) - np.searchsorted(issue_ids[order], issue_ids[order])
    return scored.take(order[ranks < count])


def _max_competing_similarities(
    leaders: pa.ListArray, probe_rows: np.ndarray, target_ids: np.ndarray
) -> list[np.ndarray]:
    """Return each probe's maximum similarity over all `leaders` and those older than its target."""
    lengths = leaders.value_lengths().fill_null(0).to_numpy()
    entries = leaders.flatten()
    ids, rank = np.unique(entries.field("other"), return_inverse=True)
    sorted_keys = np.arange(len(leaders)).repeat(lengths) * len(ids) + rank
    older_ends = np.searchsorted(
        sorted_keys, probe_rows * len(ids) + np.searchsorted(ids, target_ids)
    )
    running_max = np.append(0, entries.field("similarity"))
    ends = np.cumsum(lengths)[probe_rows]
    return [
        np.where(end > ends - lengths[probe_rows], running_max[end], 0)
        for end in (ends, older_ends)
    ]


def _compute_features(
    tile: Tile, rows: np.ndarray, columns: np.ndarray
) -> list[np.ndarray]:
    """Compute `_FEATURES` for the pairs at the given tile positions."""
    probe_rows = tile.probe_rows[rows]
    target_rows = tile.target_rows[columns]
    best, best_older = _max_competing_similarities(
        tile.members["leaders"].combine_chunks(), probe_rows, tile.targets[columns]
    )
    titles = tile.members["title"].combine_chunks()
    sizes = tile.members["size"].to_numpy()
    overlap = intersection_sizes(titles, probe_rows, target_rows)
    lengths = titles.value_lengths().to_numpy()
    similarity = np.minimum(tile.cosines[rows, columns], 1)
    return [
        similarity,
        similarity - best,
        # Maintainers mark the oldest of several duplicate reports as the original.
        similarity - best_older,
        overlap / np.maximum(lengths[probe_rows] + lengths[target_rows] - overlap, 1),
        np.abs(sizes[probe_rows] - sizes[target_rows]),
    ]
