"""Validate similarity search against brute-force pairwise comparison."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dataproof.operators.issues import ranking
from dataproof.operators.issues.ranking import rank_duplicate_candidates
from dataproof.operators.similarity import bursts, search
from dataproof.operators.similarity.bursts import burst_roles
from dataproof.operators.similarity.encoders import (
    hashed_words,
    model_encoder,
    word_counts,
)
from dataproof.operators.similarity.index import build_index
from dataproof.operators.similarity.tiles import plan_comparison
from dataproof.plans.common import CUTOFF
from dataproof.plans.issues import jobs
from dataproof.sources.tables import read_table
from tests.brute_force import (
    assert_earliest_matches,
    assert_groups,
    assert_nearest,
    cosine_matrix,
    read_issues,
    text_cosines,
)
from tests.support import (
    evaluate,
    collect_sorted_rows,
    count_shuffled_rows,
    table,
    write_tables,
)


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def issues(request):
    data_dir = request.getfixturevalue(request.param)
    records = read_issues(data_dir)
    repos = np.array([issue["repo"] for issue in records])
    cosines = text_cosines([issue["text"] for issue in records])
    return (
        data_dir,
        [issue["issue_id"] for issue in records],
        cosines,
        repos[:, None] == repos,
    )


@pytest.fixture
def small_crowds(monkeypatch):
    """Lower the hot-bucket threshold to a size that brute force can still verify."""
    monkeypatch.setattr(search, "CROWDED", 2_048)


@pytest.fixture(scope="module")
def burst(spark):
    """Build synthetic issues: weak matches, a burst of near and exact duplicates, then noise."""
    rng = Random(1)
    vocabulary = [f"w{i}" for i in range(3_000)]
    template = vocabulary[:60]

    def make_variant(num_changes):
        return " ".join(
            rng.sample(template, 60 - num_changes) + rng.sample(vocabulary, num_changes)
        )

    texts = [make_variant(rng.randint(7, 12)) for _ in range(300)]
    texts += [make_variant(rng.choice([0, 1, 1, 2, 2, 3, 5, 8])) for _ in range(4_096)]
    texts += [make_variant(60) for _ in range(300)] + ["", "?!"]
    texts_df = table(spark, "id long, text string", list(enumerate(texts)))
    embeddings_df = texts_df.select("id", word_counts(F.col("text")).alias("embedding"))
    return embeddings_df, range(len(texts)), text_cosines(texts)


def test_duplicate_issues_link_to_earliest_match(spark, issues):
    data_dir, ids, cosines, same_repo = issues
    links = collect_sorted_rows(jobs.issue_dedup(spark, data_dir).drop("repo"))
    assert_earliest_matches(links, ids, cosines * same_repo, 0.9)


def test_duplicate_groups_are_connected_components(spark, issues):
    data_dir, ids, cosines, same_repo = issues
    groups = collect_sorted_rows(jobs.issue_duplicate_groups(spark, data_dir))
    assert_groups(groups, ids, cosines * same_repo, 0.9)


def test_similar_issues_returns_nearest_neighbours(spark, issues):
    data_dir, ids, cosines, _ = issues
    assert_nearest(
        collect_sorted_rows(jobs.similar_issues(spark, data_dir)), ids, cosines, 0.7, 5
    )


def test_finds_earliest_matches_in_hot_bucket(burst, small_crowds):
    embeddings_df, ids, cosines = burst
    links = collect_sorted_rows(
        search.find_earliest_duplicates(embeddings_df, "id", 0.91).drop("embedding")
    )
    assert_earliest_matches(links, ids, cosines, 0.91, recall=0.999)


def test_finds_duplicate_groups_in_hot_bucket(burst, small_crowds):
    embeddings_df, ids, cosines = burst
    assert_groups(
        collect_sorted_rows(search.find_duplicate_groups(embeddings_df, "id", 0.91)),
        ids,
        cosines,
        0.91,
        0.999,
    )


def test_finds_nearest_neighbours_in_hot_bucket(burst, small_crowds):
    embeddings_df, ids, cosines = burst
    index = build_index(embeddings_df, "id", 0.7, miss_rate=0.02)
    assert index.largest_bucket > search.CROWDED
    assert_nearest(
        collect_sorted_rows(search.nearest_neighbours(index, 5, 0.7)),
        ids,
        cosines,
        0.7,
        5,
        0.999,
    )


def test_bucket_spanning_multiple_tiles_is_fully_compared(burst):
    embeddings_df, ids, cosines = burst
    links = collect_sorted_rows(
        search.find_earliest_duplicates(embeddings_df, "id", 0.91).drop("embedding")
    )
    assert_earliest_matches(links, ids, cosines, 0.91, recall=0.999)


@pytest.mark.parametrize("crowded", [8_192, 2_048])
def test_frequent_token_does_not_inflate_vector_shuffle(spark, monkeypatch, crowded):
    monkeypatch.setattr(search, "CROWDED", crowded)
    monkeypatch.setattr(
        search, "burst_roles", lambda *_: pytest.fail("There is no burst.")
    )
    # Synthetic issue pairs. One shared token accounts for over half of every vector's weight.
    texts = [f"{'crash ' * 3} {f'pair{n % 2_000} ' * 2} own{n}" for n in range(4_000)]
    texts_df = table(spark, "id long, text string", list(enumerate(texts)))
    embeddings_df = texts_df.select("id", word_counts(F.col("text")).alias("embedding"))
    index = build_index(embeddings_df, "id", 0.7, miss_rate=0.02)
    neighbours_df = search.nearest_neighbours(index, 5, 0.7)
    assert 0 < count_shuffled_rows(neighbours_df, "vector") <= 4 * index.member_count
    assert collect_sorted_rows(neighbours_df.select("id", "other")) == [
        (n, (n + 2_000) % 4_000) for n in range(4_000)
    ]


def test_templated_issues_need_few_comparison_targets_per_bucket(spark):
    text = F.format_string("disk full on host%d while writing the nightly backup", "id")
    embeddings_df = spark.range(3_000).withColumn("embedding", word_counts(text))
    index = build_index(embeddings_df, "id", 0.7, miss_rate=0.02)
    roles_df = burst_roles(index.members, index.vectors, 6)
    assert (
        roles_df.filter("target")
        .groupBy("bucket")
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 6
    )


def test_finds_nearest_neighbours_in_hot_bucket_of_dense_vectors(spark, small_crowds):
    vectors = 1 + 0.01 * np.random.default_rng(4).standard_normal((2_500, 8))
    embeddings_df = table(
        spark, "id long, embedding array<double>", list(enumerate(vectors.tolist()))
    )
    neighbours_df = search.nearest_neighbours(
        build_index(embeddings_df, "id", 0.9, miss_rate=0.02), 3, 0.9
    )
    assert_nearest(
        collect_sorted_rows(neighbours_df),
        range(2_500),
        cosine_matrix(vectors),
        0.9,
        3,
        recall=1,
    )


@pytest.mark.parametrize("crowded", [1_200, 100_000])
def test_earlier_neighbours_match_brute_force_regardless_of_hot_bucket_threshold(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(search, "CROWDED", crowded)
    rng = Random(3)
    template = " ".join(f"w{i}" for i in range(60))
    suffixes = (
        " ".join(f"x{n}y{i}" for i in range(rng.randint(1, 9))) for n in range(2_600)
    )
    texts = [f"{template} {suffix}" for suffix in suffixes]
    texts_df = table(spark, "id long, text string", list(enumerate(texts)))
    embeddings_df = texts_df.select("id", word_counts(F.col("text")).alias("embedding"))
    index = build_index(embeddings_df, "id", 0.7, miss_rate=0.02)
    assert 1_200 < index.largest_bucket
    neighbours = collect_sorted_rows(
        search.nearest_neighbours(index, 5, 0.7, earlier_only=True)
    )
    assert_nearest(
        neighbours, range(2_600), np.tril(text_cosines(texts)), 0.7, 5, recall=1
    )


def test_hot_bucket_comparisons_scale_linearly_with_distinct_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "CROWDED", 1_024)
    monkeypatch.setattr(bursts, "TARGETS_PER_MEMBER", 1_024)
    comparison_counts = []

    def spy_burst_roles(*args):
        roles_df = burst_roles(*args)
        bucket_counts = (
            roles_df.groupBy("bucket")
            .agg(F.count("*") * F.count_if("target"))
            .collect()
        )
        comparison_counts.append(sum(pair_count for _, pair_count in bucket_counts))
        return roles_df

    monkeypatch.setattr(search, "burst_roles", spy_burst_roles)
    for size in (1_500, 3_000):
        vectors = 1 + 0.01 * np.random.default_rng(4).standard_normal((size, 12))
        embeddings_df = table(
            spark, "id long, embedding array<double>", [*enumerate(vectors.tolist())]
        )
        neighbours_df = search.nearest_neighbours(
            build_index(embeddings_df, "id", 0.9, miss_rate=0.02), 3, 0.9
        )
    assert comparison_counts[1] < 2.4 * comparison_counts[0]
    assert_nearest(
        collect_sorted_rows(neighbours_df), range(size), cosine_matrix(vectors), 0.9, 3
    )


@pytest.mark.parametrize("earlier_only", [False, True])
def test_splitting_hot_bucket_preserves_all_neighbours(
    spark, monkeypatch, earlier_only
):
    monkeypatch.setattr(search, "CROWDED", 256)
    monkeypatch.setattr(bursts, "TARGETS_PER_MEMBER", 512)
    # Half of the vectors lie on a plane so that leaves can be pruned; the rest are unstructured.
    offsets = np.random.default_rng(5).standard_normal((1_200, 48))
    offsets[::2, 2:] = 3
    offsets[::2, :2] *= 5
    vectors = 1 + 0.002 * offsets
    embeddings_df = table(
        spark, "id long, embedding array<double>", list(enumerate(vectors.tolist()))
    )
    index = build_index(embeddings_df, "id", 0.9, miss_rate=0.02)
    neighbours_df = search.nearest_neighbours(index, 5, 0.9, earlier_only).select(
        "id", "other"
    )
    cosines = np.tril(cosine_matrix(vectors), -1)
    cosines = cosines if earlier_only else cosines + cosines.T
    expected = enumerate(np.argsort(-cosines)[:, :5].tolist())
    assert set(collect_sorted_rows(neighbours_df)) == {
        (a, b) for a, top_k in expected for b in top_k if cosines[a, b]
    }


def test_ranker_proposes_reworded_original_for_every_exact_duplicate(spark):
    # Synthetic issues.
    words = [f"rare{i}" for i in range(30)]
    texts = [f"unrelated{n} matter{n}" for n in range(200)] + [" ".join(words[:29])]
    texts += [" ".join(words)] * 50
    rows = [(issue_id, "repo", text, None, None) for issue_id, text in enumerate(texts)]
    schema = "issue_id long, repo string, title string, body string, marked_duplicate_of long"
    candidates_df = rank_duplicate_candidates(
        table(spark, schema, rows), F.col("issue_id") > 200
    )
    matched_ids = collect_sorted_rows(
        candidates_df.filter("original_id = 200").select("issue_id")
    )
    assert matched_ids == [(issue_id,) for issue_id in range(201, 251)]


def test_ranker_ranks_original_above_older_issues_with_higher_similarity(spark):
    # Synthetic issues. Each topic has six hard negatives (the duplicate's words under a different
    # title), the original (same title and length as the duplicate), and the duplicate.
    rows = []
    for topic in range(20):
        base_id, words = 8 * topic, [f"t{topic}w{i}" for i in range(10, 40)]
        title, body = " ".join(words[:4]), " ".join(words[4:])
        rows += [
            (base_id + n, "repo", f"t{topic}n{n}", f"{title} {body}", None)
            for n in range(6)
        ]
        rows.append((base_id + 6, "repo", title, body.replace("w", "x", 1), None))
        rows.append((base_id + 7, "repo", title, body, base_id + 6))
    schema = "issue_id long, repo string, title string, body string, marked_duplicate_of long"
    candidates_df = rank_duplicate_candidates(
        table(spark, schema, rows), F.col("issue_id") >= 120
    )
    top_ranked_df = candidates_df.filter("place = 1 and issue_id % 8 = 7").select(
        "issue_id", "original_id"
    )
    assert collect_sorted_rows(top_ranked_df) == [
        (issue_id, issue_id - 1) for issue_id in range(127, 160, 8)
    ]


def test_ranker_finds_weak_matches_when_trained_on_low_similarity_labels(spark):
    # Synthetic issue pairs that share five of twenty words.
    rows = []
    for issue_id in range(160):
        title = " ".join(f"pair{issue_id // 2}w{i}" for i in range(5))
        body = " ".join(f"own{issue_id}w{i}" for i in range(15))
        rows.append(
            (issue_id, "repo", title, body, issue_id - 1 if issue_id % 2 else None)
        )
    schema = "issue_id long, repo string, title string, body string, marked_duplicate_of long"
    candidates_df = rank_duplicate_candidates(
        table(spark, schema, rows), F.col("issue_id") >= 20
    )
    candidate_pairs = collect_sorted_rows(
        candidates_df.select("issue_id", "original_id")
    )
    assert candidate_pairs == [
        (issue_id, issue_id - 1) for issue_id in range(21, 160, 2)
    ]


def test_low_similarity_labels_do_not_inflate_vector_shuffle_or_training_set(
    spark, monkeypatch
):
    # Synthetic issue pairs that share five of twenty words. Each half of the data shares eight more.
    rows = []
    training_dfs = []
    original_learned_score = ranking._learned_score
    for issue_id in range(400):
        title = " ".join(f"pair{issue_id // 2}w{i}" for i in range(5))
        words = [f"own{issue_id}w{i}" for i in range(15)]
        words += [f"half{issue_id // 200}w{i}" for i in range(8)] * 20
        rows.append(
            (
                issue_id,
                "repo",
                title,
                " ".join(words),
                issue_id - 1 if issue_id % 2 else None,
            )
        )

    def spy_learned_score(training_df):
        training_dfs.append(training_df)
        return original_learned_score(training_df)

    monkeypatch.setattr(ranking, "_learned_score", spy_learned_score)
    schema = "issue_id long, repo string, title string, body string, marked_duplicate_of long"
    candidates_df = rank_duplicate_candidates(
        table(spark, schema, rows), F.col("issue_id") >= 200
    )
    assert 0 < count_shuffled_rows(candidates_df, "vector") <= 2 * len(rows)
    assert training_dfs[0].count() < 20
    assert collect_sorted_rows(training_dfs[0].groupBy("label").sum("weight")) == [
        (0.0, 9_900.0),
        (1.0, 100.0),
    ]
    top_ranked_df = candidates_df.filter("place = 1 and issue_id % 2 = 1").select(
        "issue_id", "original_id"
    )
    assert collect_sorted_rows(top_ranked_df) == [
        (issue_id, issue_id - 1) for issue_id in range(201, 400, 2)
    ]


def test_block_comparison_emits_each_pair_once_across_overlapping_buckets(burst):
    embeddings_df, _, cosines = burst
    vectors_df = build_index(embeddings_df, "id", 0.9, 0.5).vectors
    always_true = F.lit(True)
    members_df = vectors_df.select(
        "id", F.explode(F.lit([*range(-20, 0)])).alias("bucket")
    )
    compare = plan_comparison(members_df, always_true, always_true, 8_192)

    def select_pairs(tile):
        is_older = tile.targets < tile.probes[:, None]
        return tile.links(*tile.first_meetings(tile.matches & is_older))

    links = collect_sorted_rows(
        compare(vectors_df, 0.98, select_pairs, older_only=True)
    )
    is_indexed = np.isin(
        range(len(cosines)), collect_sorted_rows(vectors_df.select("id"))
    )
    expected_pairs = np.nonzero(
        np.tril(cosines >= 0.98, -1) & is_indexed & is_indexed[:, None]
    )
    assert [row[:2] for row in links] == list(zip(*expected_pairs))
    assert np.allclose([row[2] for row in links], cosines[expected_pairs])


def test_finds_dense_vector_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(3)
    base, orthogonal = rng.standard_normal((2, 1_500, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base).sum(axis=1, keepdims=True) * base
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors = np.vstack([base, 0.901 * base + math.sqrt(1 - 0.901**2) * orthogonal])
    embeddings_df = table(
        spark, "id long, embedding array<double>", list(enumerate(vectors.tolist()))
    )
    links = collect_sorted_rows(
        search.find_earliest_duplicates(embeddings_df, "id", 0.9).drop("embedding")
    )
    assert_earliest_matches(
        links, range(3_000), cosine_matrix(vectors), 0.9, recall=0.98
    )


def test_exact_duplicates_are_indexed_once(spark):
    duplicates_df = spark.range(20_000).withColumn(
        "embedding", word_counts(F.lit("disk full"))
    )
    index = build_index(duplicates_df, "id", 0.9, miss_rate=0.01)
    assert (index.vectors.count(), index.members.count()) == (1, 0)
    assert collect_sorted_rows(index.copies.groupBy("original").count()) == [
        (0, 20_000)
    ]


def test_long_texts_are_compared_without_truncation(spark):
    prefix, suffix_a, suffix_b = (
        [f"{part}{n}" for n in range(6_000)] for part in "sab"
    )
    texts = [prefix + suffix_a, prefix + suffix_b, prefix + suffix_a + ["extra"]]
    texts_df = table(
        spark, "id long, text string", list(enumerate(map(" ".join, texts)))
    )
    embeddings_df = texts_df.select("id", word_counts(F.col("text")).alias("embedding"))
    links_df = search.find_earliest_duplicates(embeddings_df, "id", 0.9).select(
        "id", "duplicate_of"
    )
    assert collect_sorted_rows(links_df) == [(0, None), (1, None), (2, 0)]


def test_word_counts_ignore_case_and_punctuation(spark):
    texts = [("b, A_a! é",), ("...",), (None,)]
    counts = evaluate(spark, "text string", texts, word_counts(F.col("text")))
    assert counts == [[("a", 2), ("b", 1), ("é", 1)], [], None]


def test_embed_text_accepts_custom_model_encoder(spark, awkward_dir, tmp_path):
    encode = model_encoder(lambda: lambda texts: [[1, len(text)] for text in texts])
    assert jobs.embed_text(spark, awkward_dir, str(tmp_path), encode).count() > 0
    stored_df = spark.read.parquet(f"{tmp_path}/embeddings").select(
        "issue_id", F.size("embedding")
    )
    assert collect_sorted_rows(stored_df) == [
        (issue["issue_id"], 2) for issue in read_issues(awkward_dir)
    ]


def test_issues_can_be_deduplicated_by_dense_vectors(spark, sample_dir, tmp_path):
    links_df = jobs.issue_dedup(spark, sample_dir, str(tmp_path), encode=hashed_words)
    ids, repos, vectors = zip(
        *collect_sorted_rows(spark.read.parquet(f"{tmp_path}/embeddings"))
    )
    cosines = cosine_matrix(np.array(vectors)) * (
        np.array(repos)[:, None] == np.array(repos)
    )
    assert_earliest_matches(
        collect_sorted_rows(links_df.drop("repo")), ids, cosines, 0.9
    )


def test_ranker_meets_recall_target_on_held_out_duplicates(spark, large_dir):
    issues_by_id = {issue["issue_id"]: issue for issue in read_issues(large_dir)}
    candidate_scores = _checked_proposals(spark, large_dir, issues_by_id)
    labelled_pairs = [
        (issue_id, original_id)
        for issue_id, issue in issues_by_id.items()
        if issue["fetched_at"] >= CUTOFF
        and (original_id := issue["marked_duplicate_of"]) in issues_by_id
        and original_id < issue_id
        and issues_by_id[original_id]["repo"] == issue["repo"]
    ]
    assert len(labelled_pairs) >= 100
    assert sum(pair in candidate_scores for pair in labelled_pairs) >= 0.85 * len(
        labelled_pairs
    )


def test_ranker_has_no_label_leakage_from_new_issues(spark, awkward_dir, tmp_path):
    issues_by_id = {issue["issue_id"]: issue for issue in read_issues(awkward_dir)}
    responses = read_table(spark, awkward_dir, "issue_responses").toArrow().to_pylist()
    for response in responses:
        if response["fetched_at"] >= CUTOFF:
            response["marked_duplicate_of"] = 0
    relabelled_dir = write_tables(tmp_path, issue_responses=responses)
    baseline = _checked_proposals(spark, awkward_dir, issues_by_id)
    assert baseline and _checked_proposals(
        spark, relabelled_dir, issues_by_id
    ) == pytest.approx(baseline)


def _checked_proposals(spark, data_dir, issues_by_id):
    rows = collect_sorted_rows(jobs.issue_duplicate_ranker(spark, data_dir))
    scores = {}
    for issue_id, original_id, score, rank in sorted(rows, key=lambda row: row[3]):
        assert issues_by_id[issue_id]["fetched_at"] >= CUTOFF and original_id < issue_id
        assert (
            issues_by_id[original_id]["repo"] == issues_by_id[issue_id]["repo"]
            and 0 <= score <= 1
        )
        scores.setdefault(issue_id, []).append(score)
        assert rank == len(scores[issue_id]) <= 5 and score == min(scores[issue_id])
    return {row[:2]: row[2] for row in rows}
