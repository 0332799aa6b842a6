import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from dataproof.llm import jaccard_join, jobs
from dataproof.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from dataproof.llm.prefix_index import PrefixIndex
from dataproof.llm.support import packs
from dataproof.llm.support.arrays import lengths_to_offsets
from tests.llm.corpora import (
    track_packed_row_counts,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_on_whitespace,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    settings,
)


def shingle_set(text, size):
    words = tuple(split_on_whitespace(text))
    starts = range(max(len(words) - size, 0) + 1 if words else 0)
    return frozenset(words[start : start + size] for start in starts)


def generate_near_duplicates(seed):
    """Generate texts by lightly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [generate_prose(seed + size, size).split() for size in (3, 9, 40, 60, 120)]
    while len(texts) < 260:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "xyZ", k=rng.randint(0, 2)
            )
        texts.append(words)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def find_similar_pairs_brute_force(sets, threshold):
    return [
        (a, b) for a, b in combinations(sets, 2) if len(a & b) >= threshold * len(a | b)
    ]


@pytest.mark.parametrize("words, threshold", [(5, 0.8), (2, 0.9)])
def test_groups_and_pairs_match_brute_force(spark, monkeypatch, words, threshold):
    monkeypatch.setattr(packs, "_VISITORS_PER_SHIFT", 7)
    rows = generate_near_duplicates(words)
    similarity = SimilarityConfig(words, threshold, block_bytes=9_000, pack_tokens=400)
    shingles_by_doc = {doc_id: shingle_set(text, words) for doc_id, text in rows}
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingles_by_doc.items())
        if shingles
    }
    edges = find_similar_pairs_brute_force(canonical_ids, similarity.ratio)
    groups = dict(canonical_ids)
    for a, b in edges:
        low, high = sorted((groups[a], groups[b]))
        groups = {
            shingles: low if group == high else group
            for shingles, group in groups.items()
        }
    component_ids = {
        doc_id: groups.get(shingles, doc_id)
        for doc_id, shingles in shingles_by_doc.items()
    }

    docs = documents(spark, rows)
    assert_same_rows(
        collect_sorted_rows(find_similar_groups(docs, similarity=similarity)),
        [
            (n, len(shingles_by_doc[n]), component_id, component_id == n)
            for n, component_id in component_ids.items()
        ],
    )
    members, pairs = find_similar_pairs(docs, similarity=similarity)
    assert_same_rows(
        collect_sorted_rows(pairs),
        [
            (
                *sorted((canonical_ids[a], canonical_ids[b])),
                len(a & b),
                len(a & b) / len(a | b),
            )
            for a, b in edges
        ],
    )
    duplicates = {
        (n, canonical_ids[shingles])
        for n, shingles in shingles_by_doc.items()
        if canonical_ids.get(shingles, n) != n
    }
    assert {
        (n, canonical_id)
        for n, canonical_id in collect_sorted_rows(members)
        if n != canonical_id
    } == duplicates


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_prefix_index_filters_have_no_false_negatives(threshold):
    rng = random.Random(1)
    sets = [sorted(rng.sample(range(24), rng.randint(1, 24))) for _ in range(300)]
    sizes = np.array([len(tokens) for tokens in sets])
    index = PrefixIndex(
        sizes, np.concatenate(sets), lengths_to_offsets(sizes), threshold
    )
    for _ in range(200):
        probe = set(rng.sample(range(-1, 26), rng.randint(1, 26)))
        matches, _ = index.matches(
            len(probe), np.array(sorted(probe)), np.ones(len(sets), bool)
        )
        is_similar = (
            len(probe & {*tokens}) >= threshold * len(probe | {*tokens})
            for tokens in sets
        )
        assert matches.tolist() == np.flatnonzero(list(is_similar)).tolist()


def test_large_near_duplicate_cluster_skips_pairwise_comparisons(spark, monkeypatch):
    packed_row_counts = track_packed_row_counts(monkeypatch, jaccard_join)
    words = generate_prose(0, 150).split()
    rows = [
        (n, " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 :]]))
        for n in range(3_000)
    ]
    groups = find_similar_groups(documents(spark, rows))
    assert collect_sorted_rows(groups.groupBy("component_id").count()) == [(0, 3_000)]
    assert packed_row_counts == [0]


def test_rare_shingle_probes_only_packs_containing_it(spark, monkeypatch):
    packed_row_counts = track_packed_row_counts(monkeypatch, jaccard_join)

    def replace_words(words, positions, prefix):
        return [
            f"{prefix}at{pos}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    core_docs = [
        replace_words(generate_prose(0, 150).split(), [10 + n % 60], f"first{n}")
        for n in range(600)
    ]
    border_docs = [
        replace_words(words, [90, 110, 130], f"second{n}")
        for n, words in enumerate(core_docs[:200])
    ]
    docs = documents(spark, enumerate(map(" ".join, core_docs + border_docs)))
    groups = find_similar_groups(docs, similarity=SimilarityConfig(pack_tokens=3_000))
    assert collect_sorted_rows(groups.groupBy("component_id").count()) == [(0, 800)]
    assert packed_row_counts[0] <= len(core_docs) + len(border_docs)


def test_deduplication_handles_edge_cases_and_pair_at_threshold(spark):
    rows = make_edge_case_rows() + [
        (1, "a b c d e f g h"),
        (2, "A b\tc d e f g h i"),
        (3, "a b c d e f g"),
    ]
    rows += [
        (4, f"{generate_prose(1004, 200_000)} more"),
        (5, generate_prose(3, 40)),
        (6, "x y"),
        (7, "X  y"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    is_duplicate = "doc_id in (2, 7, 1004) or doc_id is null and text is not null"
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        docs.filter(f"({is_duplicate}) is not true").distinct()
    )


def test_deduplication_shuffles_rows_once(spark):
    docs = documents(spark, [(1, "a"), (2, "a")]).checkpoint()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert get_final_plan(drop_near_duplicates(docs)).count("Exchange") == 2


def test_empty_table(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []


def test_job_matches_equivalent_sql(spark, sample_dir):
    result = jobs.near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(result, jobs.near_duplicate_documents, sample_dir)
