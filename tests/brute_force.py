"""Brute-force all-pairs ground truth and accuracy assertions for similarity search."""

import json
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

TOLERANCE = 1e-6


def read_issues(data_dir):
    """Return the latest response that has a title for each issue, sorted by issue id."""
    responses = pq.read_table(f"{data_dir}/issue_responses.parquet").to_pylist()
    issues = {}
    for response in sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    ):
        try:
            payload = json.loads(response["payload"])
        except (TypeError, ValueError):
            continue
        if isinstance(payload, dict) and isinstance(payload.get("title"), str):
            body = payload.get("body")
            text = f"{payload['title']} {body if isinstance(body, str) else ''}"
            issues[response["issue_id"]] = {**response, "text": text}
    return [issues[issue_id] for issue_id in sorted(issues)]


def cosine_matrix(vectors):
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)
    return cosines


def text_cosines(texts, scopes=None):
    term_counts = [
        Counter(word.lower() for word in re.findall(r"[^\W_]+", text)) for text in texts
    ]
    vocabulary = {word: column for column, word in enumerate(set().union(*term_counts))}
    vectors = np.zeros((len(texts), len(vocabulary)))
    for row, counts in enumerate(term_counts):
        vectors[row, [vocabulary[word] for word in counts]] = list(counts.values())
    same_scope = 1 if scopes is None else np.array(scopes)[:, None] == np.array(scopes)
    return cosine_matrix(vectors) * same_scope


def assert_earliest_matches(matches, ids, cosines, threshold, recall=0.95):
    """Check the validity and recall of `matches`, sorted rows of (id, duplicate_of, similarity)."""
    assert [match[0] for match in matches] == list(ids)
    index_by_id = {record_id: row for row, record_id in enumerate(ids)}
    num_expected = num_correct = 0
    for row, (_, original_id, similarity) in enumerate(matches):
        earlier_matches = np.flatnonzero(cosines[row, :row] >= threshold + TOLERANCE)
        num_expected += len(earlier_matches) > 0
        if original_id is None:
            assert similarity is None
            continue
        assert index_by_id[original_id] < row and similarity >= threshold - TOLERANCE
        assert similarity == pytest.approx(
            cosines[row, index_by_id[original_id]], abs=1e-9
        )
        num_correct += (
            len(earlier_matches) > 0 and index_by_id[original_id] <= earlier_matches[0]
        )
    assert num_expected > 0 and num_correct >= int(recall * num_expected)


def assert_groups(groups, ids, cosines, threshold, recall=0.95):
    """Check the validity and recall of `groups`, sorted rows of (id, group_id, group_size)."""
    assert [group[0] for group in groups] == list(ids)
    loose_components = dict(
        zip(ids, _find_connected_components(ids, cosines >= threshold - TOLERANCE))
    )
    strict_components = dict(
        zip(ids, _find_connected_components(ids, cosines >= threshold + TOLERANCE))
    )
    has_match = dict(zip(ids, (cosines >= threshold + TOLERANCE).any(axis=1)))
    sizes = Counter(group_id for _, group_id, _ in groups)
    group_ids = {member: group_id for member, group_id, _ in groups}
    for member, group_id, size in groups:
        assert group_ids[group_id] == group_id <= member and size == sizes[group_id]
        assert loose_components[member] == loose_components[group_id]
    num_correct = sum(
        has_match[member] and group_ids[member] <= strict_components[member]
        for member in ids
    )
    assert num_correct >= int(recall * sum(has_match.values())) > 0


def assert_nearest(neighbours, ids, cosines, threshold, count, recall=0.9):
    """Check the ranking and recall of `neighbours`, rows of (id, neighbour id, similarity, rank)."""
    index_by_id = {record_id: row for row, record_id in enumerate(ids)}
    assert len({row[:2] for row in neighbours}) == len(neighbours)
    scores_by_id, num_correct = {}, 0
    for record_id, neighbour_id, similarity, rank in sorted(
        neighbours, key=lambda row: row[3]
    ):
        exact_scores = cosines[index_by_id[record_id]]
        assert similarity == pytest.approx(
            exact_scores[index_by_id[neighbour_id]], abs=1e-9
        )
        assert similarity >= threshold - TOLERANCE
        scores_by_id.setdefault(record_id, []).append(similarity)
        assert rank == len(scores_by_id[record_id]) <= count and similarity == min(
            scores_by_id[record_id]
        )
        num_correct += (exact_scores > similarity + TOLERANCE).sum() < count
    num_expected = np.minimum(
        (cosines >= threshold + TOLERANCE).sum(axis=1), count
    ).sum()
    assert num_correct >= int(recall * num_expected) > 0


def _find_connected_components(ids, adjacency):
    component_ids = [None] * len(ids)
    unvisited = np.ones(len(ids), bool)
    for start in range(len(ids)):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            unvisited[frontier] = False
            for node in frontier:
                component_ids[node] = ids[start]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return component_ids
