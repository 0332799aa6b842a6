import numpy as np
import pytest

from dataproof.llm import embedding_dedup
from dataproof.llm.embedding_dedup import find_near_duplicate_vectors
from dataproof.llm.lattice import nearest_points, shortest_vectors
from dataproof.llm.support import packs
from tests.llm.corpora import track_packed_row_counts, documents
from tests.support import assert_same_rows, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Rotate each unit vector in a random direction so its similarity to the original is `cosine`."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def search(spark, matrix, **options):
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())]
    return np.array(
        collect_sorted_rows(
            find_near_duplicate_vectors(
                documents(spark, rows, VECTOR_SCHEMA), **options
            )
        )
    )


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    minimal_vectors = shortest_vectors()
    nearest = nearest_points(points)
    assert (
        len(minimal_vectors) == 240 and (np.square(minimal_vectors).sum(1) == 2).all()
    )
    assert (nearest.sum(1) % 2 == 0).all() and (np.ptp(nearest % 1, axis=1) == 0).all()
    assert ((points - nearest) @ minimal_vectors.T <= 1).all()


def test_meets_recall_at_threshold_with_no_matches_below_it(spark):
    rng = np.random.default_rng(1)
    first, second = np.split(normalize_rows(rng.normal(size=(1_200, 48))), 2)
    above = rotate_to_cosine(rng, first, 0.98001)
    below = rotate_to_cosine(rng, second, 0.97999)
    matrix = np.vstack([first, above, second, below])
    match_counts = search(spark, matrix)[:, 1]
    assert (
        match_counts.max() == 1
        and match_counts[:1_200].mean() >= 0.98
        and not match_counts[1_200:].any()
    )


def test_split_cluster_has_exact_counts_and_transitive_matches_form_one_group(spark):
    rng = np.random.default_rng(2)
    cluster = rotate_to_cosine(
        rng, np.repeat(normalize_rows(rng.normal(size=(1, 32))), 200, axis=0), 0.998
    )
    angles = np.arange(12) * 0.11
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    matrix = np.vstack(
        [cluster, cluster[:50], 3 * cluster[:5], chain, rng.normal(size=(100, 32))]
    )
    result = search(spark, matrix, pack_size=32)
    assert (
        result[:, 1]
        == (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.98).sum(1) - 1
    ).all()
    assert result[:, 2].tolist() == [0] * 255 + [255] * 12 + list(range(267, 367))


def test_boundary_vectors_are_compared_with_entire_cluster_in_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(packs, "_VISITORS_PER_SHIFT", 40)
    rng = np.random.default_rng(3)
    centre = np.repeat(normalize_rows(rng.normal(size=(1, 32))), 300, axis=0)
    matrix = rotate_to_cosine(rng, centre, rng.uniform(0.985, 1, (300, 1)))
    result = search(spark, matrix, pack_size=32, recall=1 - 1e-9)
    assert (result[:, 1] == (matrix @ matrix.T >= 0.98).sum(1) - 1).all()


def test_tight_cluster_skips_pairwise_comparisons(spark, monkeypatch):
    packed_row_counts = track_packed_row_counts(monkeypatch, embedding_dedup)
    result = search(spark, 1 + np.random.default_rng(4).normal(0, 0.002, (5_000, 16)))
    assert (result[:, 1:3] == [4_999, 0]).all() and packed_row_counts == [0]


def test_anisotropic_vectors_produce_few_candidates_without_losing_recall(
    spark, monkeypatch
):
    packed_row_counts = track_packed_row_counts(monkeypatch, embedding_dedup)
    rng = np.random.default_rng(5)
    anisotropic = normalize_rows(rng.normal(1.7, 1, (4_000, 64)))
    matrix = np.vstack([rotate_to_cosine(rng, anisotropic[:200], 0.98001), anisotropic])
    match_counts = search(spark, matrix)[:, 1]
    assert match_counts[:400].mean() >= 0.98 and not match_counts[400:].any()
    assert packed_row_counts[0] < 2 * len(matrix)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)]
    rows += [(20, [1.0, 2.0], 1), (20, [1.0, 2.0], 1), (None, [1e200, 2e200], 1)]
    rows += [(21, [1.0, 2.0], 2), (22, [1.0, 2.0], None), (23, [1.0, 2.0], None)]
    rows += [(24, [1.0, 2.0, 0.0], 1), (25, [1.0] * 20_000, 1)]
    result = find_near_duplicate_vectors(
        documents(spark, rows, VECTOR_SCHEMA), within="label"
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(12), 21, 22, 23, 24, 25]
    ]
    assert_same_rows(
        collect_sorted_rows(result),
        singletons + 2 * [(20, 2, 20, True)] + [(None, 2, 20, False)],
    )


def test_empty_table_and_invalid_arguments(spark):
    assert (
        find_near_duplicate_vectors(documents(spark, [], VECTOR_SCHEMA)).collect() == []
    )
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(documents(spark, [], VECTOR_SCHEMA), recall=1)
