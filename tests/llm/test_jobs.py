"""Test the jobs' derived columns on a stored corpus with edge cases and column name collisions."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from dataproof.llm import jobs
from dataproof.plans.registry import jobs_in
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_reference_encoder,
    generate_prose,
)
from tests.support import assert_same_rows, collect_sorted_rows, table

ROWS = [
    (doc_id, generate_prose(doc_id, 40 * doc_id)) for doc_id in range(40)
] + make_edge_case_rows()[:6]
TABLES = {
    "documents": (
        "doc_id long, text string, lang string",
        [(doc_id, text, "one" if doc_id % 5 else None) for doc_id, text in ROWS],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>, label int",
        [(3, [1.0, 0.1], 0), (2, [2.0, 0.1], 0), (1, [1.0, 0.1], 1), (0, None, 0)],
    ),
    "benchmark": (
        "item_id long, text string",
        [(9, generate_prose(3, 12)), (10, generate_prose(3, 24))],
    ),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, (ddl, rows) in TABLES.items():
        documents(spark, rows, ddl).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    for name, (ddl, _) in TABLES.items():
        table(spark, ddl, []).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def encoded():
    encode = make_reference_encoder(jobs.default_encoding())
    return {doc_id: np.array(encode(text), "<u4") for doc_id, text in ROWS}


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("name", jobs_in(jobs))
def test_empty_tables_return_no_rows(spark, blank_dir, name):
    assert jobs_in(jobs)[name](spark, blank_dir).collect() == []


def test_contamination_counts_overlapping_words_once_and_items_separately(
    spark, corpus_dir
):
    contaminated = jobs.benchmark_contamination(spark, corpus_dir).filter(
        "contaminated"
    )
    assert collect_sorted_rows(contaminated.drop("items_sha256")) == [
        (3, 120, 24, 2, True)
    ]


def test_embedding_duplicates_match_only_within_same_label(spark, corpus_dir):
    expected = [(0, 0, 0, True), (1, 0, 1, True), (2, 1, 2, True), (3, 1, 2, False)]
    assert collect_sorted_rows(jobs.embedding_duplicates(spark, corpus_dir)) == expected


def test_language_model_trains_on_all_but_one_fold(spark, corpus_dir):
    scores = jobs.language_model_scores(spark, corpus_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 7) == 2) for row in scores)
    train_tokens = sum(row.n_tokens for row in scores if not row.held_out)
    assert [row.train_tokens for row in scores] == [train_tokens] * len(ROWS)


def test_held_out_labels_do_not_leak_into_language_identifier(spark, tmp_path):
    rows = [
        (n, text, "secret" if assign_fold(n, 4) == 2 else "one")
        for n, text in ROWS[:44]
    ]
    table(spark, TABLES["documents"][0], rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = jobs.document_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in predictions} == {"one", "und"}
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in predictions)


def test_piece_checksums_match_token_ids(spark, corpus_dir, encoded):
    pieces = jobs.packed_sequences(spark, corpus_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, encoded.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            encoded[piece.doc_id][piece.start :][: piece.length]
        )


def test_documents_are_stored_contiguously_in_id_order(spark, corpus_dir, encoded):
    starts = [0, *accumulate(map(len, encoded.values()))]
    assert collect_sorted_rows(jobs.stored_token_ids(spark, corpus_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]


def test_shards_are_balanced_and_preserve_all_texts(spark, corpus_dir):
    sharded = jobs.shuffled_shards(spark, corpus_dir)
    texts = ((doc_id, (text or "").encode()) for doc_id, text in ROWS)
    assert_same_rows(
        collect_sorted_rows(sharded.drop("shard", "slot")),
        [
            (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
            for doc_id, data in texts
        ],
    )
    sizes = Counter(row.shard for row in sharded.collect())
    assert sorted(sizes) == list(range(24)) and set(sizes.values()) == {1, 2}
