import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from dataproof.llm import jobs
from dataproof.llm.packing import (
    Piece,
    pack_documents,
    pack_pieces,
    build_padded_sequences,
)
from tests.llm.corpora import (
    documents,
    unpack_token_ids,
    make_edge_case_rows,
    make_reference_encoder,
    generate_prose,
)
from tests.support import get_final_plan


def make_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def count_tokens_per_window(windows):
    return sorted(sum(len(piece.ids) for piece in window) for window in windows)


def test_each_placement_minimises_the_sum_of_squares():
    sizes, capacity, fill_levels = random.Random(0).choices(range(1, 21), k=400), 20, []

    def sum_of_squares(candidate):
        return sum(n * n for level, n in Counter(candidate).items() if level < capacity)

    for size in sizes:
        fill_levels = sorted([*fill_levels, 0], reverse=True)
        feasible_bins = (
            i for i, level in enumerate(fill_levels) if level + size <= capacity
        )
        candidates = (
            [*fill_levels[:i], fill_levels[i] + size, *fill_levels[i + 1 : -1]]
            for i in feasible_bins
        )
        fill_levels = min(candidates, key=sum_of_squares)
    assert count_tokens_per_window(
        pack_pieces(make_pieces(sizes), capacity, 1_000, False)
    ) == sorted(fill_levels)


@pytest.mark.parametrize("max_open, partly_filled", [(1_000, 1), (101, 3)])
def test_splitting_to_fill_leaves_one_partial_window_per_flush(max_open, partly_filled):
    fill_levels = count_tokens_per_window(
        pack_pieces(make_pieces([13] * 303), 20, max_open, True)
    )
    assert (
        sum(fill_levels) == 13 * 303
        and sum(level < 20 for level in fill_levels) == partly_filled
    )


def test_every_token_appears_in_exactly_one_piece(spark):
    rows = [
        (doc_id, generate_prose(doc_id, 3 * doc_id)) for doc_id in range(120)
    ] + make_edge_case_rows()
    encoding = jobs.default_encoding()
    pieces = pack_documents(documents(spark, rows), encoding, capacity=256).checkpoint()
    token_counts = Counter()
    sequences = defaultdict(list)
    for piece in pieces.orderBy("offset").collect():
        ids = unpack_token_ids(piece.ids)
        assert 0 < piece.length == len(ids) and piece.offset == len(
            sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id] += ids
        token_counts.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    encode = make_reference_encoder(encoding)
    encoded = [(doc_id, encode(text)) for doc_id, text in rows]
    assert token_counts == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in build_padded_sequences(pieces, 256, 7).collect()
    } == {
        sequence_id: ids + [7] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), jobs.default_encoding()).collect() == []


def test_job_has_low_padding_and_no_shuffle(spark, sample_dir):
    pieces = jobs.packed_sequences(spark, sample_dir)
    assert "Exchange" not in get_final_plan(pieces)
    sequence_lengths = [
        row[1] for row in pieces.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) == 2_048 and sum(
        sequence_lengths
    ) > 0.99 * 2_048 * len(sequence_lengths)
