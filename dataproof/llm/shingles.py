"""Convert each text to a set of shingles (word n-grams), sorted by ascending document frequency."""

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dataproof.llm.support.arrays import (
    count_distinct,
    hash_sequences,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from dataproof.llm.support.scratch import StageFn
from dataproof.llm.support.tally import BlockedCorpus
from dataproof.llm.support.words import split_words

# A token stores its frequency bin (four bins per doubling) above this many bits of its hash.
_HASH_BITS = 56
_MAX_FREQUENCY_BIN = 127


def build_shingle_sets(
    df: DataFrame, words: int, threshold: Fraction, stage: StageFn, block_bytes: int
) -> DataFrame:
    """Replace `text` with the `size`, `tokens` and `digest` of its shingle set.

    Shingles are counted across all rows, and those found in only one row are omitted from `tokens`.
    If a set has too few tokens to reach `threshold` with any other, `tokens` and `digest` are null.
    """
    corpus = BlockedCorpus(df, stage, block_bytes)
    return corpus.map_with(
        [corpus.tally(partial(_count_shingles, words=words))],
        partial(_sort_sets_by_frequency, words=words, threshold=threshold),
        f"{df.drop('text').schema.toDDL()}, size long, digest binary, tokens array<long>",
    )


def _shingle_sets(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes, each text's sorted indices into them, and offsets."""
    words = split_words(texts, lower=True)
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
    offsets = lengths_to_offsets(padded_lengths)
    counts = np.maximum(padded_lengths - length + 1, 0)
    word_hashes = np.zeros(offsets[-1] + length, np.uint64)
    word_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    hashes = hash_sequences(
        [word_hashes[shift : shift + offsets[-1]] for shift in range(length)]
    )
    keys, key_idx = np.unique(
        hashes[concat_ranges(offsets[:-1], counts)], return_inverse=True
    )
    members = count_distinct(parent_indices(counts) << 32 | key_idx)[0]
    return (
        keys,
        members & 0xFFFFFFFF,
        np.searchsorted(members, np.arange(len(texts) + 1) << 32),
    )


def _count_shingles(block: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    keys, members, _ = _shingle_sets(block["text"], words)
    return keys, np.bincount(members)


def _sort_sets_by_frequency(
    block: pa.RecordBatch, totals: list[np.ndarray], words: int, threshold: Fraction
) -> pa.Table:
    keys, members, offsets = _shingle_sets(block["text"], words)
    sizes, is_shared = np.diff(offsets), totals[0] > 1
    shared_counts = list_sums(is_shared[members], offsets)
    can_match = (sizes > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    frequency_bins = np.minimum(
        4 * np.log2(totals[0] + 0.5), _MAX_FREQUENCY_BIN
    ).astype(np.int64)
    token_ids = frequency_bins << _HASH_BITS | (keys >> 64 - _HASH_BITS).view(np.int64)
    digests = [None] * len(sizes)
    tokens = [None] * len(sizes)
    for row in np.flatnonzero(can_match):
        key_idx = members[offsets[row] : offsets[row + 1]]
        digests[row] = hashlib.blake2b(keys[key_idx], digest_size=16).digest()
        tokens[row] = np.sort(token_ids[key_idx[is_shared[key_idx]]])
    return (
        pa.table(block.drop_columns("text"))
        .append_column("size", pa.array(sizes))
        .append_column("digest", pa.array(digests, pa.binary()))
        .append_column("tokens", pa.array(tokens, pa.list_(pa.int64())))
    )
