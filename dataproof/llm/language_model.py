"""Score texts with an n-gram model represented as a backoff automaton (Allauzen et al., 2003).

The model contains every n-gram in the training set, so it grows with the corpus and is never loaded
on a single machine. Each block of texts receives counts for only the n-grams it contains, builds
the reachable part of the automaton, and traverses it from left to right.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.values import is_true, quoted
from dataproof.llm.support.arrays import (
    GOLDEN_RATIO_64,
    hash_sequences,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from dataproof.llm.support.scratch import materialize, scratch_tables
from dataproof.llm.support.tally import BLOCK_BYTES, BlockedCorpus
from dataproof.llm.support.tasks import as_text_column
from dataproof.llm.support.words import split_words

# End-of-text token. It also serves as the initial history for the next text.
_END_TOKEN = GOLDEN_RATIO_64
_ROOT_STATE = 0
_TOKENS_PER_LANE = 128

# A history's prior scales with its count to this power, roughly like its distinct successor count.
_PRIOR_GROWTH = 0.7


def score_texts(
    docs: DataFrame,
    train_filter: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: int = 3,
    prior: float = 16.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an n-gram model on the rows matching `train_filter` and score every row with it.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended per text.
    A token seen `c` times among `N` tokens, `V` of them distinct, has `P(w) = (c + 1) / (N + V + 1)`.
    Higher-order n-grams are smoothed with a Dirichlet prior (MacKay and Peto, 1995):
    `P(w | h) = (c(hw) + a * P(w | h without its first token)) / (c(h) + a)`, where
    `a = prior * c(h) ** 0.7`. The model is not pruned, and n-grams are identified by 64-bit hashes.

    Returns each row's id, `learned` (the value of `train_filter`, false for null), `n_tokens`,
    `n_known` (tokens seen in training), `train_tokens` (N), and the log10 probability of the text
    under the unigram model (`base_score`) and the full model (`score`).

    A null text is treated as empty and contains only the end token. Texts are never truncated.
    Duplicate rows and rows with null ids are each counted and scored. If the training set is empty,
    every token is out of vocabulary and all scores are 0. Empty input returns no rows.
    """
    if order < 1 or prior <= 0:
        raise ValueError("The order and the prior must be positive.")
    input_df = docs.select(
        quoted(id_column).alias("id"),
        is_true(train_filter).alias("learned"),
        as_text_column(text_column),
    )
    with scratch_tables(docs) as stage:
        corpus = BlockedCorpus(input_df, stage, block_bytes)
        ngram_counts = [
            corpus.tally(partial(_count_ngrams, length=n)) for n in range(1, order + 1)
        ]
        vocab_size, train_tokens = ngram_counts[0].distinct_and_total()
        scores_df = corpus.map_with(
            ngram_counts,
            partial(_score_block, events=train_tokens + vocab_size + 1, prior=prior),
            f"{input_df.drop('text').schema.toDDL()}, "
            "n_tokens long, n_known long, base_score double, score double",
        )
        return materialize(scores_df).select(
            F.col("id").alias(id_column),
            "learned",
            "n_tokens",
            "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )


class _Grams(NamedTuple):
    """The distinct n-grams of one length in a block, sorted by key."""

    keys: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray
    last_tokens: np.ndarray


class _TokenStream:
    """The concatenated tokens of all texts in a block."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts, lower=True)
        self.tokens = np.insert(words.hashes(), words.offsets[1:], _END_TOKEN)
        self.lengths = words.counts + 1

    def keys(self, max_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per length, the key of the n-gram ending at each position and the positions where
        it fits within one text. The last text's end token wraps around as the first text's history.
        """
        keys = np.zeros_like(self.tokens)
        history_lengths = concat_ranges(1, self.lengths)
        for length in range(1, max_length + 1):
            keys = _extend_ngrams(np.roll(keys, 1), self.tokens)
            yield keys, np.flatnonzero(history_lengths >= length - 1)

    def grams(self, max_length: int) -> Iterator[_Grams]:
        """Yield the distinct n-grams of each length with their history and suffix keys."""
        prev_keys = np.zeros_like(self.tokens)
        for keys, positions in self.keys(max_length):
            sorted_positions, offsets = _group_by_key(keys, positions)
            ends = sorted_positions[offsets[:-1]]
            yield _Grams(
                keys[ends], prev_keys[ends - 1], prev_keys[ends], self.tokens[ends]
            )
            prev_keys = keys


class _Level(NamedTuple):
    """The n-grams of one length that were seen in training.

    `chances` holds the conditional probability of each n-gram's last token. When an n-gram is used
    as a history, its backoff weight is `weights / masses`. `suffixes` index into the previous level.
    """

    keys: np.ndarray
    chances: np.ndarray
    weights: np.ndarray
    masses: np.ndarray
    suffixes: np.ndarray
    ends_text: np.ndarray

    @classmethod
    def root(cls, events: int) -> "_Level":
        """Build the level for the empty history, which applies add-one smoothing to unigrams."""
        fields = (np.uint64(0), 1 / events, events, events, _ROOT_STATE, False)
        return cls(*(np.array([value]) for value in fields))

    def extended(self, ngrams: _Grams, counts: np.ndarray, prior: float) -> "_Level":
        """Build the next level from the n-grams that are one token longer and their counts."""
        seen, key_index = counts > 0, pd.Index(self.keys)
        history = key_index.get_indexer(ngrams.histories[seen])
        suffixes = key_index.get_indexer(ngrams.suffixes[seen])
        counts = counts[seen]
        ends_text = ngrams.last_tokens[seen] == _END_TOKEN
        probs = (counts + self.weights[history] * self.chances[suffixes]) / self.masses[
            history
        ]
        weights = prior * counts**_PRIOR_GROWTH
        return _Level(
            ngrams.keys[seen], probs, weights, counts + weights, suffixes, ends_text
        )


class _NgramAutomaton:
    """Backoff automaton with one state per training n-gram and a root for the empty history.

    A token's arc leads to the n-gram that extends the state by that token, and shares its index.
    If no such arc exists, the failure arc leads to the state's suffix and applies the backoff weight.
    """

    def __init__(self, levels: list[_Level]) -> None:
        states = _Level(*map(np.concatenate, zip(*levels)))
        sizes = np.array([len(level.keys) for level in levels])
        level_starts = lengths_to_offsets(sizes)[:-1]
        self._order = len(levels) - 1
        self._keys = states.keys
        self._arcs = pd.Index(states.keys)
        self._weights = np.log10(states.chances)
        self._unknown = self._weights[_ROOT_STATE]
        self._failures = states.suffixes + np.repeat(
            [_ROOT_STATE, *level_starts[:-1]], sizes
        )
        self._backoffs = np.log10(states.weights / states.masses)
        # End tokens lead to the end-token unigram. Top-order n-grams can't extend, so use their suffix.
        self._targets = np.arange(len(states.keys))
        self._targets[states.ends_text] = states.ends_text.argmax()
        self._targets[level_starts[-1] :] = self._targets[
            self._failures[level_starts[-1] :]
        ]

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        A state depends only on the last `order - 1` tokens. Each lane starts that many tokens early
        to reach its segment in the correct state, so traversal can be vectorized across lanes.
        """
        num_lanes = -(-len(tokens) // _TOKENS_PER_LANE)
        warmup = self._order - 1
        padded = np.full(warmup + num_lanes * _TOKENS_PER_LANE, _END_TOKEN)
        padded[warmup : warmup + len(tokens)] = tokens
        states = np.full(num_lanes, _ROOT_STATE)
        scores = []
        for position in range(warmup + _TOKENS_PER_LANE):
            scores.append(
                self.step(states, padded[position::_TOKENS_PER_LANE][:num_lanes])
            )
        return np.column_stack(scores[warmup:]).ravel()[: len(tokens)]

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by its token and return the log10 weight of the arcs taken."""
        scores = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                _extend_ngrams(self._keys[states[pending]], tokens[pending])
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            scores[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            at_root = states[pending] == _ROOT_STATE
            scores[pending[at_root]] += self._unknown
            pending = pending[~at_root]
            scores[pending] += self._backoffs[states[pending]]
            states[pending] = self._failures[states[pending]]
        return scores

    def from_root(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an in-vocabulary mask and the unigram log10 probability of each token."""
        arcs = self._arcs.get_indexer(_extend_ngrams(np.zeros_like(tokens), tokens))
        return arcs >= 0, np.where(arcs >= 0, self._weights[arcs], self._unknown)


def _extend_ngrams(histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return hash_sequences([histories, tokens])


def _group_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sorted_positions = positions[np.argsort(keys[positions])]
    return sorted_positions, run_offsets(keys[sorted_positions])


def _count_ngrams(block: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all of a block's n-gram keys for lookup, counting occurrences in training texts only."""
    stream = _TokenStream(block["text"])
    *_, (keys, positions) = stream.keys(length)
    sorted_positions, offsets = _group_by_key(keys, positions)
    is_training = np.repeat(
        block["learned"].to_numpy(zero_copy_only=False), stream.lengths
    )
    return keys[sorted_positions[offsets[:-1]]], list_sums(
        is_training[sorted_positions], offsets
    )


def _score_block(
    block: pa.RecordBatch, totals: list[np.ndarray], events: int, prior: float
) -> pa.Table:
    stream = _TokenStream(block["text"])
    levels = [_Level.root(events)]
    for ngrams, counts in zip(stream.grams(len(totals)), totals):
        levels.append(levels[-1].extended(ngrams, counts, prior))
    automaton = _NgramAutomaton(levels)
    in_vocab, unigram_scores = automaton.from_root(stream.tokens)
    offsets = lengths_to_offsets(stream.lengths)
    return pa.table(
        {
            "id": block["id"],
            "learned": block["learned"],
            "n_tokens": stream.lengths,
            "n_known": list_sums(in_vocab, offsets),
            "base_score": list_sums(unigram_scores, offsets),
            "score": list_sums(automaton.walk(stream.tokens), offsets),
        }
    )
