"""Surface-level text quality signals: heuristic metrics and hashed features."""

import string

import numpy as np
import pyarrow as pa

from dataproof.llm.support.arrays import (
    count_distinct,
    hash_sequences,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from dataproof.llm.support.words import split_words

NUM_FEATURES = 1 << 18

# Per-byte character classes. Non-ASCII bytes are treated as lowercase letters.
_SMALL, _CAPITAL, _DIGIT, _SPACE, _STOP, _PUNCTUATION, _SYMBOL = range(7)
_ASCII_CHAR_CLASSES = {
    string.ascii_lowercase: _SMALL,
    string.ascii_uppercase: _CAPITAL,
    string.digits: _DIGIT,
    string.whitespace: _SPACE,
    ".,": _STOP,
    "!?:;'\"()-": _PUNCTUATION,
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for chars, char_class in _ASCII_CHAR_CLASSES.items()
            if chr(code) in chars
        ),
        _SYMBOL,
    )
    for code in range(128)
).ljust(256, bytes([_SMALL]))

_REPEAT_DISTANCE = 3
_BINS_PER_MEASURE = 8
# Sorting by `text_idx << 44 | hash >> 20` groups equal hashes within each text.
_HASH_BITS = 44


class TextSignals:
    """Quality signals for one slice of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = words = split_words(texts)
        self.word_counts = words.counts
        self._kinds = np.frombuffer(words.data.translate(_CHAR_CLASS_TABLE), np.uint8)
        self._hashes = words.hashes()
        self._text = parent_indices(words.counts)
        self._place = concat_ranges(0, words.counts)
        ends = words.starts + words.lengths
        self._edges = [
            self._kinds[positions] for positions in (words.starts, ends - 2, ends - 1)
        ]
        self._echoes = np.zeros(len(self._hashes), np.uint8)
        for lag in range(1, _REPEAT_DISTANCE + 1):
            is_repeat = (self._hashes == np.roll(self._hashes, lag)) & (
                self._place >= lag
            )
            self._echoes |= is_repeat.view(np.uint8) << lag - 1
        self.measures = self._measure()

    def _measure(self) -> dict[str, np.ndarray]:
        """Compute quality metrics as ratios from 0 to 1, all of which are low in ordinary prose."""
        words = self._words
        char_classes = self._kinds
        num_words = np.maximum(self.word_counts, 1)
        num_bytes = np.maximum(list_sums(words.lengths, words.offsets), 1)

        def byte_ratio(mask: np.ndarray) -> np.ndarray:
            return list_sums(mask, words.text_starts) / num_bytes

        def word_ratio(mask: np.ndarray) -> np.ndarray:
            return list_sums(mask, words.offsets) / num_words

        first_is_punct, second_last_is_punct, last_is_punct = (
            edge > _SPACE for edge in self._edges
        )
        vocab_size, top_word_count = self._repeats(self._hashes, self._text)
        has_trigram = self._place >= 2
        trigrams = hash_sequences([np.roll(self._hashes, lag) for lag in range(3)])
        distinct_trigrams = self._repeats(
            trigrams[has_trigram], self._text[has_trigram]
        )[0]
        return {
            "symbols": byte_ratio(char_classes == _SYMBOL),
            "signs": byte_ratio(char_classes > _SPACE),
            "capitals": byte_ratio(char_classes == _CAPITAL),
            "ragged_words": word_ratio(
                last_is_punct & (first_is_punct | second_last_is_punct)
            ),
            "doubled_words": word_ratio(self._echoes & 1),
            "echoed_words": word_ratio(self._echoes > 0),
            "commonest_word": np.maximum(top_word_count - 1, 0) / num_words,
            "narrow_vocabulary": 1 - np.log1p(vocab_size) / np.log1p(num_words),
            "repeated_phrases": (np.maximum(num_words - 2, 0) - distinct_trigrams)
            / num_words,
        }

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors as indices, values and offsets.

        They hold the square roots of the relative frequencies of words and word shapes, plus the
        bin of each metric, so their norm does not depend on text length.
        """
        first, second_last, last = (edge.astype(np.uint16) for edge in self._edges)
        shapes = first << 9 | second_last << 6 | last << 3 | self._echoes
        shape_hashes = mix64(np.arange(1, 1 + (1 << 12), dtype=np.uint64))[shapes]
        keys, values = [], []
        for hashes in (self._hashes, shape_hashes):
            unique_keys, counts = count_distinct(
                self._text * NUM_FEATURES + _feature_index(hashes)
            )
            keys.append(unique_keys)
            values.append(
                np.sqrt(counts / self.word_counts[unique_keys // NUM_FEATURES])
            )
        rows = np.arange(len(self.word_counts))
        for metric_id, ratios in enumerate(self.measures.values(), 1):
            bins = (np.sqrt(ratios) * _BINS_PER_MEASURE).astype(np.uint64)
            keys.append(
                rows * NUM_FEATURES + _feature_index(mix64(bins + (metric_id << 32)))
            )
            values.append(np.full(len(rows), len(self.measures) ** -0.5))
        text_idx, feature_idx = np.divmod(np.concatenate(keys), NUM_FEATURES)
        order = np.argsort(text_idx, kind="stable")
        return (
            feature_idx[order],
            np.concatenate(values)[order],
            lengths_to_offsets(np.bincount(text_idx)),
        )

    def _repeats(
        self, hashes: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's number of distinct hashes and the count of its most frequent hash."""
        truncated = (hashes >> 64 - _HASH_BITS).view(np.int64)
        keys, counts = count_distinct(text_idx << _HASH_BITS | truncated)
        max_counts = np.zeros(len(self.word_counts), np.int64)
        np.maximum.at(max_counts, keys >> _HASH_BITS, counts)
        return np.bincount(keys >> _HASH_BITS, minlength=len(max_counts)), max_counts


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes % NUM_FEATURES).view(np.int64)
