"""Set similarity search within one pack, using prefix filtering (Xiao et al., 2008).

A set is represented by its `size` and `tokens`: the elements it shares with any other set, encoded
as integers sorted rarest first. The omitted elements would sort first and can never match.
"""

from fractions import Fraction
from typing import TypeVar

import numpy as np

from dataproof.llm.support.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# The suffix filter splits each suffix into this many parts, equivalent to three levels of bisection.
_SUFFIX_PARTS = 8

Size = TypeVar("Size", int, np.ndarray)


def min_overlap(total_size: Size, threshold: Fraction) -> Size:
    """Return the minimum overlap two sets need to reach the Jaccard similarity `threshold`."""
    return -(-total_size * threshold.numerator // sum(threshold.as_integer_ratio()))


def prefix_length(size: Size, num_tokens: Size, threshold: Fraction) -> Size:
    """Return the prefix length guaranteed to contain a set's first match with any similar set."""
    return num_tokens + 1 + (-size * threshold.numerator) // threshold.denominator


class PrefixIndex:
    """An inverted index over set prefixes."""

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self._sizes = sizes
        self._offsets = offsets
        self._threshold = threshold
        self._smallest = int(sizes.min())
        self._vocabulary, self._ranks = np.unique(tokens, return_inverse=True)
        self._owners = parent_indices(np.diff(offsets))
        self._sorted = self._owners << 32 | self._ranks
        positions = concat_ranges(
            offsets[:-1], prefix_length(sizes, np.diff(offsets), threshold)
        )
        self._postings = positions[np.argsort(tokens[positions])]
        self._posted = tokens[self._postings]
        self._marks = np.zeros(len(self._vocabulary), bool)

    def matches(
        self, size: int, tokens: np.ndarray, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `eligible` sets that meet the threshold and their overlaps with the query set."""
        set_ids, query_pos, index_pos = self._first_matches(size, tokens)
        required = min_overlap(size + self._sizes[set_ids], self._threshold)
        length_mask = np.minimum(size, self._sizes[set_ids]) >= required
        position_mask = (
            np.minimum(len(tokens) - query_pos, self._offsets[set_ids + 1] - index_pos)
            >= required
        )
        idx = np.flatnonzero(eligible[set_ids] & length_mask & position_mask)
        if not len(idx):
            return idx, idx
        ranks = np.searchsorted(self._vocabulary, tokens)
        idx = idx[
            self._suffix_bound(ranks, set_ids[idx], query_pos[idx], index_pos[idx])
            >= required[idx]
        ]
        overlaps = self._overlaps(tokens, ranks, set_ids[idx], index_pos[idx])
        is_similar = overlaps >= required[idx]
        return set_ids[idx][is_similar], overlaps[is_similar]

    def _first_matches(self, size: int, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the distinct sets sharing a prefix token, with the first match's position on each side.

        Skips tokens too far into the query to reach the required overlap with even the smallest set.
        """
        max_prefix = (
            len(tokens) + 1 - min_overlap(size + self._smallest, self._threshold)
        )
        prefix = tokens[
            : max(min(prefix_length(size, len(tokens), self._threshold), max_prefix), 0)
        ]
        starts = np.searchsorted(self._posted, prefix)
        counts = np.searchsorted(self._posted, prefix, "right") - starts
        positions = self._postings[concat_ranges(starts, counts)]
        set_ids, first_idx = np.unique(self._owners[positions], return_index=True)
        return set_ids, parent_indices(counts)[first_idx], positions[first_idx]

    def _suffix_bound(
        self,
        ranks: np.ndarray,
        set_ids: np.ndarray,
        query_pos: np.ndarray,
        index_pos: np.ndarray,
    ) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at the same tokens and summing the shorter lengths."""
        steps = np.arange(_SUFFIX_PARTS + 1)
        query_splits = (
            query_pos[:, None]
            + (len(ranks) - query_pos[:, None]) * steps // _SUFFIX_PARTS
        )
        inner_splits = np.searchsorted(
            self._sorted, set_ids[:, None] << 32 | ranks[query_splits[:, 1:-1]]
        )
        index_splits = np.column_stack(
            [index_pos, inner_splits, self._offsets[set_ids + 1]]
        )
        return np.minimum(np.diff(query_splits), np.diff(index_splits)).sum(1)

    def _overlaps(
        self,
        tokens: np.ndarray,
        ranks: np.ndarray,
        set_ids: np.ndarray,
        index_pos: np.ndarray,
    ) -> np.ndarray:
        matched_ranks = ranks[self._vocabulary.take(ranks, mode="clip") == tokens]
        lengths = self._offsets[set_ids + 1] - index_pos
        self._marks[matched_ranks] = True
        is_shared = self._marks[self._ranks[concat_ranges(index_pos, lengths)]]
        self._marks[matched_ranks] = False
        return list_sums(is_shared, lengths_to_offsets(lengths))
