"""NumPy kernels that tasks run on one Arrow batch of non-zero unit vectors.

A vector is a struct with `weights` and, if it is sparse, the corresponding 64-bit `terms`.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_RARE_TERM_MAX_FREQUENCY = 12
_TERMS_PER_PRODUCT = 4_096
_TERMS_PER_JOIN = 512
# Joining two vectors on a shared term costs about as much as this many cells of a dense product.
_CELLS_PER_JOINED_PAIR = 300


class _SparseEntries(NamedTuple):
    """The non-zero entries of a sparse matrix in coordinate (COO) format, sorted by term."""

    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def dense(self, num_rows: int, terms: np.ndarray) -> np.ndarray:
        """Return the columns for `terms` as a dense matrix. `terms` must be sorted ascending."""
        mask = np.isin(self.term, terms)
        matrix = np.zeros((num_rows, len(terms)))
        matrix[self.row[mask], np.searchsorted(terms, self.term[mask])] = self.weight[
            mask
        ]
        return matrix


class _DenseSlab(NamedTuple):
    rows: np.ndarray

    def cosines(self, other: "_DenseSlab") -> np.ndarray:
        return self.rows @ other.rows.T


class _SparseSlab:
    """An inverted index from each term to the vectors in a batch that contain it."""

    def __init__(
        self, entries: _SparseEntries, vocabulary: np.ndarray, num_rows: int
    ) -> None:
        self.row = entries.row
        self.weight = entries.weight
        self.height = num_rows
        self.terms = vocabulary
        self.holders = np.bincount(entries.term)
        self.starts = np.cumsum(self.holders) - self.holders

    def cosines(self, other: "_SparseSlab") -> np.ndarray:
        _, left_terms, right_terms = np.intersect1d(
            self.terms, other.terms, True, return_indices=True
        )
        pair_counts = self.holders[left_terms] * other.holders[right_terms]
        is_common = pair_counts * _CELLS_PER_JOINED_PAIR > self.height * other.height
        common_chunks = _split_into_chunks(
            np.flatnonzero(is_common), _TERMS_PER_PRODUCT
        )
        products = reduce(
            np.add,
            (
                self.dense(left_terms[t]) @ other.dense(right_terms[t]).T
                for t in common_chunks
            ),
        )
        for chunk in _split_into_chunks(np.flatnonzero(~is_common), _TERMS_PER_JOIN):
            left_freqs = self.holders[left_terms[chunk]]
            left = runs(self.starts[left_terms[chunk]], left_freqs)
            term = right_terms[chunk].repeat(left_freqs)
            right_freqs = other.holders[term]
            right = runs(other.starts[term], right_freqs)
            flat_indices = (self.row[left] * other.height).repeat(
                right_freqs
            ) + other.row[right]
            weights = self.weight[left].repeat(right_freqs) * other.weight[right]
            np.add.at(products.ravel(), flat_indices, weights)
        return products

    def dense(self, terms: np.ndarray) -> np.ndarray:
        doc_freqs = self.holders[terms]
        matrix = np.zeros((self.height, len(terms)))
        entries = runs(self.starts[terms], doc_freqs)
        matrix[self.row[entries], np.arange(len(terms)).repeat(doc_freqs)] = (
            self.weight[entries]
        )
        return matrix


class DenseVectors:
    """Dense vectors, hashed with random hyperplane LSH (Charikar, 2002)."""

    # Shuffling a vector into one more bucket costs about as much as this many comparisons.
    comparisons_per_posting = 600

    def __init__(self, vectors: pa.StructArray) -> None:
        weights = vectors.field("weights")
        if len(weights.value_lengths().unique()) > 1:
            raise ValueError(
                "Dense embeddings must all have the same number of components."
            )
        self._rows = weights.flatten().to_numpy().reshape(len(vectors), -1)

    @staticmethod
    def agreement(cosine: float) -> float:
        """Return the per-hash collision probability for two vectors with this cosine."""
        return 1 - math.acos(cosine) / math.pi

    def hashes(self, count: int, seed: int) -> np.ndarray:
        """Return `count` independent hashes per vector."""
        planes = np.random.default_rng(seed).standard_normal(
            (self._rows.shape[1], count)
        )
        return (self._rows @ planes > 0).astype(np.uint64)

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix for the vectors at the `left` and `right` indices."""
        return self._rows[left] @ self._rows[right].T

    def slab(self) -> _DenseSlab:
        """Return all vectors in a reusable layout for computing `cosines` against other batches."""
        return _DenseSlab(self._rows)


class SparseVectors:
    """Sparse vectors, hashed with weighted MinHash (Moulton and Jiang, 2018).

    Each hash samples one term in proportion to its squared weight. Unrelated texts almost never
    collide, whereas hyperplane hashes collide half the time by chance.
    """

    # Set high because slabs multiply only shared terms, and disk is a tighter limit than runtime.
    comparisons_per_posting = 50_000

    def __init__(self, vectors: pa.StructArray) -> None:
        lengths = vectors.field("terms").value_lengths().to_numpy()
        terms = vectors.field("terms").flatten().to_numpy().view(np.uint64)
        self._vocabulary, self._term = np.unique(terms, return_inverse=True)
        self._weight = vectors.field("weights").flatten().to_numpy()
        self._row = np.repeat(np.arange(len(vectors)), lengths)
        self._starts = np.cumsum(lengths) - lengths

    @staticmethod
    def agreement(cosine: float) -> float:
        """Return the worst-case collision probability at `cosine`: 1 - max total variation distance."""
        return 1 - math.sqrt(1 - cosine**2)

    def hashes(self, count: int, seed: int) -> np.ndarray:
        """Return `count` independent hashes per vector, each the term with the lowest exponential draw."""
        sampled_terms = []
        for salt in np.random.default_rng(seed).integers(
            2**64, size=count, dtype=np.uint64
        ):
            uniform = ((mix64(self._vocabulary ^ salt) >> 12) + 0.5) / 2**52
            exponential = -np.log(uniform)[self._term] / self._weight**2
            is_min = (
                exponential == np.minimum.reduceat(exponential, self._starts)[self._row]
            )
            sampled_terms.append(
                self._vocabulary[np.maximum.reduceat(self._term * is_min, self._starts)]
            )
        return np.column_stack(sampled_terms)

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix for the vectors at two arrays of distinct indices.

        Common terms use a dense matrix product, chunked so that memory does not grow with text
        length. Rare terms would fill the matrices with zeros, so they are joined instead.
        """
        a, b = self._entries(left), self._entries(right)
        doc_freqs = np.bincount(b.term, minlength=len(self._vocabulary))
        products = np.zeros((len(left), len(right)))

        common_terms = np.flatnonzero(doc_freqs > _RARE_TERM_MAX_FREQUENCY)
        for start in range(0, len(common_terms), _TERMS_PER_PRODUCT):
            terms = common_terms[start : start + _TERMS_PER_PRODUCT]
            products += a.dense(len(left), terms) @ b.dense(len(right), terms).T

        term_offsets = np.cumsum(doc_freqs) - doc_freqs
        rare_entries = np.flatnonzero(doc_freqs[a.term] <= _RARE_TERM_MAX_FREQUENCY)
        for i in range(_RARE_TERM_MAX_FREQUENCY):
            rare_entries = rare_entries[doc_freqs[a.term[rare_entries]] > i]
            matched_entries = term_offsets[a.term[rare_entries]] + i
            flat_indices = a.row[rare_entries] * len(right) + b.row[matched_entries]
            np.add.at(
                products.ravel(),
                flat_indices,
                a.weight[rare_entries] * b.weight[matched_entries],
            )
        return products

    def slab(self) -> _SparseSlab:
        """Return all vectors in a reusable layout for computing `cosines` against other batches."""
        num_rows = len(self._starts)
        return _SparseSlab(
            self._entries(np.arange(num_rows)), self._vocabulary, num_rows
        )

    def _entries(self, indices: np.ndarray) -> _SparseEntries:
        row_map = np.full(len(self._starts), -1)
        row_map[indices] = np.arange(len(indices))
        selected = np.flatnonzero(row_map[self._row] >= 0)
        selected = selected[np.argsort(self._term[selected])]
        return _SparseEntries(
            row_map[self._row[selected]], self._term[selected], self._weight[selected]
        )


def load_vectors(column: pa.Array | pa.ChunkedArray) -> DenseVectors | SparseVectors:
    """Load an Arrow column as sparse or dense vectors, depending on its schema."""
    vectors = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return (
        SparseVectors(vectors)
        if "terms" in vectors.type.names
        else DenseVectors(vectors)
    )


def intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of `sets[left[i]]` and `sets[right[i]]` for each `i`."""
    lengths = sets.value_lengths().to_numpy()
    values, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    sorted_keys = np.sort(np.arange(len(sets)).repeat(lengths) * len(values) + codes)
    starts = np.cumsum(lengths) - lengths
    counts = np.zeros(len(left), int)
    pairs = np.arange(len(left))
    for offset in range(lengths[left].max(initial=0)):
        pairs = pairs[lengths[left[pairs]] > offset]
        lookup_keys = right[pairs] * len(values) + codes[starts[left[pairs]] + offset]
        counts[pairs] += (
            sorted_keys.take(np.searchsorted(sorted_keys, lookup_keys), mode="clip")
            == lookup_keys
        )
    return counts


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths`."""
    return (starts - np.cumsum(lengths) + lengths).repeat(lengths) + np.arange(
        lengths.sum()
    )


def _split_into_chunks(values: np.ndarray, length: int) -> list[np.ndarray]:
    return np.array_split(values, len(values) // length + 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
