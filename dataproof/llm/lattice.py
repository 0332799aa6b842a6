"""Locality-sensitive hashing of unit vectors to E8 lattice cells (Jegou et al., 2008)."""

import math
from dataclasses import dataclass
from itertools import count, product

import numpy as np

from dataproof.llm.support.arrays import mix64

# Projections are divided by the cell width before decoding. At this width, two unrelated unit
# vectors collide in one eight-dimensional block at approximately the rate below.
_CELL_WIDTH = 2.0
_RANDOM_COLLISION_RATE = 0.004

_FALSE_CANDIDATES_PER_CELL = 0.02
_SIMULATED_PAIRS = 2_000
_SIMULATED_DISTANCES = 33
_MAX_TABLES = 256

# Approximate cost of sending a vector to the packs holding its cells, relative to hashing it.
_PROBE_COST = 50


def shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from an E8 lattice point to its nearest neighbours."""
    integers = np.array(list(product((-1.0, 0.0, 1.0), repeat=8)))
    half_integers = np.array(list(product((-0.5, 0.5), repeat=8)))
    return np.vstack(
        [
            integers[np.abs(integers).sum(1) == 2],
            half_integers[half_integers.sum(1) % 2 == 0],
        ]
    )


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each eight-dimensional row (Conway and Sloane, 1982)."""
    integers = _nearest_even_sum(points)
    half_integers = _nearest_even_sum(points - 0.5) + 0.5
    integer_is_closer = np.square(points - integers).sum(1) <= np.square(
        points - half_integers
    ).sum(1)
    return np.where(integer_is_closer[:, None], integers, half_integers)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    worst_dims = np.abs(errors).argmax(1)
    rounded[odd_rows, worst_dims] += np.copysign(
        1.0, errors[np.arange(len(odd_rows)), worst_dims]
    )
    return rounded


def collision_probabilities(cosines: np.ndarray) -> np.ndarray:
    """Estimate the per-block collision probability of two unit vectors at each cosine similarity."""
    rng = np.random.default_rng(0)
    distances = np.linspace(0, 2, _SIMULATED_DISTANCES)
    points = rng.uniform(0, 2, (_SIMULATED_PAIRS, 8))
    cells = nearest_points(points)
    noise = rng.standard_normal(points.shape) / _CELL_WIDTH
    rates = [
        (nearest_points(points + dist * noise) == cells).all(1).mean()
        for dist in distances
    ]
    return np.interp(np.sqrt(np.maximum(2 - 2 * cosines, 0)), distances, rates)


@dataclass(frozen=True)
class DensityStats:
    """Density of the non-matching vectors in a dataset, used to estimate false candidates.

    `chances` holds the collision probability of each sampled pair, or 0 if the pair matches or is
    never compared. `vectors` is the total count, and `largest` is the largest comparison group size.
    """

    vectors: int
    largest: int
    chances: np.ndarray
    pack_size: int

    @property
    def fewest_blocks(self) -> int:
        """The minimum number of blocks, assuming orthogonal vectors."""
        return math.ceil(
            math.log(
                _FALSE_CANDIDATES_PER_CELL / max(self.largest, 1),
                _RANDOM_COLLISION_RATE,
            )
        )

    def work(self, blocks: int) -> float:
        """Estimate one hash table's cost per vector: 1 for hashing, plus probing false candidates."""
        sample_size = max(len(self.chances), 1)
        false_candidates = (self.chances**blocks).sum(1) * self.vectors / sample_size
        pack_lookups = (
            np.minimum(false_candidates, 1) + false_candidates / self.pack_size
        )
        return 1 + _PROBE_COST * pack_lookups.sum() / sample_size


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH in which each table decodes `8 * blocks` random projections to E8 points."""

    tables: int
    blocks: int
    probes: int
    seed: int
    steps: np.ndarray

    @classmethod
    def tuned(
        cls,
        density: DensityStats,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "LatticeHash":
        """Return the cheapest hash that achieves `recall` for pairs at the cosine `threshold`.

        More blocks reduce false candidates but require more hash tables.
        """
        best = None
        min_cost = math.inf
        steps = shortest_vectors()
        for blocks in count(density.fewest_blocks):
            tables = cls(1, blocks, probes, seed, steps)._tables_needed(
                threshold, recall
            )
            if tables is None or tables >= min_cost:
                break
            if (cost := tables * density.work(blocks)) < min_cost:
                best = cls(tables, blocks, probes, seed, steps)
                min_cost = cost
        if best is None:
            raise ValueError(
                f"Lattice hashing cannot reach recall {recall} at cosine {threshold}."
            )
        return best

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return keys by (vector, table, probe): the vector's cell, then its nearest neighbours."""
        keys = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, table, 0])
            directions = (
                rng.standard_normal((unit_vectors.shape[1], 8 * self.blocks))
                / _CELL_WIDTH
            )
            shift = rng.uniform(0, 2, 8 * self.blocks)
            keys.append(self._keys(unit_vectors @ directions + shift, table))
        return np.stack(keys, axis=1)

    def _tables_needed(self, threshold: float, recall: float) -> int | None:
        """Estimate the required table count by simulation, or return None if above `_MAX_TABLES`."""
        rng = np.random.default_rng(0)
        points = rng.uniform(0, 2, (_SIMULATED_PAIRS, 8 * self.blocks))
        neighbours = rng.normal(points, math.sqrt(2 - 2 * threshold) / _CELL_WIDTH)
        hit_rate = (
            (self._keys(points, 0) == self._keys(neighbours, 0)[:, :1]).any(1).mean()
        )
        return next(
            (n for n in range(1, _MAX_TABLES + 1) if 1 - (1 - hit_rate) ** n >= recall),
            None,
        )

    def _keys(self, projected: np.ndarray, table: int) -> np.ndarray:
        """Compute probe keys. Unmixed keys are linear in the lattice point, so a step adds a constant."""
        rng = np.random.default_rng([self.seed, table, 1])
        factors = rng.integers(-(1 << 63), 1 << 63, (self.blocks, 8))
        points = nearest_points(projected.reshape(-1, 8))
        base_keys = (2 * points.reshape(projected.shape) + 1).astype(
            np.int64
        ) @ factors.ravel()
        key_deltas = (factors @ (2 * self.steps.T).astype(np.int64)).ravel()
        distance_scores = ((points - projected.reshape(-1, 8)) @ self.steps.T).reshape(
            len(base_keys), -1
        )
        nearest = np.argpartition(distance_scores, self.probes, axis=1)[
            :, : self.probes
        ]
        keys = np.column_stack([base_keys, base_keys[:, None] + key_deltas[nearest]])
        return mix64(keys.view(np.uint64)).view(np.int64)
