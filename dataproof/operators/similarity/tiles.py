"""Pairwise comparison of bucket members in tiles of bounded size.

A tile is one matrix multiplication within a task, which emits only the selected results. Small
buckets are packed into one tile and large buckets are split across many, so no bucket is truncated
or overloads a single task. Adjacent tiles can be grouped into a block of bounded size, so that each
vector is shuffled only once per block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataproof.operators.similarity.index import VectorIndex
from dataproof.operators.similarity.kernels import load_vectors, intersection_sizes
from dataproof.operators.skew import skew_safe_join
from dataproof.sources.workspace import checkpoint

TILE_SIZE = 1_024
_MAX_SMALL_BUCKET_SIZE = 64
_MEMBERS_PER_PACK = 256
_BLOCKS_PER_CORE = 2
_COMBINE_THRESHOLD_ROWS = 2**19
_LINK_SCHEMA = "id long, other long, similarity double"


@dataclass(frozen=True)
class Tile:
    """A cosine similarity matrix and match mask for probes against targets, both sorted by id.

    `lasts` holds the id of each probe's last copy. `members` holds all columns passed with the
    vectors; `probe_rows` and `target_rows` are the row indices of the probes and targets in it.
    """

    probes: np.ndarray
    lasts: np.ndarray
    targets: np.ndarray
    cosines: np.ndarray
    matches: np.ndarray
    members: pa.Table
    probe_rows: np.ndarray
    target_rows: np.ndarray

    def links(self, rows: np.ndarray, columns: np.ndarray) -> pa.Table:
        """Return the given cells as `(id, other, similarity)` rows."""
        similarity = np.minimum(self.cosines[rows, columns], 1)
        return pa.table(
            {
                "id": self.probes[rows],
                "other": self.targets[columns],
                "similarity": similarity,
            }
        )

    def trimmed(self, mirror: bool = False) -> "Tile":
        """Drop rows and columns with no match, except the first of each; transpose if `mirror`."""
        rows, columns = (
            np.union1d(0, np.flatnonzero(self.matches.any(axis))) for axis in (1, 0)
        )
        cosines, matches = (
            matrix[np.ix_(rows, columns)] for matrix in (self.cosines, self.matches)
        )
        probe_rows = self.probe_rows[rows]
        target_rows = self.target_rows[columns]
        if mirror:
            probe_rows, target_rows, cosines, matches = (
                target_rows,
                probe_rows,
                cosines.T,
                matches.T,
            )
        ids = self.members["id"].to_numpy()
        last_ids = self.members["last"].to_numpy()
        return Tile(
            ids[probe_rows],
            last_ids[probe_rows],
            ids[target_rows],
            cosines,
            matches,
            self.members,
            probe_rows,
            target_rows,
        )

    def first_meetings(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the pairs in `mask`, deduplicated across tiles."""
        rows, columns = np.divmod(np.flatnonzero(mask), len(self.targets))
        earlier_groups = self.members["earlier_venues"].combine_chunks()
        is_first = (
            intersection_sizes(
                earlier_groups, self.probe_rows[rows], self.target_rows[columns]
            )
            == 0
        )
        return rows[is_first], columns[is_first]


TileSelector = Callable[[Tile], pa.Table]
Combiner = Callable[[pa.Table], pa.Table]


def compare_all_pairs(
    index: VectorIndex, threshold: float, pick: TileSelector
) -> DataFrame:
    """Compare all pairs within each bucket and return the links selected by `pick`.

    `index` must come from `mark_hot_buckets`. The caller handles pairs of two `crowded` members.
    """
    roles = index.members.selectExpr(
        "bucket",
        "id",
        "not crowded probe",
        "true target",
        "size - crowd probes",
        "size targets",
    )
    compare = partial(_compare_blocks, mirrored=True, block_side=index.block_side)
    return compare(
        roles.filter("probes > 0"), index.member_count, index.vectors, threshold, pick
    )


def compare_probes_to_targets(
    vectors: DataFrame,
    members: DataFrame,
    is_probe: Column,
    is_target: Column,
    threshold: float,
    pick: TileSelector,
) -> DataFrame:
    """Like `compare_all_pairs`, but only compare `is_probe` members with `is_target` members."""
    roles = _assign_roles(members, is_probe, is_target)
    return _compare_blocks(roles, roles.count(), vectors, threshold, pick)


def plan_comparison(
    members: DataFrame, is_probe: Column, is_target: Column, block_side: int
) -> Callable[..., DataFrame]:
    """Return a reusable, block-wise version of `compare_probes_to_targets`.

    The callable takes the arguments of `_compare_blocks` from `vectors` onwards, and compares each
    probe with the same targets on every call. If each member has the same roles in all its
    buckets, `Tile.first_meetings` returns each of those pairs exactly once.
    """
    roles = _assign_roles(members, is_probe, is_target)
    member_count = roles.count()
    groups = F.collect_set(_comparison_group_key(member_count)).over(
        Window.partitionBy("id")
    )
    earlier_groups = F.filter(
        "earlier_venues", lambda key: key < _comparison_group_key(member_count)
    )
    roles = roles.withColumn("earlier_venues", groups).withColumn(
        "earlier_venues", earlier_groups
    )
    return partial(_compare_blocks, roles, member_count, block_side=block_side)


def _assign_roles(members: DataFrame, is_probe: Column, is_target: Column) -> DataFrame:
    roles = checkpoint(
        members.select(
            "bucket", "id", is_probe.alias("probe"), is_target.alias("target")
        ).filter("probe or target")
    )
    counts = roles.groupBy("bucket").agg(
        F.count_if("probe").alias("probes"), F.count_if("target").alias("targets")
    )
    active_buckets = counts.filter("probes > 0 and targets > 0")
    return checkpoint(skew_safe_join(roles, active_buckets, "bucket", "inner"))


def _compare_blocks(
    roles: DataFrame,
    members: int,
    vectors: DataFrame,
    threshold: float,
    pick: TileSelector,
    schema: str = _LINK_SCHEMA,
    condense: Combiner = lambda table: table,
    only_probes: Column | bool = True,
    older_only: bool = False,
    mirrored: bool = False,
    block_side: int = TILE_SIZE,
) -> DataFrame:
    """Apply `pick` to each tile and combine each block's results with `condense`.

    The output must match `schema`. If all members are targets, `mirrored` computes each similarity
    once and emits it in both directions.
    """

    def process_block(block: pa.Table) -> pa.Table:
        results, pending_rows = [], 0
        for tile in _iter_tiles(block, threshold, older_only, mirrored):
            results.append(pick(tile))
            pending_rows += len(results[-1])
            if pending_rows > max(_COMBINE_THRESHOLD_ROWS, len(results[0])):
                results = [condense(pa.concat_tables(results))]
                pending_rows = 0
        return condense(pa.concat_tables(results)).combine_chunks()

    cores = roles.sparkSession.sparkContext.defaultParallelism
    side = min(block_side, max(members // (_BLOCKS_PER_CORE * cores), TILE_SIZE))
    return (
        roles.join(vectors, "id")
        .withColumn("probe", F.col("probe") & only_probes)
        .filter("probe or target")
        .withColumn("seats", _block_assignments(members, side, mirrored))
        .drop("bucket", "probe", "target", "probes", "targets")
        .select("*", F.inline("seats"))
        .drop("seats")
        .groupBy("block")
        .applyInArrow(process_block, schema)
    )


def _iter_tiles(
    block: pa.Table, threshold: float, older_only: bool, mirrored: bool
) -> Iterator[Tile]:
    """Yield a block's tiles. With `older_only`, targets newer than their probes may be skipped."""
    ids = block["id"].to_numpy()

    def get_unique_rows(role: str) -> np.ndarray:
        role_rows = np.flatnonzero(block[role].to_numpy())
        return role_rows[np.unique(ids[role_rows], return_index=True)[1]]

    def iter_slabs(indices: np.ndarray) -> Iterator[tuple]:
        for chunk in np.array_split(indices, math.ceil(len(indices) / TILE_SIZE)):
            members = block.take(chunk)
            yield members.drop_columns("vector"), load_vectors(members["vector"]).slab()

    probes = get_unique_rows("probe")
    targets = get_unique_rows("target")
    symmetric = mirrored and np.array_equal(probes, targets)
    if len(probes) * len(targets) <= 2 * TILE_SIZE**2:
        cosines = load_vectors(block["vector"]).cosines(probes, targets)
        yield (tile := _build_tile(block, probes, targets, cosines, threshold))
        if mirrored and not symmetric and tile.matches.any():
            yield tile.trimmed(mirror=True)
        return
    block = block.combine_chunks()
    target_slabs = list(iter_slabs(targets))
    for row, (left, probe_slab) in enumerate(
        target_slabs if symmetric else iter_slabs(probes)
    ):
        for column, (right, target_slab) in enumerate(target_slabs):
            is_later = right["id"][0].as_py() >= left["id"][-1].as_py()
            if (older_only or symmetric) and column and is_later:
                break
            probe_rows = np.arange(len(left))
            target_rows = len(left) + np.arange(len(right))
            tile_members = pa.concat_tables([left, right])
            cosines = probe_slab.cosines(target_slab)
            tile = _build_tile(
                tile_members, probe_rows, target_rows, cosines, threshold
            )
            yield (tile := tile.trimmed() if mirrored else tile)
            if mirrored and not (symmetric and row == column):
                yield tile.trimmed(mirror=True)


def _build_tile(
    members: pa.Table,
    probes: np.ndarray,
    targets: np.ndarray,
    cosines: np.ndarray,
    threshold: float,
) -> Tile:
    ids = members["id"].to_numpy()
    scopes = members["scope"].to_numpy()
    last_ids = members["last"].to_numpy()[probes]
    matches = cosines >= threshold
    matches[
        np.intersect1d(ids[probes], ids[targets], True, return_indices=True)[1:]
    ] = False
    if (scopes != scopes[0]).any():
        matches &= scopes[probes, None] == scopes[targets]
    return Tile(
        ids[probes], last_ids, ids[targets], cosines, matches, members, probes, targets
    )


def _is_small_bucket() -> Column:
    return F.greatest("probes", "targets") <= _MAX_SMALL_BUCKET_SIZE


def _comparison_group_key(members: int) -> Column:
    """Return a bucket's grouping key: a shared pack id if it is small, otherwise its own id."""
    pack_id = F.pmod("bucket", F.lit(members // _MEMBERS_PER_PACK + 1))
    return F.when(_is_small_bucket(), pack_id).otherwise(F.col("bucket"))


def _block_assignments(members: int, side: int, mirrored: bool) -> Column:
    """Return the blocks a member is assigned to, with its roles in each.

    A large bucket is split into a grid of blocks. Each probe is replicated across one row and each
    target across one column, so every probe-target pair is compared exactly once. A `mirrored`
    grid whose members all have both roles needs only its lower triangle.
    """
    is_probe = F.col("probe")
    is_target = F.col("target")
    height = F.ceil(F.col("probes") / side)
    width = F.ceil(F.col("targets") / side)
    row = F.pmod(F.xxhash64("id"), height)
    column = F.pmod(F.xxhash64("id"), width)
    row_cells = F.sequence(row * width, row * width + width - 1)
    column_cells = F.sequence(column, height * width - 1, width)
    cells = (
        F.when(is_probe & is_target, F.array_union(row_cells, column_cells))
        .when(is_probe, row_cells)
        .otherwise(column_cells)
    )
    if mirrored:
        is_asymmetric = F.col("probes") < F.col("targets")
        cells = F.filter(
            cells, lambda cell: is_asymmetric | (cell % width * width <= cell)
        )

    def build_grid_assignment(cell: Column) -> Column:
        return F.struct(
            F.xxhash64("bucket", cell).alias("block"),
            (is_probe & (cell - cell % width == row * width)).alias("probe"),
            (is_target & (cell % width == column)).alias("target"),
        )

    pack_assignment = F.struct(
        _comparison_group_key(members).alias("block"), is_probe, is_target
    )
    return F.when(_is_small_bucket(), F.array(pack_assignment)).otherwise(
        F.transform(cells, build_grid_assignment)
    )
