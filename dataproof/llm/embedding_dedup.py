"""Near-duplicate embedding detection: lattice LSH generates candidates, verified by cosine.

Identical vectors are deduplicated into one node. Candidate generation joins only cell keys and node
ids, and a vector is shuffled only to cells where it has a candidate. Each pair is counted in the
first hash table where it collides. Tasks return counts and a spanning forest, never the pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.values import is_true, quoted
from dataproof.llm.cliques import find_cliques
from dataproof.llm.lattice import DensityStats, LatticeHash, collision_probabilities
from dataproof.llm.support.arrays import from_lists, union_components, to_lists
from dataproof.llm.support.packs import home_bucket, union_build_and_probe, visit_packs
from dataproof.llm.support.scratch import StageFn, materialize, scratch_tables
from dataproof.operators.graphs.components import connected_components
from dataproof.operators.skew import skew_safe_join

_CELL_KEYS = ("space", "cell", "table")
# Each cell is split into one group per clique, plus one group for the remaining nodes.
_GROUP_KEYS = (*_CELL_KEYS, "host")
_BUCKET_KEYS = (*_GROUP_KEYS, "pack")
_NO_CLIQUE = -1
_VECTORS_PER_BATCH = 512


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    threshold: float = 0.98,
    recall: float = 0.995,
    probes: int = 6,
    pack_size: int = 1_024,
    seed: int = 0,
    sample_rows: int = 1_024,
) -> DataFrame:
    """Match vectors whose cosine similarity, in double precision, is at least `threshold`.

    Returns each row's id, `n_links` (number of direct matches), `component_id` (the minimum id in
    its connected component) and `kept` (true if the id equals `component_id`). If `within` is set,
    only rows with the same non-null value in that column are compared. There are no false
    positives. A pair exactly at the threshold is found with probability `recall`, more similar
    pairs with higher probability, and identical vectors always.

    Cells get finer as unrelated vectors get more similar. This density is estimated from at most
    `sample_rows` vectors and affects only performance; every row is hashed and searched.

    Large cells are split into buckets of about `pack_size` vectors. Vectors near the centre are
    guaranteed to match and skip comparison. Each remaining vector is compared with the whole cell.

    Vectors that are null, empty or zero, or have a null or non-finite component, never match, and
    neither do vectors of different dimensions. Duplicate rows each get an output row and match one
    another. A null id is never kept or used as a component id. Empty input returns no rows.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1:
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    blocking_key = quoted(within) if within else F.lit(0)
    vector = quoted(vector_column)
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), blocking_key, vector).alias(salt) for salt in "ab")
    )
    rows = vectors.select(
        quoted(id_column).alias("id"),
        vector.alias("vector"),
        F.xxhash64(blocking_key, F.size(vector)).alias("space"),
        F.when(blocking_key.isNotNull() & _is_valid_vector(vector), digest).alias(
            "digest"
        ),
    )
    valid_rows = rows.filter("digest is not null")
    with scratch_tables(vectors) as stage:
        nodes = stage(_deduplicate_vectors(valid_rows))
        density = _estimate_density(nodes, threshold, pack_size, sample_rows)
        lattice = LatticeHash.tuned(density, threshold, recall, probes, seed)
        hashed = stage(_with_cells(nodes, lattice))
        first_table = hashed.withColumn("cells", F.slice("cells", 1, probes + 1))
        cliques = find_cliques(first_table, pack_size, threshold, stage)
        bucketed = _assign_buckets(hashed, cliques, lattice, pack_size, stage)
        compare = partial(_compare_bucket, lattice=lattice, threshold=threshold)
        edges = visit_packs(bucketed, _BUCKET_KEYS, compare, ["node", "other", "links"])
        node_results = materialize(_verdicts(nodes, stage(edges.union(cliques))))
    valid_results = skew_safe_join(
        valid_rows.select("id", "digest"), node_results, "digest", "inner"
    )
    singletons = rows.filter("digest is null").selectExpr(
        "id", "0L as n_links", "id as component_id"
    )
    return (
        valid_results.drop("digest")
        .unionByName(singletons)
        .withColumn("kept", is_true(F.col("id") == F.col("component_id")))
        .withColumnRenamed("id", id_column)
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: is_true(F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    deduplicated = rows.groupBy("digest", "space").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _estimate_density(
    nodes: DataFrame, threshold: float, pack_size: int, sample_rows: int
) -> DensityStats:
    space_sizes = nodes.groupBy("space").count()
    total, largest = space_sizes.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    sample_key = F.col("digest.a") / 2.0**64 + 0.5
    sampled_nodes = (
        nodes.filter(sample_key * total <= 2 * sample_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    sample = sampled_nodes.select("space", "vector").toArrow()
    spaces = sample["space"].to_numpy()
    collision_probs = np.zeros((len(sample), len(sample)))
    cosines = np.full_like(collision_probs, np.inf)
    for space in np.unique(spaces):
        indices = np.flatnonzero(spaces == space)
        unit_vectors = _unit_vectors(sample.take(indices))
        cosines[np.ix_(indices, indices)] = unit_vectors @ unit_vectors.T
    collision_probs[cosines < threshold] = collision_probabilities(
        cosines[cosines < threshold]
    )
    return DensityStats(total, largest, collision_probs, pack_size)


def _with_cells(nodes: DataFrame, lattice: LatticeHash) -> DataFrame:
    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.diff(batch["vector"].offsets)
            for dim in np.unique(dims):
                same_dim_rows = batch.filter(dims == dim)
                for start in range(0, len(same_dim_rows), _VECTORS_PER_BATCH):
                    chunk = same_dim_rows.slice(start, _VECTORS_PER_BATCH)
                    cells = lattice.cells(_unit_vectors(chunk))
                    offsets = np.arange(len(chunk) + 1) * cells[0].size
                    yield chunk.append_column("cells", to_lists(cells.ravel(), offsets))

    projected = nodes.select("node", "space", "copies", "vector")
    return projected.mapInArrow(
        add_cells, f"{projected.schema.toDDL()}, cells array<long>"
    )


def _assign_buckets(
    hashed: DataFrame,
    cliques: DataFrame,
    lattice: LatticeHash,
    pack_size: int,
    stage: StageFn,
) -> DataFrame:
    """Assign nodes to buckets. A node is on the build side in its primary cells. In all of its
    cells it probes the groups that contain a higher node id, except for its own clique.
    """
    cells_per_table = lattice.probes + 1
    entries = (
        hashed.join(cliques, "node", "left")
        .fillna(_NO_CLIQUE, "clique")
        .select("node", "space", "clique", F.posexplode("cells").alias("place", "cell"))
        .withColumn("table", F.expr(f"place div {cells_per_table}"))
    )
    primary_entries = entries.filter(
        F.col("place") % cells_per_table == 0
    ).withColumnRenamed("clique", "host")
    groups = primary_entries.groupBy(*_GROUP_KEYS).agg(
        F.max("node").alias("last"), F.ceil(F.count("*") / pack_size).alias("packs")
    )
    probe_side = stage(
        skew_safe_join(entries, groups, _CELL_KEYS, "inner")
        .filter(f"node < last and (clique != host or clique = {_NO_CLIQUE})")
        .select(*_GROUP_KEYS, "packs", "node")
    )
    build_side = skew_safe_join(
        primary_entries, probe_side.drop("node").distinct(), _GROUP_KEYS, "inner"
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("packs") - 1))
    return union_build_and_probe(
        build_side.select(
            *_GROUP_KEYS, "node", home_bucket("node", "packs").alias("pack")
        ),
        probe_side.select(*_GROUP_KEYS, "node", all_buckets.alias("pack")),
        _BUCKET_KEYS,
    ).join(hashed.drop("space"), "node")


def _compare_bucket(
    residents: pa.RecordBatch,
    visitors: Iterator[pa.RecordBatch],
    lattice: LatticeHash,
    threshold: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Compare a bucket's probe side (`visitors`) with its build side (`residents`).

    Yields each matched node, a node in the same component, and its match count in this bucket.
    """

    def get_cells(rows: pa.RecordBatch) -> np.ndarray:
        return from_lists(rows["cells"])[0].reshape(len(rows), lattice.tables, -1)

    nodes = residents["node"].to_numpy()
    copies = residents["copies"].to_numpy()
    build_vectors = _unit_vectors(residents)
    prior_cells = get_cells(residents)[:, : residents["table"][0].as_py(), 0]
    roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes))
    for batch in visitors:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            probe_rows = batch.slice(start, _VECTORS_PER_BATCH)
            probe_nodes = probe_rows["node"].to_numpy()
            is_new_match = (
                _unit_vectors(probe_rows) @ build_vectors.T >= threshold
            ) & (probe_nodes[:, None] < nodes)
            for table, primary_cells in enumerate(prior_cells.T):
                if is_new_match.any():
                    cells, cell_idx = np.unique(primary_cells, return_inverse=True)
                    is_new_match &= (
                        get_cells(probe_rows)[:, table, :, None] != cells
                    ).all(1)[:, cell_idx]
            if not is_new_match.any():
                continue
            probe_idx, build_idx = np.nonzero(is_new_match)
            matched, first, inverse = np.unique(
                probe_idx, return_index=True, return_inverse=True
            )
            union_components(roots, build_idx, build_idx[first][inverse])
            match_counts += np.bincount(
                build_idx, probe_rows["copies"].to_numpy()[probe_idx], len(nodes)
            )
            yield probe_nodes[matched], nodes[build_idx[first]], np.bincount(
                inverse, copies[build_idx]
            )
    matched = np.flatnonzero(match_counts)
    yield nodes[matched], nodes[roots[matched]], match_counts[matched]


def _unit_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    matrix = from_lists(rows["vector"])[0].reshape(len(rows), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _verdicts(nodes: DataFrame, found: DataFrame) -> DataFrame:
    forest = found.filter("node != other").select(F.col("node").alias("id"), "other")
    labelled = (
        nodes.select("node", "digest", "id", "copies")
        .join(connected_components(forest).toDF("node", "component"), "node", "left")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    return skew_safe_join(labelled, component_ids, "component").select(
        "digest", n_links.alias("n_links"), "component_id"
    )
