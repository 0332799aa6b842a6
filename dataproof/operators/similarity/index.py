"""A locality-sensitive hashing (LSH) index, where similar vectors are likely to share a bucket."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from dataproof.functions.binding import bind, with_pushdown_barrier
from dataproof.operators.similarity.encoders import l2_normalize
from dataproof.operators.similarity.kernels import load_vectors, mix64
from dataproof.operators.skew import skew_safe_join
from dataproof.sources.workspace import stage

_TUNING_SAMPLE_SIZE = 300
_TUNING_HASHES = 64
_MAX_KEY_LENGTH = 32
_SMALLEST_BLOCK, _LARGEST_BLOCK = 1_024, 65_536
_WEIGHTS_PER_BLOCK = 2**21


@dataclass(frozen=True)
class VectorIndex:
    """The DataFrames and parameters of an LSH index.

    `copies` maps each record's `id` to its `original`, the lowest id with the same scope and
    vector. Only originals are hashed, so exact duplicates add no cost. `vectors` holds each
    original's `id`, `scope`, `vector` and the id of its `last` duplicate. `members` holds
    `bucket`, `id` and the bucket's `size` for buckets with at least two members. `block_side` is
    roughly how many vectors fit in a task on each side of a comparison, and `key_length` is the
    number of hashes per key.
    """

    copies: DataFrame
    vectors: DataFrame
    members: DataFrame
    member_count: int
    largest_bucket: int
    block_side: int
    key_length: int


def build_index(
    records: DataFrame,
    id_column: str,
    threshold: float,
    miss_rate: float,
    scope: str | None = None,
    shortest_key: int = 1,
) -> VectorIndex:
    """Build an LSH index on the `embedding` of `records`, tuned for a cosine `threshold`.

    Ids must be distinct integers. `miss_rate` is the false negative rate for pairs exactly at
    `threshold` and drops quickly for more similar pairs. Only records with the same `scope` can
    share a bucket. Zero vectors and vectors with a null or infinite component match nothing,
    including each other. `records` is read more than once, so persist it if it is costly to compute.

    A low `threshold` requires many hash tables. With `shortest_key` set to 0, each scope becomes a
    single bucket whenever that is cheaper.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The cosine and the miss rate must lie between 0 and 1.")
    embedding = F.col("embedding")
    if isinstance(records.schema["embedding"].dataType, MapType):
        embedding = F.sort_array(F.map_entries(embedding))
    digest = F.array(
        *(F.xxhash64(F.lit(seed), "scope", "embedding") for seed in (1, 2))
    )
    with_digest = records.select(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(scope or F.lit(0)).alias("scope"),
        embedding.alias("embedding"),
    ).withColumn("digest", F.array_append(digest, F.size("embedding").cast("long")))
    deduplicated = stage(
        with_digest.groupBy("digest", "scope", "embedding")
        .agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .withColumn("vector", with_pushdown_barrier(_unit_vector(records)))
        .dropna(subset="vector")
        .drop("embedding")
    )
    copies = with_digest.join(
        deduplicated.select("digest", F.col("id").alias("original")), "digest", "left"
    ).select("id", F.coalesce("original", "id").alias("original"))
    vectors = deduplicated.select("id", "last", "scope", "vector")

    num_vectors, avg_vector_size = vectors.agg(
        F.count("*"), F.avg(F.size("vector.weights"))
    ).first()
    block_side = int(
        np.clip(
            _WEIGHTS_PER_BLOCK / (avg_vector_size or 1), _SMALLEST_BLOCK, _LARGEST_BLOCK
        )
    )
    key_length, num_tables = _tune_lsh_params(
        vectors, num_vectors, threshold, miss_rate, shortest_key, block_side
    )
    postings = hash_postings(vectors, key_length, num_tables)
    bucket_sizes = (
        postings.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = stage(skew_safe_join(postings, bucket_sizes, "bucket", "inner"))
    member_count, largest_bucket = members.agg(F.count("*"), F.max("size")).first()
    return VectorIndex(
        copies,
        vectors,
        members,
        member_count,
        largest_bucket or 0,
        block_side,
        key_length,
    )


def hash_postings(vectors: DataFrame, length: int, num_tables: int) -> DataFrame:
    """Return one `(bucket, id)` row per vector and hash table, using keys of `length` hashes."""
    keys = F.posexplode(_bucket_keys(length, num_tables)).alias("table", "key")
    bucket = F.xxhash64("scope", "table", "key").alias("bucket")
    # Spark's size estimates ignore the rows added by an explode. Staging exposes the true size.
    return stage(vectors.select("id", "scope", keys).select(bucket, "id"))


def _unit_vector(records: DataFrame) -> Column:
    """Normalize `embedding` (an array or map entries) to the kernel format; null if zero or invalid."""

    def build_vector(weights: Column, *terms: Column) -> Column:
        def to_struct_if_valid(normalized: Column) -> Column:
            is_valid = F.forall(normalized, lambda w: F.abs(w) < 2) & F.exists(
                normalized, lambda w: w != 0
            )
            return F.when(is_valid, F.struct(normalized.alias("weights"), *terms))

        return bind(l2_normalize(weights), to_struct_if_valid)

    def build_sparse(entries: Column) -> Column:
        terms = F.transform(entries["key"], lambda term: F.xxhash64(term))
        return build_vector(entries["value"], terms.alias("terms"))

    if isinstance(records.schema["embedding"].dataType, MapType):
        return bind(
            F.filter("embedding", lambda entry: entry["value"] != 0), build_sparse
        )
    return build_vector(F.col("embedding"))


def _tune_lsh_params(
    vectors: DataFrame,
    num_vectors: int,
    threshold: float,
    miss_rate: float,
    shortest_key: int,
    block_side: int,
) -> tuple[int, int]:
    """Return the key length and number of hash tables that meet `miss_rate` at the lowest cost.

    Longer keys reduce false positives but need more tables, so the optimal length grows
    logarithmically with the number of vectors. The random collision rate depends on the data and
    is estimated from a fixed-size sample. Every key length meets the miss rate at `threshold`, but
    longer keys find fewer of the pairs below it.
    """
    if not num_vectors:
        return 1, 1
    sample_key = F.xxhash64("id") / 2.0**64 + 0.5
    oversampled = vectors.filter(sample_key <= 2 * _TUNING_SAMPLE_SIZE / num_vectors)
    sample = oversampled.orderBy(sample_key).limit(_TUNING_SAMPLE_SIZE).toArrow()
    block = load_vectors(sample["vector"])
    indices = np.arange(sample.num_rows)
    scopes = sample["scope"].to_numpy()
    is_dissimilar = (block.cosines(indices, indices) < threshold) & (
        scopes[:, None] == scopes
    )
    np.fill_diagonal(is_dissimilar, False)
    hashes = block.hashes(_TUNING_HASHES, seed=0)
    collision_counts = (hashes[:, None] == hashes).sum(axis=2)[is_dissimilar]

    def estimate_table_cost(collision_probs: np.ndarray) -> float:
        false_positives = num_vectors * collision_probs.sum() / sample.num_rows**2
        return (
            block.comparisons_per_posting * (1 + false_positives / block_side)
            + false_positives
        )

    collision_probs = np.ones(len(collision_counts))
    options = [(estimate_table_cost(collision_probs), 0, 1)]
    for length in range(1, _MAX_KEY_LENGTH + 1):
        collision_probs *= np.maximum(collision_counts - length + 1, 0) / (
            _TUNING_HASHES - length + 1
        )
        recall_per_table = min(block.agreement(threshold) ** length, 1 - miss_rate)
        num_tables = math.ceil(math.log(miss_rate) / math.log1p(-recall_per_table))
        options.append(
            (num_tables * estimate_table_cost(collision_probs), length, num_tables)
        )
    return min(option for option in options if option[1] >= shortest_key)[1:]


def _bucket_keys(length: int, num_tables: int) -> Column:
    """Return an array of keys per `vector`, one per hash table, each combining `length` hashes."""
    if not length:
        return F.array(F.lit(0))

    def compute_keys(vectors: pa.Array) -> pa.Array:
        block = load_vectors(vectors)
        keys = np.zeros((len(vectors), num_tables), np.uint64)
        for table in range(num_tables):
            for hashes in block.hashes(length, seed=table).T:
                keys[:, table] = mix64(keys[:, table] + hashes + 1)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * num_tables
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))

    return F.arrow_udf(compute_keys, "array<long>")("vector")
