"""Compare rows within groups of any size without materializing a row per pair.

The members of a group are hashed into bounded-size buckets (packs) and form the *build* side. A row
to be compared with a group is replicated to each of its buckets as a *probe* row. A bucket with
many probe rows is salted (the `shift` column) so that they are processed in parallel. A task holds
the build rows of one bucket at a time and streams the probe rows of one salt value against them.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.llm.support.arrays import run_offsets
from dataproof.operators.skew import skew_safe_join

# Takes a bucket's build rows and its probe batches, and yields integer columns.
ProbeFn = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[Sequence[np.ndarray]]
]

_VISITORS_PER_SHIFT = 4_096
_ROWS_PER_BATCH = 10_000


def home_bucket(node_column: str, num_buckets_column: str) -> Column:
    """Return the hash bucket that holds a node's build row."""
    return F.pmod(F.xxhash64(node_column), F.col(num_buckets_column))


def union_build_and_probe(
    build_df: DataFrame, probe_df: DataFrame, pack: Sequence[str]
) -> DataFrame:
    """Union build and probe rows, adding a salt (`shift`) and a probe-side flag (`visiting`).

    Both inputs need a `node` column. Build rows in buckets with no probe rows are dropped.
    """
    num_salts = F.ceil(F.count("*") / _VISITORS_PER_SHIFT).alias("shifts")
    probe_salt = F.array(F.pmod(F.xxhash64("node", *pack), F.col("shifts")))
    salts = F.when(F.col("visiting"), probe_salt).otherwise(
        F.sequence(F.lit(0), F.col("shifts") - 1)
    )
    union_df = build_df.withColumn("visiting", F.lit(False)).unionByName(
        probe_df.withColumn("visiting", F.lit(True))
    )
    joined_df = skew_safe_join(
        union_df, probe_df.groupBy(*pack).agg(num_salts), pack, "inner"
    )
    return joined_df.withColumn("shift", F.explode(salts)).drop("shifts")


def visit_packs(
    salted_df: DataFrame, pack: Sequence[str], probe_fn: ProbeFn, columns: Sequence[str]
) -> DataFrame:
    """Apply `probe_fn` to each (bucket, salt) group. `pack` lists the integer bucket keys."""
    pack = [*pack, "shift"]

    def iter_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in pack]
            is_probe = batch["visiting"].to_numpy(zero_copy_only=False)
            offsets = run_offsets(*keys, is_probe).tolist()
            for start, stop in zip(offsets, offsets[1:]):
                yield tuple(key[start] for key in keys), is_probe[start], batch[
                    start:stop
                ]

    def probe_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Sequence[np.ndarray]]:
        for _, bucket_runs in groupby(iter_runs(batches), itemgetter(0)):
            build_batch = None
            for is_probe, side_runs in groupby(bucket_runs, itemgetter(1)):
                side_batches = map(itemgetter(2), side_runs)
                if not is_probe:
                    build_batch = pa.concat_batches(list(side_batches))
                elif build_batch is not None:
                    yield from probe_fn(build_batch, side_batches)

    def to_record_batch(results: list[Sequence[np.ndarray]]) -> pa.RecordBatch:
        arrays = [np.concatenate(column).astype(np.int64) for column in zip(*results)]
        return pa.record_batch(arrays, names=list(columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for result in probe_buckets(batches):
            if len(result[0]):
                buffer.append(result)
                num_rows += len(result[0])
            if num_rows >= _ROWS_PER_BATCH:
                yield to_record_batch(buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield to_record_batch(buffer)

    sorted_df = salted_df.repartition(*pack).sortWithinPartitions(*pack, "visiting")
    return sorted_df.mapInArrow(
        process_partition, ", ".join(f"{name} long" for name in columns)
    )
