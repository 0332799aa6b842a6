"""Run vectorized code over texts in Python workers, slicing batches to limit memory use."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dataproof.functions.values import quoted
from dataproof.llm.support.arrays import bounded_slices

SLICE_BYTES = 1 << 20

# Added to each row's text size, so that a slice of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 64

T = TypeVar("T")


def as_text_column(column: str) -> Column:
    """Cast the named column to string and alias it as `text`."""
    return quoted(column).cast("string").alias("text")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `max_bytes` of `text` each. Individual texts are never split."""
    for batch in batches:
        for rows in _slice_by_bytes(batch["text"], max_bytes):
            yield batch[rows]


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that returns one value per text in a slice."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[rows]) for rows in _slice_by_bytes(texts, max_bytes)]
        )

    return F.arrow_udf(apply, return_type)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls `factory` once per Python worker and caches the result.

    `factory` is broadcast with its entire closure, so the caller must bound the closure's size.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )
