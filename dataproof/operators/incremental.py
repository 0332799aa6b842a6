"""Incremental processing: recompute affected partitions and skip already processed inputs."""

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.ranges import coarse_range_filter
from dataproof.functions.time import DAY, to_micros, slot
from dataproof.sources.sinks import read_table_or_empty, replace_partitions
from dataproof.sources.workspace import stage

# Maximum partition directories per staged table. Larger batch counts are split recursively.
_FOLDERS_PER_SPLIT = 256


def recompute_date_partitions(
    df: DataFrame,
    new_df: DataFrame,
    time_column: str,
    build: Callable[[DataFrame], DataFrame],
    path: str,
    partition_column: str,
) -> None:
    """Rebuild from `df` only the date partitions at `path` that are affected by `new_df`.

    `build` must compute each partition only from rows whose `time_column` is on that UTC date.
    """
    replace_partitions(
        build(filter_to_affected_dates(df, new_df, time_column)), path, partition_column
    )


def filter_to_affected_dates(
    df: DataFrame, new_df: DataFrame, time_column: str
) -> DataFrame:
    """Filter `df` to rows whose `time_column` is on a UTC date present in `new_df`.

    The distinct dates, whose number is bounded by the calendar, are collected and pushed down to
    the scan as range predicates on `time_column`.
    """
    days = [
        day
        for day, in new_df.select(slot(time_column, DAY)).dropna().distinct().collect()
    ]
    ranges = ((day * to_micros(DAY), (day + 1) * to_micros(DAY) - 1) for day in days)
    range_filter = coarse_range_filter(
        F.col(time_column), ranges, lambda micros: F.timestamp_micros(F.lit(micros))
    )
    return df.filter(range_filter & slot(time_column, DAY).isin(days))


def get_pending_inputs(
    inputs: DataFrame, outputs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inputs whose key is not in `outputs`, ignoring output age and content."""
    return inputs.join(outputs.select(*keys), list(keys), "left_anti")


def process_pending(
    inputs: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    rows_per_commit: int | None = 100_000,
    is_done: Column | None = None,
) -> DataFrame:
    """Append `transform(inputs)` for keys missing from the table at `path`; return the full table.

    Intended for slow or costly transforms. Results are committed in batches of about
    `rows_per_commit` inputs, or in a single batch if it is None. An interrupted run loses at most
    one batch, and a restart skips the committed ones. A retried task repeats its calls, but only
    one attempt's rows are stored. A stored row that fails `is_done` leaves its key pending.
    """
    spark = inputs.sparkSession
    schema = transform(inputs).schema
    stored = read_table_or_empty(spark, path, schema)
    pending = get_pending_inputs(
        inputs, stored if is_done is None else stored.filter(is_done), keys
    )
    num_batches = math.ceil(pending.count() / rows_per_commit) if rows_per_commit else 1
    batched = pending.withColumn("_wave", F.pmod(F.xxhash64(*keys), F.lit(num_batches)))
    for batch in _iter_batches(batched, range(num_batches)):
        transform(batch.drop("_wave")).write.parquet(path, mode="append")
    return read_table_or_empty(spark, path, schema)


def _iter_batches(df: DataFrame, batch_ids: range) -> Iterator[DataFrame]:
    """Yield one DataFrame per batch id, using partition pruning to avoid scanning other batches."""
    if len(batch_ids) <= 1:
        yield from [df] * len(batch_ids)
        return
    batches_per_partition = math.ceil(len(batch_ids) / _FOLDERS_PER_SPLIT)
    partitioned = df.withColumn(
        "share", F.expr(f"(_wave - {batch_ids.start}) div {batches_per_partition}")
    )
    staged = stage(partitioned.hint("rebalance", "share"), partition_by="share")
    for partition_id, offset in enumerate(
        range(0, len(batch_ids), batches_per_partition)
    ):
        partition = staged.filter(F.col("share") == partition_id).drop("share")
        yield from _iter_batches(
            partition, batch_ids[offset : offset + batches_per_partition]
        )
