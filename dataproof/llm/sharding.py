"""Shuffling a table into shards in two passes (Sandelius, 1962), with built-in functions only.

The first pass scatters the rows by a seeded hash into buckets that fit in memory. The second puts
each bucket in Fisher-Yates order. The buckets, end to end, are then a uniform permutation of the
table, which is cut into shards of equal row counts. The rows cross the network once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataproof.functions.binding import bind
from dataproof.functions.values import quoted
from dataproof.llm.support.scratch import materialize
from dataproof.operators.skew import prefix_scan

# What a row counts for beside its size, which also bounds the rows of a bucket.
_ROW_OVERHEAD_BYTES = 128
_BUCKETS_PER_STRETCH = 4_096


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    size: Column,
    id_column: str = "doc_id",
    seed: int = 0,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a `shard` from 0 and a gapless `slot` in it. Shards differ by at most one row.

    `size` estimates the bytes of a row, with null for none. With unique ids, the order depends on
    the rows and the arguments alone, not on how the table is partitioned. If ids are null or
    repeated, the rows are numbered in a stored copy first, so that each is placed on its own and
    no id can crowd a bucket.

    All columns pass through, whatever they hold, except that those named `shard` or `slot` are
    replaced. With fewer rows than shards some stay empty, and an empty table gives no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    records = rows.select(F.struct("*").alias("record"), quoted(id_column).alias("key"))
    count, keys, volume = rows.agg(
        F.count("*"), F.count_distinct(quoted(id_column)), F.sum(size)
    ).first()
    if keys < count:
        records = materialize(
            records.withColumn("key", F.monotonically_increasing_id())
        )
    buckets = max(
        math.ceil(((volume or 0) + _ROW_OVERHEAD_BYTES * count) / bucket_bytes), 1
    )
    scattered = records.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(buckets))
    )

    stretch = F.expr(f"bucket div {_BUCKETS_PER_STRETCH}")
    sizes = scattered.groupBy("bucket").count()
    places = fisher_yates(F.col("count").cast("int"), F.xxhash64(F.lit(seed), "bucket"))
    orders = (
        prefix_scan(sizes, [], "bucket", stretch, {"before": "count"})
        .repartition("bucket")
        .select("bucket", "before", places.alias("places"))
    )
    arrival = F.row_number().over(Window.partitionBy("bucket").orderBy("key"))
    passed = (name for name in rows.columns if name.lower() not in ("shard", "slot"))
    return (
        scattered.withColumn("arrival", arrival)
        .join(orders.hint("merge"), "bucket")
        .withColumn(
            "position", F.col("before") + F.element_at("places", F.col("arrival"))
        )
        .withColumn("shard", F.expr(f"position * {shards} div {max(count, 1)}"))
        .select(
            *(F.col("record")[name].alias(name) for name in passed),
            F.col("shard").cast("int"),
            F.expr(f"position - (shard * {count} + {shards - 1}) div {shards}").alias(
                "slot"
            ),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table with a folder per shard and files in slot order; read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    stored = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    return stored.select(*map(quoted, sharded.columns))


def swap_index(step: Column, seed: Column) -> Column:
    """The place from 0 to `step` that the shuffle draws at that step."""
    return F.pmod(F.xxhash64(seed, step), step + 1).cast("int")


def fisher_yates(count: Column, seed: Column) -> Column:
    """Where each of `count` items, at least one, ends up in the inside-out Fisher-Yates shuffle.

    Step `i` puts item `i` in a drawn place and moves what was there to place `i`. Arrays cannot be
    changed in place, so the same result is read off the draws (Shun et al., 2015): an item rests
    until the next step that draws its place, and moves to the place of that step. Sorting finds
    those next steps and pointer jumping follows them, in `n log n` time.
    """
    steps = F.sequence(F.lit(0), count - 1)

    def arrivals(place_of, drawn: bool) -> Column:
        return F.transform(
            steps,
            lambda step: F.struct(
                place_of(step).alias("place"),
                step.alias("step"),
                F.lit(drawn).alias("drawn"),
            ),
        )

    def by_step(by_place: Column) -> Column:
        def stay(arrival: Column, index: Column) -> Column:
            following = F.get(by_place, index + 1)
            until = F.when(following["place"] == arrival["place"], following["step"])
            fields = (arrival[name].alias(name) for name in ("drawn", "step", "place"))
            return F.struct(*fields, until.alias("until"))

        return F.sort_array(F.transform(by_place, stay))

    def settle(stays: Column) -> Column:
        moved = F.slice(stays, 1, count)
        placed = F.slice(stays, count + 1, count)
        return F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(count))),
            F.transform(moved, lambda stay: F.coalesce(stay["until"], stay["place"])),
            lambda onward, _: F.transform(onward, lambda place: onward[place]),
            lambda last: F.transform(
                placed,
                lambda stay: F.coalesce(F.get(last, stay["until"]), stay["place"]),
            ),
        )

    moves = arrivals(lambda step: step, False)
    draws = arrivals(lambda step: swap_index(step, seed), True)
    return bind(bind(F.sort_array(F.concat(moves, draws)), by_step), settle)
