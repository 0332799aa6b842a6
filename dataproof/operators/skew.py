"""Joins and window operations that stay parallel when keys are heavily skewed."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have a hot key, to a `lookup` table aggregated on the join key.

    Adaptive query execution (AQE) broadcasts `lookup` if it is small at runtime, and otherwise
    splits the skewed partition of `df`. AQE only splits a join when both inputs come directly from
    a shuffle. An aggregate on the join key does not, so `lookup` is rebalanced first.
    """
    return df.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: Column,
    depth: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    distinct: bool = False,
    merge: Callable[[DataFrame], DataFrame] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add window `columns` that look back up to `depth` rows within each key.

    A plain window sorts all rows of a key in one task. Here `stretch` splits each key into
    segments, such as hours, that are sorted independently; it must be non-decreasing in `order`.
    Only the first `depth` rows of a segment look across its boundary, and they only need the last
    `depth` rows of earlier segments, so a second window over the boundary rows fills them in.

    `distinct` drops duplicate rows. Duplicates are adjacent once their segment is sorted, so this
    needs no extra shuffle.

    `merge` pre-aggregates the interior (non-boundary) rows into a few per key, omitting the columns
    that the windows read. These are shuffled with the boundary rows, so the result needs no further
    shuffle by key. `keep` filters the result. The interior rows it selects are also shuffled with
    the boundary rows, so segments are read and sorted only once; this suits selective filters.

    Both require `columns` to be null exactly where a window has fewer than `depth` preceding rows.
    """
    if distinct:
        order = [*order, *(name for name in df.columns if name not in {*keys, *order})]
    segment_window = Window.partitionBy(*keys, "_stretch").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    # Add the segment column after repartitioning to keep it out of the shuffle.
    df = df.repartition(*keys, stretch).withColumn("_stretch", stretch)
    if distinct:
        is_first_copy = F.row_number().over(segment_window) == F.rank().over(
            segment_window
        )
        df = (
            df.withColumn("_first_copy", is_first_copy)
            .filter("_first_copy")
            .drop("_first_copy")
        )
    flagged = df.withColumns(
        {
            "_opens": F.lag(F.lit(False), depth, True).over(segment_window),
            "_closes": F.lead(F.lit(False), depth, True).over(segment_window),
        }
    )
    windowed = flagged.withColumns(columns(segment_window))
    is_boundary = F.col("_opens") | F.col("_closes")

    def fill_missing(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.coalesce(name, fallback)
            for name, fallback in columns(window).items()
        }

    if merge is not None:
        merged = merge(windowed.filter(~is_boundary))
        combined = windowed.filter(is_boundary).unionByName(
            merged, allowMissingColumns=True
        )
        result = combined.withColumns(fill_missing(key_window))
    elif keep is not None:
        # Null out the segment of boundary rows to group them by key; other rows stay distributed.
        candidates = windowed.filter(is_boundary | keep)
        combined = candidates.withColumn(
            "_stretch", F.when(~is_boundary, F.col("_stretch"))
        )
        result = combined.withColumns(fill_missing(segment_window))
    else:
        leading_rows = (
            flagged.filter(is_boundary)
            .withColumns(columns(key_window))
            .filter("_opens")
        )
        result = windowed.filter(~F.col("_opens")).unionByName(leading_rows)
    if keep is not None:
        result = result.filter(keep)
    return result.drop("_stretch", "_opens", "_closes")


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    stretch: Column,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums (0 if empty) and maxima (null if empty) over the preceding rows of each key.

    `sums` and `maxima` map output names to input columns. `stretch` splits each key into segments
    and must be non-decreasing in `order`. Segments are scanned independently, and only their
    totals are combined per key.
    """
    aggs = {name: F.sum(column) for name, column in sums.items()}
    aggs |= {name: F.max(column) for name, column in (maxima or {}).items()}

    def limit_to_preceding(window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def apply_carry(name: str) -> Column:
        local, carry = F.col(name), F.col(f"_far_{name}")
        return (
            F.zeroifnull(local) + F.zeroifnull(carry)
            if name in sums
            else F.greatest(local, carry)
        )

    segment_window = limit_to_preceding(
        Window.partitionBy(*keys, "_stretch").orderBy(order)
    )
    key_window = limit_to_preceding(Window.partitionBy(*keys).orderBy("_stretch"))
    segmented = df.withColumn("_stretch", stretch)
    totals = segmented.groupBy(*keys, "_stretch").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    carry_columns = {
        f"_far_{name}": (F.sum if name in sums else F.max)(name).over(key_window)
        for name in aggs
    }
    return (
        segmented.withColumns(
            {name: agg.over(segment_window) for name, agg in aggs.items()}
        )
        .join(totals.withColumns(carry_columns).drop(*aggs), [*keys, "_stretch"])
        .withColumns({name: apply_carry(name) for name in aggs})
        .drop("_stretch", *carry_columns)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based row number in `place`.

    For counts up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in
    every input partition, so hot groups are reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def running_top_k_candidates(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    count: int,
    num_salts: int = 1,
) -> DataFrame:
    """Return a superset of the top `count` rows by `value` for every prefix of `order`, per key.

    Each of `count` passes extracts the remaining rows that set a new running maximum. For n rows
    in random order, this returns only about `count * log n`. For hot keys, set `num_salts` to salt
    the key and prune each salted group first.
    """
    if num_salts > 1:
        salted = df.withColumn("_lane", F.pmod(F.xxhash64(order), F.lit(num_salts)))
        df = running_top_k_candidates(
            salted, [*keys, "_lane"], order, value, count
        ).drop("_lane")
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn("_left", F.col(value))
    remaining = F.col("_left")
    for _ in range(count):
        df = df.withColumn(
            "_left", F.when(remaining <= F.max(remaining).over(preceding), remaining)
        )
    return df.filter(remaining.isNull()).drop("_left")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`, using partial aggregation before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)
