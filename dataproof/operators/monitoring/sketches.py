"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.time import utc_date

# 2**14 registers give a standard error of about 0.8% in at most 16 KB.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of a column of any hashable type into an HLL sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def daily_sketches(
    df: DataFrame, time_column: str, sketch_columns: Mapping[str, str]
) -> DataFrame:
    """Return the `row_count` and HLL sketches for each UTC `day`.

    `sketch_columns` maps each output column name to the input column to sketch.
    """
    return df.groupBy(utc_date(time_column).alias("day")).agg(
        F.count("*").alias("row_count"),
        *(
            distinct_sketch(F.col(column)).alias(name)
            for name, column in sketch_columns.items()
        ),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up `daily_sketches` into estimates by 'day', 'week' (starting Monday) and 'all'."""
    day = F.col("day")
    periods = {"day": day, "week": F.trunc(day, "week"), "all": F.lit(None)}
    grains = (
        F.struct(F.lit(k).alias("grain"), v.alias("period")) for k, v in periods.items()
    )
    sketch_columns = [
        name for name in sketches.columns if name not in ("day", "row_count")
    ]
    return (
        sketches.select("*", F.inline(F.array(*grains)))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
        .drop("period")
    )
