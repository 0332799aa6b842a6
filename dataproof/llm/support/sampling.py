"""Size-limited text samples for training small classifiers."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataproof.operators.skew import top_per_group

# Each stratum is sampled in hash buckets (`lane`), each taking at most this many rows per partition.
_ROWS_PER_LANE = 5


def sampling_columns() -> list[Column]:
    """Return the sampling sort key (`draw`) and size (`bytes`) of the `text` column."""
    return [F.xxhash64("text").alias("draw"), F.octet_length("text").alias("bytes")]


def sample_texts(
    texts_df: DataFrame, candidates_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Deterministically sample `candidates_df (stratum, draw, bytes, ...)` and add the full `text`.

    Each stratum contributes at most `max_rows` distinct texts and stops once it reaches
    `max_bytes`. Duplicate texts count once. The caller must bound the number of strata.
    """
    num_buckets = math.ceil(max_rows / _ROWS_PER_LANE)
    distinct_df = candidates_df.distinct().withColumn(
        "lane", F.pmod("draw", F.lit(num_buckets))
    )
    top_df = top_per_group(
        distinct_df, ["stratum", "lane"], ["draw"], max_rows // num_buckets
    )
    bytes_before = F.sum("bytes").over(
        Window.partitionBy("stratum").orderBy("draw")
    ) - F.col("bytes")
    sample_df = top_df.withColumn("taken", bytes_before).filter(
        F.col("taken") < max_bytes
    )
    joined_df = texts_df.select("text", sampling_columns()[0]).join(
        F.broadcast(sample_df), "draw"
    )
    return joined_df.select(*candidates_df.columns, "text").dropDuplicates(
        ["stratum", "draw"]
    )
