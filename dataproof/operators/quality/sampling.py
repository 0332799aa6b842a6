"""Deterministic sampling for manual audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.operators.skew import top_per_group


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` rows per stratum, adding `stratum_rows` and a sampling `weight`.

    The rows with the lowest MD5 hash of their ID are selected, so an auditor can reproduce the
    sample with any tool, and it is unaffected by row order or task retries. The weights in each
    stratum sum to its row count.
    """
    stratified_df = df.withColumn("_stratum", F.struct(*strata))
    sort_keys = [F.md5(F.col(id_column).cast("string")), id_column]
    stratum_counts_df = stratified_df.groupBy("_stratum").agg(
        F.count("*").alias("stratum_rows")
    )
    return (
        top_per_group(stratified_df, ["_stratum"], sort_keys, sample_size)
        .join(stratum_counts_df, "_stratum")
        .withColumn(
            "weight",
            F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size)),
        )
        .drop("_stratum", "place")
    )
