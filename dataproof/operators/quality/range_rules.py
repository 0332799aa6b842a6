"""Range rules stored in a small config table, so they can be changed without a release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.functions.values import is_missing, quoted

MAX_RULES = 1_000


def apply_range_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count the rows `below` and `above` the range of each `(column_name, low, high)` rule.

    Bounds are inclusive, and null means unbounded. The rules are compiled to aggregate expressions,
    so `df` is scanned once, for the referenced columns only, and is neither joined nor shuffled.
    """
    rules = rules_df.select("column_name", "low", "high").take(MAX_RULES + 1)
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"A rule table must hold from 1 to {MAX_RULES} rules.")
    rule_aggregates = []
    for column, low, high in rules:
        if column not in df.columns:
            raise ValueError(f"A rule names the unknown column {column!r}.")
        value = F.when(~is_missing(df, column), quoted(column))
        rule_aggregates.append(
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(low).cast(rules_df.schema["low"].dataType).alias("low"),
                F.lit(high).cast(rules_df.schema["high"].dataType).alias("high"),
                F.count("*").alias("total_count"),
                F.count_if(value < low).alias("below"),
                F.count_if(value > high).alias("above"),
            )
        )
    return (
        df.agg(F.array(*rule_aggregates).alias("verdicts"))
        .select(F.inline("verdicts"))
        .withColumn("passed", F.col("below") + F.col("above") == 0)
    )
