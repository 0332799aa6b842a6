"""Suggest data quality rules by profiling existing rows, and evaluate them on new data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, NumericType, StringType

from dataproof.functions.values import quoted

# A rule passes if at most 1 in RARITY_RATIO rows fails it. A value is accepted if it occurs in at
# least 1 in RARITY_RATIO rows, so this also caps the number of accepted values per column.
RARITY_RATIO = 100

_TYPES_BY_RULE = {
    "not_null": DataType,
    "unique": LongType | StringType,
    "not_negative": NumericType,
    "accepted_values": IntegerType | StringType,
}


def propose_rules(df: DataFrame) -> DataFrame:
    """Return the rules that apply to a column's type, test at least one row of `df` and pass.

    The result has `column_name`, `rule`, the sorted `accepted` values for 'accepted_values' rules,
    and the `tested` and `failed` counts. Only 'not_null' tests nulls. For 'unique', every
    occurrence of a value after the first counts as a failure.
    """
    columns_by_rule = {
        rule: [field.name for field in df.schema if isinstance(field.dataType, types)]
        for rule, types in _TYPES_BY_RULE.items()
    }
    counts = _value_counts(df, columns_by_rule["accepted_values"])
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("total"))
    frequent_values = counts.join(totals, "column_name").filter(
        F.col("count") * RARITY_RATIO >= F.col("total")
    )
    accepted = dict(
        frequent_values.groupBy("column_name").agg(F.collect_list("value")).collect()
    )
    candidates = [
        Row(
            column_name=name,
            rule=rule,
            accepted=(
                sorted(accepted.get(name, [])) if rule == "accepted_values" else None
            ),
        )
        for rule, names in columns_by_rule.items()
        for name in names
    ]
    return run_rules(df, candidates).filter("tested > 0 and holds").drop("holds")


def run_rules(df: DataFrame, rules: Sequence[Row]) -> DataFrame:
    """Evaluate each rule on `df`, returning `tested` and `failed` counts and a `holds` flag.

    All rules share a single scan. The 'unique' rules share a second scan to count values.
    """
    unique_columns = [rule.column_name for rule in rules if rule.rule == "unique"]
    duplicate_counts = (
        _value_counts(df, unique_columns)
        .groupBy("column_name", F.lit("unique").alias("rule"))
        .agg(F.sum(F.col("count") - 1).alias("surplus"))
    )
    outcome_schema = "column_name string, rule string, accepted array<string>, tested long, failed long"
    outcomes = F.array(*map(_rule_result, rules)).cast(
        f"array<struct<{outcome_schema}>>"
    )
    return (
        df.agg(outcomes.alias("outcomes"))
        .select(F.inline("outcomes"))
        .join(duplicate_counts, ["column_name", "rule"], "left")
        .withColumn("failed", F.coalesce("surplus", "failed"))
        .withColumn("holds", F.col("failed") * RARITY_RATIO <= F.col("tested"))
        .drop("surplus")
    )


def union_table_results(results: dict[str, DataFrame]) -> DataFrame:
    """Union the results of several tables, adding `table_name` as the first column."""
    labelled_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _rule_result(rule: Row) -> Column:
    value = quoted(rule.column_name)
    match rule.rule:
        case "not_null":
            is_violation = value.isNull()
        case "not_negative":
            is_violation = value < 0
        case "accepted_values":
            is_violation = value.isNotNull() & ~value.cast("string").isin(rule.accepted)
        case _:
            is_violation = F.lit(False)
    return F.struct(
        F.lit(rule.column_name),
        F.lit(rule.rule),
        F.lit(rule.accepted).cast("array<string>"),
        F.count("*" if rule.rule == "not_null" else value),
        F.count_if(is_violation),
    )


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    entries = F.array(
        *(F.struct(F.lit(name), quoted(name).cast("string")) for name in columns)
    )
    unpivoted = df.select(
        F.inline(entries.cast("array<struct<column_name string, value string>>"))
    )
    return unpivoted.dropna().groupBy("column_name", "value").count()
