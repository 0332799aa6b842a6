"""Table profiling and keyword search over asset metadata."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from dataproof.functions.text import words
from dataproof.functions.values import is_missing, quoted
from dataproof.operators.monitoring.sketches import distinct_sketch
from dataproof.operators.skew import top_per_group
from dataproof.sources.sinks import (
    read_table_or_empty,
    replace_partitions,
    replace_table,
)
from dataproof.sources.tables import create_inline_table

_NUM_MERGE_GROUPS = 1_024

# Min/max profile columns as (name, aggregate function, supported input types, result type).
_RANGE_COLUMNS = [
    (f"{bound}_{kind}", agg_fn, input_types, result_type)
    for kind, input_types, result_type in (
        ("number", NumericType, "double"),
        ("text", StringType, "string"),
        ("time", DateType | TimestampType | TimestampNTZType, "timestamp"),
    )
    for bound, agg_fn in (("min", F.min), ("max", F.max))
]


def profile_table(df: DataFrame) -> DataFrame:
    """Profile each column's type, range and row, missing and approximate distinct counts.

    The table is scanned once. Sketches are merged in two stages because a global aggregate would
    send the sketches of every input partition to a single task.
    """
    partial_profiles = (
        df.groupBy((F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("group"))
        .agg(
            F.array(*(_column_summary(df, field) for field in df.schema)).alias(
                "columns"
            )
        )
        .select(F.inline("columns"))
    )
    column_types = create_inline_table(
        df.sparkSession,
        {"column_name": df.columns, "data_type": [dtype for _, dtype in df.dtypes]},
        "column_name string, data_type string",
    )
    return (
        column_types.unionByName(partial_profiles, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.max("data_type").alias("data_type"),
            F.sum("row_count").alias("row_count"),
            F.sum("missing_count").alias("missing_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_count"),
            *(agg_fn(name).alias(name) for name, agg_fn, _, _ in _RANGE_COLUMNS),
        )
        .fillna(0, ["row_count", "missing_count"])
    )


def store_profiles(tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write and return profiles of `tables`, preserving other tables in the catalog at `path`."""
    table_profiles = (
        profile_table(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    profiles = reduce(DataFrame.unionByName, table_profiles)
    replace_partitions(profiles, path, "table_name")
    catalog = read_table_or_empty(profiles.sparkSession, path, profiles.schema)
    return catalog.filter(F.col("table_name").isin(*tables))


def store_token_index(assets: DataFrame, path: str) -> DataFrame:
    """Write an inverted index of each asset's key, owner, description and tags.

    There is one row per `token` and asset. Sorting by token lets a search read only the row groups
    that contain its tokens. Also sorting by asset spreads a very common token over many files.
    """
    text = F.concat_ws(" ", "asset_key", "owner", "description", "tags")
    postings = assets.select(
        F.explode(F.array_distinct(words(text))).alias("token"), "asset_key"
    )
    return replace_table(postings.orderBy("token", "asset_key"), path)


def search(index: DataFrame, queries: Sequence[str], count: int) -> DataFrame:
    """Return the top `count` assets per query, where `score` is the number of matching tokens."""
    query_df = create_inline_table(
        index.sparkSession, {"search": sorted(set(queries))}, "search string"
    )
    query_df = query_df.withColumn(
        "token", F.explode(F.array_distinct(words(F.col("search"))))
    )
    tokens = [row.token for row in query_df.collect()]
    scores = (
        index.filter(F.col("token").isin(tokens))
        .join(query_df, "token")
        .groupBy("search", "asset_key")
        .agg(F.count("*").cast("int").alias("score"))
    )
    top_matches = top_per_group(
        scores, ["search"], [F.desc("score"), "asset_key"], count
    )
    return top_matches.select("search", "place", "asset_key", "score")


def _column_summary(df: DataFrame, field: StructField) -> Column:
    missing = is_missing(df, field.name)
    value = F.when(~missing, quoted(field.name))
    hashable = value if isinstance(field.dataType, AtomicType) else value.cast("string")
    ranges = []
    for name, agg_fn, input_types, result_type in _RANGE_COLUMNS:
        bound = (
            agg_fn(value) if isinstance(field.dataType, input_types) else F.lit(None)
        )
        ranges.append(bound.cast(result_type).alias(name))
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(missing).alias("missing_count"),
        distinct_sketch(hashable).alias("sketch"),
        *ranges,
    )
