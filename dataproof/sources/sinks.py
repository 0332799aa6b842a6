"""Read and write result tables as plain Parquet."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dataproof.functions.values import quoted
from dataproof.sources.filesystem import entries, exists

# Table subfolder for job marker files. Readers skip it because of the leading underscore.
MARKERS_FOLDER = "_dataproof"

_TABLE_FILE_PATTERN = r"part-[0-9]+-.+|_SUCCESS"
_TABLE_FOLDER_PATTERN = rf".+=.*|_temporary|\.spark-staging-.+|{MARKERS_FOLDER}"


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the table at `path` with `schema`, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the written table."""
    validate_target_path(rows.sparkSession, path)
    output_df = rows.hint("rebalance", partition_by) if partition_by else rows
    writer = output_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return read_table_or_empty(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame, path: str, *partition_by: str, rebalance: bool = True
) -> None:
    """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

    Rebalancing writes one file per small partition and splits large partitions across tasks.
    Disable it if the input is already distributed that way.
    """
    validate_target_path(rows.sparkSession, path)
    output_df = rows.hint("rebalance", *partition_by) if rebalance else rows
    writer = output_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def validate_target_path(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but Spark output, to avoid overwriting unrelated data."""
    for name, is_folder in entries(spark, path).items():
        if not re.fullmatch(
            _TABLE_FOLDER_PATTERN if is_folder else _TABLE_FILE_PATTERN, name
        ):
            raise FileExistsError(
                f"{path} holds {name!r}, which is no part of a Spark table."
            )
