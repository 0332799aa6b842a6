"""Checkpointing and staging of intermediate results so they survive executor loss.

Results are stored in the shared folder configured by `spark.checkpoint.dir`.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dataproof.session import is_local
from dataproof.sources.filesystem import make_temp_folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    The setting is optional only in local mode, which falls back to a session-scoped temp folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = make_temp_folder(spark, Path(tempfile.gettempdir()).as_uri())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/dataproof/{spark.sparkContext.applicationId}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to an application-scoped temporary Parquet table and read them back.

    This costs slightly more than `checkpoint`, but downstream plans get column pruning, partition
    pruning and accurate size statistics, so Spark can correctly decide whether to broadcast.
    """
    spark = rows.sparkSession
    path = f"{make_temp_folder(spark, get_application_folder(spark))}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


class AppendOnlyStagingTable:
    """A staging table for iterative algorithms, where each iteration appends only its new rows."""

    def __init__(self, initial_df: DataFrame) -> None:
        self._spark = initial_df.sparkSession
        self._schema = initial_df.schema
        self._steps = 0
        self._folder = make_temp_folder(
            self._spark, get_application_folder(self._spark)
        )
        self.add(initial_df)

    def add(self, rows: DataFrame) -> None:
        """Append `rows` and expose them as `latest`."""
        path, self._steps = f"{self._folder}/{self._steps}", self._steps + 1
        rows.write.parquet(path)
        self.latest = self._spark.read.schema(self._schema).parquet(path)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
