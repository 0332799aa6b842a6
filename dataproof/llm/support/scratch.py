"""Intermediate tables for corpus-scale jobs that free disk space as early as possible.

They are stored in the cluster's shared folder, so losing an executor costs at most the current step.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame

from dataproof.sources.filesystem import make_temp_folder, passing_folder
from dataproof.sources.workspace import get_application_folder

StageFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be several megabytes, so keep row groups small and check their size early.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a table that lasts as long as the application, and read it back."""
    spark = df.sparkSession
    return _write_and_read(
        df, f"{make_temp_folder(spark, get_application_folder(spark))}/rows"
    )


@contextmanager
def scratch_tables(like: DataFrame) -> Iterator[StageFn]:
    """Yield a `materialize`-style function for `like`'s session, deleting its tables on exit."""
    spark, table_ids = like.sparkSession, count()
    with passing_folder(spark, get_application_folder(spark)) as folder:
        yield lambda df: _write_and_read(df, f"{folder}/{next(table_ids)}")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to Parquet and read it back, cleaning up shuffle files no longer needed."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
