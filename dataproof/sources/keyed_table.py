"""Upserts and deletes on a plain Parquet table, intended for infrequent loads.

Use `MergingTable` for frequent upserts into a large table.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataproof.sources.filesystem import entries, exists, touch
from dataproof.sources.sinks import (
    MARKERS_FOLDER,
    read_table_or_empty,
    replace_partitions,
    replace_table,
)
from dataproof.sources.workspace import cached

_BUCKET = "key_bucket"
_ID_BITS_PER_RANGE = 16

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def id_range_bucket(column: str) -> Column:
    """Return a `bucket_by` that groups increasing ids by range, so new ids affect few buckets."""
    return F.shiftright(column, _ID_BITS_PER_RANGE)


def upsert_by_keys(*keys: str) -> MergeFunction:
    """Return a merge function that replaces existing rows matching on `keys` and inserts new ones."""

    def merge(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_condition = [existing_df[key].eqNullSafe(changes_df[key]) for key in keys]
        return existing_df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df
        )

    return merge


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table hash-partitioned on `bucket_by`, which must be derived from the row key.

    A load rewrites only the affected buckets. They are fully staged before being published, so if
    publishing is interrupted, the next call completes it. Each load id is applied at most once.
    Concurrent writers are not supported.

    The first load fixes the bucket count: `buckets` if given, otherwise the session's number of
    shuffle partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    bucket_by: Sequence[Column | str]
    buckets: int | None = None

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return read_table_or_empty(self.spark, self.path, self.schema)

    def upsert(
        self,
        changes_df: DataFrame,
        merge: MergeFunction,
        load_id: int | str | None = None,
    ) -> None:
        """Overwrite the affected buckets with `merge(existing_df, changes_df)`.

        Pass a `load_id` to make retries safe when `merge` is not idempotent.
        """
        load_id = uuid.uuid4().hex if load_id is None else load_id
        self._publish_staged()
        if exists(self.spark, self._applied(load_id)):
            return
        if exists(self.spark, f"{self._markers}/loads"):
            with cached(changes_df):
                self._stage(changes_df, merge, load_id)
            self._publish_staged()
        else:
            self._create(merge(self._read_buckets([]), changes_df), load_id)

    @property
    def _markers(self) -> str:
        return f"{self.path}/{MARKERS_FOLDER}"

    @property
    def _staging(self) -> str:
        return f"{self._markers}/staging"

    def _applied(self, load_id: int | str) -> str:
        return f"{self._markers}/loads/{load_id}"

    def _create(self, df: DataFrame, load_id: int | str) -> None:
        if not all(
            name.startswith(("_", _BUCKET)) for name in entries(self.spark, self.path)
        ):
            raise FileExistsError(f"{self.path} holds data that is no keyed table.")
        bucket_count = self._bucket_count()
        replace_table(self._with_bucket(df), self.path, _BUCKET)
        touch(self.spark, f"{self._markers}/bucket_count/{bucket_count}")
        touch(self.spark, self._applied(load_id))

    def _stage(
        self, changes_df: DataFrame, merge: MergeFunction, load_id: int | str
    ) -> None:
        affected_buckets = self._buckets_of(changes_df)
        if not affected_buckets:
            return
        merged_df = merge(self._read_buckets(affected_buckets), changes_df)
        replace_table(self._with_bucket(merged_df), self._staging, _BUCKET)
        staged_entries = entries(self.spark, self._staging)
        for bucket in affected_buckets:
            if f"{_BUCKET}={bucket}" not in staged_entries:
                touch(self.spark, f"{self._staging}/{MARKERS_FOLDER}/emptied/{bucket}")
        touch(self.spark, f"{self._staging}/{MARKERS_FOLDER}/ready/{load_id}")

    def _publish_staged(self) -> None:
        for load_id in entries(self.spark, f"{self._staging}/{MARKERS_FOLDER}/ready"):
            if exists(self.spark, self._applied(load_id)):
                continue
            staged_df = read_table_or_empty(
                self.spark, self._staging, self._stored_schema()
            )
            replace_partitions(staged_df, self.path, _BUCKET)
            for bucket in entries(
                self.spark, f"{self._staging}/{MARKERS_FOLDER}/emptied"
            ):
                replace_table(
                    staged_df.drop(_BUCKET).limit(0), f"{self.path}/{_BUCKET}={bucket}"
                )
            touch(self.spark, self._applied(load_id))

    def _bucket_count(self) -> int:
        count_markers = entries(self.spark, f"{self._markers}/bucket_count")
        if count_markers:
            return int(max(count_markers))
        return self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*self.bucket_by), F.lit(self._bucket_count()))
        return df.withColumn(_BUCKET, bucket.cast("int"))

    def _buckets_of(self, df: DataFrame) -> list[int]:
        return [
            row[0] for row in self._with_bucket(df).select(_BUCKET).distinct().collect()
        ]

    def _read_buckets(self, buckets: list[int]) -> DataFrame:
        existing_df = read_table_or_empty(self.spark, self.path, self._stored_schema())
        return existing_df.filter(F.col(_BUCKET).isin(buckets)).drop(_BUCKET)

    def _stored_schema(self) -> StructType:
        return StructType(list(self.schema.fields)).add(_BUCKET, "integer")
