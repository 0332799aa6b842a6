"""Deduplication of redelivered rows, regardless of how late the duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataproof.functions.ranges import coarse_range_filter
from dataproof.functions.time import utc_date
from dataproof.sources.merging_table import MergingTable


class DeduplicationStore:
    """Tracks the ids a stream has delivered, using a table rather than executor memory.

    A duplicate has the same id and `received_at` as the original, so a lookup reads only the row
    groups that overlap the batch's per-day ranges of both columns.
    """

    def __init__(self, spark: SparkSession, path: str, id_column: str) -> None:
        self._id = id_column
        schema = StructType.fromDDL(f"{id_column} long, received long")
        self._table = MergingTable(
            spark, path, schema, lambda df: df.sortWithinPartitions("received")
        )

    def covers(self, batch_id: int) -> bool:
        """Return whether this batch was already recorded and is being replayed."""
        return self._table.was_last(batch_id)

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Record a batch's ids. Call this after all other writes for the batch."""
        ids_df = df.select(self._id, F.unix_micros("received_at").alias("received"))
        self._table.upsert(ids_df, batch_id)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose id is not in any recorded batch."""
        seen_df = self._table.read_unmerged()
        if not seen_df.inputFiles():
            return df
        range_columns = {
            self._id: F.col(self._id),
            "received": F.unix_micros("received_at"),
        }
        for name, column in range_columns.items():
            daily_ranges_df = (
                df.groupBy(utc_date("received_at"))
                .agg(F.min(column), F.max(column))
                .dropna()
            )
            seen_df = seen_df.filter(
                coarse_range_filter(
                    F.col(name), (row[1:] for row in daily_ranges_df.collect())
                )
            )
        # This join order lets Spark broadcast a small batch and avoids shuffling the stored ids.
        return df.join(seen_df.join(df, self._id, "left_semi"), self._id, "left_anti")
