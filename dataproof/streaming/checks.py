"""Data quality checks that are updated incrementally from a stream."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.functions.time import is_late_arrival, slot, slot_start
from dataproof.operators.monitoring.history import (
    VERDICT_COLUMNS,
    check_status,
    merge_status,
)
from dataproof.operators.quality.checks import RowCheck
from dataproof.operators.quality.sequences import (
    merge_sequence_bitmaps,
    build_sequence_bitmaps,
    sequence_status,
)
from dataproof.operators.quality.suite import results_from_counts, row_count_aggregates
from dataproof.operators.skew import latest_per_key
from dataproof.sources.merging_table import MergingTable
from dataproof.sources.workspace import checkpoint
from dataproof.streaming.deliveries import DeduplicationStore
from dataproof.streaming.job import StreamJob


def check_windows(
    events: DataFrame,
    asset_key: str,
    checks: Sequence[RowCheck],
    window: timedelta,
    allowed_lateness: timedelta,
    folder: str,
) -> StreamJob:
    """Maintain one result per check and `window_start`, matching a batch run of the same checks.

    Events delayed by more than `allowed_lateness` are dropped, and redeliveries are deduplicated.
    A window's result is upserted whenever it changes, so open windows are visible too.

    Seen ids and counts are stored in tables, so the stream keeps no in-memory state and rows may
    arrive in any order.
    """
    spark = events.sparkSession
    window_start = slot_start(slot("event_time", window), window)

    def count_by_window(df: DataFrame) -> DataFrame:
        return df.groupBy(window_start.alias("window_start")).agg(
            *row_count_aggregates(df, checks)
        )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("window_start").agg(
            *(F.sum(c).alias(c) for c in counts_df.columns[1:])
        )

    def build_results(counts_df: DataFrame) -> DataFrame:
        return results_from_counts(counts_df, asset_key, checks, ["window_start"])

    dedup_store = DeduplicationStore(spark, f"{folder}/seen", "event_id")
    counts_table = MergingTable(
        spark, f"{folder}/counts", count_by_window(events).schema, sum_counts
    )
    keys = ("window_start", "check_name")
    results_table = _UpsertTable(
        build_results(count_by_window(events)), f"{folder}/results", *keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if dedup_store.covers(batch_id):
            return
        new_df = dedup_store.unseen(batch_df)
        counts_df = checkpoint(count_by_window(new_df.dropDuplicates(["event_id"])))
        counts_table.upsert(counts_df, batch_id)
        affected_df = counts_table.read_unmerged().join(
            counts_df, "window_start", "left_semi"
        )
        results_table.replace(build_results(sum_counts(affected_df)), batch_id)
        dedup_store.record(new_df, batch_id)

    on_time_df = events.filter(
        ~is_late_arrival("event_time", "received_at", allowed_lateness)
    )
    return StreamJob(
        on_time_df.writeStream.foreachBatch(process_batch), folder, results_table.read
    )


def track_check_status(results_df: DataFrame, folder: str) -> StreamJob:
    """Track each check's current result, last pass and last failure. Late data is never dropped."""
    schema = check_status(results_df).schema
    status_table = MergingTable(
        results_df.sparkSession, f"{folder}/status", schema, merge_status
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        status_table.upsert(check_status(batch_df), batch_id)

    writer = results_df.select(*VERDICT_COLUMNS).writeStream.foreachBatch(process_batch)
    return StreamJob(writer, folder, status_table.read)


def track_sequences(
    df: DataFrame, keys: Sequence[str], sequence_column: str, folder: str
) -> StreamJob:
    """Track missing and duplicate numbers per sequence. Late records always fill their gaps.

    Seen numbers are stored as bitmaps, 64 per row, so a hot sequence becomes many small rows rather
    than one large state value. Each batch recomputes the status of the sequences it affects.
    """
    spark = df.sparkSession
    bitmaps_df = build_sequence_bitmaps(df, keys, sequence_column)
    bitmaps_table = MergingTable(
        spark,
        f"{folder}/seen",
        bitmaps_df.schema,
        lambda unmerged_df: merge_sequence_bitmaps(unmerged_df, keys),
    )
    status_table = _UpsertTable(
        sequence_status(bitmaps_df, keys), f"{folder}/status", *keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bitmaps_table.upsert(
            build_sequence_bitmaps(batch_df, keys, sequence_column), batch_id
        )
        affected_df = bitmaps_table.read_unmerged().join(
            batch_df.select(*keys).distinct(), [*keys], "left_semi"
        )
        status_table.replace(
            sequence_status(merge_sequence_bitmaps(affected_df, keys), keys), batch_id
        )

    writer = df.select(*keys, sequence_column).writeStream.foreachBatch(process_batch)
    return StreamJob(writer, folder, status_table.read)


class _UpsertTable:
    """A table with the schema of `template_df` that keeps the latest upserted row for each key."""

    def __init__(self, template_df: DataFrame, path: str, *keys: str) -> None:
        schema = self._stamped(template_df, 0).schema
        self._table = MergingTable(
            template_df.sparkSession,
            path,
            schema,
            lambda df: latest_per_key(df, keys, ["batch"]),
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        self._table.upsert(self._stamped(df, batch_id), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch")

    @staticmethod
    def _stamped(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch", F.lit(batch_id).cast("long"))
