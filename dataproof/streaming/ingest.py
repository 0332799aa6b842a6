"""Streaming ingestion into tables, with invalid rows quarantined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataproof.functions.time import utc_date
from dataproof.operators.orders import parse_typed_orders
from dataproof.operators.skew import latest_per_key
from dataproof.sources.merging_table import MergingTable
from dataproof.sources.sinks import (
    read_table_or_empty,
    replace_partitions,
    replace_table,
)
from dataproof.sources.workspace import cached
from dataproof.streaming.deliveries import DeduplicationStore
from dataproof.streaming.job import StreamJob

LANDED = "landed"
QUARANTINE = "quarantine"

# Events with the same date whose ids differ only in this many low bits are written by one task.
_ID_BITS_PER_FILE = 24


def ingest_events(events: DataFrame, is_valid: Column, folder: str) -> StreamJob:
    """Ingest events, deduplicating by `event_id` regardless of how late duplicates arrive.

    Valid events are written to `events/destination=landed` and invalid events to
    `events/destination=quarantine`, both partitioned by `event_date`.

    Seen ids are stored in a table because a watermark would evict old ids, and streaming state
    without one is unbounded. Each batch writes a subfolder per date, which is overwritten on
    replay. A single shuffle both deduplicates the batch and clusters its rows into output files.
    """
    table_path = f"{folder}/events"
    partition_cols = ("destination", "event_date")
    dedup_store = DeduplicationStore(events.sparkSession, f"{folder}/seen", "event_id")
    file_window = Window.partitionBy(
        *partition_cols, F.shiftright("event_id", _ID_BITS_PER_FILE)
    )
    is_duplicate = (
        F.lag("event_id")
        .over(file_window.orderBy("event_id"))
        .eqNullSafe(F.col("event_id"))
    )
    routed_df = events.withColumns(
        {
            "destination": F.when(is_valid, LANDED).otherwise(QUARANTINE),
            "event_date": utc_date("event_time"),
        }
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if dedup_store.covers(batch_id):
            return
        new_df = dedup_store.unseen(batch_df)
        deduped_df = (
            new_df.withColumn("is_copy", is_duplicate)
            .filter("not is_copy")
            .drop("is_copy")
        )
        deduped_df = deduped_df.withColumn("batch", F.lit(batch_id))
        replace_partitions(
            deduped_df, table_path, *partition_cols, "batch", rebalance=False
        )
        dedup_store.record(new_df, batch_id)

    writer = routed_df.writeStream.foreachBatch(process_batch)
    return StreamJob(
        writer,
        folder,
        lambda: read_table_or_empty(events.sparkSession, table_path, routed_df.schema),
    )


def upsert_orders(lines: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest delivered version of each order. Lines without a valid id are quarantined."""
    parsed_df = parse_typed_orders(lines)
    orders_table = MergingTable(
        lines.sparkSession,
        f"{folder}/orders",
        parsed_df.drop("line").schema,
        lambda versions: latest_per_key(
            versions, ["order_id"], ["landed_at", "line_id"]
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("order_id").isNotNull()
        reason = F.when(F.col("status") == "malformed", "malformed").otherwise(
            "no_order_id"
        )
        with cached(batch_df):
            invalid_df = batch_df.filter(~is_valid).select(
                *lines.columns, reason.alias("reason")
            )
            replace_table(invalid_df, f"{folder}/{QUARANTINE}/batch={batch_id}")
            orders_table.upsert(batch_df.filter(is_valid).drop("line"), batch_id)

    return StreamJob(
        parsed_df.writeStream.foreachBatch(process_batch), folder, orders_table.read
    )
