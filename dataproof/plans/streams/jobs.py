"""Jobs that read the platform's tables as file streams.

Each job processes the files added since its last run with the same `out_dir`, at most
`files_per_batch` per micro-batch, and returns the table it maintains.

A sensor emits a result once late data can no longer change it. With `log_complete`, it assumes no
more rows will arrive and also emits results for the log's last hour; a later run that finds new
rows revises those results. Disable it when every emitted row must be final.

These sensors require batches in `received_at` order and raise an error if a row arrives too late.
With `set_aside`, they quarantine the row in the `out_of_order` table and continue. All other jobs
in this module accept rows in any order.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.functions.time import HOUR, is_late_arrival, instant
from dataproof.operators.quality import rows
from dataproof.operators.timeliness.events import RUN_EVENTS, has_type
from dataproof.plans.common import (
    AS_OF,
    DAILY_DEADLINE,
    DEADLINE_WINDOW,
    LATENCY_WINDOW,
    LOG_START,
    MAX_QUEUE_WAIT,
    SEQUENCE_KEYS,
    resolve_output_folder,
)
from dataproof.sources.tables import read_table, stream_table
from dataproof.streaming import checks, ingest, sensors
from dataproof.streaming.heartbeat import TickSchedule, HeartbeatSensor

HEARTBEAT_INTERVAL = timedelta(minutes=15)
LAST_HEARTBEAT = datetime(2024, 1, 31, tzinfo=UTC)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest events exactly once, quarantine invalid ones and count them by day and destination."""
    events = stream_table(spark, data_dir, "asset_events", files_per_batch)
    is_valid = F.col("asset_key").isNotNull() & has_type(*RUN_EVENTS)
    ingested = ingest.ingest_events(
        events, is_valid, resolve_output_folder(spark, out_dir)
    ).catch_up()
    is_late = is_late_arrival("event_time", "received_at", LATENCY_WINDOW)
    return ingested.groupBy("event_date", "destination").agg(
        F.count("*").alias("events"),
        F.count_distinct("asset_key").alias("assets"),
        F.count_if(is_late).alias("late_events"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
    )


def stream_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming order lines and upsert the latest version of each order."""
    lines = stream_table(spark, data_dir, "order_csv", files_per_batch)
    orders = ingest.upsert_orders(
        lines, resolve_output_folder(spark, out_dir)
    ).catch_up()
    return orders.select("order_id", "line_id", "file_name", "item_id", "amount")


def stream_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Check events in hourly windows for null keys, unknown types and negative row counts."""
    suite = [
        rows.not_null("asset_key"),
        rows.accepted_values("event_type", RUN_EVENTS),
        rows.in_range("row_count", low=0).named("row_count_not_negative"),
    ]
    events = stream_table(spark, data_dir, "asset_events", files_per_batch)
    folder = resolve_output_folder(spark, out_dir)
    job = checks.check_windows(
        events, "asset_events", suite, HOUR, LATENCY_WINDOW, folder
    )
    return job.catch_up().drop("asset_key", "dimension", "severity", "metadata")


def stream_check_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table with the current status of each check."""
    results = stream_table(spark, data_dir, "check_history", files_per_batch)
    return checks.track_check_status(
        results, resolve_output_folder(spark, out_dir)
    ).catch_up()


def stream_sequence_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a running count of missing transfers for each pair of parties."""
    entries = stream_table(spark, data_dir, "ledger_entries", files_per_batch)
    folder = resolve_output_folder(spark, out_dir)
    return checks.track_sequences(entries, SEQUENCE_KEYS, "seq", folder).catch_up()


def stream_check_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    log_complete: bool = True,
    set_aside: bool = False,
) -> DataFrame:
    """Emit an alert when a check starts failing and another when it recovers."""
    results = stream_table(spark, data_dir, "check_history", files_per_batch)
    folder = resolve_output_folder(spark, out_dir)
    sensor = sensors.watch_check_results(results, LATENCY_WINDOW, folder, set_aside)
    return sensor.finish() if log_complete else sensor.catch_up()


def stream_stuck_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    log_complete: bool = True,
    set_aside: bool = False,
) -> DataFrame:
    """Report runs that stay queued for more than 15 minutes."""
    events = stream_table(spark, data_dir, "asset_events", files_per_batch)
    folder = resolve_output_folder(spark, out_dir)
    sensor = sensors.watch_run_queue(
        events, MAX_QUEUE_WAIT, LATENCY_WINDOW, folder, set_aside
    )
    return sensor.finish() if log_complete else sensor.catch_up()


def freshness_sensor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    log_complete: bool = True,
    set_aside: bool = False,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Report each time an asset exceeds its maximum age or becomes fresh again."""
    sensor = sensors.watch_freshness(
        stream_table(spark, data_dir, "asset_events", files_per_batch),
        read_table(spark, data_dir, "assets"),
        LATENCY_WINDOW,
        resolve_output_folder(spark, out_dir),
        set_aside,
        horizon=as_of,
    )
    transitions = sensor.finish() if log_complete else sensor.catch_up()
    return transitions.filter(F.col("changed_at") < instant(as_of))


def deadline_sensor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    log_complete: bool = True,
    set_aside: bool = False,
    schedule: str = DAILY_DEADLINE,
    since: datetime = LOG_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Report whether each asset on the given cron schedule met each of its deadlines."""
    sensor = sensors.watch_deadlines(
        stream_table(spark, data_dir, "asset_events", files_per_batch),
        read_table(spark, data_dir, "assets").filter(
            F.col("deadline_cron") == schedule
        ),
        schedule,
        DEADLINE_WINDOW,
        LATENCY_WINDOW,
        resolve_output_folder(spark, out_dir),
        since,
        set_aside,
        horizon=as_of,
    )
    results = sensor.finish() if log_complete else sensor.catch_up()
    return results.filter(F.col("deadline") < instant(as_of))


def heartbeat_sensor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta = HEARTBEAT_INTERVAL,
    since: datetime = LOG_START,
    now: datetime = LAST_HEARTBEAT,
) -> DataFrame:
    """Report event log liveness and the number of stale assets at each heartbeat tick.

    Ticks fire independently of events, so a log outage can be distinguished from stale assets.
    """
    sensor = HeartbeatSensor(
        stream_table(spark, data_dir, "asset_events", files_per_batch),
        read_table(spark, data_dir, "assets"),
        TickSchedule(since, every, lambda: now),
        patience=every,
        folder=resolve_output_folder(spark, out_dir),
    )
    sensor.stream.catch_up()
    return sensor.judge()
