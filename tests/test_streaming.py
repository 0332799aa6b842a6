"""Streams give the same tables however they are cut into batches, stopped and replayed."""

import os
import threading
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from dataproof.plans.streams import jobs
from dataproof.sources.tables import SCHEMAS, stream_table
from dataproof.streaming.checks import track_check_status
from dataproof.streaming.event_time import Heartbeats
from dataproof.streaming.sensors import watch_freshness
from tests.support import arrow_table, at, collect_sorted_rows, table, write_tables

# Each job with its table, and whether that must arrive in order of receipt.
STREAMS = [
    (jobs.stream_ingest, "asset_events", False),
    (jobs.stream_orders_upsert, "order_csv", False),
    (jobs.stream_check_status, "check_history", False),
    (jobs.stream_sequence_gaps, "ledger_entries", False),
    (jobs.stream_checks, "asset_events", False),
    (jobs.heartbeat_sensor, "asset_events", False),
    (jobs.stream_check_alerts, "check_history", True),
    (jobs.stream_stuck_runs, "asset_events", True),
    (jobs.deadline_sensor, "asset_events", True),
    (jobs.freshness_sensor, "asset_events", True),
]


class IncrementalFileSource:
    """A table that grows file by file."""

    def __init__(self, folder, name):
        self.data_dir = str(folder)
        self._name = name
        self._files = Path(folder, f"{name}.parquet")
        self._files.mkdir(parents=True)
        self._delivered = 0

    def deliver(self, rows):
        self._delivered += 1
        path = self._files / f"{self._delivered}.parquet"
        pq.write_table(arrow_table(SCHEMAS[self._name], rows), path)
        os.utime(path, (1e9 + self._delivered,) * 2)


def make_source_and_batches(source_dir, folder, name, in_order, count):
    feed = IncrementalFileSource(folder, name)
    pq.write_table(
        pq.read_table(f"{source_dir}/assets.parquet"), f"{folder}/assets.parquet"
    )
    rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
    if in_order:
        rows.sort(key=lambda row: row["received_at"])
    size = len(rows) // count + 1
    return feed, [rows[start : start + size] for start in range(0, len(rows), size)]


@pytest.fixture(scope="module")
def crashes():
    """Streams built in a thread crash once after writing each batch in its `crashes.after`."""
    planned = threading.local()
    for_each_batch = DataStreamWriter.foreachBatch

    def crashing(writer, on_batch):
        after = getattr(planned, "after", set())

        def write_then_crash(batch, batch_id):
            on_batch(batch, batch_id)
            if batch_id in after:
                after.remove(batch_id)
                raise RuntimeError("stopped by the test")

        return for_each_batch(writer, write_then_crash)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", crashing)
        yield planned


def event(number, asset_key, event_type, time, run_id=None):
    return {
        "event_id": number,
        "asset_key": asset_key,
        "run_id": run_id,
        "event_type": event_type,
        "event_time": at(time),
        "received_at": at(time),
    }


def test_silence_is_reported_without_an_event_of_the_silent_asset(spark, tmp_path):
    feed = IncrementalFileSource(
        write_tables(tmp_path / "in", assets=[{"asset_key": "quiet"}]), "asset_events"
    )

    def turns():
        result = jobs.freshness_sensor(
            spark, feed.data_dir, f"{tmp_path}/out", log_complete=False
        )
        return collect_sorted_rows(result.select("changed_at", "status"))

    feed.deliver([event(1, "quiet", "materialized", "2024-01-10 08:00")])
    assert turns() == []
    feed.deliver([event(2, None, "queued", "2024-01-10 09:15")])
    assert turns() == [(at("2024-01-10 08:00"), "fresh")]
    feed.deliver([event(3, None, "queued", "2024-01-10 09:16")])
    assert turns() == [
        (at("2024-01-10 08:00"), "fresh"),
        (at("2024-01-10 08:15"), "stale"),
    ]


def test_a_heartbeat_reports_the_silence_of_a_whole_log(spark, tmp_path):
    feed = IncrementalFileSource(tmp_path / "in", "asset_events")
    feed.deliver([event(1, "quiet", "materialized", "2024-01-10 08:00")])
    heartbeats = Heartbeats(spark, f"{tmp_path}/heartbeats")
    events = heartbeats.attach(stream_table(spark, feed.data_dir, "asset_events"))
    assets = table(spark, SCHEMAS["assets"], [{"asset_key": "quiet"}])
    sensor = watch_freshness(events, assets, timedelta(minutes=1), f"{tmp_path}/out")
    assert sensor.catch_up().isEmpty()
    heartbeats.send(at("2024-01-10 08:17"))
    assert collect_sorted_rows(sensor.catch_up().select("status")) == [
        ("fresh",),
        ("stale",),
    ]


def test_a_verdict_is_written_as_soon_as_its_deadline_is_final(spark, tmp_path):
    watched = {
        "asset_key": "report",
        "deadline_cron": "0 9 * * *",
        "created_at": at("2024-01-10"),
    }
    feed = IncrementalFileSource(
        write_tables(tmp_path / "in", assets=[watched]), "asset_events"
    )

    def verdicts():
        result = jobs.deadline_sensor(
            spark, feed.data_dir, f"{tmp_path}/out", log_complete=False
        )
        return collect_sorted_rows(result.select("deadline", "passed"))

    feed.deliver([event(1, "report", "materialized", "2024-01-10 06:00")])
    feed.deliver([event(2, None, "queued", "2024-01-10 10:00")])
    assert verdicts() == []
    feed.deliver([event(3, None, "queued", "2024-01-11 10:01")])
    assert verdicts() == [
        (at("2024-01-10 09:00"), True),
        (at("2024-01-11 09:00"), False),
    ]


def test_a_stuck_run_is_reported_before_it_starts_and_stays_reported(spark, tmp_path):
    feed = IncrementalFileSource(tmp_path / "in", "asset_events")

    def reported():
        result = jobs.stream_stuck_runs(
            spark, feed.data_dir, f"{tmp_path}/out", log_complete=False
        )
        return collect_sorted_rows(result.select("event_id"))

    feed.deliver([event(1, "a", "queued", "2024-01-10 08:00", run_id=1)])
    feed.deliver([event(2, "b", "started", "2024-01-10 09:16", run_id=2)])
    assert reported() == [(1,)]
    feed.deliver([event(3, "a", "started", "2024-01-10 09:30", run_id=1)])
    assert reported() == [(1,)]


def test_landed_events_keep_all_columns_in_tables_partitioned_by_date(
    spark, awkward_dir, tmp_path
):
    jobs.stream_ingest(spark, awkward_dir, str(tmp_path))
    events = spark.read.parquet(f"{awkward_dir}/asset_events.parquet")
    stored = spark.read.parquet(f"{tmp_path}/events")
    assert collect_sorted_rows(stored.select(events.columns)) == collect_sorted_rows(
        events.distinct()
    )
    for destination in ("landed", "quarantine"):
        assert (
            tmp_path / f"events/destination={destination}/event_date=2024-01-30"
        ).is_dir()


def test_invalid_order_lines_are_quarantined_with_a_reason(spark, tmp_path):
    # A made-up delivery, corrupted on purpose.
    lines = [
        ",order_id,item_id,amount,ordered_on,note",
        "0,7,x,1.5,,",
        "1,NA,3,2,,",
        '2,"open',
        "",
    ]
    rows = [
        (n, "orders.csv", n, at("2024-01-10"), line) for n, line in enumerate(lines, 1)
    ]
    data_dir = write_tables(tmp_path / "in", order_csv=rows)
    orders = jobs.stream_orders_upsert(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(orders.select("order_id", "item_id")) == [(7, None)]
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "line_id", "reason"
    )
    assert collect_sorted_rows(quarantined) == [(3, "no_order_id"), (4, "malformed")]


def test_a_started_job_keeps_its_table_current(spark, tmp_path):
    feed = IncrementalFileSource(tmp_path / "in", "check_history")
    job = track_check_status(
        stream_table(spark, feed.data_dir, "check_history"), f"{tmp_path}/out"
    )
    query = job.start(every=timedelta(milliseconds=200))
    try:
        for result_id, day, current in [(1, "2024-01-02", 1), (2, "2024-01-01", 1)]:
            feed.deliver(
                [(result_id, "a", "fresh", None, "ERROR", True, 1, 0, at(day), at(day))]
            )
            query.processAllAvailable()
            assert collect_sorted_rows(job.read().select("result_id")) == [(current,)]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job", "name"), [stream[:2] for stream in STREAMS if stream[2]]
)
def test_a_sensor_refuses_files_that_are_out_of_order(
    spark, awkward_dir, tmp_path, side_by_side, request, job, name
):
    def case(job, name):
        folder = tmp_path / job.__name__
        feed, parts = make_source_and_batches(
            awkward_dir, folder / "in", name, in_order=False, count=2
        )
        for part in parts:
            feed.deliver(part)
        with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
            job(spark, feed.data_dir, f"{folder}/out", files_per_batch=1)

    side_by_side(request, case)


def test_rows_out_of_order_can_be_set_aside_and_known_copies_are_not(spark, tmp_path):
    feed = IncrementalFileSource(
        write_tables(tmp_path / "in", assets=[{"asset_key": "a"}]), "asset_events"
    )
    first = event(1, "a", "materialized", "2024-01-10 08:00")
    feed.deliver([first, event(2, None, "queued", "2024-01-10 12:00")])
    feed.deliver([first, event(3, "a", "materialized", "2024-01-10 09:00")])
    jobs.freshness_sensor(spark, feed.data_dir, f"{tmp_path}/out", 1, set_aside=True)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/out_of_order").select("event_id")
    ) == [(3,)]


def test_receipts_in_the_far_future_silence_nothing_and_add_no_verdicts(
    spark, tmp_path
):
    watched = {
        "asset_key": "report",
        "deadline_cron": "0 9 * * *",
        "created_at": at("2024-01-29"),
    }
    feed = IncrementalFileSource(
        write_tables(tmp_path / "in", assets=[watched]), "asset_events"
    )
    misdated = event(1, None, "queued", "2024-01-28") | {
        "received_at": at("2025-01-01")
    }
    feed.deliver([misdated, event(2, None, "queued", "2924-01-01")])
    feed.deliver([event(3, "report", "materialized", "2024-01-30 08:00")])
    feed.deliver([event(4, None, "queued", "2025-01-01")])
    jobs.deadline_sensor(spark, feed.data_dir, f"{tmp_path}/out", files_per_batch=1)
    stored = spark.read.parquet(f"{tmp_path}/out/results").select("deadline", "passed")
    assert collect_sorted_rows(stored) == [
        (at("2024-01-29 09:00"), False),
        (at("2024-01-30 09:00"), True),
    ]


def test_the_clock_gives_verdicts_while_no_event_comes(spark, tmp_path):
    asset = {
        "asset_key": "a",
        "created_at": at("2024-01-10 08:00"),
        "max_lag_minutes": 30,
    }
    feed = IncrementalFileSource(
        write_tables(tmp_path / "in", assets=[asset]), "asset_events"
    )
    feed.deliver([event(1, "a", "materialized", "2024-01-10 08:00")])

    def verdicts(now):
        clock = {"since": at("2024-01-10 07:45"), "now": at(now)}
        found = jobs.heartbeat_sensor(spark, feed.data_dir, f"{tmp_path}/out", **clock)
        return [row[2:] for row in collect_sorted_rows(found)]

    assert verdicts("2024-01-10 08:20") == [(False, 0), (True, 0), (True, 0)]
    assert verdicts("2024-01-10 08:45")[3:] == [(False, 0), (False, 1)]
