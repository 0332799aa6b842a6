"""Streaming sensors on the platform's logs, each equivalent to a batch operator.

A sensor ignores rows received more than `allowed_lateness` after their event time, and emits a
result as soon as no further row can change it. `quarantine_late` and `horizon` are passed through
to `Sensor`.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataproof.functions.time import instant
from dataproof.operators.monitoring.history import (
    CHECK_KEYS,
    RESULT_ORDER,
    VERDICT_COLUMNS,
    derive_alerts,
)
from dataproof.operators.skew import latest_per_key
from dataproof.operators.timeliness.deadlines import deadline_verdicts
from dataproof.operators.timeliness.events import is_update
from dataproof.operators.timeliness.freshness import freshness_transitions
from dataproof.operators.timeliness.queue import timed_out_queue_events
from dataproof.streaming.event_time import Sensor, get_max_timestamp

_EVENT_COLUMNS = ("event_id", "asset_key", "event_type", "event_time", "received_at")


def watch_freshness(
    events: DataFrame,
    assets: DataFrame,
    allowed_lateness: timedelta,
    folder: str,
    quarantine_late: bool = False,
    horizon: datetime | None = None,
) -> Sensor:
    """Append a row whenever one of `assets` transitions between fresh and stale.

    Each asset's last update is kept in state, so an inactive asset is reported as soon as any
    event in the log advances the watermark past its freshness limit.
    """

    def step(
        df: DataFrame, since: datetime, until: datetime
    ) -> tuple[DataFrame, DataFrame]:
        updates_df = df.filter(is_update())
        changed_at = F.col("changed_at")
        transitions_df = freshness_transitions(assets, updates_df)
        pending_time = F.when(
            F.col("event_time") >= instant(until), F.col("event_time")
        )
        state_df = updates_df.groupBy(
            "asset_key", "event_type", pending_time.alias("open")
        ).agg(F.max("event_time").alias("event_time"))
        is_new = (changed_at >= instant(since)) & (changed_at < instant(until))
        return transitions_df.filter(is_new), state_df.drop("open")

    schema = (
        "asset_key string, changed_at timestamp, status string, last_update timestamp"
    )
    log_df = events.select(*_EVENT_COLUMNS)
    return Sensor(
        log_df,
        "event_time",
        allowed_lateness,
        step,
        schema,
        folder,
        quarantine_late,
        horizon,
    )


def watch_check_results(
    results: DataFrame,
    allowed_lateness: timedelta,
    folder: str,
    quarantine_late: bool = False,
) -> Sensor:
    """Append an alert whenever a check starts failing or recovers, in order of evaluation."""

    def step(
        df: DataFrame, since: datetime, until: datetime
    ) -> tuple[DataFrame, DataFrame]:
        evaluated_at = F.col("evaluated_at")
        finalized_df = df.filter(evaluated_at < instant(until))
        failing_df = latest_per_key(finalized_df, CHECK_KEYS, RESULT_ORDER).filter(
            ~F.col("passed")
        )
        state_df = df.filter(evaluated_at >= instant(until)).unionByName(failing_df)
        return (
            derive_alerts(finalized_df).filter(evaluated_at >= instant(since)),
            state_df,
        )

    schema = """
        result_id bigint, asset_key string, check_name string, severity string,
        evaluated_at timestamp, alert string
    """
    log_df = results.select(*VERDICT_COLUMNS, "received_at")
    return Sensor(
        log_df, "evaluated_at", allowed_lateness, step, schema, folder, quarantine_late
    )


def watch_deadlines(
    events: DataFrame,
    assets: DataFrame,
    schedule: str,
    window: timedelta,
    allowed_lateness: timedelta,
    folder: str,
    start: datetime,
    quarantine_late: bool = False,
    horizon: datetime | None = None,
) -> Sensor:
    """Append a pass/fail result per asset at every deadline from `start` on, even with no events."""

    def step(
        df: DataFrame, since: datetime, until: datetime
    ) -> tuple[DataFrame, DataFrame]:
        updates_df = df.filter(is_update())
        range_start = max(since, start)
        range_end = min(until - timedelta.resolution, datetime.now(UTC))
        results_df = deadline_verdicts(
            assets, updates_df, schedule, window, range_start, range_end
        )
        return results_df, updates_df.filter(
            F.col("event_time") >= instant(until - window)
        )

    schema = (
        "asset_key string, deadline timestamp, last_update timestamp, passed boolean"
    )
    log_df = events.select(*_EVENT_COLUMNS)
    return Sensor(
        log_df,
        "event_time",
        allowed_lateness,
        step,
        schema,
        folder,
        quarantine_late,
        horizon,
    )


def watch_run_queue(
    events: DataFrame,
    timeout: timedelta,
    allowed_lateness: timedelta,
    folder: str,
    quarantine_late: bool = False,
) -> Sensor:
    """Append a row for each run that is still queued after `timeout`.

    Elapsed time is measured against the events of all runs, so a stuck run is detected even if it
    emits no further events.
    """

    def step(
        df: DataFrame, since: datetime, until: datetime
    ) -> tuple[DataFrame, DataFrame]:
        runs_df = df.dropna(subset="run_id")
        cutoff = instant(min(until, get_max_timestamp(runs_df, "event_time")) - timeout)
        timed_out_df = timed_out_queue_events(runs_df, timeout).filter(
            F.col("queued_at") < cutoff
        )
        return timed_out_df, runs_df.filter(F.col("event_time") >= cutoff)

    schema = "event_id bigint, run_id bigint, asset_key string, queued_at timestamp"
    log_df = events.select(*_EVENT_COLUMNS, "run_id")
    return Sensor(
        log_df, "event_time", allowed_lateness, step, schema, folder, quarantine_late
    )
