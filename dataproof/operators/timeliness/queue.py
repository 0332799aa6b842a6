"""Run queue backlog and timeouts, reconstructed from the event log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataproof.functions.time import (
    HOUR,
    epoch_micros,
    ceil_slot_index,
    floor_div,
    to_micros,
    micros_between,
    slot,
    slot_start,
)
from dataproof.functions.values import is_true
from dataproof.operators.skew import skew_safe_join
from dataproof.operators.timeliness.events import (
    QUEUE_EXIT_EVENTS,
    QUEUED,
    first_event_time,
    has_type,
)


def hourly_backlog(
    events: DataFrame, since: datetime, until: datetime, max_wait: timedelta
) -> DataFrame:
    """Return `waiting_runs`, the `overdue_runs` among them and `oldest_queued_at` on each hour.

    A run waits from its first queued event to its first queue exit event and is overdue after
    `max_wait`. Instead of exploding each run into one row per hour waited, emit a +1 delta on
    entry and a -1 delta on exit. The running sums then operate on one row per hour.
    """
    first_hour = -(-epoch_micros(since) // to_micros(HOUR))
    stop_hour = epoch_micros(until) // to_micros(HOUR) + 1
    runs = (
        events.dropna(subset="run_id")
        .groupBy("run_id")
        .agg(
            first_event_time(QUEUED).alias("entered"),
            first_event_time(*QUEUE_EXIT_EVENTS).alias("left"),
        )
        .dropna(subset="entered")
    )
    overdue_from = (
        floor_div(F.unix_micros("entered") + to_micros(max_wait), to_micros(HOUR)) + 1
    )
    exit_hour = F.least(ceil_slot_index("left", HOUR), F.lit(stop_hour))
    entry_hour = F.greatest(ceil_slot_index("entered", HOUR), F.lit(first_hour))
    overdue_hour = F.least(F.greatest(overdue_from, F.lit(first_hour)), exit_hour)

    def make_delta(
        hour: Column, waiting_delta: int, overdue_delta: int, queued_at: Column
    ) -> Column:
        return F.struct(
            hour.alias("hour"),
            F.lit(waiting_delta).alias("waiting"),
            F.lit(overdue_delta).alias("overdue"),
            queued_at.alias("entered"),
        )

    deltas = F.array(
        make_delta(entry_hour, 1, 0, F.lit(None)),
        make_delta(overdue_hour, 0, 1, F.lit(None)),
        make_delta(exit_hour, -1, -1, F.col("entered")),
    )
    hour_spine = events.sparkSession.range(first_hour, stop_hour, numPartitions=1)
    hourly_deltas = (
        runs.filter(entry_hour < exit_hour)
        .select(F.inline(deltas))
        .unionByName(
            hour_spine.select(
                F.inline(F.array(make_delta(F.col("id"), 0, 0, F.lit(None))))
            )
        )
        .groupBy("hour")
        .agg(
            F.sum("waiting").alias("waiting"),
            F.sum("overdue").alias("overdue"),
            F.min("entered").alias("entered"),
        )
    )
    running_window = Window.orderBy("hour")
    future_window = Window.orderBy(F.desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    queue_depth = F.sum("waiting").over(running_window)
    return (
        hourly_deltas.select(
            "hour",
            slot_start(F.col("hour"), HOUR).alias("at_hour"),
            queue_depth.alias("waiting_runs"),
            F.sum("overdue").over(running_window).alias("overdue_runs"),
            # In a non-empty queue, the oldest run is the earliest queued of those that exit later.
            F.when(queue_depth > 0, F.min("entered").over(future_window)).alias(
                "oldest_queued_at"
            ),
        )
        .filter(F.col("hour") < stop_hour)
        .drop("hour")
    )


def timed_out_queue_events(events: DataFrame, max_wait: timedelta) -> DataFrame:
    """Return the queued events whose run did not exit the queue within `max_wait` of the event.

    Events are bucketed into time slots of length `max_wait`. A matching exit must fall in the same
    slot or the next, so two aggregates per run and slot replace an event-level self-join.
    """
    event_time = F.col("event_time")
    event_slot = slot("event_time", max_wait)
    exit_bounds = (
        events.filter(has_type(*QUEUE_EXIT_EVENTS))
        .withColumn("slots_ahead", F.explode(F.lit([0, 1])))
        .groupBy("run_id", (event_slot - F.col("slots_ahead")).alias("slot"))
        .agg(
            F.max(F.when(F.col("slots_ahead") == 0, event_time)).alias("last_in_slot"),
            F.min(F.when(F.col("slots_ahead") == 1, event_time)).alias("first_in_next"),
        )
    )
    queued = (
        events.filter(has_type(QUEUED))
        .dropna(subset="run_id")
        .withColumn("slot", event_slot)
    )
    exited_in_time = (F.col("last_in_slot") >= event_time) | (
        micros_between(event_time, "first_in_next") <= to_micros(max_wait)
    )
    return (
        skew_safe_join(queued, exit_bounds, ["run_id", "slot"])
        .filter(~is_true(exited_in_time))
        .select("event_id", "run_id", "asset_key", event_time.alias("queued_at"))
        .distinct()
    )
