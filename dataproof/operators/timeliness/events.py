"""Helpers for the run event log: a run is queued, starts, then materializes its asset or fails."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.functions.time import instant

QUEUED = "queued"
STARTED = "started"
MATERIALIZED = "materialized"
FAILED = "failed"
CANCELED = "canceled"

RUN_EVENTS = (QUEUED, STARTED, MATERIALIZED, FAILED)
QUEUE_EXIT_EVENTS = (STARTED, MATERIALIZED, FAILED, CANCELED)


def has_type(*types: str) -> Column:
    """Return a predicate for events whose type exactly matches one of `types`."""
    return F.col("event_type").isin(*types)


def first_event_time(*types: str) -> Column:
    """Return an aggregate expression for the earliest `event_time` among events of `types`."""
    return F.min(F.when(has_type(*types), F.col("event_time")))


def is_update() -> Column:
    """Return a predicate for update events: materializations with a non-null `asset_key`."""
    return has_type(MATERIALIZED) & F.col("asset_key").isNotNull()


def updates_until(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the update events at or before `as_of`."""
    return events.filter(is_update() & (F.col("event_time") <= instant(as_of)))


def with_last_update(
    assets: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Add each asset's `last_update` timestamp, or null if it has no updates.

    Events are aggregated to one row per asset before the join to avoid skew from hot keys.
    """
    by_asset = updates_until(events, as_of).groupBy("asset_key")
    return assets.join(
        by_asset.agg(F.max("event_time").alias("last_update")), "asset_key", "left"
    )
