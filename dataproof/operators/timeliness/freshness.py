"""Age-based freshness checks: an asset is fresh for a limited time after each update.

The age limit is the asset's `max_lag_minutes` unless overridden by a `max_age` argument.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataproof.functions.time import (
    MINUTE,
    epoch_micros,
    instant,
    to_micros,
    micros_between,
    seconds,
    slot,
    whole_seconds,
)
from dataproof.functions.values import is_true
from dataproof.operators.quality.checks import ERROR
from dataproof.operators.skew import skew_safe_join
from dataproof.operators.timeliness.events import (
    MATERIALIZED,
    RUN_EVENTS,
    STARTED,
    has_type,
    is_update,
    updates_until,
    with_last_update,
)

DEFAULT_LAG_MINUTES = 15
# The prefix avoids name collisions with checks reported by other tools.
FRESHNESS_CHECK = "dataproof:freshness"


def age_limit_micros() -> Column:
    """Return the age limit in microseconds: `max_lag_minutes` if positive, else the default."""
    lag = F.col("max_lag_minutes")
    return F.when(lag > 0, lag).otherwise(DEFAULT_LAG_MINUTES).cast("long") * to_micros(
        MINUTE
    )


def last_update_freshness(
    assets: DataFrame,
    events: DataFrame,
    as_of: datetime,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Check each asset's age, returning `last_update`, `age_seconds` and `passed`.

    `max_age` overrides the limit for all assets. The limit is inclusive, and assets with no
    updates fail.
    """
    limit = age_limit_micros() if max_age is None else to_micros(max_age)
    age = micros_between("last_update", instant(as_of))
    return with_last_update(assets, events, as_of).select(
        "asset_key",
        "last_update",
        whole_seconds(age).alias("age_seconds"),
        is_true(age <= limit).alias("passed"),
    )


def freshness_results(
    assets: DataFrame, events: DataFrame, times: Sequence[datetime]
) -> DataFrame:
    """Return a freshness check result per asset for each of `times` at or after its creation.

    The evaluation time is returned as `evaluated_at`. To avoid a range join against the updates,
    evaluation times are unioned with the freshness transitions and the status is forward-filled.
    """
    eval_times = F.array_distinct(F.array(*map(instant, times))).cast(
        "array<timestamp>"
    )
    evals = assets.select(
        "asset_key", "created_at", F.explode(eval_times).alias("changed_at")
    )
    transitions = freshness_transitions(assets, events.filter(is_update()))
    # Break timestamp ties in this order: fresh transition, evaluation, stale transition.
    order = (
        F.when(F.col("status") == "fresh", 0)
        .when(F.col("status") == "stale", 2)
        .otherwise(1)
    )
    asset_window = Window.partitionBy("asset_key").orderBy("changed_at", order)
    status = F.last("status", ignorenulls=True).over(asset_window)
    return (
        evals.filter("changed_at >= created_at")
        .unionByName(transitions, allowMissingColumns=True)
        .withColumn("passed", is_true(status == "fresh"))
        .filter("status is null")
        .select(
            "asset_key",
            F.lit(FRESHNESS_CHECK).alias("check_name"),
            F.lit("timeliness").alias("dimension"),
            F.lit(ERROR).alias("severity"),
            F.lit(1).cast("long").alias("total_count"),
            (~F.col("passed")).cast("long").alias("failed_count"),
            "passed",
            F.col("changed_at").alias("evaluated_at"),
        )
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Trim each asset's inclusive tick ranges (`first` to `last`) to remove overlaps."""
    longest = spans.groupBy("asset_key", "first").agg(F.max("last").alias("last"))
    asset_window = Window.partitionBy("asset_key").orderBy("first")
    prev_end = F.max("last").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return longest.withColumn("first", F.greatest("first", prev_end + 1)).filter(
        "first <= last"
    )


def parent_freshness(assets: DataFrame, results: DataFrame) -> DataFrame:
    """Return the stale parent count and first stale parent key for each asset with parents.

    A parent is stale if it failed in `results` or has no result, e.g. it is not in the catalog.
    """
    edges = assets.select(
        "asset_key",
        F.explode(F.array_distinct(F.array_compact("parents"))).alias("parent"),
    )
    statuses = results.select(
        F.col("asset_key").alias("parent"), F.col("passed").alias("fresh")
    )
    is_stale = ~is_true(F.col("fresh"))
    return (
        skew_safe_join(edges, statuses, "parent")
        .groupBy("asset_key")
        .agg(
            F.count("*").alias("parent_count"),
            F.count_if(is_stale).alias("stale_parents"),
            F.min(F.when(is_stale, F.col("parent"))).alias("first_stale_parent"),
            (F.count_if(is_stale) == 0).alias("passed"),
        )
    )


def staleness_causes(
    assets: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each asset's staleness `cause` and its `last_event_time` within the age limit.

    The cause is 'fresh' if the asset was updated within the limit and 'not_run' if it had no run
    events in that period. Otherwise it is 'failed', 'queued' or 'running', per the latest event.
    """
    latest = (
        events.filter(has_type(*RUN_EVENTS) & (F.col("event_time") <= instant(as_of)))
        .groupBy("asset_key")
        .agg(
            F.max(F.when(has_type(MATERIALIZED), F.col("event_time"))).alias(
                "last_update"
            ),
            F.max(F.struct("event_time", "event_id", "event_type")).alias("event"),
        )
    )

    def is_recent(time_col: str) -> Column:
        return is_true(micros_between(time_col, instant(as_of)) <= age_limit_micros())

    cause = (
        F.when(is_recent("last_update"), "fresh")
        .when(~is_recent("event.event_time"), "not_run")
        .when(F.col("event.event_type") == STARTED, "running")
        .otherwise(F.col("event.event_type"))
    )
    return assets.join(latest, "asset_key", "left").select(
        "asset_key",
        F.when(is_recent("event.event_time"), F.col("event.event_time")).alias(
            "last_event_time"
        ),
        cause.alias("cause"),
    )


def freshness_transitions(assets: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each asset's `status` transitions to 'fresh' or 'stale', with their `changed_at`.

    An asset becomes stale at `last_update` plus its age limit unless it is updated again by then,
    so its final transition may be in the future.
    """
    first = F.col("first")
    last = F.col("last")
    limit = F.col("limit")
    asset_window = Window.partitionBy("asset_key").orderBy("first")

    def make_transition(status: str, changed_at: Column, last_update: Column) -> Column:
        return F.struct(
            F.timestamp_micros(changed_at).alias("changed_at"),
            F.lit(status).alias("status"),
            F.timestamp_micros(last_update).alias("last_update"),
        )

    was_fresh = is_true(first <= F.lag(last).over(asset_window) + limit)
    stays_fresh = is_true(F.lead(first).over(asset_window) <= last + limit)
    transitions = F.array(
        F.when(~was_fresh, make_transition("fresh", first, first)),
        F.when(~stays_fresh, make_transition("stale", last + limit, last)),
    )
    return (
        _update_bounds_per_minute(updates)
        .join(
            assets.select("asset_key", age_limit_micros().alias("limit")), "asset_key"
        )
        .withColumn("turns", transitions)
        .select("asset_key", F.inline("turns"))
        .dropna(subset="status")
    )


def sla_attainment(
    assets: DataFrame, events: DataFrame, since: datetime, as_of: datetime
) -> DataFrame:
    """Compute each asset's fraction of time fresh (`fresh_share`) and its SLA `breaches`.

    The period starts at `since` or the asset's creation, whichever is later. A breach is a
    contiguous stale interval, including the one before the first update.
    """
    update_bounds = _update_bounds_per_minute(updates_until(events, as_of))
    end = F.lit(epoch_micros(as_of))
    audit_periods = assets.select(
        "asset_key",
        age_limit_micros().alias("limit"),
        F.unix_micros(F.greatest("created_at", instant(since))).alias("start"),
    ).filter(F.col("start") < end)

    start = F.col("start")
    next_update = F.lead("first").over(Window.partitionBy("asset_key").orderBy("first"))
    fresh_until = F.greatest(F.col("last") + F.col("limit"), start)
    stale_micros = F.when(
        F.col("last").isNotNull(), F.coalesce(next_update, end) - fresh_until
    )
    by_asset = (
        audit_periods.join(update_bounds, "asset_key", "left")
        .withColumn("stale", F.greatest(stale_micros, F.lit(0)))
        .groupBy("asset_key", "start")
    )
    initial_stale = F.greatest(F.coalesce(F.min("first"), end) - start, F.lit(0))
    total_stale = initial_stale + F.sum("stale")
    return by_asset.agg(
        ((end - start - total_stale) / (end - start)).alias("fresh_share"),
        ((initial_stale > 0).cast("long") + F.count_if(F.col("stale") > 0)).alias(
            "breaches"
        ),
        seconds(F.greatest(initial_stale, F.max("stale"))).alias(
            "longest_breach_seconds"
        ),
    ).drop("start")


def _update_bounds_per_minute(updates: DataFrame) -> DataFrame:
    """Return the `first` and `last` update time per asset and minute, in epoch microseconds.

    Age limits are whole minutes, so an asset cannot become stale between the two. Dropping the
    intermediate updates caps each window partition at one row per minute, even for hot keys.
    """
    return updates.groupBy("asset_key", slot("event_time", MINUTE).alias("minute")).agg(
        F.unix_micros(F.min("event_time")).alias("first"),
        F.unix_micros(F.max("event_time")).alias("last"),
    )
