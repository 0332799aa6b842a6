"""Jobs that use the event log to check asset freshness and diagnose delays."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dataproof.operators.timeliness import (
    cadence,
    deadlines,
    freshness,
    latency,
    queue,
    runs,
)
from dataproof.operators.timeliness.backfills import partitions_to_recompute
from dataproof.plans.common import (
    AS_OF,
    CUTOFF,
    DAILY_DEADLINE,
    DEADLINE_WINDOW,
    LATENCY_WINDOW,
    LOG_START,
    MAX_QUEUE_WAIT,
)
from dataproof.sources.tables import create_inline_table, read_table


def freshness_last_update(
    spark: SparkSession,
    data_dir: str,
    asset_keys: Sequence[str] | None = None,
    max_age: timedelta = timedelta(minutes=15),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check that the given assets (default all) were updated within `max_age`."""
    assets = _assets_from_keys(spark, data_dir, asset_keys)
    return freshness.last_update_freshness(
        assets, _read_events(spark, data_dir), as_of, max_age
    )


def freshness_deadline(
    spark: SparkSession,
    data_dir: str,
    asset_keys: Sequence[str] | None = None,
    schedule: str = DAILY_DEADLINE,
    window: timedelta = DEADLINE_WINDOW,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check that the given assets (default all) met the most recent update deadline."""
    assets = _assets_from_keys(spark, data_dir, asset_keys)
    return deadlines.deadline_freshness(
        assets, _read_events(spark, data_dir), schedule, window, as_of
    )


def freshness_cron_rules(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = DEADLINE_WINDOW,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check each asset against its own cron deadline and flag invalid rules.

    A rule must have fired in the year of `as_of` or the previous eight years. This lookback always
    includes a leap day.
    """
    since = datetime(as_of.year - 8, 1, 1)
    return deadlines.own_deadline_freshness(
        *_read_assets_and_events(spark, data_dir), window, since, as_of
    )


def freshness_anomaly(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    asset_keys: Sequence[str] | None = None,
    sigmas: float = 3.0,
    min_gaps: int = 5,
) -> DataFrame:
    """Find assets whose time since last update is anomalously long given their update history."""
    assets = _assets_from_keys(spark, data_dir, asset_keys)
    events = _read_events(spark, data_dir)
    if asset_keys is not None:
        events = events.filter(events["asset_key"].isin(*asset_keys))
    return cadence.anomalous_freshness(assets, events, as_of, sigmas, min_gaps)


def freshness_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast each asset's next update and when it should be considered late."""
    return cadence.forecast_updates(_read_events(spark, data_dir), cutoff)


def freshness_rule_advice(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find age limits that cause false or missed alerts, and recommend better thresholds."""
    return cadence.recommend_max_lag(*_read_assets_and_events(spark, data_dir), as_of)


def freshness_attainment(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LOG_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Report each asset's freshness SLA attainment: fraction of time fresh and breaches."""
    return freshness.sla_attainment(
        *_read_assets_and_events(spark, data_dir), since, as_of
    )


def upstream_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether all direct parents of each downstream asset are fresh."""
    assets, events = _read_assets_and_events(spark, data_dir)
    results = freshness.last_update_freshness(assets, events, as_of)
    return freshness.parent_freshness(assets, results)


def staleness_cause(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each stale asset by run state: failed, queued, running or not run."""
    return freshness.staleness_causes(*_read_assets_and_events(spark, data_dir), as_of)


def missing_deliveries(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LOG_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """List the days and weeks in which an asset missed a scheduled delivery."""
    return deadlines.missed_periods(
        *_read_assets_and_events(spark, data_dir), since, as_of
    )


def backfill_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List daily partitions that are missing or older than a parent partition for the same day."""
    return partitions_to_recompute(*_read_assets_and_events(spark, data_dir), as_of)


def check_arrival_latency(
    spark: SparkSession, data_dir: str, limit: timedelta = LATENCY_WINDOW
) -> DataFrame:
    """Count each asset's events whose arrival latency exceeds `limit`."""
    return latency.late_arrivals(_read_events(spark, data_dir), limit)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 arrival latency, used to set latency windows."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return latency.daily_delay_quantiles(_read_events(spark, data_dir), quantiles)


def run_queue_backlog(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LOG_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Report the hourly queue depth and when the oldest waiting run was queued."""
    return queue.hourly_backlog(
        _read_events(spark, data_dir), since, as_of, MAX_QUEUE_WAIT
    )


def run_reliability(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize each asset's run outcomes, durations and most common failure."""
    return runs.run_outcomes(_read_events(spark, data_dir), as_of)


def row_count_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads whose row count is under half or over twice the asset's recent baseline."""
    return cadence.anomalous_loads(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_events")


def _read_assets_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "assets"), _read_events(spark, data_dir)


def _assets_from_keys(
    spark: SparkSession, data_dir: str, keys: Sequence[str] | None
) -> DataFrame:
    if keys is None:
        return read_table(spark, data_dir, "assets")
    return create_inline_table(
        spark, {"asset_key": sorted(set(keys))}, "asset_key string"
    )
