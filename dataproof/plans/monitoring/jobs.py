"""Jobs that give platform owners a unified view of data quality across all assets."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.operators.monitoring import catalog, health, history, sketches
from dataproof.operators.monitoring.payload_shapes import discover_fields
from dataproof.operators.quality import accuracy, keys, ledgers, rows
from dataproof.operators.quality.suite import run_suite
from dataproof.operators.timeliness.freshness import FRESHNESS_CHECK, freshness_results
from dataproof.plans.common import (
    ACCOUNT_TYPES,
    AS_OF,
    LATENCY_WINDOW,
    LOG_START,
    resolve_output_folder,
)
from dataproof.sources.sinks import replace_table
from dataproof.sources.tables import read_as_stored, read_table

DAILY_AT_NOON = tuple(
    AS_OF - timedelta(days) for days in range((AS_OF - LOG_START).days + 1)
)
PROFILED_TABLES = ("app_users", "courses", "course_reviews", "ledger_entries")
SAVED_SEARCHES = (
    "daily revenue",
    "Certified finance LEDGER",
    "weekly refund by customer",
)


def six_dimension_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    audited_at: datetime = AS_OF,
) -> DataFrame:
    """Run a check for each of the six quality dimensions and record it in the audit history."""
    is_incomplete = F.isnull("first_name") | F.isnull("last_name") | F.isnull("email")
    reference = read_table(spark, data_dir, "app_users")
    suites = {
        "course_reviews": [
            rows.arrives_within("created_at", "loaded_at", LATENCY_WINDOW)
        ],
        "app_users": [
            rows.rule("has_name_and_email", "completeness", is_incomplete),
            rows.accepted_values("account_type", ACCOUNT_TYPES),
        ],
        "user_replica": [
            accuracy.categorical_accuracy(reference, ["user_id"], ["account_type"])
        ],
        "ledger_entries": [ledgers.booked_in_both_ledgers()],
        "courses": [keys.unique("sku")],
    }
    results = (
        run_suite(read_table(spark, data_dir, table), table, checks)
        for table, checks in suites.items()
    )
    path = f"{resolve_output_folder(spark, out_dir)}/audit_history"
    stored = history.record_results(
        reduce(DataFrame.unionByName, results), audited_at, path
    )
    return stored.select(
        "dimension", "asset_key", "total_count", "failed_count", "passed"
    )


def asset_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the health table with the current status of all assets, including external ones."""
    status = health.asset_status(
        read_table(spark, data_dir, "assets"), _read_history(spark, data_dir)
    )
    return replace_table(
        status, f"{resolve_output_folder(spark, out_dir)}/asset_health"
    )


def freshness_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    asset_keys: Sequence[str] | None = None,
    times: Sequence[datetime] = DAILY_AT_NOON,
) -> DataFrame:
    """Append freshness results to the check history and report the resulting asset health.

    A stale asset therefore becomes unhealthy, raises alerts and affects its downstream assets.
    `asset_keys` limits which assets are re-evaluated; all assets are still reported.
    """
    assets = read_table(spark, data_dir, "assets")
    selected = (
        assets
        if asset_keys is None
        else assets.filter(F.col("asset_key").isin(*asset_keys))
    )
    new_results = freshness_results(
        selected, read_table(spark, data_dir, "asset_events"), times
    )
    results = _read_history(spark, data_dir).unionByName(
        new_results, allowMissingColumns=True
    )
    stored = history.append_results(
        results, f"{resolve_output_folder(spark, out_dir)}/check_history"
    )
    return health.asset_health_for_check(assets, stored, FRESHNESS_CHECK).select(
        "asset_key",
        F.col("passed").alias("fresh"),
        F.col("failing_alerts").alias("stale_alerts"),
        "results",
        "passed_results",
        "status",
        "unhealthy_parents",
    )


def owner_governance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's assets that are undocumented, unchecked, missing a rule or failing."""
    return health.team_compliance(
        read_table(spark, data_dir, "assets"), _read_history(spark, data_dir)
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates by asset, by dimension, by asset and dimension, and overall."""
    return health.build_scorecard(_read_history(spark, data_dir))


def check_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results where a check started failing or recovered."""
    return history.derive_alerts(_read_history(spark, data_dir))


def check_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive check failures into incidents, each with its time to recovery."""
    return history.incidents(_read_history(spark, data_dir))


def recovery_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality incident counts and time to recovery for each team."""
    return health.team_recovery_stats(
        read_table(spark, data_dir, "assets"), _read_history(spark, data_dir)
    )


def catalog_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = PROFILED_TABLES,
) -> DataFrame:
    """Profile every column of `tables` and overwrite their previous profiles in the catalog."""
    raw_tables = {name: read_as_stored(spark, data_dir, name) for name in tables}
    return catalog.store_profiles(
        raw_tables, f"{resolve_output_folder(spark, out_dir)}/column_profiles"
    )


def payload_schema_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Catalog each field and type in the API responses with its frequency and first-seen time."""
    responses = read_table(spark, data_dir, "issue_responses")
    fields = discover_fields(responses, "payload", "fetched_at")
    return replace_table(
        fields, f"{resolve_output_folder(spark, out_dir)}/payload_fields"
    )


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    searches: Sequence[str] = SAVED_SEARCHES,
    count: int = 20,
) -> DataFrame:
    """Build an inverted index of asset metadata and run `searches` against it."""
    path = f"{resolve_output_folder(spark, out_dir)}/token_index"
    index = catalog.store_token_index(read_table(spark, data_dir, "assets"), path)
    return catalog.search(index, searches, count)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and roll them up to estimate distinct events, assets and runs."""
    metric_columns = {
        "distinct_events": "event_id",
        "distinct_assets": "asset_key",
        "distinct_runs": "run_id",
    }
    events = read_table(spark, data_dir, "asset_events")
    daily = sketches.daily_sketches(events, "event_time", metric_columns)
    return sketches.roll_up_sketches(
        replace_table(daily, f"{resolve_output_folder(spark, out_dir)}/daily_sketches")
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "check_history")
