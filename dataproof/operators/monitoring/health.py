"""Data quality dashboard tables by asset, owning team and quality dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataproof.operators.monitoring.history import (
    derive_alerts,
    check_status,
    incidents,
)
from dataproof.operators.quality.checks import ERROR
from dataproof.sources.workspace import stage

_WILDCARD = "*"


def asset_status(assets: DataFrame, history: DataFrame) -> DataFrame:
    """Return each catalog asset's total and currently failing check counts, and its `status`.

    The status is 'unknown' if there are no checks, 'unhealthy' if an error-severity check is
    failing, 'warning' if any other check is failing, and 'healthy' otherwise.
    """
    status = (
        F.when(F.col("checks") == 0, "unknown")
        .when(F.col("failing_errors") > 0, "unhealthy")
        .when(F.col("failing_warnings") > 0, "warning")
        .otherwise("healthy")
    )
    catalog = assets.select("asset_key", "owner", "is_external")
    return _with_check_counts(catalog, history).withColumn("status", status)


def asset_health_for_check(
    assets: DataFrame, history: DataFrame, check_name: str
) -> DataFrame:
    """Return the state of one check for each asset, along with the asset's overall health.

    `passed` (the latest outcome) and `failing_alerts` refer to the given check. `results`,
    `passed_results` and `status` cover all checks. `unhealthy_parents` counts unhealthy direct
    upstream assets, excluding the asset itself.
    """
    check_history = history.filter(F.col("check_name") == check_name)
    failing_alerts = (
        derive_alerts(check_history).filter("alert = 'failing'").groupBy("asset_key")
    )
    counts = history.groupBy("asset_key").agg(
        F.count("*").alias("results"), F.count_if("passed").alias("passed_results")
    )
    status = stage(asset_status(assets, history).select("asset_key", "status"))
    unhealthy = status.filter("status = 'unhealthy'").select(
        F.col("asset_key").alias("parent")
    )
    unhealthy_parents = (
        assets.select(
            "asset_key", F.explode(F.array_distinct("parents")).alias("parent")
        )
        .filter("parent != asset_key")
        .join(unhealthy, "parent", "left_semi")
        .groupBy("asset_key")
    )
    return (
        status.join(
            check_status(check_history).select("asset_key", "passed"),
            "asset_key",
            "left",
        )
        .join(
            failing_alerts.agg(F.count("*").alias("failing_alerts")),
            "asset_key",
            "left",
        )
        .join(counts, "asset_key", "left")
        .join(
            unhealthy_parents.agg(F.count("*").alias("unhealthy_parents")),
            "asset_key",
            "left",
        )
        .fillna(0)
    )


def team_compliance(assets: DataFrame, history: DataFrame) -> DataFrame:
    """Return non-compliant asset counts by standard and the current pass rate for each `team`."""
    has_no_rule = F.col("max_lag_minutes").isNull() & F.col("deadline_cron").isNull()
    checks = F.col("checks")
    failing = F.col("failing_errors") + F.col("failing_warnings")
    return (
        _with_check_counts(assets, history)
        .groupBy(_normalized_team())
        .agg(
            F.count("*").alias("assets"),
            F.count_if(F.coalesce("description", F.lit("")) == "").alias(
                "undocumented"
            ),
            F.count_if(has_no_rule).alias("without_freshness_rule"),
            F.count_if(checks == 0).alias("unchecked"),
            F.count_if(failing > 0).alias("failing"),
            F.try_divide(F.sum(checks - failing), F.sum(checks)).alias("pass_rate"),
        )
    )


def team_recovery_stats(assets: DataFrame, history: DataFrame) -> DataFrame:
    """Return incident counts, open incidents and recovery times for each `team` with incidents."""
    is_open = F.col("closed_at").isNull()
    return (
        incidents(history)
        .join(assets, "asset_key")
        .groupBy(_normalized_team())
        .agg(
            F.count("*").alias("incidents"),
            F.count_if("had_error").alias("blocking_incidents"),
            F.count_if(is_open).alias("open_incidents"),
            F.min(F.when(is_open, F.col("opened_at"))).alias("oldest_open_since"),
            F.avg("recovery_seconds").alias("mean_recovery_seconds"),
            F.max("recovery_seconds").alias("longest_recovery_seconds"),
        )
    )


def build_scorecard(history: DataFrame) -> DataFrame:
    """Compute pass rates over all results at four grains, with '*' in rolled-up columns.

    Results are pre-aggregated by asset and dimension, so only the counts are exploded across the
    coarser grains. The 'overall' row is present even if the history is empty.
    """
    dimension = F.coalesce("dimension", F.lit("unassigned")).alias("dimension")
    base_counts = (
        history.select("result_id", "asset_key", dimension, "passed")
        .distinct()
        .groupBy("asset_key", "dimension")
        .agg(
            F.count("*").alias("results"), F.count_if("passed").alias("passed_results")
        )
    )
    overall = _grain_struct("overall")
    grains = F.array(
        _grain_struct("asset_dimension", "asset_key", "dimension"),
        _grain_struct("asset", "asset_key"),
        _grain_struct("dimension", "dimension"),
        overall,
    )
    zero_counts = history.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(overall)),
        F.lit(0).alias("results"),
        F.lit(0).alias("passed_results"),
    )
    return (
        base_counts.select(F.inline(grains), "results", "passed_results")
        .unionByName(zero_counts)
        .groupBy("grain", "asset_key", "dimension")
        .agg(
            F.sum("results").alias("results"),
            F.sum("passed_results").alias("passed_results"),
        )
        .withColumn("pass_rate", F.try_divide("passed_results", "results"))
    )


def _normalized_team() -> Column:
    """Return the trimmed, lowercased owner as `team`, or 'unowned' if it is null or blank."""
    return F.coalesce(
        F.nullif(F.lower(F.trim("owner")), F.lit("")), F.lit("unowned")
    ).alias("team")


def _grain_struct(name: str, *group_keys: str) -> Column:
    keys = (
        (F.col(key) if key in group_keys else F.lit(_WILDCARD)).alias(key)
        for key in ("asset_key", "dimension")
    )
    return F.struct(F.lit(name).alias("grain"), *keys)


def _with_check_counts(assets: DataFrame, history: DataFrame) -> DataFrame:
    failed = ~F.col("passed")
    blocking = F.col("severity") == ERROR
    counts = (
        check_status(history)
        .groupBy("asset_key")
        .agg(
            F.count("*").alias("checks"),
            F.count_if(failed & blocking).alias("failing_errors"),
            F.count_if(failed & ~blocking).alias("failing_warnings"),
            F.max("evaluated_at").alias("last_evaluated"),
        )
    )
    return assets.join(counts, "asset_key", "left").fillna(
        0, ["checks", "failing_errors", "failing_warnings"]
    )
