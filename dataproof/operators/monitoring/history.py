"""Store check result history and derive alerts and incidents from it.

A check is identified by `asset_key` and `check_name`. Its results are ordered by `evaluated_at`,
then `result_id`. Rows with the same `result_id` are duplicates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataproof.functions.ranges import coarse_range_filter
from dataproof.functions.time import (
    HOUR,
    instant,
    micros_between,
    slot,
    utc_date,
    whole_seconds,
)
from dataproof.operators.incremental import get_pending_inputs
from dataproof.operators.quality.checks import ERROR
from dataproof.operators.skew import with_lookback_columns
from dataproof.sources.filesystem import exists
from dataproof.sources.sinks import read_table_or_empty

CHECK_KEYS = ["asset_key", "check_name"]
RESULT_ORDER = ["evaluated_at", "result_id"]
VERDICT_COLUMNS = ["result_id", *CHECK_KEYS, "severity", "evaluated_at", "passed"]


def record_results(results: DataFrame, evaluated_at: datetime, path: str) -> DataFrame:
    """Append suite results to the history at `path` and return those stored for `evaluated_at`.

    The write is idempotent: checks that already have a result for `evaluated_at` are skipped.
    The history is partitioned by date, and only the matching partition is read.
    """
    timestamp = instant(evaluated_at)
    history = append_results(results.withColumn("evaluated_at", timestamp), path)
    return history.filter(
        (F.col("evaluated_on") == utc_date(timestamp))
        & (F.col("evaluated_at") == timestamp)
    )


def append_results(results: DataFrame, path: str) -> DataFrame:
    """Append results not yet in the history at `path` and return the full history.

    Results may have any timestamp. A missing `result_id` is derived from the check keys and
    timestamp. Only the date partitions of the incoming results are read for deduplication.
    """
    provided_id = F.col("result_id") if "result_id" in results.columns else F.lit(None)
    keyed_results = results.withColumns(
        {
            "result_id": F.coalesce(
                provided_id, F.xxhash64(*CHECK_KEYS, "evaluated_at")
            ),
            "evaluated_on": utc_date("evaluated_at"),
        }
    )
    spark = results.sparkSession
    dedup_keys = ["evaluated_on", "result_id"]
    new_results = keyed_results.dropDuplicates(dedup_keys)
    if exists(spark, path):
        days = keyed_results.select(F.unix_date("evaluated_on")).distinct().collect()
        partition_filter = coarse_range_filter(
            F.unix_date("evaluated_on"), ((day, day) for day, in days)
        )
        new_results = get_pending_inputs(
            new_results,
            read_table_or_empty(spark, path, keyed_results.schema).filter(
                partition_filter
            ),
            dedup_keys,
        )
    new_results.hint("rebalance", "evaluated_on").write.parquet(
        path, "append", "evaluated_on"
    )
    return read_table_or_empty(spark, path, keyed_results.schema)


def check_status(history: DataFrame) -> DataFrame:
    """Return the latest result, `last_passed_at` and `last_failed_at` for each check."""
    evaluated_at = F.col("evaluated_at")
    passed = F.col("passed")
    return merge_status(
        history.withColumns(
            {
                "last_passed_at": F.when(passed, evaluated_at),
                "last_failed_at": F.when(~passed, evaluated_at),
            }
        )
    )


def merge_status(statuses: DataFrame) -> DataFrame:
    """Merge `check_status` rows per check. Row order and duplicates do not affect the result."""
    return (
        statuses.groupBy(*CHECK_KEYS)
        .agg(
            F.max(F.struct(*RESULT_ORDER, "severity", "passed")).alias("current"),
            F.max("last_passed_at").alias("last_passed_at"),
            F.max("last_failed_at").alias("last_failed_at"),
        )
        .select(
            *CHECK_KEYS,
            "current.result_id",
            "current.evaluated_at",
            "current.severity",
            "current.passed",
            "last_passed_at",
            "last_failed_at",
        )
    )


def derive_alerts(history: DataFrame) -> DataFrame:
    """Return results where a check's outcome changes, with `alert` set to 'failing' or 'recovered'.

    A check is treated as passing before its first result.
    """
    results = with_lookback_columns(
        history.select(*VERDICT_COLUMNS).distinct(),
        keys=CHECK_KEYS,
        order=RESULT_ORDER,
        stretch=slot("evaluated_at", HOUR),
        depth=1,
        columns=lambda window: {"passed_before": F.lag("passed", 1, True).over(window)},
    )
    return (
        results.filter(F.col("passed") != F.col("passed_before"))
        .withColumn("alert", F.when(F.col("passed"), "recovered").otherwise("failing"))
        .drop("passed", "passed_before")
    )


def incidents(history: DataFrame) -> DataFrame:
    """Return one incident per run of consecutive failures, with its recovery time (null if open).

    Runs are first built within each hour. Only an hour's first and last runs can cross its
    boundaries, so only those are merged per check. This avoids sorting the full history of a
    high-volume check in a single task.
    """
    single_result_runs = (
        history.select(*VERDICT_COLUMNS)
        .distinct()
        .select(
            *CHECK_KEYS,
            slot("evaluated_at", HOUR).alias("hour"),
            "passed",
            F.struct(*RESULT_ORDER).alias("first"),
            F.lit(1).cast("long").alias("results"),
            (F.col("severity") == ERROR).alias("had_error"),
            F.lit(None).cast("timestamp").alias("closed_at"),
        )
    )
    hourly_runs = _merge_adjacent_runs(single_result_runs, [*CHECK_KEYS, "hour"]).drop(
        "hour"
    )
    at_boundary = F.col("leads") | F.col("closed_at").isNull()
    runs = hourly_runs.filter(~at_boundary).unionByName(
        _merge_adjacent_runs(hourly_runs.filter(at_boundary), CHECK_KEYS)
    )
    return runs.filter(~F.col("passed")).select(
        F.col("first.result_id").alias("first_result_id"),
        F.col("first.evaluated_at").alias("opened_at"),
        *CHECK_KEYS,
        F.col("results").alias("failed_results"),
        "had_error",
        "closed_at",
        whole_seconds(micros_between("first.evaluated_at", "closed_at")).alias(
            "recovery_seconds"
        ),
    )


def _merge_adjacent_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each open run with the next if their outcomes match, or close it if they differ."""
    window = Window.partitionBy(*keys).orderBy("first")

    def differs_from(neighbour: Column) -> Column:
        return neighbour.over(window) != F.col("passed")

    closed_by_next = F.when(
        differs_from(F.lead("passed")), F.lead("first.evaluated_at").over(window)
    )
    starts_new_run = (
        differs_from(F.lag("passed")) | F.lag("closed_at").over(window).isNotNull()
    )
    return (
        runs.withColumns(
            {"anew": starts_new_run, "closed": F.coalesce("closed_at", closed_by_next)}
        )
        .withColumn("run", F.count_if("anew").over(window))
        .groupBy(*keys, "run", "passed")
        .agg(
            F.min("first").alias("first"),
            F.sum("results").alias("results"),
            F.bool_or("had_error").alias("had_error"),
            F.max("closed").alias("closed_at"),
        )
        .withColumn("leads", F.col("run") == 0)
        .drop("run")
    )
