"""Verify that physical plans have the properties needed to scale to large tables."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dataproof.operators.incremental import filter_to_affected_dates
from dataproof.operators.skew import skew_safe_join, prefix_scan, with_lookback_columns
from dataproof.operators.timeliness.deadlines import deadline_verdicts
from dataproof.plans.registry import all_jobs
from dataproof.sources.tables import read_table
from dataproof.streaming.deliveries import DeduplicationStore
from tests.support import at, get_final_plan, collect_sorted_rows, settings, table


def get_job_plan(spark, data_dir, job_name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        return get_final_plan(all_jobs()[job_name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "check_not_null",
        "label_check_suite",
        "inline_rule_table",
        "check_data_contract",
        "quality_scorecard",
        "check_alerts",
        "check_incidents",
        "row_count_anomaly",
        "freshness_forecast",
        "run_queue_backlog",
        "ledger_drift",
    ],
)
def test_job_scans_table_once_without_python_udfs_or_joins(spark, sample_dir, name):
    plan = get_job_plan(spark, sample_dir, name)
    assert plan.count("FileScan") == 1
    assert "Python" not in plan and "Join" not in plan


def test_freshness_job_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_job_plan(spark, sample_dir, "freshness_last_update")
    assert (
        "EqualTo(event_type,materialized)" in plan
        and "LessThanOrEqual(event_time," in plan
    )
    assert "struct<asset_key:string,event_type:string,event_time:timestamp>" in plan


def test_catalog_search_pushes_down_token_filter(spark, sample_dir):
    assert "PushedFilters: [In(token" in get_job_plan(
        spark, sample_dir, "catalog_search"
    )


def test_audit_sample_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "25, Partial" in get_job_plan(spark, sample_dir, "audit_sample")


def test_skew_safe_join_splits_hot_key_when_broadcast_is_disabled(spark):
    skewed_df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"),
        F.xxhash64("id"),
    )
    key_counts_df = skewed_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" not in get_final_plan(
            skewed_df.join(key_counts_df, "key", "left")
        )
        assert "skew=true" in get_final_plan(
            skew_safe_join(skewed_df, key_counts_df, "key")
        )


def test_bucketed_lookback_matches_standard_window(spark):
    rng = Random(2)
    times = [*rng.sample(range(2_000), 300), *range(2_000, 2_100)]
    df = table(
        spark, "key int, time int", [(rng.choice([1, 1, 2, None]), t) for t in times]
    )

    def build_lag_columns(window):
        return {f"back_{n}": F.lag("time", n).over(window) for n in (1, 2, 3)}

    actual_df = with_lookback_columns(
        df, ["key"], ["time"], F.floor(F.col("time") / 20), 3, build_lag_columns
    )
    expected_df = df.withColumns(
        build_lag_columns(Window.partitionBy("key").orderBy("time"))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_distinct_lookback_drops_only_exact_duplicate_rows(spark):
    keys = (1, None)
    times = (None, 1, 2, 30)
    values = (None, 7, 8)
    unique_rows = [
        (key, time, value) for key in keys for time in times for value in values
    ]
    df = table(
        spark,
        "key int, time int, value int",
        unique_rows + unique_rows[::2] + unique_rows[::5],
    )

    def build_lag_columns(window):
        return {"back": F.lag("value", 2).over(window)}

    time_bucket = F.floor(F.col("time") / 20)
    actual_df = with_lookback_columns(
        df, ["key"], ["time"], time_bucket, 2, build_lag_columns, distinct=True
    )
    expected_df = df.distinct().withColumns(
        build_lag_columns(Window.partitionBy("key").orderBy("time", "value"))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_prefix_scan_matches_standard_window(spark):
    df = spark.range(300).selectExpr(
        "id % 3 as key", "id", "nullif(hash(id) % 9, 0) as value"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sum = F.sum("value").over(preceding_window)
    running_max = F.max("value").over(preceding_window)
    expected_df = df.select("*", F.zeroifnull(running_sum), running_max)
    actual_df = prefix_scan(
        df, ["key"], "id", F.expr("id div 20"), {"a": "value"}, {"b": "value"}
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_year_of_deadlines_is_not_inlined_in_query_plan(spark):
    since = at("2023-01-01 00:00")
    until = at("2023-12-31 23:59")
    assets_df = table(spark, "asset_key string, created_at timestamp", [("a", since)])
    updates_df = table(spark, "asset_key string, event_time timestamp", [("a", since)])
    results_df = deadline_verdicts(
        assets_df, updates_df, "*/10 * * * *", timedelta(hours=1), since, until
    )
    assert len(results_df._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    assert collect_sorted_rows(results_df.groupBy("passed").count()) == [
        (False, 365 * 144 - 7),
        (True, 7),
    ]


def get_pushed_filters(spark, df):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = df._jdf.queryExecution().executedPlan().toString()
    return "".join(
        part.split("ReadSchema")[0] for part in plan.split("PushedFilters")[1:]
    )


@pytest.mark.parametrize("days", [2, 50])
def test_incremental_refresh_pushes_down_affected_dates(spark, sample_dir, days):
    reviews_df = read_table(spark, sample_dir, "course_reviews").dropna(
        subset="created_at"
    )
    dates = [at("2024-01-29 12:00") - timedelta(2 * offset) for offset in range(days)]
    new_df = table(spark, "created_at timestamp", [(date,) for date in dates])
    affected_df = filter_to_affected_dates(reviews_df, new_df, "created_at").select(
        "created_at"
    )
    assert get_pushed_filters(spark, affected_df).count(
        "GreaterThanOrEqual(created_at"
    ) == min(days, 32)
    timestamps = collect_sorted_rows(reviews_df.select("created_at"))
    assert collect_sorted_rows(affected_df) == [
        row for row in timestamps if row[0].date() in {d.date() for d in dates}
    ]


def test_deduplication_lookup_pushes_down_id_range_of_batch(spark, tmp_path):
    events_df = spark.range(1_000).select(
        "id", F.timestamp_seconds("id").alias("received_at")
    )
    dedup_store = DeduplicationStore(spark, str(tmp_path), "id")
    dedup_store.record(events_df.filter("id < 900"), 0)
    new_df = dedup_store.unseen(events_df.filter("id between 890 and 901"))
    assert "GreaterThanOrEqual(id,890), LessThanOrEqual(id,901)" in get_pushed_filters(
        spark, new_df
    )
    assert collect_sorted_rows(new_df.select("id")) == [(900,), (901,)]
