"""Test history-based asset anomaly detection: correctness on dirty logs, shuffle size and skew."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from dataproof.plans.freshness.jobs import freshness_anomaly, row_count_anomaly
from tests.support import (
    assert_matches_sql,
    at,
    get_final_plan,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
    write_tables,
)

START = at("2024-01-01 00:00")


def write_event_log(data_dir, loads, duplicate_indices=()):
    """Write (asset, seconds after START, row count) loads, repeating those at `duplicate_indices`."""
    events = [
        {
            "event_id": event_id,
            "asset_key": asset,
            "event_type": "materialized",
            "event_time": (
                None if seconds is None else START + timedelta(seconds=seconds)
            ),
            "row_count": row_count,
        }
        for event_id, (asset, seconds, row_count) in enumerate(loads)
    ]
    assets = [{"asset_key": key} for key in ("busy", "daily", "once", "silent")]
    return write_tables(
        data_dir,
        assets=assets,
        asset_events=events + [events[i] for i in duplicate_indices],
    )


@pytest.fixture(scope="module")
def untidy_log(tmp_path_factory):
    """Write a log with duplicates, ties, midnight updates, null/unknown assets and invalid counts."""
    rng = Random(4)
    row_counts = [100, 100, 120, 50, 200, 10, 900, 0, -1, None]
    times = [("busy", rng.randrange(80_000, 95_000, 20)) for _ in range(400)]
    times += [("busy", rng.uniform(0, 3e6)) for _ in range(60)]
    times += [("busy", 86_400 + offset) for offset in (-1e-6, 0, 0, 1e-6)]
    times += [
        (asset, 86_400 * day)
        for asset in ("daily", "unknown", None)
        for day in range(20)
    ]
    times += [("once", 5), ("once", 5), ("silent", None), ("daily", -2e9)]
    loads = [(asset, seconds, rng.choice(row_counts)) for asset, seconds in times]
    return write_event_log(
        tmp_path_factory.mktemp("untidy"), loads, range(0, len(loads), 3)
    )


@pytest.fixture(scope="module")
def daily_log(tmp_path_factory):
    """Write a log of 25 loads, one per day, with distinct gaps between consecutive loads."""
    loads = [("daily", 86_400 * day + day**2, 100) for day in range(25)]
    return write_event_log(tmp_path_factory.mktemp("daily"), loads)


@pytest.fixture(scope="module")
def busy_log(tmp_path_factory):
    """Write a log with one load every ten seconds for two days."""
    loads = [("busy", 10 * i, 100) for i in range(17_280)]
    return write_event_log(tmp_path_factory.mktemp("busy"), loads)


def test_freshness_anomaly_matches_sql_on_dirty_log(spark, untidy_log):
    assert_matches_sql(
        freshness_anomaly(spark, untidy_log), freshness_anomaly, untidy_log
    )


def test_freshness_anomaly_shuffles_each_update_twice(spark, daily_log):
    assert (
        count_shuffled_rows(freshness_anomaly(spark, daily_log), "event_time") == 2 * 25
    )


def test_hot_asset_gaps_are_aggregated_before_shuffle(spark, busy_log):
    """Two boundary rows are shuffled per hour; the single count of all other gaps is shuffled twice."""
    assert count_shuffled_rows(freshness_anomaly(spark, busy_log), "gap") == 2 * 48 + 2


def test_row_count_anomaly_matches_sql_on_dirty_log(spark, untidy_log):
    assert_matches_sql(
        row_count_anomaly(spark, untidy_log), row_count_anomaly, untidy_log
    )


def test_loads_with_null_event_time_sort_first(spark, tmp_path):
    loads = [("busy", None, 900 if i == 9 else 100) for i in range(20)]
    anomalies = row_count_anomaly(
        spark, write_event_log(tmp_path, [*loads, ("busy", 0, 10)], [9, 20])
    )
    expected = [(9, 100, "high"), (20, 100, "low")]
    assert (
        collect_sorted_rows(anomalies.select("event_id", "baseline", "direction"))
        == expected
    )


def test_row_count_anomaly_shuffles_each_load_twice(spark, daily_log):
    assert (
        count_shuffled_rows(row_count_anomaly(spark, daily_log), "row_count") == 2 * 25
    )


def test_shuffled_loads_are_read_and_sorted_once(spark, daily_log):
    plan = get_final_plan(row_count_anomaly(spark, daily_log))
    assert "ReusedExchange" not in plan and plan.count("Sort [") == 2


def test_hot_asset_anomalies_are_spread_across_partitions(spark, tmp_path):
    loads = [("busy", 10 * i, 100 ** (i % 3)) for i in range(17_280)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        anomalies = row_count_anomaly(spark, write_event_log(tmp_path, loads))
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                anomalies.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
