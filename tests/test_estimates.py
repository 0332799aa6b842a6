"""Tests that sketches and forecasts stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from dataproof.plans.common import CUTOFF
from dataproof.plans.freshness.jobs import approx_latency_quantiles, freshness_forecast
from dataproof.plans.monitoring.jobs import (
    PROFILED_TABLES,
    approx_distinct_rollup,
    catalog_profile,
)
from tests.support import collect_sorted_rows, run_sql, write_tables


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_counts_roll_up_from_daily_sketches(spark, data_dir, tmp_path):
    query = """
        SELECT
            grain, coalesce(period, min(event_time))::DATE, count(*),
            count(DISTINCT event_id), count(DISTINCT asset_key), count(DISTINCT run_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([event_time::DATE, date_trunc('week', event_time::DATE), NULL]) AS period
            FROM asset_events
        )
        GROUP BY grain, period
    """
    exact = collect_sorted_rows(run_sql(query, data_dir))
    estimated = collect_sorted_rows(
        approx_distinct_rollup(spark, data_dir, str(tmp_path))
    )
    assert estimated == [(*row[:3], *map(about, row[3:])) for row in exact]
    day_count = sum(row[0] == "day" for row in exact)
    assert spark.read.parquet(f"{tmp_path}/daily_sketches").count() == day_count


def test_latency_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    events = pd.read_parquet(f"{data_dir}/asset_events.parquet").drop_duplicates(
        "event_id"
    )
    latencies = (
        (events.received_at - events.event_time) // pd.Timedelta(microseconds=1) / 1e6
    )
    latencies_by_day = {
        day: group for day, group in latencies.groupby(events.received_at.dt.date)
    }
    estimated = collect_sorted_rows(approx_latency_quantiles(spark, data_dir))
    assert [row[0] for row in estimated] == list(latencies_by_day)
    for day, count, *quantiles, max_latency in estimated:
        assert (count, max_latency) == (
            len(latencies_by_day[day]),
            latencies_by_day[day].max(),
        )
        for rank, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert (latencies_by_day[day] == value).any()
            assert (latencies_by_day[day] < value).mean() <= rank + 0.002
            assert (latencies_by_day[day] <= value).mean() >= rank - 0.002


def test_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    profiles = catalog_profile(spark, data_dir).toArrow().to_pylist()
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet") for name in PROFILED_TABLES
    }
    assert len(profiles) == sum(
        arrow_table.num_columns for arrow_table in tables.values()
    )
    for profile in profiles:
        values = tables[profile["table_name"]][profile["column_name"]].to_pylist()
        non_missing = [value for value in values if not pd.isna(value)]
        assert (
            profile["row_count"]
            == len(values)
            == len(non_missing) + profile["missing_count"]
        )
        assert profile["distinct_count"] == about(len(set(non_missing)))
        kind = {"string": "text", "timestamp": "time"}.get(
            profile["data_type"], "number"
        )
        comparable = [
            float(value) if kind == "number" else value for value in non_missing
        ]
        for suffix in ("number", "text", "time"):
            has_min_max = suffix == kind and non_missing
            expected = (
                (min(comparable), max(comparable)) if has_min_max else (None, None)
            )
            assert (profile[f"min_{suffix}"], profile[f"max_{suffix}"]) == expected


def test_forecasts_match_held_out_updates_within_tolerance(spark, large_dir):
    events = pd.read_parquet(f"{large_dir}/asset_events.parquet")
    updates = (
        events[events.event_type == "materialized"].groupby("asset_key").event_time
    )
    forecasts = {
        row[0]: row[1:]
        for row in collect_sorted_rows(freshness_forecast(spark, large_dir))
    }
    relative_errors = []
    grace_ratios = []
    on_time = []
    for asset_key, times in updates:
        history = times[times < CUTOFF].drop_duplicates().sort_values()
        holdout = times[times >= CUTOFF]
        assert (asset_key in forecasts) == (len(history) >= 6)
        if asset_key in forecasts and len(holdout):
            last_update, expected_at, late_after = forecasts[asset_key]
            assert last_update == history.max() and CUTOFF <= expected_at <= late_after
            median_interval = history.diff().median()
            relative_errors.append(abs(holdout.min() - expected_at) / median_interval)
            grace_ratios.append((late_after - expected_at) / median_interval)
            on_time.append(holdout.min() <= late_after)
    assert len(relative_errors) >= 100
    assert (
        np.median(relative_errors) <= 0.05
        and np.median(grace_ratios) <= 0.5
        and np.mean(on_time) >= 0.85
    )


def test_forecasts_use_only_events_before_cutoff(spark, awkward_dir, tmp_path):
    events = pq.read_table(f"{awkward_dir}/asset_events.parquet").to_pylist()
    history_dir = write_tables(
        tmp_path, asset_events=[e for e in events if e["event_time"] < CUTOFF]
    )
    forecasts = collect_sorted_rows(freshness_forecast(spark, awkward_dir))
    assert forecasts and forecasts == collect_sorted_rows(
        freshness_forecast(spark, history_dir)
    )
