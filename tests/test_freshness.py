"""Tests for freshness checks with non-default arguments."""

from datetime import timedelta

import pytest

from dataproof.plans.freshness.jobs import freshness_deadline, freshness_last_update
from tests.support import at, collect_sorted_rows, write_tables

UPDATED_AT = ["05:59", "06:00", "09:44", "09:45", "10:01"]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    events = [
        {
            "asset_key": time,
            "event_type": "materialized",
            "event_time": at(f"2024-03-05 {time}"),
        }
        for time in UPDATED_AT
    ]
    return write_tables(tmp_path_factory.mktemp("updates"), asset_events=events)


def get_passing_asset_keys(results_df):
    assert results_df.count() == len(UPDATED_AT)
    return [
        key
        for (key,) in collect_sorted_rows(
            results_df.filter("passed").select("asset_key")
        )
    ]


def test_max_age_is_inclusive_and_future_updates_are_ignored(spark, data_dir):
    max_age = timedelta(minutes=15)
    as_of = at("2024-03-05 10:00")
    assert get_passing_asset_keys(
        freshness_last_update(spark, data_dir, UPDATED_AT, max_age, as_of)
    ) == ["09:45"]


def test_update_within_window_or_after_deadline_passes(spark, data_dir):
    results_df = freshness_deadline(
        spark, data_dir, UPDATED_AT, as_of=at("2024-03-05 10:00")
    )
    assert get_passing_asset_keys(results_df) == ["06:00", "09:44", "09:45"]


def test_uses_previous_deadline_until_daily_deadline_is_reached(spark, data_dir):
    results_df = freshness_deadline(
        spark, data_dir, UPDATED_AT, as_of=at("2024-03-05 08:00")
    )
    assert get_passing_asset_keys(results_df) == ["05:59", "06:00"]


def test_rejects_schedule_that_never_fires(spark, data_dir):
    with pytest.raises(ValueError, match="never fires"):
        freshness_deadline(spark, data_dir, UPDATED_AT, schedule="0 0 30 2 *")
