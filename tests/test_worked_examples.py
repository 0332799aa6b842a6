"""Test jobs against small datasets with hand-computed results that cover boundary conditions.

All rows, replies and payloads are synthetic, and some are intentionally malformed.
"""

import hashlib
from datetime import date, timedelta
from decimal import Decimal
from itertools import count

import pytest

from dataproof.plans.common import AS_OF
from dataproof.plans.registry import all_jobs
from tests.support import assert_same_rows, at, collect_sorted_rows, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)
EXAMPLES = {}


def example(build):
    """Register a function, named after a job, that returns its input tables and expected rows."""
    EXAMPLES[build.__name__] = build
    return build


def minutes_ago(minutes):
    return AS_OF - timedelta(minutes=minutes)


def asset(key, *parents, **more):
    return {
        "asset_key": key,
        "parents": list(parents),
        "created_at": at("2023-01-01"),
        **more,
    }


def event(key, event_time, event_type="materialized", **more):
    return {
        "asset_key": key,
        "event_type": event_type,
        "event_time": event_time,
        "received_at": event_time,
        **more,
    }


def result(key, minutes, passed, **more):
    check_fields = {"check_name": "c", "severity": "ERROR", "passed": passed}
    return {
        "asset_key": key,
        "evaluated_at": minutes_ago(minutes),
        **check_fields,
        **more,
    }


def entry(ledger, tx_id, amount, day=1, receiver="b"):
    transfer_fields = {
        "sender": "a",
        "receiver": receiver,
        "booked_at": at(f"2024-01-0{day}"),
    }
    return {
        "ledger": ledger,
        "tx_id": tx_id,
        "amount": amount and Decimal(amount),
        **transfer_fields,
    }


def with_sequential_ids(id_column, *rows):
    return [{id_column: row_id, **row} for row_id, row in zip(count(1), rows)]


def make_platform_tables(assets, *events):
    return {"assets": assets, "asset_events": with_sequential_ids("event_id", *events)}


@example
def check_required_fields():
    users = [(1, "A", "B", "no address"), (2, "  ", "\t", ""), (3, None, None, None)]
    expected = [(2, "first_name,email", 2), (3, "first_name,last_name,email", 3)]
    return {"app_users": users}, expected


@example
def inline_rule_table():
    reviews = [(1, 1, 1, 1, 0), (1, 1, 1, 5, 1), (2, 1, 1, 6, None), (0, 1, 1, 0, 1)]
    return {"course_reviews": reviews}, [
        ("rating", 1, 5, 4, 1, 1, False),
        ("recommended", 0, 1, 4, 0, 0, True),
        ("course_review_id", 1, None, 4, 1, 0, False),
    ]


@example
def check_categorical_accuracy():
    source_users = [
        {"user_id": 1, "account_type": "savings"},
        {"user_id": 2, "country": "NO"},
    ]
    replica = [
        source_users[0],
        {"user_id": 1, "account_type": "Savings", "country": ""},
        {"user_id": 3},
    ]
    return {"app_users": source_users, "user_replica": replica}, [
        (1, "account_type", "Savings", "savings", "mismatch"),
        (1, "country", "", None, "mismatch"),
        (3, None, None, None, "no_truth"),
    ]


@example
def ledger_breaks():
    entries = [
        entry(ledger, tx, "5") for ledger in ("internal", "chain") for tx in (1, 2)
    ]
    entries += [entry("chain", 2, "5"), entry("chain", 3, "1"), entry("chain", 3, "1")]
    entries += [entry("internal", 4, "2"), entry("chain", 4, "3", receiver=None)]
    entries += [
        entry("internal", 5, None),
        entry("chain", 5, "0"),
        entry("internal", 6, "7"),
    ]
    return {"ledger_entries": entries}, [
        (2, 1, 2, Decimal(-5), "double_booked"),
        (3, 0, 2, Decimal(-2), "missing_internal"),
        (4, 1, 1, Decimal(-1), "party_mismatch"),
        (5, 1, 1, Decimal(0), "amount_mismatch"),
        (6, 1, 0, Decimal(7), "missing_chain"),
    ]


@example
def ledger_drift():
    entries = [entry("internal", 1, "9", 1), entry("chain", 1, "9", 2)]
    entries += [entry("internal", 2, "2", 4)]
    entries += [entry("chain", 2, "2", 5), entry("internal", 3, "1", 5)]
    return {"ledger_entries": entries}, [
        ("a", Decimal(-1), date(2024, 1, 4), Decimal(9)),
        ("b", Decimal(1), date(2024, 1, 4), Decimal(9)),
    ]


@example
def audit_sample():
    entries = with_sequential_ids(
        "entry_id", *[entry("chain", 1, None)] * 26, entry("chain", 1, "3", 2)
    )
    sampled_ids = sorted(
        range(1, 27), key=lambda n: hashlib.md5(str(n).encode()).hexdigest()
    )[:25]
    return {"ledger_entries": entries}, [
        *(
            (entry_id, "chain", date(2024, 1, 1), None, 26, 1.04)
            for entry_id in sampled_ids
        ),
        (27, "chain", date(2024, 1, 2), Decimal(3), 1, 1.0),
    ]


@example
def freshness_anomaly():
    updates = {
        "steady": [minutes_ago(10 * step) for step in range(1, 7)],
        "late": [minutes_ago(10 * step) - ONE_MICROSECOND for step in range(1, 7)],
        "varied": [minutes_ago(minutes) for minutes in (0, 1, 3, 6, 10, 15, 21)],
        "young": [minutes_ago(minutes) for minutes in (-1, 1, 1, 2, 3, 4, 5)],
        "never": [],
    }
    events = (event(key, time) for key, times in updates.items() for time in times)
    return make_platform_tables(list(map(asset, updates)), *events), [
        ("steady", minutes_ago(10), 5, 600.0, 600.0, "on_time", True),
        ("late", minutes_ago(10) - ONE_MICROSECOND, 5, 600.0, 600.0, "late", False),
        ("varied", AS_OF, 6, 210.0, 210 + 3 * 1.4826 * 90, "on_time", True),
        ("young", minutes_ago(1), 4, None, None, "insufficient_history", True),
        ("never", None, 0, None, None, "never_updated", False),
    ]


@example
def freshness_rule_advice():
    limits = {"unset": 0, "too_tight": 9, "good": 10, "too_loose": 20}
    assets = [asset(key, max_lag_minutes=limit) for key, limit in limits.items()]
    events = (event(key, minutes_ago(10 * step)) for key in limits for step in range(6))
    return make_platform_tables(assets, *events), [
        (status, limit, 10.0, 11, status) for status, limit in limits.items()
    ]


@example
def freshness_attainment():
    assets = [asset(key, created_at=minutes_ago(100)) for key in ("a", "never")]
    events = (event("a", minutes_ago(minutes)) for minutes in (105, 90, 45, 40))
    return make_platform_tables(
        [*assets, asset("unborn", created_at=AS_OF)], *events
    ), [
        ("a", 0.45, 2, 1800.0),
        ("never", 0.0, 1, 6000.0),
    ]


@example
def upstream_freshness():
    assets = [asset("edge"), asset("over"), asset("x", "edge", "edge", None)]
    assets += [asset("y", "y", "over", "unknown", "edge")]
    events = [
        event("edge", minutes_ago(15)),
        event("over", minutes_ago(15) - ONE_MICROSECOND),
        event("over", AS_OF + ONE_MICROSECOND),
    ]
    return make_platform_tables(assets, *events), [
        ("x", 1, 0, None, True),
        ("y", 4, 3, "over", False),
    ]


@example
def staleness_cause():
    events = [
        event("a", minutes_ago(15)),
        event("a", minutes_ago(1), "failed"),
        event("b", minutes_ago(15) - ONE_MICROSECOND),
    ]
    events += [
        event("c", minutes_ago(2), "queued"),
        event("c", minutes_ago(2), "started"),
    ]
    events += [event("d", AS_OF, "failed"), event("e", minutes_ago(3), "queued")]
    return make_platform_tables(list(map(asset, "abcde")), *events), [
        ("a", minutes_ago(1), "fresh"),
        ("b", None, "not_run"),
        ("c", minutes_ago(2), "running"),
        ("d", AS_OF, "failed"),
        ("e", minutes_ago(3), "queued"),
    ]


@example
def missing_deliveries():
    assets = [
        asset("daily", delivery_period="day", created_at=at("2024-01-27")),
        asset(
            "weekly",
            delivery_period="week",
            created_at=at("2024-01-08") + ONE_MICROSECOND,
        ),
    ]
    events = [
        event("daily", at("2024-01-28")),
        event("daily", at("2024-01-29"), "failed"),
    ]
    return make_platform_tables(
        assets, *events, event("weekly", at("2024-01-22") - ONE_MICROSECOND)
    ), [
        ("daily", "day", date(2024, 1, 27)),
        ("daily", "day", date(2024, 1, 29)),
        ("weekly", "week", date(2024, 1, 22)),
    ]


@example
def backfill_plan():
    days = [date(2024, 1, day) for day in (9, 10, 11, 12)]
    created_at = at("2024-01-10 23:00")
    child = asset(
        "child", "outside", "child", delivery_period="day", created_at=created_at
    )
    events = [event("outside", minutes_ago(5), partition_date=day) for day in days]
    events += [event("child", minutes_ago(5), partition_date=days[2])]
    events += [event("child", minutes_ago(5) - ONE_MICROSECOND, partition_date=days[3])]
    return make_platform_tables([child], *events), [
        ("child", days[1], None, minutes_ago(5), "missing"),
        (
            "child",
            days[3],
            minutes_ago(5) - ONE_MICROSECOND,
            minutes_ago(5),
            "outdated",
        ),
    ]


@example
def check_arrival_latency():
    event_times = [
        ("a", minutes_ago(60)),
        ("b", minutes_ago(60) - ONE_MICROSECOND),
        ("b", minutes_ago(1)),
        ("c", minutes_ago(-1)),
    ]
    event_times += [(None, minutes_ago(99))]
    tables = make_platform_tables(
        [], *(event(key, time, received_at=AS_OF) for key, time in event_times)
    )
    tables["asset_events"] *= 2
    return tables, [
        ("a", 1, 0, 3600.0, True),
        ("b", 2, 1, 3600.000001, False),
        ("c", 1, 0, -60.0, True),
    ]


@example
def run_queue_backlog():
    queued_times = [
        minutes_ago(15),
        minutes_ago(15) - ONE_MICROSECOND,
        minutes_ago(60),
        AS_OF + ONE_MICROSECOND,
    ]
    events = [
        event("a", time, "queued", run_id=run_id)
        for run_id, time in enumerate(queued_times)
    ]
    empty_queue_rows = [
        (minutes_ago(60 * hours), 0, 0, None) for hours in range(2, 57 * 24 + 13)
    ]
    backlog_rows = [
        (minutes_ago(60), 1, 0, minutes_ago(60)),
        (AS_OF, 2, 1, minutes_ago(15) - ONE_MICROSECOND),
    ]
    return (
        make_platform_tables([], *events, event("a", AS_OF, "canceled", run_id=2)),
        empty_queue_rows + backlog_rows,
    )


@example
def row_count_anomaly():
    row_counts = [999, 100, 100, 100, 100, 100, 100, 50, 200, 49, -1, 201]
    events = (
        event("a", minutes_ago(5), row_count=row_count) for row_count in row_counts
    )
    return make_platform_tables([], *events), [
        (10, "a", minutes_ago(5), 49, 100, "low"),
        (12, "a", minutes_ago(5), 201, 100, "high"),
    ]


@example
def run_reliability():
    transitions = [
        (1, 9, "queued"),
        (1, 8, "started"),
        (1, 7, "failed"),
        (1, 5, "materialized"),
    ]
    transitions += [
        (2, 7, "failed"),
        (2, 6, "materialized"),
        (4, 3, "canceled"),
        (5, 2, "queued"),
    ]
    events = [
        event("a", minutes_ago(minutes), event_type, run_id=run_id, message="flaky")
        for run_id, minutes, event_type in transitions
    ]
    events += [event("a", minutes_ago(4), "failed", run_id=3, message="out of disk")]
    return make_platform_tables([], *events), [
        ("a", 5, 2, 1, 1, 1, 60.0, 180.0, "out of disk")
    ]


@example
def owner_governance():
    assets = [asset("a", owner=" Data ", description="", max_lag_minutes=0)]
    assets += [asset("b", owner="data", description="x"), asset("c", owner=" ")]
    results = [
        result("a", 1, True),
        result("a", 1, False, severity="WARN"),
        result("z", 1, False),
    ]
    results += [
        result("a", 2, False, check_name="d"),
        result("a", 1, True, check_name="d"),
    ]
    return {
        "assets": assets,
        "check_history": with_sequential_ids("result_id", *results),
    }, [
        ("data", 2, 1, 1, 1, 1, 0.5),
        ("unowned", 1, 1, 1, 1, 0, None),
    ]


@example
def quality_scorecard():
    results = [result("a", 1, True, dimension="validity"), result("a", 2, False)]
    return {"check_history": 2 * with_sequential_ids("result_id", *results)}, [
        ("asset_dimension", "a", "validity", 1, 1, 1.0),
        ("asset_dimension", "a", "unassigned", 1, 0, 0.0),
        ("dimension", "*", "validity", 1, 1, 1.0),
        ("dimension", "*", "unassigned", 1, 0, 0.0),
        ("asset", "a", "*", 2, 1, 0.5),
        ("overall", "*", "*", 2, 1, 0.5),
    ]


def make_two_incident_tables():
    results = [result("a", 200, False, severity="WARN"), result("a", 100, False)]
    results += [result("a", 10, True), result("a", 10, False, severity="WARN")]
    return {
        "assets": [asset("a")],
        "check_history": 2 * with_sequential_ids("result_id", *results),
    }


@example
def check_incidents():
    return make_two_incident_tables(), [
        (1, minutes_ago(200), "a", "c", 2, True, minutes_ago(10), 11_400),
        (4, minutes_ago(10), "a", "c", 1, False, None, None),
    ]


@example
def recovery_by_team():
    return make_two_incident_tables(), [
        ("unowned", 2, 1, 1, minutes_ago(10), 11_400.0, 11_400)
    ]


@example
def check_description_style():
    replies = [
        " Explore v1.2... It's new\n",
        "See how. A! B?",
        "Explorer “x”.",
        "Error: busy",
        " ",
    ]
    return {
        "model_calls": with_sequential_ids(
            "call_id", *({"reply": reply} for reply in replies)
        )
    }, [
        (1, 2, True, False, True),
        (2, 3, False, False, False),
        (3, 1, False, True, False),
        (5, 0, False, False, False),
    ]


@example
def run_summary():
    call_log = [(1, 1, "small", "ok", 5, 1), (1, 2, "large", "ok", 100, 2)]
    call_log += [(1, 2, "large", "\n", 7, 2), (2, 1, "large", "fine", None, 2)]
    calls = [
        (
            call_id,
            request_id,
            attempt,
            None,
            model,
            "",
            reply,
            None,
            cost,
            1,
            at(f"2024-01-0{day}"),
        )
        for call_id, (request_id, attempt, model, reply, cost, day) in enumerate(
            call_log
        )
    ]
    return {"model_calls": calls}, [(date(2024, 1, 2), "large", 2, 1, 1, 1, 12)]


def lineage():
    """Build a graph with a -> b -> c, a direct edge a -> c, and an x/y cycle between c and z."""
    parents = {"a": ["a", "gone"], "b": ["a"], "c": ["b", "a"]}
    parents |= {"x": ["c", "y"], "y": ["x"], "z": ["y"]}
    return [asset(key, *parent_keys) for key, parent_keys in parents.items()]


@example
def downstream_impact():
    expected = [
        ("a", 2, 5, 4),
        ("b", 1, 4, 4),
        ("c", 1, 3, 3),
        ("x", 1, 2, 2),
        ("y", 2, 2, 1),
    ]
    return {"assets": lineage()}, [*expected, ("z", 0, 0, 0)]


@example
def blocked_assets():
    results = [result(key, 1, False) for key in "aby"] + [
        result("c", 1, False, severity="WARN")
    ]
    expected = [
        ("b", "a", 1),
        ("c", "a", 1),
        ("x", "y", 1),
        ("y", "a", 3),
        ("z", "y", 1),
    ]
    return {
        "assets": lineage(),
        "check_history": with_sequential_ids("result_id", *results),
    }, expected


@example
def stale_root_causes():
    tables = make_platform_tables(
        lineage(),
        event("c", minutes_ago(15)),
        event("b", minutes_ago(15) - ONE_MICROSECOND),
    )
    return tables, [("a", "a", 0), ("b", "a", 1)]


@example
def lineage_levels():
    cyclic = [
        ("x", "on_cycle", None),
        ("y", "on_cycle", None),
        ("z", "after_cycle", None),
    ]
    return {"assets": lineage()}, [
        ("a", "ok", 0),
        ("b", "ok", 1),
        ("c", "ok", 2),
        *cyclic,
    ]


@example
def lineage_defects():
    assets = [
        asset("a"),
        asset("b", "a"),
        asset("c", "a", "a", "b", "c", "c", "gone", None),
    ]
    return {"assets": assets}, [
        ("c", "a", 2, "repeated"),
        ("c", "c", 2, "self"),
        ("c", "gone", 1, "unknown"),
        ("c", None, 1, "null"),
    ]


@example
def thumbnail_audit():
    files = [(f"slides/{name}.pdf", 9, AS_OF) for name in "abc"]
    files += [("slides/a.jpg", 1, AS_OF), ("slides/b.jpg", 1, AS_OF - ONE_MICROSECOND)]
    files += [("slides/c.jpg", 0, minutes_ago(1)), ("slides/d.jpg", 0, AS_OF)]
    return {"deck_files": files}, [
        ("slides/b.jpg", "slides/b.pdf", "outdated"),
        ("slides/c.jpg", "slides/c.pdf", "empty"),
        ("slides/d.jpg", None, "orphaned"),
    ]


@example
def order_file_checks():
    lines = [
        ",order_id,item_id,amount,ordered_on,note",
        "0,7,x,1.5,,",
        "1,NA,3,2,,",
        '2,"open',
    ]
    csv_rows = [
        (line_number, "full", line_number, AS_OF, line)
        for line_number, line in enumerate(lines, 1)
    ]
    row_checks = ("line_is_record", "values_fit_types", "order_id_not_null")
    return {"order_csv": [*csv_rows, (9, "empty", 1, AS_OF, lines[0])]}, [
        ("full", "has_data", 3, 0, True),
        ("empty", "has_data", 0, 1, False),
        *(("full", name, 3, 1, False) for name in row_checks),
        *(("empty", name, 0, 0, True) for name in row_checks),
    ]


@example
def payload_schema_discovery():
    payloads = [
        ' {"\\u0061": [1, 2, 1.0]} ',
        '{"a": null}',
        '{"a": 1, "a": 1}',
        '{"a": NaN}',
        None,
    ]
    responses = [
        {"payload": payload, "fetched_at": minutes_ago(n)}
        for n, payload in enumerate(payloads)
    ]
    return {"issue_responses": responses}, [
        ("$", "malformed", 3, 0.6, minutes_ago(4), minutes_ago(2), True),
        ("$", "object", 2, 0.4, minutes_ago(1), AS_OF, False),
        ("$.a", "array", 1, 0.2, AS_OF, AS_OF, True),
        ("$.a", "null", 1, 0.2, minutes_ago(1), minutes_ago(1), False),
        ("$.a[]", "integer", 1, 0.2, AS_OF, AS_OF, True),
        ("$.a[]", "number", 1, 0.2, AS_OF, AS_OF, False),
    ]


@example
def suggest_checks():
    ratings = [5] * 196 + [10, 10, -1, -2]
    training_rows = [
        {"rating": rating, "loaded_at": at("2024-01-16") - ONE_MICROSECOND}
        for rating in ratings
    ]
    training_rows[0] |= {"user_id": 4}
    holdout_rows = [
        {"rating": rating, "user_id": 7, "loaded_at": at("2024-01-16")}
        for rating in (10, 3)
    ]
    tables = {
        "course_reviews": training_rows + holdout_rows,
        "ledger_entries": [],
        "asset_events": [],
    }
    return tables, [
        ("course_reviews", "loaded_at", "not_null", None, 200, 0, 2, 0, True),
        ("course_reviews", "rating", "not_null", None, 200, 0, 2, 0, True),
        ("course_reviews", "rating", "not_negative", None, 200, 2, 2, 0, True),
        ("course_reviews", "rating", "accepted_values", "10,5", 200, 2, 2, 1, False),
        ("course_reviews", "user_id", "not_negative", None, 1, 0, 2, 0, True),
        ("course_reviews", "user_id", "unique", None, 1, 0, 2, 1, False),
    ]


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, side_by_side, request, name):
    def run_case(name):
        tables, expected = EXAMPLES[name]()
        data_dir = write_tables(tmp_path / name, **tables)
        assert_same_rows(
            collect_sorted_rows(all_jobs()[name](spark, data_dir)), expected
        )

    side_by_side(request, run_case)


def test_model_tests_can_reference_any_table_in_data_dir(spark, sample_dir):
    model = """
        name: nation
        columns: [{name: n_regionkey, tests: [relationships: {to: region, field: r_regionkey}]}]
    """
    results_df = all_jobs()["declared_model_tests"](spark, sample_dir, model)
    assert collect_sorted_rows(results_df) == [
        ("nation", "n_regionkey", "relationships", 25, 0, True)
    ]


def test_freshness_anomaly_respects_asset_keys_and_min_gaps(spark, tmp_path):
    data_dir = write_tables(tmp_path, **freshness_anomaly()[0])
    results_df = all_jobs()["freshness_anomaly"](
        spark, data_dir, asset_keys=["young"], min_gaps=4
    )
    assert collect_sorted_rows(results_df) == [
        ("young", minutes_ago(1), 4, 60.0, 60.0, "on_time", True)
    ]
