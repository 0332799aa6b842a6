"""Test the tables that jobs write, with a focus on idempotency and recovery from interruptions."""

import uuid
from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dataproof.operators.monitoring.history import derive_alerts, record_results
from dataproof.operators.quality import keys, rows
from dataproof.operators.quality.gates import (
    publish_if_passing,
    quarantine_failing_rows,
)
from dataproof.operators.quality.suite import run_suite
from dataproof.plans.common import AS_OF
from dataproof.plans.consistency.jobs import replica_repair
from dataproof.plans.issues.jobs import issue_ingest
from dataproof.plans.monitoring import jobs as monitoring
from dataproof.plans.publishing import jobs as publishing
from dataproof.sources import keyed_table, merging_table
from dataproof.sources.csv_files import read_csv, read_delivered_csv, write_csv
from dataproof.sources.keyed_table import KeyedTable, upsert_by_keys
from dataproof.sources.merging_table import MergingTable
from dataproof.sources.sinks import replace_table
from dataproof.sources.tables import read_table
from dataproof.sources.workspace import checkpoint, get_shared_folder, stage
from tests.support import (
    assert_matches_sql,
    at,
    list_data_files,
    collect_sorted_rows,
    table,
    write_tables,
)


def make_counters_df(spark, *pairs):
    return table(spark, "key long, total long", pairs)


def add_up(stored, changes):
    return stored.unionByName(changes).groupBy("key").agg(F.sum("total").alias("total"))


@pytest.fixture
def totals(spark, tmp_path):
    totals_table = KeyedTable(
        spark, f"{tmp_path}/totals", make_counters_df(spark).schema, ["key"], buckets=4
    )
    totals_table.upsert(
        make_counters_df(spark, *((key, 1) for key in range(20))), add_up, "first"
    )
    return totals_table


def test_upsert_rewrites_only_affected_buckets_and_is_idempotent(spark, totals):
    files_before = list_data_files(totals.path)
    reopened_table = KeyedTable(spark, totals.path, totals.schema, ["key"], buckets=64)
    for _ in range(2):
        reopened_table.upsert(make_counters_df(spark, (3, 10)), add_up, "second")
    assert collect_sorted_rows(totals.read()) == [
        (key, 11 if key == 3 else 1) for key in range(20)
    ]
    assert len(files_before.items() - list_data_files(totals.path).items()) == 1


def test_next_upsert_recovers_interrupted_publish(spark, totals, monkeypatch):
    def corrupt_buckets_and_fail(df, path, bucket_column):
        original_replace_partitions(
            df.withColumn("total", F.lit(0).cast("long")), path, bucket_column
        )
        raise InterruptedError

    original_replace_partitions = keyed_table.replace_partitions
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "replace_partitions", corrupt_buckets_and_fail)
        totals.upsert(make_counters_df(spark, (3, 10)), add_up, "second")
    totals.upsert(make_counters_df(spark, (4, 10)), add_up, "third")
    assert collect_sorted_rows(totals.read()) == [
        (key, 11 if key in (3, 4) else 1) for key in range(20)
    ]


def test_upsert_can_empty_and_repopulate_buckets(spark, totals):
    totals.upsert(totals.read(), lambda stored, _: stored.filter("key = 5"))
    assert collect_sorted_rows(totals.read()) == [(5, 1)]
    totals.upsert(
        make_counters_df(spark, *((key, 2) for key in range(6))), upsert_by_keys("key")
    )
    assert collect_sorted_rows(totals.read()) == [(key, 2) for key in range(6)]


@pytest.mark.parametrize("name", ["notes.txt", "_config.yml", "a=b.txt"])
@pytest.mark.parametrize("write", [replace_table, write_csv])
def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path, write, name):
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep"


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())
    assert checkpoint(spark.range(3)).count() == 3 and any(
        Path(checkpoint_dir).glob("*/rdd-*")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text() | st.text('",\\\r\n\0 #\ufeff'), min_size=100))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    path = f"{tmp_path_factory.getbasetemp()}/csv-{uuid.uuid4().hex}"
    original_df = table(
        spark, "first string, last string", list(zip(texts, reversed(texts)))
    )
    write_csv(original_df, path, rows_per_file=7)
    assert collect_sorted_rows(
        read_csv(spark, path, original_df.schema)
    ) == collect_sorted_rows(original_df)


def test_write_csv_rejects_single_column_null_row(spark, tmp_path):
    with pytest.raises(ValueError, match="only column"):
        write_csv(table(spark, "note string", [(None,)]), str(tmp_path))


def test_read_delivered_csv_matches_columns_by_name_and_drops_index(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        ',order_id,note\n0,1,"a\nb"\n1,NA,null\n2,x,ok\n'
    )
    typed_df = read_delivered_csv(spark, str(tmp_path), "note string, order_id long")
    assert collect_sorted_rows(typed_df) == [(None, None), ("a\nb", 1), ("ok", None)]


def test_schema_inference_ignores_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",id,fare,day,code\n0,NA,7,2024-01-31,1\n1,2,7.25,,x\n"
    )
    inferred_df = read_delivered_csv(spark, str(tmp_path))
    assert (
        inferred_df.schema.simpleString()
        == "struct<id:bigint,fare:double,day:date,code:string>"
    )


@pytest.mark.parametrize(
    "job",
    [
        publishing.csv_round_trip,
        publishing.orders_asset_check,
        publishing.review_quarantine,
        monitoring.asset_health,
        monitoring.catalog_search,
    ],
)
def test_rerun_overwrites_previous_output(
    spark, sample_dir, awkward_dir, tmp_path, job
):
    job(spark, sample_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), job, awkward_dir)


def make_review(review_id, created_at, loaded_at, recommended=1, rating=5):
    return review_id, 1, 1, rating, recommended, "", at(created_at), at(loaded_at)


def test_blocked_load_preserves_published_data_and_rerun_adds_no_duplicates(
    spark, tmp_path
):
    monday = ("2024-01-08",) * 2
    tuesday = ("2024-01-09",) * 2
    publishable_reviews = [make_review(1, *monday), make_review(2, *tuesday, rating=9)]
    for run, reviews in enumerate(
        [
            publishable_reviews,
            [*publishable_reviews, make_review(3, *monday, recommended=2)],
        ]
    ):
        data_dir = write_tables(tmp_path / f"in{run}", course_reviews=reviews)
        results_df = publishing.gated_publish(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(
        results_df.select("load_date", "published", "published_rows")
    ) == [
        (date(2024, 1, 8), False, 1),
        (date(2024, 1, 9), True, 1),
    ]
    failed_df = spark.read.parquet(f"{tmp_path}/out/results").filter(~F.col("passed"))
    assert collect_sorted_rows(
        failed_df.select("load_date", "check_name", "severity")
    ) == [
        (date(2024, 1, 8), "recommended_accepted", "ERROR"),
        (date(2024, 1, 9), "rating_in_range", "WARN"),
    ]


def test_table_is_overwritten_only_if_blocking_checks_pass(spark, tmp_path):
    checks = [keys.unique("key"), rows.in_range("total", low=0).as_warning()]
    for candidate_df in (
        make_counters_df(spark, (1, -1)),
        make_counters_df(spark, (2, 0), (2, 0)),
    ):
        results_df = publish_if_passing(candidate_df, "totals", checks, str(tmp_path))
        assert collect_sorted_rows(results_df.select("passed")) == [(False,), (True,)]
        assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(1, -1)]


def test_alerts_are_derived_from_recorded_results(spark, tmp_path):
    evaluation_times = [AS_OF + timedelta(days=day) for day in range(3)]
    for evaluated_at, total in zip(evaluation_times, [1, None, 1]):
        results_df = run_suite(
            make_counters_df(spark, (1, total)), "totals", [rows.not_null("total")]
        )
        record_results(results_df, evaluated_at, str(tmp_path))
    alerts_df = derive_alerts(spark.read.parquet(str(tmp_path))).select(
        "evaluated_at", "alert"
    )
    assert collect_sorted_rows(alerts_df) == [
        (evaluation_times[1], "failing"),
        (evaluation_times[2], "recovered"),
    ]


def test_warning_is_listed_as_reason_but_does_not_trigger_quarantine(spark, tmp_path):
    checks = [
        rows.in_range("id", low=1),
        rows.in_range("id", low=2).named("small").as_warning(),
    ]
    stored = quarantine_failing_rows(
        spark.range(3), checks, f"{tmp_path}/ok", f"{tmp_path}/bad"
    )
    assert collect_sorted_rows(stored.clean) == [(1,), (2,)]
    assert collect_sorted_rows(stored.quarantined) == [(0, ["id_in_range", "small"])]


def test_refresh_preserves_unaffected_partitions_and_is_idempotent(spark, tmp_path):
    initial_reviews = [
        make_review(1, "2024-01-08", "2024-01-08"),
        make_review(2, "2024-01-09", "2024-01-09"),
    ]
    new_reviews = [
        make_review(3, "2024-01-09", "2024-01-29"),
        make_review(4, "2024-01-29", "2024-01-29"),
    ]
    out_dir = f"{tmp_path}/out"
    job = publishing.refresh_partitions
    job(
        spark, write_tables(tmp_path / "first", course_reviews=initial_reviews), out_dir
    )
    unaffected_files = list_data_files(
        f"{out_dir}/review_summary/review_date=2024-01-08"
    )
    data_dir = write_tables(
        tmp_path / "second", course_reviews=initial_reviews + new_reviews
    )
    for _ in range(2):
        assert_matches_sql(job(spark, data_dir, out_dir), job, data_dir)
    assert (
        unaffected_files
        and unaffected_files.items()
        <= list_data_files(f"{out_dir}/review_summary").items()
    )


def test_replica_repair_preserves_sync_time_of_unchanged_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    changed_ids_df = replica_repair(spark, awkward_dir, str(tmp_path)).select("user_id")
    repaired_df = spark.read.parquet(f"{tmp_path}/user_replica")

    def collect_unchanged_rows(replica_df):
        return collect_sorted_rows(
            replica_df.join(changed_ids_df, "user_id", "left_anti").select(
                "user_id", "synced_at"
            )
        )

    assert (
        collect_unchanged_rows(repaired_df)
        == collect_unchanged_rows(read_table(spark, awkward_dir, "user_replica"))
        != []
    )
    assert replica_repair(spark, awkward_dir, str(tmp_path)).isEmpty()


def test_issue_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        issues_df = issue_ingest(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(issues_df, issue_ingest, awkward_dir)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert (
        quarantined_df.count()
        == quarantined_df.select("response_id").distinct().count()
    )
    reasons = {row.reason for row in quarantined_df.collect()}
    assert reasons == {"not_an_object", "repeated_name", "no_title"}


def test_audit_is_recorded_once_per_evaluation_time(spark, awkward_dir, tmp_path):
    next_hour = AS_OF + timedelta(hours=1)
    for evaluated_at in (AS_OF, AS_OF, next_hour):
        assert (
            monitoring.six_dimension_audit(
                spark, awkward_dir, str(tmp_path), evaluated_at
            ).count()
            == 6
        )
    history_df = spark.read.parquet(f"{tmp_path}/audit_history")
    assert collect_sorted_rows(history_df.groupBy("evaluated_at").count()) == [
        (AS_OF, 6),
        (next_hour, 6),
    ]


def test_catalog_profile_overwrites_only_rows_of_profiled_tables(
    spark, awkward_dir, empty_dir, tmp_path
):
    monitoring.catalog_profile(spark, awkward_dir, str(tmp_path), ["courses", "assets"])
    monitoring.catalog_profile(spark, empty_dir, str(tmp_path), ["courses"])
    catalog_df = spark.read.parquet(f"{tmp_path}/column_profiles")
    profile_counts = collect_sorted_rows(
        catalog_df.groupBy("table_name", "row_count").count()
    )
    assert profile_counts == [("assets", 36, 10), ("courses", 0, 5)]


def make_running_totals_table(spark, path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return MergingTable(spark, str(path), make_counters_df(spark).schema, sum_by_key)


def make_unit_counters_df(spark, count):
    return spark.range(count).selectExpr("xxhash64(id) as key", "1L as total")


def test_small_upsert_write_size_is_independent_of_table_size(spark, tmp_path):
    bytes_written = []
    for row_count in (20_000, 200_000):
        totals = make_running_totals_table(spark, tmp_path / str(row_count))
        totals.upsert(make_unit_counters_df(spark, row_count))
        files_before = list_data_files(totals.path)
        totals.upsert(make_unit_counters_df(spark, 100))
        files_after = list_data_files(totals.path)
        assert files_before.items() <= files_after.items()
        assert collect_sorted_rows(totals.read().groupBy("total").count()) == [
            (1, row_count - 100),
            (2, 100),
        ]
        bytes_written.append(
            sum(
                path.stat().st_size for path in files_after.keys() - files_before.keys()
            )
        )
    assert bytes_written[0] == bytes_written[1]


def test_compaction_skips_large_part_and_recovers_from_interruptions(
    spark, tmp_path, monkeypatch
):
    totals = make_running_totals_table(spark, tmp_path)
    marker_paths = []
    original_touch = merging_table.touch
    totals.upsert(make_unit_counters_df(spark, 50_000), "first")
    large_part_files = list_data_files(tmp_path)

    def flaky_touch(session, path):
        marker_paths.append(path)
        if len(marker_paths) in (3, 10):
            raise InterruptedError
        original_touch(session, path)

    monkeypatch.setattr(merging_table, "touch", flaky_touch)
    for batch_id in range(11):
        with suppress(InterruptedError):
            totals.upsert(make_unit_counters_df(spark, 10), batch_id)
        totals.upsert(make_unit_counters_df(spark, 10), batch_id)
    assert collect_sorted_rows(totals.read().groupBy("total").count()) == [
        (1, 49_990),
        (12, 10),
    ]
    assert large_part_files.items() <= list_data_files(tmp_path).items()
    assert totals.read_unmerged().count() == 50_000 + 3 * 10


def test_contract_violation_leaves_published_table_unchanged(spark, tmp_path):
    contracts = """
        - {name: courses, columns: [{name: id, type: bigint, tests: [unique, not_null]}]}
        - name: links
          columns:
            - {name: a, type: bigint, tests: [relationships: {to: courses, field: id}]}
            - {name: b, type: bigint, tests: [relationships: {to: courses, field: id}]}
    """
    candidates = {
        "early": ("links", "a long, b long", [(1, None)]),
        "good": ("courses", "id long", [(1,), (2,)]),
        "repeated": ("courses", "id long", [(7,), (7,), (7,), (None,)]),
        "reshaped": ("courses", "code long", [(9,)]),
        "mistyped": ("links", "a string, b long", [("one", 1)]),
        "dangling": ("links", "a long, b long", [(7, 9), (1, 7), (1, 2)]),
        "linked": ("links", "b long, a long", [(1, 2), (None, 1)]),
    }
    for name, (_, ddl, values) in candidates.items():
        table(spark, ddl, values).write.parquet(f"{tmp_path}/{name}.parquet")
    source_target_pairs = [
        (name, candidate[0]) for name, candidate in candidates.items()
    ]
    job = publishing.contract_gated_publish
    results_df = job(spark, tmp_path, f"{tmp_path}/out", contracts, source_target_pairs)
    assert [tuple(row) for row in results_df.drop("target").collect()] == [
        ("early", 1, 0, 0, 0, 1, False, 0),
        ("good", 2, 0, 0, 0, 0, True, 2),
        ("repeated", 4, 0, 1, 1, 0, False, 2),
        ("reshaped", 1, 2, 0, 0, 0, False, 2),
        ("mistyped", 1, 1, 0, 0, 0, False, 0),
        ("dangling", 3, 0, 0, 0, 2, False, 0),
        ("linked", 2, 0, 0, 0, 0, True, 2),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/published/courses")
    ) == [(1,), (2,)]
    assert spark.read.parquet(f"{tmp_path}/out/results").count() == 18


def test_stale_asset_becomes_unhealthy_and_evaluation_is_idempotent(spark, tmp_path):
    created_at = at("2024-01-01")
    data_dir = write_tables(
        tmp_path / "in",
        assets=[
            {"asset_key": "raw", "created_at": created_at, "max_lag_minutes": 60},
            {
                "asset_key": "report",
                "created_at": at("2024-02-01"),
                "parents": ["raw", "raw"],
            },
        ],
        asset_events=[
            (1, "raw", 1, "materialized", at("2024-01-10 11:00"), created_at)
        ],
        check_history=[],
    )

    def evaluate_health(evaluated_at):
        job = monitoring.freshness_health
        return collect_sorted_rows(
            job(spark, data_dir, f"{tmp_path}/out", times=[at(evaluated_at)])
        )

    assert evaluate_health("2024-01-10 12:00")[0] == (
        "raw",
        True,
        0,
        1,
        1,
        "healthy",
        0,
    )
    assert (
        evaluate_health("2024-01-10 12:01")
        == evaluate_health("2024-01-10 12:01")
        == [
            ("raw", False, 1, 2, 1, "unhealthy", 0),
            ("report", None, 0, 0, 0, "unknown", 1),
        ]
    )
