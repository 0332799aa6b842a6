"""Tests for data quality checks, check suites and YAML-declared models."""

import json
import math

import pytest
from pyspark.sql import functions as F

from dataproof.operators.quality import accuracy, keys, replicas, rows
from dataproof.operators.quality.contract import compare_with_contract
from dataproof.operators.quality.declared import ModelError, run_model
from dataproof.operators.quality.sequences import no_sequence_gaps
from dataproof.operators.quality.suite import run_suite, run_suite_by
from dataproof.plans.consistency import jobs as consistency
from dataproof.plans.publishing.jobs import label_check_suite
from dataproof.plans.validation import jobs as validation
from tests.support import collect_sorted_rows, run_sql, table


@pytest.fixture(scope="module")
def accounts(spark):
    records = [
        (1, "checking", 1.0),
        (1, "loan", math.nan),
        (1, None, 7.0),
        (None, "savings", None),
    ]
    return table(
        spark, "id long, type string, rate double", [*records, (None, "loan", 0.0)]
    )


def get_failure_counts(results_df):
    return dict(collect_sorted_rows(results_df.select("check_name", "failed_count")))


def test_suite_results_match_individual_check_results(spark, accounts):
    checks = [
        rows.not_null("rate"),
        rows.accepted_values("type", ["checking", "savings", None]),
        rows.in_range("rate", high=5),
        keys.unique("id"),
        keys.relationship("id", spark.range(0), "id"),
    ]
    suite_df = run_suite(accounts, "accounts", checks)
    individual_rows = [
        row
        for check in checks
        for row in collect_sorted_rows(run_suite(accounts, "accounts", [check]))
    ]
    assert collect_sorted_rows(suite_df) == sorted(individual_rows)
    assert get_failure_counts(suite_df) == {
        "rate_not_null": 2,
        "type_accepted": 2,
        "rate_in_range": 1,
        "id_unique": 1,
        "id_has_parent": 3,
    }


def test_result_includes_severity_and_metadata(accounts):
    result = run_suite(accounts, "accounts", [rows.not_null("id").as_warning()]).first()
    assert (result.severity, result.dimension, result.passed) == (
        "WARN",
        "completeness",
        False,
    )
    assert result.metadata == {"column": "id", "failed_percent": "40.00"}


def test_suite_reports_results_per_group(accounts):
    results_df = run_suite_by(accounts, "accounts", [rows.not_null("type")], by=["id"])
    group_results = collect_sorted_rows(
        results_df.select("id", "total_count", "passed")
    )
    assert group_results == [(None, 2, True), (1, 3, False)]


def test_rejects_duplicate_check_names_and_unknown_dimension(accounts):
    with pytest.raises(ValueError, match="distinct names"):
        run_suite(accounts, "accounts", [rows.not_null("id"), rows.not_null("id")])
    with pytest.raises(ValueError, match="dimension"):
        rows.rule("fast", "speed", F.lit(False))


def test_value_check_skips_nulls(accounts):
    check = rows.value_check("long_name", "type", lambda value: len(value) > 4)
    assert collect_sorted_rows(check.violations(accounts).select("type")) == [
        ("loan",),
        ("loan",),
    ]


@pytest.mark.parametrize(
    ("job", "checked", "counted"),
    [
        (validation.check_email_format, "app_users", "count(*)"),
        (validation.check_unique_sku, "courses", "count(*)"),
        (validation.check_json_payload, "issue_responses", "count(*)"),
        (consistency.check_numeric_accuracy, "user_replica", "count(*)"),
        (consistency.check_replica, "user_replica", "sum(surplus)"),
        (consistency.reconcile_ledger, "ledger_entries", "count(*)"),
    ],
)
def test_job_returns_violations_and_writes_check_result(
    spark, awkward_dir, tmp_path, job, checked, counted
):
    failed_count = job(spark, awkward_dir, str(tmp_path)).selectExpr(counted).first()[0]
    total_count = spark.read.parquet(f"{awkward_dir}/{checked}.parquet").count()
    result_df = spark.read.parquet(f"{tmp_path}/result")[
        "total_count", "failed_count", "passed"
    ]
    assert collect_sorted_rows(result_df) == [(total_count, failed_count, False)]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_label_suite_counts_match_exported_table(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT count(*), count(*) - count(recommended), count(*) FILTER (recommended NOT IN (0, 1))
        FROM course_reviews
    """
    [(total_count, null_count, invalid_count)] = collect_sorted_rows(
        run_sql(query, data_dir)
    )
    results_df = label_check_suite(spark, data_dir)
    assert collect_sorted_rows(
        results_df.select("check_name", "dimension", "total_count", "failed_count")
    ) == [
        ("multicheck_target_has_no_nulls", "completeness", total_count, null_count),
        ("multicheck_target_has_valid_values", "validity", total_count, invalid_count),
    ]
    assert json.loads(results_df.first().metadata)["column"] == "recommended"


def test_model_supports_tests_with_arguments(spark, accounts):
    model_yaml = """
    name: accounts
    columns:
      - name: type
        tests:
          - accepted_values: {values: [checking, savings], severity: warn}
      - name: id
        tests:
          - relationships:
              to: ref('owners')
              field: owner_id
      - name: rate
    """
    results_df = run_model(
        model_yaml, {"accounts": accounts, "owners": spark.range(2).toDF("owner_id")}
    )
    assert collect_sorted_rows(
        results_df.select("column_name", "test_name", "severity", "failed_count")
    ) == [
        ("id", "relationships", "ERROR", 0),
        ("type", "accepted_values", "WARN", 2),
    ]


@pytest.mark.parametrize(
    ("name", "column", "test", "complaint"),
    [
        ("ledgers", "id", "unique", "Unknown table"),
        ("accounts", "iban", "unique", "Unknown column"),
        ("accounts", "id", "sorted", "Unknown test"),
        ("accounts", "id", "{relationships: {to: owners, field: id}}", "Unknown table"),
        (
            "accounts",
            "id",
            "{relationships: {to: accounts, field: key}}",
            "Unknown column",
        ),
        ("accounts", "id", "{relationships: {to: accounts}}", "Expected 'field'"),
        ("accounts", "id", "", "declares no test"),
    ],
)
def test_rejects_invalid_model(accounts, name, column, test, complaint):
    model_yaml = f"{{name: {name}, columns: [{{name: {column}, tests: [{test}]}}]}}"
    with pytest.raises(ModelError, match=complaint):
        run_model(model_yaml, {"accounts": accounts})


def test_contract_counts_values_that_cannot_be_cast(spark):
    records = [(1, [1], "7", 2.0), (2**40, None, "x", 2.5)]
    df = table(spark, "n long, tags array<int>, `a.b` string, x double", records)
    findings_df = compare_with_contract(df, "n int, tags string, `a.b` int, x int")
    counts = dict(collect_sorted_rows(findings_df.select("column_name", "bad_values")))
    assert counts == {"n": 1, "tags": 1, "a.b": 1, "x": 1}


def test_numeric_accuracy_treats_nan_as_null_and_matches_equal_infinities(spark):
    observed_df = table(
        spark, "id int, x double", [(1, math.nan), (2, math.nan), (3, math.inf)]
    )
    reference_df = table(
        spark, "id int, x double", [(1, None), (2, 0.0), (3, math.inf)]
    )
    violations_df = accuracy.numeric_accuracy(
        reference_df, ["id"], "x", 0.5
    ).violations(observed_df)
    assert collect_sorted_rows(violations_df.select("id", "reason")) == [
        (2, "one_sided")
    ]


def test_repartitioned_table_matches_source(accounts):
    repartitioned_df = accounts.repartition(3)
    assert replicas.matches_source(accounts).violations(repartitioned_df).isEmpty()
    assert (
        replicas.compare_partitions(accounts, repartitioned_df).first().contents_match
    )


@pytest.mark.parametrize(
    "target",
    [[("a", None)] * 2, [("", "a")] * 2, [(None, "A")] * 2],
    ids=["swapped", "empty for null", "both copies changed"],
)
def test_checksums_detect_changes_when_row_counts_match(spark, target):
    source_df = table(spark, "x string, y string", [(None, "a")] * 2)
    target_df = table(spark, "x string, y string", target)
    comparison = replicas.compare_partitions(source_df, target_df).first()
    assert comparison.counts_match and not comparison.contents_match


def test_detects_sequence_gaps_across_full_int64_range(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    sequence_df = table(
        spark, "n long", [(min_long,), (-1,), (0,), (max_long - 1,), (max_long,)]
    )
    gaps = collect_sorted_rows(no_sequence_gaps([], "n").violations(sequence_df))
    assert gaps == [(min_long + 1, -2, max_long - 1), (1, max_long - 2, max_long - 2)]
