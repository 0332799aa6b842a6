"""Jobs that check the platform's tables for completeness, validity and uniqueness.

A job that returns violations and takes `out_dir` also writes the check result there, with
`passed`, `total_count` and `failed_count`.
"""

import re
from collections.abc import Mapping
from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.functions.time import instant
from dataproof.operators.quality import keys, rows
from dataproof.operators.quality.contract import compare_with_contract
from dataproof.operators.quality.declared import run_model
from dataproof.operators.quality.payloads import json_payload
from dataproof.operators.quality.range_rules import apply_range_rules
from dataproof.operators.quality.suggestions import (
    union_table_results,
    propose_rules,
    run_rules,
)
from dataproof.operators.quality.suite import run_suite
from dataproof.plans.common import (
    ACCOUNT_TYPES,
    CUTOFF,
    check_table,
    resolve_output_folder,
)
from dataproof.sources.sinks import replace_table
from dataproof.sources.tables import (
    StoredTables,
    create_inline_table,
    read_as_stored,
    read_table,
)

USER_CONTRACT = """
    user_id bigint, first_name string, last_name string, email string, phone string,
    account_type string, birth_date date, balance decimal(5,2), signed_up_at timestamp
"""
ISSUE_FIELDS = {
    "number": "integer",
    "title": "string",
    "state": "string",
    "comments": "integer",
    "user.login": "string",
}
LOAD_TIME_COLUMNS = {
    "course_reviews": "loaded_at",
    "ledger_entries": "booked_at",
    "asset_events": "received_at",
}

_SUMMARY_COLUMNS = ("total_count", "failed_count", "passed")


def check_not_null(
    spark: SparkSession, data_dir: str, table: str = "app_users"
) -> DataFrame:
    """Count the nulls in each column of a table; a column passes only if it has none."""
    df = read_as_stored(spark, data_dir, table)
    checks = [rows.not_null(column).named(column) for column in df.columns]
    results = run_suite(df, table, checks)
    return results.select(F.col("check_name").alias("column_name"), *_SUMMARY_COLUMNS)


def check_required_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find customers without a name or email address and list their missing fields."""
    required = ["first_name", "last_name", "email"]
    check = rows.required_fields(required)
    missing = rows.missing_fields(required)
    incomplete = check_table(
        spark, data_dir, "app_users", check, out_dir, ["user_id", *required]
    )
    return incomplete.select(
        "user_id",
        F.array_join(missing, ",").alias("missing_fields"),
        F.size(missing).alias("missing_count"),
    )


def check_accepted_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find accounts whose type is not supported by transaction processing."""
    check = rows.accepted_values("account_type", ACCOUNT_TYPES)
    return check_table(
        spark, data_dir, "app_users", check, out_dir, ["user_id", "account_type"]
    )


def check_email_format(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find malformed email addresses, which would bounce."""
    check = rows.has_format("email", rows.EMAIL_PATTERN)
    return check_table(
        spark, data_dir, "app_users", check, out_dir, ["user_id", "email"]
    )


def check_unique_sku(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find duplicate SKUs in the courses table."""
    id_bounds = [
        F.min("course_id").alias("first_course_id"),
        F.max("course_id").alias("last_course_id"),
    ]
    return check_table(
        spark, data_dir, "courses", keys.unique("sku", evidence=id_bounds), out_dir
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned course and user foreign keys in the reviews."""
    reviews = read_table(spark, data_dir, "course_reviews")
    first_loaded = F.min("loaded_at").alias("first_loaded_at")

    def find_orphans(column: str, parent_table: str) -> DataFrame:
        parent_df = read_table(spark, data_dir, parent_table)
        check = keys.relationship(column, parent_df, column, evidence=[first_loaded])
        return check.violations(reviews).select(
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_key"),
            "orphan_rows",
            "first_loaded_at",
        )

    return find_orphans("course_id", "courses").unionByName(
        find_orphans("user_id", "app_users")
    )


def check_data_contract(
    spark: SparkSession,
    data_dir: str,
    table: str = "app_users",
    contract: str = USER_CONTRACT,
) -> DataFrame:
    """Validate a table's stored schema and values against its data contract."""
    return compare_with_contract(read_as_stored(spark, data_dir, table), contract)


def check_json_payload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find API responses that are not JSON objects or have missing or mistyped required fields."""
    check = json_payload("payload", ISSUE_FIELDS)
    columns = ["response_id", "payload"]
    return check_table(
        spark, data_dir, "issue_responses", check, out_dir, columns
    ).select(
        "response_id",
        "problem",
        F.array_join("missing_fields", ",").alias("missing_fields"),
        F.array_join("mistyped_fields", ",").alias("mistyped_fields"),
    )


def inline_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an inline table of range rules to the reviews."""
    rules = create_inline_table(
        spark,
        {
            "column_name": ["rating", "recommended", "course_review_id"],
            "low": [1, 0, 1],
            "high": [5, 1, None],
        },
        "column_name string, low bigint, high bigint",
    )
    return apply_range_rules(read_table(spark, data_dir, "course_reviews"), rules)


def declared_model_tests(
    spark: SparkSession, data_dir: str, model_yaml: str | None = None
) -> DataFrame:
    """Run all tests declared in a YAML model for any table. Defaults to the reviews model."""
    model = model_yaml or (
        resources.files(__package__) / "course_reviews.yml"
    ).read_text("utf-8")
    return run_model(model, StoredTables(spark, data_dir)).select(
        F.col("asset_key").alias("model_name"),
        "column_name",
        "test_name",
        *_SUMMARY_COLUMNS,
    )


def suggest_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    load_time_columns: Mapping[str, str] = LOAD_TIME_COLUMNS,
) -> DataFrame:
    """Infer and store column rules from loads before `cutoff`, then evaluate them on the rest."""
    tables = {name: read_as_stored(spark, data_dir, name) for name in load_time_columns}
    before_cutoff = {
        name: F.col(col) < instant(cutoff) for name, col in load_time_columns.items()
    }
    proposals = {
        name: propose_rules(df.filter(before_cutoff[name]))
        for name, df in tables.items()
    }
    stored = replace_table(
        union_table_results(proposals),
        f"{resolve_output_folder(spark, out_dir)}/proposed_rules",
    )
    rules = stored.collect()
    results_by_table = {
        name: run_rules(
            df.filter(~before_cutoff[name]), [r for r in rules if r.table_name == name]
        )
        for name, df in tables.items()
    }
    join_keys = ["table_name", "column_name", "rule"]
    holdout_results = union_table_results(results_by_table).drop("accepted")
    holdout_results = holdout_results.toDF(
        *join_keys, "later_tested", "later_failed", "holds_later"
    )
    baseline_results = stored.withColumn("accepted", F.array_join("accepted", ","))
    return baseline_results.toDF(
        *join_keys, "accepted", "past_tested", "past_failed"
    ).join(holdout_results, join_keys)


def custom_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a value-level check and a table-level check, both defined as plain Python functions."""
    courses = read_table(spark, data_dir, "courses")
    reviews = read_table(spark, data_dir, "course_reviews")
    sku_check = rows.value_check("sku_check_digit", "sku", has_valid_check_digit)
    timing_check = keys.table_check(
        "review_after_publication",
        "consistency",
        reviews_before_publication,
        courses=courses,
    )
    return (
        run_suite(courses, "courses", [sku_check])
        .unionByName(run_suite(reviews, "course_reviews", [timing_check.as_warning()]))
        .select("asset_key", "check_name", "severity", *_SUMMARY_COLUMNS)
    )


def has_valid_check_digit(sku: str) -> bool:
    """Return whether a SKU is three uppercase letters, a hyphen and a nine-digit Luhn number."""
    if not re.fullmatch("[A-Z]{3}-[0-9]{9}", sku):
        return False
    digits = [int(digit) for digit in reversed(sku[4:])]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


def reviews_before_publication(reviews: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the reviews created before their course was published."""
    return reviews.join(courses, "course_id").filter(
        F.col("created_at") < F.col("published_at")
    )
