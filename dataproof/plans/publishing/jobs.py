"""Jobs that ingest delivered files, export tables and validate data before publishing it."""

from collections.abc import Sequence
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dataproof.functions.time import instant, utc_date
from dataproof.operators.incremental import recompute_date_partitions
from dataproof.operators.orders import (
    ORDER_SCHEMA,
    parse_orders_as_strings,
    parse_typed_orders,
)
from dataproof.operators.quality import gates, keys, rows
from dataproof.operators.quality.contracted import (
    OUTCOME_SCHEMA,
    ContractedTables,
    PublishOutcome,
)
from dataproof.operators.quality.suite import run_suite, run_suite_by
from dataproof.plans.common import resolve_output_folder
from dataproof.sources.csv_files import NULL_TOKENS, read_csv, write_csv
from dataproof.sources.filesystem import exists
from dataproof.sources.sinks import read_table_or_empty, replace_table
from dataproof.sources.tables import create_inline_table, read_as_stored, read_table

LAST_SUMMARY_BUILD = datetime(2024, 1, 29, tzinfo=UTC)
SOURCE_TARGET_PAIRS = (
    ("app_users", "users"),
    ("user_replica", "users"),
    ("courses", "courses"),
    ("course_reviews", "course_reviews"),
    ("customer", "customer"),
    ("orders", "orders"),
)

_LABELS = (0, 1)


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the reviews as CSV with a header and read them back losslessly."""
    reviews = read_table(spark, data_dir, "course_reviews")
    path = f"{resolve_output_folder(spark, out_dir)}/course_reviews"
    write_csv(reviews, path)
    return read_csv(spark, path, reviews.schema)


def csv_typed_scan(
    spark: SparkSession,
    data_dir: str,
    schema: str = ORDER_SCHEMA,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse the raw order lines into typed columns, flagging those that do not match `schema`."""
    orders = parse_typed_orders(
        read_table(spark, data_dir, "order_csv"), schema, null_tokens
    )
    return orders.drop("file_name", "line_no", "landed_at", "line")


def order_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered order file, including empty ones, to identify files to reject."""
    is_malformed = F.col("status") == "malformed"
    checks = [
        rows.rule("line_is_record", "validity", is_malformed),
        rows.rule("values_fit_types", "validity", F.col("status") == "bad_value"),
        rows.rule(
            "order_id_not_null", "completeness", ~is_malformed & F.isnull("order_id")
        ),
    ]
    raw_lines = read_table(spark, data_dir, "order_csv")
    results = run_suite_by(
        parse_typed_orders(raw_lines), "orders", checks, ["file_name"], raw_lines
    )
    return results.select(
        "file_name", "check_name", "total_count", "failed_count", "passed"
    )


def orders_asset_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize the orders asset as CSV, then check the written files for null order IDs."""
    lines = parse_orders_as_strings(read_table(spark, data_dir, "order_csv"))
    is_malformed = F.col("status") == "malformed"
    observation = Observation()
    observed = lines.observe(observation, F.count_if(is_malformed).alias("malformed"))
    orders = observed.filter(~is_malformed).select("order_id", "item_id")
    path = f"{resolve_output_folder(spark, out_dir)}/orders"
    write_csv(orders, path)
    check = rows.not_null("order_id").named("orders_id_has_no_nulls")
    return run_suite(read_csv(spark, path, orders.schema), "orders", [check]).select(
        "asset_key",
        "check_name",
        "total_count",
        "failed_count",
        "passed",
        F.lit(observation.get["malformed"]).cast("long").alias("malformed_lines"),
    )


def label_check_suite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check in a single scan of the exported reviews that every label is non-null and 0 or 1."""
    checks = [
        rows.not_null("recommended").named("multicheck_target_has_no_nulls"),
        rows.accepted_values("recommended", _LABELS).named(
            "multicheck_target_has_valid_values"
        ),
    ]
    results = run_suite(
        csv_round_trip(spark, data_dir, out_dir), "course_reviews", checks
    )
    return results.withColumn("metadata", F.to_json("metadata"))


def gated_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each daily batch of reviews only if none of its rows fails a blocking check."""
    folder = resolve_output_folder(spark, out_dir)
    reviews = read_table(spark, data_dir, "course_reviews")
    batches = reviews.withColumn("load_date", utc_date("loaded_at"))
    checks = [
        rows.not_null("course_review_id"),
        rows.not_null("recommended"),
        rows.accepted_values("recommended", _LABELS),
        rows.in_range("rating", 1, 5).as_warning(),
    ]
    gate_results = gates.publish_passing_batches(
        batches,
        "course_reviews",
        checks,
        "load_date",
        f"{folder}/published",
        f"{folder}/results",
    )
    published = read_table_or_empty(spark, f"{folder}/published", batches.schema)
    counts = published.groupBy("load_date").agg(F.count("*").alias("published_rows"))
    return gate_results.join(counts, "load_date", "left").fillna(0, "published_rows")


def contract_gated_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contracts_yaml: str | None = None,
    offers: Sequence[tuple[str, str]] = SOURCE_TARGET_PAIRS,
) -> DataFrame:
    """Overwrite each target only if its source passes the contract, key and foreign key checks.

    `offers` lists the (source, target) table pairs in processing order.
    """
    contracts = contracts_yaml or (
        resources.files(__package__) / "contracts.yml"
    ).read_text("utf-8")
    targets = ContractedTables(spark, contracts, resolve_output_folder(spark, out_dir))
    outcomes = [
        targets.offer(read_as_stored(spark, data_dir, source), source, target)
        for source, target in offers
    ]
    columns = {
        name: [getattr(row, name) for row in outcomes]
        for name in PublishOutcome._fields
    }
    return create_inline_table(spark, columns, OUTCOME_SCHEMA)


def review_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the reviews into clean and quarantine tables, recording the checks each row failed."""
    folder = resolve_output_folder(spark, out_dir)
    courses, users = (
        read_table(spark, data_dir, name) for name in ("courses", "app_users")
    )
    label = F.col("recommended")
    checks = [
        rows.not_null("course_review_id").named("null_id"),
        keys.unique("course_review_id").named("duplicate_id"),
        keys.relationship("course_id", courses, "course_id").named("unknown_course"),
        keys.relationship("user_id", users, "user_id").named("unknown_user"),
        rows.rule("bad_label", "validity", label.isNull() | ~label.isin(*_LABELS)),
    ]
    reviews = read_table(spark, data_dir, "course_reviews")
    stored = gates.quarantine_failing_rows(
        reviews,
        checks,
        clean_path=f"{folder}/clean",
        quarantine_path=f"{folder}/quarantine",
    )
    reasons = F.array_join("reasons", ",")
    return stored.clean.unionByName(
        stored.quarantined, allowMissingColumns=True
    ).select(
        "course_review_id",
        "course_id",
        "user_id",
        "loaded_at",
        F.when(reasons.isNull(), "clean").otherwise("quarantine").alias("destination"),
        reasons.alias("reasons"),
    )


def refresh_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_since: datetime = LAST_SUMMARY_BUILD,
) -> DataFrame:
    """Refresh the daily review summary by recomputing only the date partitions with new rows.

    If the summary does not exist, it is first built from the rows loaded before `loaded_since`.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/review_summary"
    reviews = (
        read_table(spark, data_dir, "course_reviews")
        .dropna(subset=["created_at", "course_id"])
        .withColumn("review_date", utc_date("created_at"))
    )
    is_new = F.col("loaded_at") >= instant(loaded_since)
    initial_summary = _summarize_reviews(reviews.filter(~is_new), refreshed=False)
    if not exists(spark, f"{path}/_SUCCESS"):
        replace_table(initial_summary, path, partition_by="review_date")
    new_reviews = reviews.filter(is_new)
    recompute_date_partitions(
        reviews, new_reviews, "created_at", _summarize_reviews, path, "review_date"
    )
    return read_table_or_empty(spark, path, initial_summary.schema)


def _summarize_reviews(reviews: DataFrame, refreshed: bool = True) -> DataFrame:
    return reviews.groupBy("review_date", "course_id").agg(
        F.count("*").alias("reviews"),
        F.coalesce(F.sum("rating"), F.lit(0)).alias("rating_sum"),
        F.lit(refreshed).alias("refreshed"),
    )
