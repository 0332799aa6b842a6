"""Jobs that reconcile the user replica with its source, and the internal and on-chain ledgers.

Jobs that return violations and take `out_dir` also write the check result there, including
`passed`, `total_count` and `failed_count`.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataproof.functions.time import instant, utc_date
from dataproof.operators.quality import accuracy, ledgers, replicas
from dataproof.operators.quality.sampling import stratified_sample
from dataproof.operators.quality.sequences import no_sequence_gaps
from dataproof.plans.common import (
    AS_OF,
    SEQUENCE_KEYS,
    check_table,
    resolve_output_folder,
)
from dataproof.sources.keyed_table import KeyedTable, id_range_bucket
from dataproof.sources.tables import read_table


def check_categorical_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the account types and countries in the replica that differ from the source of truth."""
    source = read_table(spark, data_dir, "app_users")
    check = accuracy.categorical_accuracy(
        source, ["user_id"], ["account_type", "country"]
    )
    violations = check_table(spark, data_dir, "user_replica", check, out_dir)
    return violations.select("user_id", F.inline_outer("mismatches"), "reason")


def check_numeric_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Find replica balances that differ from the source by more than `tolerance`."""
    source = read_table(spark, data_dir, "app_users")
    check = accuracy.numeric_accuracy(source, ["user_id"], "balance", tolerance)
    return check_table(spark, data_dir, "user_replica", check, out_dir)


def check_position_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance_m: float = 100.0,
) -> DataFrame:
    """Find replica positions more than `tolerance_m` metres from the source position."""
    source = read_table(spark, data_dir, "app_users")
    check = accuracy.position_accuracy(source, ["user_id"], "lat", "lon", tolerance_m)
    return check_table(spark, data_dir, "user_replica", check, out_dir)


def check_replica(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find rows whose occurrence counts differ between the source and the replica."""
    check = replicas.matches_source(read_table(spark, data_dir, "app_users"))
    return check_table(spark, data_dir, "user_replica", check, out_dir)


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica row counts and checksums for each sign-up month."""
    return replicas.compare_partitions(
        read_table(spark, data_dir, "app_users"),
        read_table(spark, data_dir, "user_replica"),
        F.trunc(utc_date("signed_up_at"), "month").alias("signup_month"),
    )


def replica_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    synced_at: datetime = AS_OF,
) -> DataFrame:
    """Repair a working copy of the replica by merging only differing rows; return the changes."""
    replica = read_table(spark, data_dir, "user_replica")
    path = f"{resolve_output_folder(spark, out_dir)}/user_replica"
    working_copy = KeyedTable(spark, path, replica.schema, [id_range_bucket("user_id")])
    working_copy.upsert(replica, DataFrame.unionByName, load_id="copy")
    changes = replicas.repair_replica(
        read_table(spark, data_dir, "app_users"),
        working_copy,
        keys=["user_id"],
        stamps={"synced_at": instant(synced_at)},
    )
    row_counts = (
        working_copy.read().groupBy("user_id").agg(F.count("*").alias("rows_after"))
    )
    return changes.join(row_counts, "user_id", "left").fillna(0, "rows_after")


def reconcile_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find accounts whose internal balance differs from their on-chain balance."""
    return check_table(
        spark, data_dir, "ledger_entries", ledgers.balances_reconcile(), out_dir
    )


def ledger_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transfers between the two ledgers and classify each reconciliation break."""
    return ledgers.find_transfer_breaks(read_table(spark, data_dir, "ledger_entries"))


def ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start date of each unreconciled account's current balance mismatch."""
    return ledgers.balance_drift(read_table(spark, data_dir, "ledger_entries"))


def check_sequence_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find gaps in the sequence numbers of transfers between two parties."""
    check = no_sequence_gaps(SEQUENCE_KEYS, "seq")
    return check_table(spark, data_dir, "ledger_entries", check, out_dir)


def audit_sample(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    """Draw a deterministic, weighted sample of entries, stratified by ledger and day."""
    entries = read_table(spark, data_dir, "ledger_entries").select(
        "entry_id", "ledger", utc_date("booked_at").alias("booked_on"), "amount"
    )
    return stratified_sample(entries, ["ledger", "booked_on"], "entry_id", size)
