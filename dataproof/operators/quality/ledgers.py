"""Reconcile an internal ledger with a public blockchain.

Entries have the columns `ledger` ('internal' or 'chain'), `tx_id`, `sender`, `receiver`,
`amount` and `booked_at`. All sums use exact decimals and are partially aggregated before the
shuffle, so an account involved in most transfers does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataproof.functions.time import utc_date
from dataproof.operators.quality.checks import TableCheck

INTERNAL = "internal"
CHAIN = "chain"

_MONEY_TYPE = "decimal(38,2)"


def balances_reconcile() -> TableCheck:
    """Check that every account has the same balance in both ledgers, using zero if absent.

    Each violation is an `account` with its `internal_balance`, `chain_balance` and `difference`.
    """

    def find_violations(entries_df: DataFrame) -> DataFrame:
        change = F.col("change")
        return (
            _postings(entries_df)
            .groupBy("account")
            .agg(
                _sum_amounts(F.when(_is_internal(), change)).alias("internal_balance"),
                _sum_amounts(F.when(~_is_internal(), change)).alias("chain_balance"),
                _sum_amounts(_signed_amount(change)).alias("difference"),
            )
            .filter(F.col("difference") != 0)
        )

    return TableCheck(
        name="balances_reconcile", dimension="consistency", find=find_violations
    )


def booked_in_both_ledgers() -> TableCheck:
    """Check that every transfer appears in both ledgers. Each violation is a `tx_id`."""

    def find_violations(entries_df: DataFrame) -> DataFrame:
        in_both = F.bool_or(_is_internal()) & F.bool_or(F.col("ledger") == CHAIN)
        transfers_df = entries_df.groupBy("tx_id").agg(in_both.alias("in_both"))
        return transfers_df.filter(~F.col("in_both")).select("tx_id")

    return TableCheck(
        name="booked_in_both_ledgers",
        dimension="consistency",
        find=find_violations,
        keys=("tx_id",),
    )


def find_transfer_breaks(entries_df: DataFrame) -> DataFrame:
    """Return missing, duplicated or mismatched transfers with the `kind` of reconciliation break.

    Matching uses a single aggregation by `tx_id`: with one entry per ledger, a column matches
    if and only if its minimum equals its maximum.
    """

    def has_mismatch(*columns: str) -> Column:
        return F.min(F.struct(*columns)) != F.max(F.struct(*columns))

    internal_count = F.count_if(_is_internal())
    chain_count = F.count_if(~_is_internal())
    break_kind = (
        F.when(internal_count == 0, "missing_internal")
        .when(chain_count == 0, "missing_chain")
        .when((internal_count > 1) | (chain_count > 1), "double_booked")
        .when(has_mismatch("sender", "receiver"), "party_mismatch")
        .when(has_mismatch("amount"), "amount_mismatch")
    )
    return (
        _filter_known_ledgers(entries_df)
        .groupBy("tx_id")
        .agg(
            internal_count.alias("internal_entries"),
            chain_count.alias("chain_entries"),
            _sum_amounts(_signed_amount(F.col("amount"))).alias("amount_difference"),
            break_kind.alias("kind"),
        )
        .dropna(subset="kind")
    )


def balance_drift(entries_df: DataFrame) -> DataFrame:
    """Return the divergence date and the final and peak differences of each unreconciled account.

    `diverged_on` is the last UTC day with equal opening and unequal closing balances. The running
    difference is computed over daily totals, so each account's window has one row per day.
    """
    daily_df = (
        _postings(entries_df)
        .groupBy("account", utc_date("booked_at").alias("day"))
        .agg(_sum_amounts(_signed_amount(F.col("change"))).alias("movement"))
    )
    closing_difference = F.sum("movement").over(
        Window.partitionBy("account").orderBy("day")
    )
    opening_balances_match = F.col("closing") == F.col("movement")
    return (
        daily_df.withColumn("closing", closing_difference)
        .groupBy("account")
        .agg(
            F.sum("movement").alias("final_difference"),
            F.max(F.when(opening_balances_match, F.col("day"))).alias("diverged_on"),
            F.max(F.abs("closing")).alias("peak_difference"),
        )
        .filter(F.col("final_difference") != 0)
    )


def _postings(entries_df: DataFrame) -> DataFrame:
    """Explode each entry into a credit to its receiver and a debit to its sender."""
    credit_and_debit = F.array(
        F.struct(F.col("receiver").alias("account"), F.col("amount").alias("change")),
        F.struct(F.col("sender").alias("account"), (-F.col("amount")).alias("change")),
    )
    postings_df = _filter_known_ledgers(entries_df).select(
        "ledger", "booked_at", F.inline(credit_and_debit)
    )
    return postings_df.dropna(subset="account")


def _filter_known_ledgers(entries_df: DataFrame) -> DataFrame:
    return entries_df.filter(F.col("ledger").isin(INTERNAL, CHAIN))


def _is_internal() -> Column:
    return F.col("ledger") == INTERNAL


def _signed_amount(amount: Column) -> Column:
    return F.when(_is_internal(), amount).otherwise(-amount)


def _sum_amounts(amount: Column) -> Column:
    return F.sum(F.coalesce(amount, F.lit(0)).cast(_MONEY_TYPE))
