"""Reconcile the stored ledgers against a billing replay of the same usage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterbook.billing.credits import get_ledger_entries
from meterbook.billing.prepay import normalize_entry_months
from meterbook.functions.money import round_to_cents
from meterbook.functions.months import Months


def find_second_month_overwrites(
    credit_usage: DataFrame, account_ledger: DataFrame
) -> DataFrame:
    """Return accounts whose recorded second-month credit usage would be overwritten."""
    return (
        credit_usage.where("age = 1")
        .join(get_ledger_entries(account_ledger), "account")
        .where("second_used NOT IN (0, used)")
        .selectExpr(
            "invoice_month", "account", "second_used AS recorded", "used AS recomputed"
        )
        .withColumn("difference", round_to_cents("recomputed - recorded"))
    )


def diff_account_ledgers(
    stored: DataFrame, replayed: DataFrame, months: Months
) -> DataFrame:
    """Return accounts whose first month or credit differs between the two account ledgers.

    Accounts first billed before ``months`` are excluded because the replay lacks that history.
    """

    def summarize_ledger(ledger: DataFrame, prefix: str) -> DataFrame:
        return get_ledger_entries(ledger).select(
            "account",
            expr(f"first_month AS {prefix}_month"),
            round_to_cents("nvl(initial_credit, 0)").alias(f"{prefix}_credit"),
            round_to_cents("nvl(first_used, 0) + nvl(second_used, 0)").alias(
                f"{prefix}_used"
            ),
        )

    status = """CASE
        WHEN replayed_used IS NULL THEN 'only_stored'
        WHEN stored_used IS NULL THEN 'only_replayed'
        WHEN stored_month IS DISTINCT FROM replayed_month THEN 'other_month'
        WHEN stored_credit <> replayed_credit OR stored_used <> replayed_used THEN 'other_amount'
        END"""
    predates_history = col("stored_month") < min(months.names, default="")
    return (
        summarize_ledger(stored, "stored")
        .join(summarize_ledger(replayed, "replayed"), "account", "full")
        .where(~predates_history.eqNullSafe(True))
        .selectExpr("account", f"{status} AS status", "* EXCEPT (account)")
        .where("status IS NOT NULL")
    )


def diff_debit_ledgers(
    stored: DataFrame, replayed: DataFrame, months: Months
) -> DataFrame:
    """Return mismatches between the two debit ledgers by group and month, within ``months``."""
    keys = ["entry_month AS invoice_month", "group_name"]
    status = """CASE
        WHEN replayed IS NULL THEN 'only_stored'
        WHEN stored IS NULL THEN 'only_replayed'
        ELSE 'different' END AS status"""
    return (
        normalize_entry_months(stored.where("group_name IS NOT NULL"))
        .where(months.contain("entry_month"))
        .selectExpr(*keys, "amount AS stored")
        .unionByName(
            replayed.selectExpr(*keys, "amount AS replayed"), allowMissingColumns=True
        )
        .groupBy("invoice_month", "group_name")
        .agg(
            round_to_cents("sum(stored)").alias("stored"),
            round_to_cents("sum(replayed)").alias("replayed"),
        )
        .where("stored IS DISTINCT FROM replayed")
        .select("invoice_month", "group_name", expr(status), "stored", "replayed")
        .withColumn(
            "difference", round_to_cents("coalesce(replayed, 0) - coalesce(stored, 0)")
        )
    )
