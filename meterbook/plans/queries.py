"""Billing jobs that read a folder of tables, write under ``out_dir`` and return a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.billing.credits import CREDIT_USE_COLUMNS, summarize_credit_by_account
from meterbook.billing.ledgers import Ledgers, get_debit_entries
from meterbook.plans import stages
from meterbook.plans.backfill import Backfill
from meterbook.plans.billing import (
    BILLED_COLUMNS,
    build_billed_table,
    load_or_compute_lines,
)
from meterbook.plans.close import MonthClose
from meterbook.plans.rulebook import Rulebook
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.sources.tables import Tables
from meterbook.storage.monthly import replace_months
from meterbook.storage.scratch import output_folder, scratch_scope

# Default months to close in a simulated run.
SIMULATED_MONTHS = ("2026-01", "2026-02")


def bill_usage_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Bill all loaded usage against the stored ledgers, overwriting its ``billed`` partitions."""
    rules = Rulebook.open(spark, data_dir, policy)
    billed_location = output_folder(spark, out_dir) / "billed"
    with scratch_scope():
        billed = build_billed_table(rules.tables.usage_lines, rules)
        return replace_months(billed, billed_location, rules.months).select(
            *BILLED_COLUMNS
        )


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rebill all loaded usage from empty ledgers, and write the lines and the rebuilt ledgers."""
    out = output_folder(spark, out_dir)
    with scratch_scope():
        return Backfill(Rulebook.open(spark, data_dir, policy)).write(out)


def account_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert new accounts and credit usage for ``month``, by default the latest loaded."""
    ledgers = Ledgers(output_folder(spark, out_dir) / "ledgers")
    rules = Rulebook(ledgers.applied_to(Tables(spark, data_dir)), policy).ending_with(
        month
    )
    credit_use = summarize_credit_by_account(
        load_or_compute_lines(rules, stages.CREDITED, *CREDIT_USE_COLUMNS)
    )
    ledgers.update_accounts(
        rules.tables.account_ledger, credit_use, rules.months.latest
    )
    return ledgers.accounts.read().orderBy("entry_no").drop("entry_no")


def debit_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert prepaid spending for ``month``, by default the latest loaded."""
    ledgers = Ledgers(output_folder(spark, out_dir) / "ledgers")
    rules = Rulebook(ledgers.applied_to(Tables(spark, data_dir)), policy).ending_with(
        month
    )
    billed = load_or_compute_lines(
        rules, stages.BILLED, "invoice_month", "group_name", "prepaid_used"
    )
    ledgers.update_debits(
        get_debit_entries(rules.tables.prepay_entries), billed, rules.months.latest
    )
    return ledgers.debits.read()


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str | None = SIMULATED_MONTHS[0],
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Close ``month``, or last month if it is None, and return its billed lines."""
    close = MonthClose(
        Tables(spark, data_dir), output_folder(spark, out_dir), month, policy
    )
    columns = [name for name in BILLED_COLUMNS if name != "line_id"]
    with scratch_scope():
        return close.run(strict).select("file_path", "line_no", *columns)


def close_resume_ledgers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: tuple[str, ...] = SIMULATED_MONTHS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Simulate failure recovery: close ``months`` in order, interrupt the last, and rerun it.

    The interruption occurs at the worst point, between the two ledger writes. Returns both final
    ledgers, which must match those of an uninterrupted run.
    """
    tables = Tables(spark, data_dir)
    out = output_folder(spark, out_dir)
    *earlier_months, final_month = months
    for month in earlier_months:
        with scratch_scope():
            MonthClose(tables, out, month, policy).run()

    with scratch_scope():
        interrupted_close = MonthClose(tables, out, final_month, policy)
        interrupted_close.bill()
        interrupted_close.write_account_ledger()

    with scratch_scope():
        MonthClose(tables, out, final_month, policy).run()
    return Ledgers(out / "ledgers").entries()
