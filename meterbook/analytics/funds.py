"""Funding, balance and usage analyses for prepaid funds and new-account credit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from meterbook.billing.credits import get_ledger_entries
from meterbook.billing.directory import Directory
from meterbook.billing.prepay import normalize_entry_months
from meterbook.functions.money import round_to_cents, total, sum_columns
from meterbook.functions.months import months_since

RUNWAY_WINDOW_MONTHS = 3
TOP_UP_THRESHOLD_MONTHS = 2


def compute_balance_rollforward(group_history: DataFrame) -> DataFrame:
    """Compute each group's monthly balance rollforward from a backfill's ``group_history``."""
    keys = ["invoice_month", "group_name"]
    window = "OVER (PARTITION BY group_name ORDER BY invoice_month)"
    movements = group_history.select(
        *keys,
        round_to_cents(f"credits - lag(credits, 1, 0) {window}").alias("paid_in"),
        round_to_cents("greatest(used, 0)").alias("debit"),
        round_to_cents(f"credits - sum(greatest(used, 0)) {window}").alias("closing"),
        round_to_cents("demand - used").alias("uncovered"),
    )
    opening_balance = round_to_cents("closing + debit - paid_in").alias("opening")
    return movements.select(
        *keys, opening_balance, "paid_in", "debit", "closing", "uncovered"
    )


def compute_credit_aging(prepay_entries: DataFrame) -> DataFrame:
    """Match each group's monthly debits to its monthly credits in FIFO order.

    Running totals turn the credits and the debits into two sequences of intervals. Splitting at
    every interval boundary yields segments that each belong to at most one credit and one debit.
    """
    window = "OVER (PARTITION BY group_name ORDER BY entry_month)"
    running_total = f"""IF(kind = 'credit',
        sum(IF(kind = 'credit', net, 0)) {window}, sum(IF(kind = 'debit', net, 0)) {window})"""
    desc_window = "OVER (PARTITION BY group_name ORDER BY reach DESC)"
    return (
        normalize_entry_months(prepay_entries.where("group_name IS NOT NULL"))
        .groupBy("group_name", "kind", "entry_month")
        .agg(total("amount").alias("net"))
        .where("net > 0")
        .selectExpr("*", f"{running_total} AS reach")
        .select(
            "group_name",
            expr(
                f"min(IF(kind = 'credit', entry_month, NULL)) {desc_window} AS credit_month"
            ),
            expr(
                f"min(IF(kind = 'debit', entry_month, NULL)) {desc_window} AS debit_month"
            ),
            round_to_cents(f"reach - lead(reach, 1, 0) {desc_window}").alias("amount"),
        )
        .where("amount > 0")
        .withColumn("age_months", months_since("credit_month", "debit_month"))
    )


def compute_runway(
    lines: DataFrame, funded_groups: DataFrame, month: str | None
) -> DataFrame:
    """Compute how many whole months each group's balance lasts after ``month`` at recent demand.

    ``lines`` holds billed lines for the ``RUNWAY_WINDOW_MONTHS`` calendar months through ``month``.
    """
    is_latest = col("invoice_month") == lit(month)
    budgets = funded_groups.select(
        "group_name", col("budgets")[month].alias("movement")
    )
    spending = lines.where("group_name IS NOT NULL").select(
        "group_name",
        when(is_latest, expr("-prepaid_used")).alias("movement"),
        expr("account_balance + coalesce(prepaid_used, 0) AS demand"),
    )
    months_left = f"({RUNWAY_WINDOW_MONTHS} * closing_balance) div recent_demand"
    return (
        budgets.unionByName(spending, allowMissingColumns=True)
        .groupBy("group_name")
        .agg(
            total("movement").alias("closing_balance"),
            total("demand").alias("recent_demand"),
        )
        .selectExpr("*", f"IF(recent_demand > 0, {months_left}, NULL) AS months_left")
        .selectExpr(
            "*", f"(months_left < {TOP_UP_THRESHOLD_MONTHS}) IS TRUE AS needs_top_up"
        )
    )


def compute_credit_uptake(account_ledger: DataFrame, directory: Directory) -> DataFrame:
    """Aggregate granted, used and unspent new-account credit by first month and institution."""
    entries = get_ledger_entries(account_ledger).where("first_month IS NOT NULL")
    remaining_credit = (
        "nvl(initial_credit, 0) - nvl(first_used, 0) - nvl(second_used, 0)"
    )
    return (
        directory.match(entries, "account", into="institution")
        .selectExpr("*", f"greatest({remaining_credit}, 0) AS unspent")
        .groupBy(expr("first_month AS cohort"), "institution")
        .agg(
            expr("count(*) AS accounts"),
            expr("count_if(initial_credit > 0) AS granted_accounts"),
            expr("count_if(initial_credit > 0 AND unspent = 0) AS exhausted_accounts"),
            total("initial_credit").alias("granted"),
            *sum_columns("first_used", "second_used", "unspent"),
        )
    )
