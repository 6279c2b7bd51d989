"""Revenue breakdowns, adjustments and what-if analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from meterbook.billing.discounts import (
    ALL_DISCOUNTS,
    IS_DISCOUNT_ELIGIBLE,
    apply_discounts,
)
from meterbook.billing.exclusions import IS_CHARGED
from meterbook.functions.money import round_to_cents, compute_cost, total, sum_columns
from meterbook.functions.months import is_late
from meterbook.storage.scratch import materialize


def compute_revenue_waterfall(billed: DataFrame) -> DataFrame:
    """Split gross cost into six additive components, by institution, by month and overall."""
    amounts = {
        "gross_cost": total("cost"),
        "nonbillable_cost": total("cost", where="NOT is_billable"),
        "unassigned_cost": total("cost", where="is_billable AND account IS NULL"),
        "credit": total("credit", where=IS_CHARGED),
        "subsidy": total("subsidy", where=IS_CHARGED),
        "prepaid_used": total("prepaid_used", where=IS_CHARGED),
        "account_due": total("account_balance", where=IS_CHARGED),
    }
    grain = "CASE grouping_id() WHEN 0 THEN 'institution' WHEN 1 THEN 'month' ELSE 'all' END"
    return (
        billed.groupBy("invoice_month", "institution")
        .agg(*(amount.alias(name) for name, amount in amounts.items()))
        .rollup("invoice_month", "institution")
        .agg(expr(f"{grain} AS grain"), *sum_columns(*amounts))
        .select("grain", "invoice_month", "institution", *amounts)
    )


def compute_forgone_revenue(flagged_lines: DataFrame) -> DataFrame:
    """Aggregate unbilled cost by month, institution and first matching exclusion reason."""
    reason = """CASE
        WHEN excluded_account THEN 'account'
        WHEN excluded_project AND NOT overridden THEN 'project'
        WHEN excluded_cluster AND NOT overridden THEN 'cluster'
        ELSE 'course' END AS reason"""
    return (
        flagged_lines.where("NOT is_billable")
        .groupBy("invoice_month", "institution", expr(reason))
        .agg(
            expr("count(*) AS line_count"),
            expr("count(DISTINCT account) AS account_count"),
            total("cost").alias("cost"),
        )
    )


def compute_late_adjustments(
    undiscounted: DataFrame, max_lines: int | None = None
) -> DataFrame:
    """Compute each account's adjustment for lines that arrived after their month closed.

    ``undiscounted`` holds lines with budgets attached but not yet applied. They are enriched once
    and billed under two scenarios, with and without late-arriving lines. On-time lines ineligible
    for discounts are identical in both, so they are processed once with a null ``with_late``.
    """
    scenarios = f"""CASE
        WHEN is_late THEN array(true)
        WHEN {IS_DISCOUNT_ELIGIBLE} THEN array(true, false)
        ELSE array(boolean(NULL)) END"""
    period_keys = ["invoice_month", "with_late"]
    return (
        undiscounted.where(f"{IS_CHARGED} OR is_waived OR group_name IS NOT NULL")
        .withColumn("is_late", is_late())
        .drop("delivered_at")
        .selectExpr("*", f"explode({scenarios}) AS with_late")
        .transform(apply_discounts, ALL_DISCOUNTS, max_lines, period_keys)
        .where(IS_CHARGED)
        .groupBy("invoice_month", "account")
        .agg(
            expr("count_if(is_late) AS late_lines"),
            total("account_balance", where="with_late IS NOT TRUE").alias("closed_due"),
            total("account_balance", where="with_late IS NOT FALSE").alias(
                "rebilled_due"
            ),
        )
        .withColumn("adjustment", round_to_cents("rebilled_due - closed_due"))
        .where("adjustment <> 0")
    )


def reprice_usage(usage: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Compare each account's billed cost with its cost at each SU type's ``list_rate``."""
    new_cost = when(expr("cost IS NOT NULL"), compute_cost("su_hours", "list_rate"))
    return (
        usage.join(new_prices.select("su_type", "list_rate"), "su_type", "left")
        .withColumn("new_cost", new_cost)
        .groupBy("account")
        .agg(
            expr("count(new_cost) AS repriced_lines"),
            total("cost").alias("actual_cost"),
            total("coalesce(new_cost, cost)").alias("repriced_cost"),
        )
        .withColumn("difference", round_to_cents("repriced_cost - actual_cost"))
    )


def get_top_accounts(billed: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` accounts by balance per institution and month, with their share."""
    keys = ["invoice_month", "institution"]
    charged = billed.where(IS_CHARGED)
    balances = materialize(
        charged.groupBy(*keys, "account").agg(*sum_columns("balance"))
    )
    # Rank is the only function over this window, so each task shuffles only its local top N.
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY balance DESC, account)"
    top_accounts = balances.selectExpr("*", f"{rank} AS place").where(
        col("place") <= top_n
    )
    institution_totals = balances.groupBy(*keys).agg(
        total("balance").alias("institution_balance")
    )
    share = "IF(institution_balance > 0, double(balance) / double(institution_balance), NULL)"
    return top_accounts.join(institution_totals, keys).selectExpr(
        *keys, "place", "account", "balance", "institution_balance", f"{share} AS share"
    )
