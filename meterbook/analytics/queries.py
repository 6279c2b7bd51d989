"""Entry points for running the analyses on a directory of tables.

When ``billed_dir`` is given, queries read the billed table stored there instead of recomputing it.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meterbook.analytics import estimates, funds, revenue
from meterbook.billing.rates import get_list_prices
from meterbook.plans import stages
from meterbook.plans.backfill import Backfill
from meterbook.plans.billing import load_or_compute_lines
from meterbook.plans.rulebook import Rulebook
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.sources.tables import Tables
from meterbook.storage.monthly import replace_months
from meterbook.storage.scratch import output_folder

_OWNER_COLUMNS = ("invoice_month", "institution", "account", "is_billable")
_BILLED_AMOUNTS = (*stages.SURCHARGED, stages.DISCOUNTS)


def revenue_waterfall(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    billed_dir: str | None = None,
) -> DataFrame:
    """Return the waterfall from gross cost to amount due, by institution, by month and overall."""
    rules = Rulebook.open(spark, data_dir, policy, billed_dir)
    amounts = ["cost", "credit", "subsidy", "prepaid_used", "account_balance"]
    return revenue.compute_revenue_waterfall(
        load_or_compute_lines(rules, _BILLED_AMOUNTS, *_OWNER_COLUMNS, *amounts)
    )


def forgone_revenue(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    billed_dir: str | None = None,
) -> DataFrame:
    """Return unbilled cost by exclusion reason."""
    rules = Rulebook.open(spark, data_dir, policy, billed_dir)
    flags = ["excluded_account", *stages.PROJECT_RULES.makes]
    return revenue.compute_forgone_revenue(
        load_or_compute_lines(rules, stages.FLAGGED, *_OWNER_COLUMNS, *flags, "cost")
    )


def late_usage_adjustments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return billing adjustments for usage that arrived after its month closed."""
    rules = Rulebook.open(spark, data_dir, policy)
    columns = [*stages.DISCOUNTS.reads, "is_billable", "delivered_at"]
    undiscounted = load_or_compute_lines(rules, stages.READY_TO_SPEND, *columns)
    adjustments = revenue.compute_late_adjustments(
        undiscounted, rules.months.most_lines
    )
    return replace_months(
        adjustments, output_folder(spark, out_dir) / "adjustments", rules.months
    )


def rate_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each account's historical usage at the latest list prices."""
    rules = Rulebook.open(spark, data_dir)
    prices = get_list_prices(rules.tables.billing_rates, rules.months.ending_with())
    return revenue.reprice_usage(rules.tables.usage_lines, prices)


def top_accounts_by_institution(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 5,
    policy: Policy = DEFAULT_POLICY,
    billed_dir: str | None = None,
) -> DataFrame:
    """Return the ``top_n`` accounts by balance for each institution and month."""
    rules = Rulebook.open(spark, data_dir, policy, billed_dir)
    billed = load_or_compute_lines(rules, _BILLED_AMOUNTS, *_OWNER_COLUMNS, "balance")
    return revenue.get_top_accounts(billed, top_n)


def prepay_rollforward(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each prepay group's monthly payments, debits and balance from a backfill."""
    return funds.compute_balance_rollforward(
        Backfill(Rulebook.open(spark, data_dir, policy)).group_history
    )


def prepay_credit_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match prepaid spending to payments in FIFO order to show how long funds are held."""
    return funds.compute_credit_aging(Tables(spark, data_dir).prepay_entries)


def prepay_runway(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    billed_dir: str | None = None,
) -> DataFrame:
    """Return each prepay group's runway in months and whether it needs a top-up."""
    rules = Rulebook.open(spark, data_dir, policy, billed_dir)
    rules = rules.ending_with(count=funds.RUNWAY_WINDOW_MONTHS)
    columns = ["invoice_month", "group_name", "prepaid_used", "account_balance"]
    recent_lines = load_or_compute_lines(rules, stages.BILLED, *columns)
    return funds.compute_runway(recent_lines, rules.funded_groups, rules.months.latest)


def credit_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return granted, used and unspent new-account credit for each cohort."""
    rules = Rulebook.open(spark, data_dir)
    return funds.compute_credit_uptake(rules.tables.account_ledger, rules.directory)


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active account and project counts per service and month."""
    return estimates.estimate_active_counts(Tables(spark, data_dir).usage_lines)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of monthly account cost, for sizing credits and subsidies."""
    return estimates.estimate_spend_quantiles(Tables(spark, data_dir).usage_lines)


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return accounts with at least ``min_share`` of a month's lines, to flag long statements."""
    return estimates.find_heavy_hitter_accounts(
        Tables(spark, data_dir).usage_lines, min_share
    )
