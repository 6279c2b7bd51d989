"""Account entitlements: waived SU types, the new-account credit and the institution subsidy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from meterbook.billing.exclusions import IS_CHARGED
from meterbook.billing.rates import (
    INSTITUTION_SUBSIDY,
    LIMIT_CREDIT_TO_PARTNERS,
    NEW_ACCOUNT_CREDIT,
    RateCard,
)
from meterbook.functions.money import round_to_cents
from meterbook.functions.months import normalize_month, months_since
from meterbook.functions.names import is_one_of
from meterbook.operators.joins import lookup_join
from meterbook.policy import Policy

# Columns that ``summarize_credit_by_account`` reads from credited lines.
CREDIT_USE_COLUMNS = (
    "invoice_month",
    "account",
    "age",
    "credit_eligible",
    "credit_budget",
    "new_credit",
)


def get_waived_types(account_exclusions: DataFrame) -> DataFrame:
    """Return each account's ``waived_types`` from its last entry with a non-null SU type list."""
    return (
        account_exclusions.where(
            "account IS NOT NULL AND non_billed_su_types IS NOT NULL"
        )
        .groupBy("account")
        .agg(expr("max_by(non_billed_su_types.name, entry_no) AS waived_types"))
    )


def get_ledger_entries(account_ledger: DataFrame) -> DataFrame:
    """Return each account's first entry, with ``first_month`` as ``YYYY-MM`` or null if invalid."""
    entry_expr = (
        "struct(entry_no, first_month, initial_credit, first_used, second_used)"
    )
    return (
        account_ledger.where("account IS NOT NULL")
        .groupBy("account")
        .agg(expr(f"min({entry_expr}) AS entry"))
        .selectExpr("account", "entry.*")
        .withColumn("first_month", normalize_month("first_month"))
    )


def compute_credit_standings(entries: DataFrame) -> DataFrame:
    """Compute each account's ``standing``: its first month and the credit remaining after it.

    Expects one entry per account.
    """
    unspent = round_to_cents(
        "greatest(coalesce(initial_credit, 0) - coalesce(first_used, 0), 0)"
    )
    standing = struct("first_month", unspent.alias("unspent"))
    return entries.select("account", standing.alias("standing"))


def join_entitlements(
    df: DataFrame, account_exclusions: DataFrame, account_ledger: DataFrame
) -> DataFrame:
    """Add ``waived_types`` and ``standing``, merging the lookups first so ``df`` is joined once."""
    standings = compute_credit_standings(get_ledger_entries(account_ledger))
    entitlements = get_waived_types(account_exclusions).join(
        standings, "account", "full"
    )
    return lookup_join(df, entitlements, ["account"])


def mark_waived(lines: DataFrame) -> DataFrame:
    """Replace ``waived_types`` with ``is_waived``. Waivers also apply to non-billable lines."""
    is_waived = expr("array_contains(waived_types, su_type) IS TRUE")
    return lines.withColumn("is_waived", is_waived).drop("waived_types")


def mark_credit_eligible(
    lines: DataFrame, rates: RateCard, policy: Policy
) -> DataFrame:
    """Add ``credit_eligible``, which flags lines that qualify for the new-account credit."""
    is_eligible_type = ~is_one_of("su_type", policy.uncredited_su_types)
    is_unrestricted = rates.amount(LIMIT_CREDIT_TO_PARTNERS) == 0
    is_partner = expr("(partner_since <= invoice_month) IS TRUE")
    is_charged = expr(IS_CHARGED)
    return lines.withColumn(
        "credit_eligible",
        is_charged & is_eligible_type & (is_unrestricted | is_partner),
    )


def add_credit_budget(lines: DataFrame, rates: RateCard) -> DataFrame:
    """Replace ``standing`` with the account's ``age`` in months and its ``credit_budget``.

    The credit is granted in an account's first month, and any remainder carries over to the second.
    Accounts missing from the ledger are treated as new. An invalid first month gives a null age.
    """
    age = when(expr("standing IS NULL"), 0).otherwise(
        months_since("standing.first_month", "invoice_month")
    )
    budget = when(expr("age = 0"), rates.amount(NEW_ACCOUNT_CREDIT)).otherwise(
        round_to_cents("IF(age = 1, standing.unspent, 0)")
    )
    return (
        lines.withColumn("age", age)
        .withColumn("credit_budget", budget)
        .drop("standing")
    )


def add_subsidy_budget(lines: DataFrame, rates: RateCard, policy: Policy) -> DataFrame:
    """Add ``subsidy_eligible`` and the month's ``subsidy_budget`` per account."""
    is_subsidised = col("institution").eqNullSafe(policy.subsidising_institution)
    return lines.withColumns(
        {
            "subsidy_eligible": expr(IS_CHARGED) & is_subsidised,
            "subsidy_budget": rates.amount(INSTITUTION_SUBSIDY),
        }
    )


def summarize_credit_by_account(lines: DataFrame) -> DataFrame:
    """Aggregate ``age``, ``eligible_lines`` and ``budget`` by month and account.

    Also includes ``used`` if credits have been applied. A new account with no eligible lines
    receives no credit, in this month or the next.
    """
    budget_expr = (
        "IF(max(age) = 0 AND NOT bool_or(credit_eligible), 0, max(credit_budget))"
    )
    aggregations = [
        expr("max(age) AS age"),
        expr("count_if(credit_eligible) AS eligible_lines"),
        round_to_cents(budget_expr).alias("budget"),
    ]
    if "new_credit" in lines.columns:
        aggregations.append(
            round_to_cents("coalesce(sum(new_credit), 0)").alias("used")
        )
    return (
        lines.where("account IS NOT NULL")
        .groupBy("invoice_month", "account")
        .agg(*aggregations)
    )
