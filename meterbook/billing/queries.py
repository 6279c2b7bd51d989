"""Queries that run each billing rule alone on a directory of tables, to explain a bill by step."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meterbook.billing import credits, discounts, exclusions, prepay
from meterbook.billing.rates import resolve_monthly_rates
from meterbook.functions.money import round_to_cents
from meterbook.functions.names import base_project
from meterbook.operators.budgets import Budget, spend_budgets
from meterbook.operators.joins import salted_join
from meterbook.plans import stages
from meterbook.plans.billing import load_or_compute_lines
from meterbook.plans.rulebook import Rulebook
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.storage.monthly import replace_months
from meterbook.storage.scratch import output_folder


def alias_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account alias to the canonical name it is billed under."""
    return Rulebook.open(spark, data_dir).aliases


def institution_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each account in the usage data to an institution by email domain."""
    rules = Rulebook.open(spark, data_dir)
    accounts = (
        rules.tables.usage_lines.where("account IS NOT NULL").groupBy("account").count()
    )
    matched = rules.directory.match(accounts, "account", into="institution")
    return matched.selectExpr("account", "institution", "domain", "count AS line_count")


def enrich_usage(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Resolve each line's current cluster, registered project, canonical account and institution."""
    return load_or_compute_lines(
        Rulebook.open(spark, data_dir, policy),
        stages.ENRICHED,
        "line_id",
        "invoice_month",
        "cluster_name",
        "project_id",
        "project",
        "base_project",
        "account",
        "institution",
        "institution_code",
        "is_course",
    )


def exclusion_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each month's active project exclusions and write the temporary ones to ``out_dir``."""
    rules = Rulebook.open(spark, data_dir)
    calendar = exclusions.build_exclusion_calendar(
        rules.tables.project_exclusions, rules.months
    )
    output_path = output_folder(spark, out_dir) / "timed_exclusions"
    replace_months(
        exclusions.filter_temporary_exclusions(calendar), output_path, rules.months
    )
    return calendar


def billable_flags(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the billable and exclusion flags for each line."""
    return load_or_compute_lines(
        Rulebook.open(spark, data_dir, policy),
        stages.FLAGGED,
        "line_id",
        "excluded_account",
        "excluded_project",
        "excluded_cluster",
        "overridden",
        "excluded_course",
        "is_billable",
        "missing_account",
    )


def rates_as_of(
    spark: SparkSession,
    data_dir: str,
    overrides: Mapping[str, Decimal | bool | None] | None = None,
) -> DataFrame:
    """Return the effective value of every rate and setting in each billing month."""
    rules = Rulebook.open(spark, data_dir)
    return resolve_monthly_rates(rules.tables.billing_rates, rules.months, overrides)


def hardware_surcharge(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the surcharge owed to the hardware lender for each line."""
    rules = Rulebook.open(spark, data_dir, policy)
    return load_or_compute_lines(
        rules, [stages.SURCHARGE], "line_id", "su_charge", "charge"
    )


def ordered_budget_allocation(
    spark: SparkSession, data_dir: str, budget: Decimal = Decimal("1000.00")
) -> DataFrame:
    """Allocate a flat monthly ``budget`` to each account's lines to simulate a proposed credit."""
    rules = Rulebook.open(spark, data_dir)
    lines = rules.tables.usage_lines.select(
        "line_id", "invoice_month", "account", "cost"
    )
    flat_budget = Budget(
        "applied", "account", "account IS NOT NULL", f"{budget:f}", left="unused"
    )
    return spend_budgets(
        lines, [flat_budget], due="cost", most_lines=rules.months.most_lines
    ).select(
        "line_id",
        "applied",
        round_to_cents("coalesce(cost, 0) - coalesce(applied, 0)").alias("balance"),
        round_to_cents(f"{budget:f} - unused").alias("budget_used"),
    )


def _get_reported_usage_lines(rules: Rulebook, *columns: str) -> DataFrame:
    """Return usage as reported by the services, with every line marked billable."""
    return rules.tables.usage_lines.selectExpr(
        "line_id", "invoice_month", "cost", *columns, "true AS is_billable"
    )


def waived_type_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully credit the reported usage of each account's waived SU types."""
    rules = Rulebook.open(spark, data_dir)
    waivers = credits.get_waived_types(rules.tables.account_exclusions)
    return (
        _get_reported_usage_lines(rules, "account", "su_type")
        .transform(salted_join, waivers, ["account"], rules.months.line_count)
        .transform(credits.mark_waived)
        .transform(
            discounts.apply_discounts, [discounts.WAIVED_TYPES], rules.months.most_lines
        )
        .select("line_id", "credit", "credit_code", "balance")
    )


def _with_credit_terms(lines: DataFrame, rules: Rulebook) -> DataFrame:
    standings = credits.compute_credit_standings(
        credits.get_ledger_entries(rules.tables.account_ledger)
    )
    return (
        salted_join(lines, standings, ["account"], rules.months.line_count)
        .transform(rules.directory.with_terms)
        .transform(credits.mark_credit_eligible, rules.rates, rules.policy)
        .transform(credits.add_credit_budget, rules.rates)
    )


def new_account_budget(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each reported account's age, eligible lines and new-account credit budget by month."""
    rules = Rulebook.open(spark, data_dir, policy)
    lines = _get_reported_usage_lines(rules, "account", "institution", "su_type")
    return credits.summarize_credit_by_account(_with_credit_terms(lines, rules))


def new_account_credit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply the two-month new-account credit to reported usage."""
    rules = Rulebook.open(spark, data_dir, policy)
    lines = _with_credit_terms(
        _get_reported_usage_lines(rules, "account", "institution", "su_type"), rules
    )
    lines = lines.select(
        "line_id",
        "invoice_month",
        "account",
        "cost",
        "credit_eligible",
        "credit_budget",
    )
    discounted = discounts.apply_discounts(
        lines, [discounts.NEW_ACCOUNT], rules.months.most_lines
    )
    return discounted.select("line_id", "credit", "credit_code", "balance")


def institution_subsidy(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Apply the subsidizing institution's flat monthly subsidy to reported usage."""
    rules = Rulebook.open(spark, data_dir, policy)
    return (
        _get_reported_usage_lines(rules, "account", "institution")
        .transform(credits.add_subsidy_budget, rules.rates, policy)
        .transform(
            discounts.apply_discounts, [discounts.SUBSIDY], rules.months.most_lines
        )
        .select("line_id", "subsidy", "account_balance", "balance")
    )


def prepay_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prepay group's monthly opening balance and whether it is overdrawn."""
    rules = Rulebook.open(spark, data_dir)
    tables = rules.tables
    return prepay.compute_opening_balances(
        tables.prepay_contacts, tables.prepay_entries, rules.months
    )


def prepay_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepay group that pays for each base project in each month."""
    rules = Rulebook.open(spark, data_dir)
    return prepay.resolve_monthly_payers(
        rules.tables.prepay_projects, rules.groups, rules.months
    ).select(
        "invoice_month",
        "base_project",
        "group_name",
        "contact_email",
        "group_institution",
        "managed",
        "group_count",
    )


def prepay_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each group's prepaid balance to reported usage."""
    rules = Rulebook.open(spark, data_dir)
    return (
        _get_reported_usage_lines(rules, "project", "invoice_email")
        .withColumn("base_project", base_project())
        .transform(
            salted_join, rules.funded_payers, ["base_project"], rules.months.line_count
        )
        .transform(prepay.tag_lines_with_budget)
        .drop("project", "base_project")
        .transform(discounts.apply_to_months, [discounts.PREPAYMENT], rules.months)
        .select(
            "line_id",
            "invoice_email",
            "group_name",
            "group_institution",
            "managed",
            "prepaid_used",
            "group_balance",
            "balance",
        )
    )
