"""Audit queries over a directory of tables. With ``strict``, an audit raises on any violation."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterbook.audits import gate, identities, inputs, ledgers, usage
from meterbook.billing import prepay
from meterbook.billing.aliases import explode_aliases
from meterbook.billing.credits import CREDIT_USE_COLUMNS, summarize_credit_by_account
from meterbook.billing.ledgers import get_debit_entries
from meterbook.billing.rates import get_list_prices
from meterbook.operators.joins import lookup_join
from meterbook.plans import stages
from meterbook.plans.backfill import Backfill
from meterbook.plans.billing import load_or_compute_lines, look_up
from meterbook.plans.rulebook import Rulebook
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.sources.registry import find_invalid_records
from meterbook.sources.tables import Tables
from meterbook.storage.locations import time_stamp
from meterbook.storage.monthly import replace_months
from meterbook.storage.scratch import materialize, output_folder

_PROJECT_COLUMNS = (
    "invoice_month",
    "project",
    "cluster_name",
    "cost",
    *stages.PROJECT_RULES.makes,
)


def directory_validation(
    spark: SparkSession, data_dir: str, strict: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Validate the institution directory and return all violations."""
    violations = inputs.find_directory_violations(Tables(spark, data_dir).institutions)
    if strict:
        error_message = "the directory is invalid"
        gate.require_no_violations(
            violations, error_message, *violations.columns, out_dir=out_dir
        )
    return violations


def side_input_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write invalid ledger and prepay rows to Parquet and return counts by violation type."""
    invalid_rows = inputs.side_input_offenders(Tables(spark, data_dir))
    report_dir = output_folder(spark, out_dir) / "side_input_offenders" / time_stamp()
    invalid_rows.write.parquet(report_dir.path)
    return inputs.summarize_side_input_violations(
        spark.read.schema(invalid_rows.schema).parquet(report_dir.path)
    )


def registry_uncovered(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Return chargeable projects that are missing from the allocation registry."""
    rules = Rulebook.open(spark, data_dir, policy)
    lines = load_or_compute_lines(
        rules, [stages.REGISTRATION, stages.PROJECT_RULES], *_PROJECT_COLUMNS
    )
    unregistered = gate.find_unregistered_projects(lines, rules.registry)
    if strict:
        error_message = "projects not in the registry"
        gate.require_no_violations(
            unregistered, error_message, "project", "cluster_name", out_dir=out_dir
        )
    return unregistered


def registry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid registry records that billing skips, a common cause of unregistered projects."""
    return find_invalid_records(Tables(spark, data_dir).registry_records)


def ledger_age_violations(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    policy: Policy = DEFAULT_POLICY,
    out_dir: str | None = None,
) -> DataFrame:
    """Return accounts with usage that predates their ``first_month`` in the ledger."""
    rules = Rulebook.open(spark, data_dir, policy)
    lines = load_or_compute_lines(rules, stages.IDENTIFIED, "invoice_month", "account")
    violations = gate.find_age_violations(lines, rules.tables.account_ledger)
    if strict:
        key_columns = ["account", "invoice_month", "first_month"]
        error_message = "accounts billed before their first month"
        gate.require_no_violations(
            violations, error_message, *key_columns, out_dir=out_dir
        )
    return violations


def prepay_unknown_groups(
    spark: SparkSession, data_dir: str, strict: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Find credits, past debits and active memberships that reference a group with no contact."""
    rules = Rulebook.open(spark, data_dir)
    tables = rules.tables
    unknown_groups = gate.find_unknown_groups(
        tables.prepay_contacts,
        tables.prepay_projects,
        tables.prepay_entries,
        rules.months,
    )
    if strict:
        gate.require_no_violations(
            unknown_groups,
            "prepay groups without a contact",
            "group_name",
            out_dir=out_dir,
        )
    return unknown_groups


def close_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the findings that block a strict close and report which loaded months can close."""
    rules = Rulebook.open(spark, data_dir, policy)
    required_stages = [*stages.IDENTIFIED, stages.PROJECT_RULES]
    lines = materialize(
        load_or_compute_lines(rules, required_stages, *_PROJECT_COLUMNS, "account")
    )
    findings_dir = output_folder(spark, out_dir) / "gate_findings"
    findings = replace_months(
        gate.gate_findings(lines, rules), findings_dir, rules.months
    )
    if strict:
        key_columns = ["invoice_month", "finding", "subject"]
        gate.require_no_violations(
            findings, "months may not close", *key_columns, out_dir=out_dir
        )
    return gate.summarize_findings(findings, rules.months)


def account_gaps(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find usage missing an account or institution, including billable cost that is not invoiced."""
    rules = Rulebook.open(spark, data_dir, policy)
    columns = [
        "invoice_month",
        "project",
        "account",
        "institution",
        "is_billable",
        "cost",
    ]
    return usage.find_ownership_gaps(
        load_or_compute_lines(rules, stages.FLAGGED, *columns)
    )


def ledger_overwrite_audit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Where billing a month again would change the recorded second-month use of credit."""
    rules = Rulebook.open(spark, data_dir, policy)
    # Credits are applied per month and account, so it is safe to filter to second-month lines first.
    second_month_filter = stages.only(expr("age = 1"), "age")
    required_stages = [
        *stages.FLAGGED,
        stages.ENTITLEMENTS,
        second_month_filter,
        stages.CREDITS,
    ]
    credit_usage = summarize_credit_by_account(
        load_or_compute_lines(rules, required_stages, *CREDIT_USE_COLUMNS)
    )
    return ledgers.find_second_month_overwrites(
        credit_usage, rules.tables.account_ledger
    )


def debit_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return differences between the stored debits and those from a full backfill."""
    rules = Rulebook.open(spark, data_dir, policy)
    stored_debits = get_debit_entries(rules.tables.prepay_entries)
    return ledgers.diff_debit_ledgers(
        stored_debits, Backfill(rules).debit_ledger, rules.months
    )


def account_ledger_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return differences between the stored account ledger and the one from a full backfill."""
    rules = Rulebook.open(spark, data_dir, policy)
    rebuilt_ledger = Backfill(rules).account_ledger
    return ledgers.diff_account_ledgers(
        rules.tables.account_ledger, rebuilt_ledger, rules.months
    )


def prepaid_on_unbilled_lines(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    billed_dir: str | None = None,
) -> DataFrame:
    """Return prepaid funds spent on non-billable usage, by month and group."""
    rules = Rulebook.open(spark, data_dir, policy, billed_dir)
    columns = [
        "invoice_month",
        "group_name",
        "is_billable",
        "prepaid_used",
        "account_balance",
    ]
    required_stages = stages.billing_stages_for(
        expr("group_name IS NOT NULL"), "group_name"
    )
    return usage.find_misspent_prepayments(
        load_or_compute_lines(rules, required_stages, *columns)
    )


def membership_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base projects that belong to two prepay groups in overlapping months."""
    return inputs.find_overlapping_memberships(Tables(spark, data_dir).prepay_projects)


def unused_billing_rules(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return exclusions and memberships that match no usage and may be misspelled or stale."""
    rules = Rulebook.open(spark, data_dir, policy)
    allocations = rules.tables.usage_lines.select(*stages.ALLOCATION_COLUMNS).distinct()
    return inputs.find_unused_rules(
        look_up(allocations, rules, stages.IDENTIFIED), rules.tables
    )


def duplicate_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate usage lines and the excess cost they add."""
    return usage.find_duplicate_lines(Tables(spark, data_dir).usage_lines)


def pricing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose rate is not the list price, or whose cost is not hours times rate."""
    rules = Rulebook.open(spark, data_dir)
    prices = get_list_prices(rules.tables.billing_rates, rules.months)
    return usage.find_mispriced_lines(rules.tables.usage_lines, prices)


def audit_sample_by_value(
    spark: SparkSession,
    data_dir: str,
    start: Decimal = Decimal("2500.00"),
    interval: Decimal = Decimal("5000.00"),
) -> DataFrame:
    """Draw a deterministic monetary unit sample per month, with one hit per ``interval`` of cost."""
    rules = Rulebook.open(spark, data_dir)
    lines = rules.tables.usage_lines
    return usage.draw_monetary_unit_sample(
        lines, start, interval, rules.months.most_lines
    )


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown accounts that are likely misspellings of known accounts."""
    tables = Tables(spark, data_dir)
    aliases = explode_aliases(tables.account_aliases)
    return identities.find_likely_typos(
        tables.usage_lines, aliases, tables.account_ledger
    )


def account_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names linked by the alias file, flagging clusters still billed as separate accounts."""
    rules = Rulebook.open(spark, data_dir)
    return identities.build_identity_clusters(
        rules.tables.account_aliases, rules.aliases
    )


def rebill_scope(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return accounts that share prepaid funds and must therefore be rebilled together."""
    rules = Rulebook.open(spark, data_dir, policy)
    groups = prepay.groups(rules.tables.prepay_contacts).select(
        "position", "group_name"
    )
    payers = prepay.payers(rules.tables.prepay_projects, groups, rules.months)
    allocations = rules.tables.usage_lines.groupBy(*stages.ALLOCATION_COLUMNS).agg(
        expr("collect_set(invoice_month) AS used_in")
    )
    allocation_months = (
        look_up(allocations, rules, stages.IDENTIFIED)
        .transform(lookup_join, payers, ["base_project"])
        .selectExpr("*", "explode(used_in) AS invoice_month")
    )
    return identities.compute_rebill_scopes(prepay.with_payer(allocation_months))
