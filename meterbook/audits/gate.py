"""Quality gate checks that block a strict close, each returning a DataFrame of violations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.billing import prepay
from meterbook.billing.credits import get_ledger_entries
from meterbook.billing.exclusions import PROJECT_IS_CHARGED
from meterbook.errors import FindingsError
from meterbook.functions.money import total
from meterbook.functions.months import Months, months_since
from meterbook.operators.joins import absent_from
from meterbook.plans.rulebook import Rulebook
from meterbook.sources.delimited import CSV_FORMAT
from meterbook.storage.locations import time_stamp
from meterbook.storage.scratch import persistent_folder, materialize

# The gate summary has one count column per finding type, named with the type's plural.
FINDING_TYPES = (
    "uncovered_project",
    "negative_age",
    "overdrawn_group",
    "unknown_group",
)
# Maximum number of violations shown in an error message, which also points to the full report.
MAX_VIOLATIONS_IN_ERROR = 100


def find_unregistered_projects(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return chargeable projects with no registry entry matching their name and cluster."""
    return (
        lines.where(PROJECT_IS_CHARGED)
        .groupBy("invoice_month", "project", "cluster_name")
        .agg(expr("count(*) AS line_count"), total("cost").alias("cost"))
        .transform(absent_from, registry, "project", "cluster_name")
        .select("invoice_month", "project", "cluster_name", "line_count", "cost")
    )


def find_age_violations(lines: DataFrame, account_ledger: DataFrame) -> DataFrame:
    """Return accounts with usage that predates their first month in the ledger."""
    return (
        lines.where("account IS NOT NULL")
        .groupBy("invoice_month", "account")
        .agg(expr("count(*) AS line_count"))
        .join(get_ledger_entries(account_ledger), "account")
        .where("invoice_month < first_month")
        .withColumn("age", months_since("first_month", "invoice_month"))
        .select("invoice_month", "account", "first_month", "age", "line_count")
    )


def find_unknown_groups(
    contacts: DataFrame, projects: DataFrame, entries: DataFrame, months: Months
) -> DataFrame:
    """Count credits, past debits and active memberships per month for groups with no contact."""
    orphan_entries = absent_from(
        prepay.normalize_entry_months(entries), contacts, "group_name"
    )
    orphan_memberships = absent_from(
        prepay.normalize_membership_months(projects), contacts, "group_name"
    )
    active_months = months.each("month BETWEEN start_month AND end_month")
    return (
        orphan_entries.select(
            "group_name", "kind", months.each(f"month >= {prepay.EFFECTIVE_FROM_EXPR}")
        )
        .unionByName(
            orphan_memberships.select(
                "group_name", expr("'membership' AS kind"), active_months
            )
        )
        .groupBy("invoice_month", "group_name")
        .agg(
            expr("count_if(kind = 'credit') AS credit_rows"),
            expr("count_if(kind = 'debit') AS debit_rows"),
            expr("count_if(kind = 'membership') AS membership_rows"),
        )
    )


def to_findings(
    violations: DataFrame, finding_type: str, subject_col: str
) -> DataFrame:
    """Convert violations to the common findings schema, with other columns as JSON ``detail``."""
    detail_cols = ", ".join(violations.drop("invoice_month", subject_col).columns)
    return violations.selectExpr(
        "invoice_month",
        f"'{finding_type}' AS finding",
        f"{subject_col} AS subject",
        f"to_json(struct({detail_cols})) AS detail",
    )


def gate_findings(lines: DataFrame, rules: Rulebook) -> DataFrame:
    """Return findings of all four types, given materialized lines with project rules applied."""
    tables, months = rules.tables, rules.months
    contacts = tables.prepay_contacts
    entries = tables.prepay_entries
    overdrawn_groups = prepay.compute_balances_from_movements(
        rules.movements, months
    ).where("overdrawn")
    unknown_groups = find_unknown_groups(
        contacts, tables.prepay_projects, entries, months
    )
    return reduce(
        DataFrame.unionByName,
        [
            to_findings(
                find_unregistered_projects(lines, rules.registry),
                "uncovered_project",
                "project",
            ),
            to_findings(
                find_age_violations(lines, tables.account_ledger),
                "negative_age",
                "account",
            ),
            to_findings(
                overdrawn_groups.drop("overdrawn"), "overdrawn_group", "group_name"
            ),
            to_findings(unknown_groups, "unknown_group", "group_name"),
        ],
    )


def summarize_findings(findings: DataFrame, months: Months) -> DataFrame:
    """Count findings by type for each month, setting ``may_close`` for months with none."""
    counts = [
        expr(f"count_if(finding = '{kind}') AS {kind}s") for kind in FINDING_TYPES
    ]
    return (
        findings.unionByName(
            months.table(findings.sparkSession), allowMissingColumns=True
        )
        .groupBy("invoice_month")
        .agg(*counts, expr("count(finding) = 0 AS may_close"))
    )


def require_no_violations(
    violations: DataFrame, message: str, *key_cols: str, out_dir: str | None = None
) -> None:
    """If there are violations, write them all to a sorted CSV report and raise ``FindingsError``.

    The report goes to ``<out_dir>/offenders``, or by default to its own persistent directory.
    """
    distinct_keys = materialize(violations.select(*key_cols).distinct())
    if count := distinct_keys.count():
        report_dir = (
            persistent_folder(distinct_keys.sparkSession, out_dir)
            / "offenders"
            / time_stamp()
        )
        distinct_keys.orderBy(*key_cols).write.options(**CSV_FORMAT).csv(
            report_dir.path
        )
        preview = ", ".join(
            str(tuple(row))
            for row in distinct_keys.orderBy(*key_cols).take(MAX_VIOLATIONS_IN_ERROR)
        )
        suffix = ", ..." * (count > MAX_VIOLATIONS_IN_ERROR)
        raise FindingsError(
            f"{message}: {preview}{suffix}; all {count} are listed in {report_dir}"
        )
