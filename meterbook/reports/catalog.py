"""Row selection and export settings for the nine monthly reports."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterbook.billing.exclusions import IS_CHARGED
from meterbook.functions.money import total, sum_columns
from meterbook.operators.joins import listed_in
from meterbook.plans.rulebook import Rulebook
from meterbook.reports import statements
from meterbook.schemas import DISPLAY_NAMES, SOURCE_COLUMNS

USAGE_COLUMNS = ("invoice_month", *SOURCE_COLUMNS)
GROUP_COLUMNS = ("group_name", "group_institution", "group_balance")
CHARGE_COLUMNS = (
    *(name for name in USAGE_COLUMNS if name != "cost"),
    *GROUP_COLUMNS,
    "cost",
    "prepaid_used",
    "credit",
    "credit_code",
    "balance",
)


@dataclass(frozen=True)
class Report:
    """Definition of a monthly report.

    Attributes:
        name: Report name, also used as its output directory name.
        rows: Function that builds the report rows from the billed lines.
        columns: Columns to export, in order. The first holds the month.
        total: Monetary column summed to produce the control total.
        order: Sort keys for the rows within each month.
        headers: Overrides for the default column display names.
    """

    name: str
    rows: Callable[[DataFrame, Rulebook], DataFrame]
    columns: tuple[str, ...]
    total: str
    order: tuple[str, ...] = ("line_id",)
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def title(self) -> str:
        """The file name prefix that precedes the month."""
        return self.name.removeprefix("report_")

    def header(self, column: str) -> str:
        return self.headers.get(column) or DISPLAY_NAMES[column]


def _filter_loaned_hardware(billed: DataFrame, rules: Rulebook) -> DataFrame:
    return billed.where(col("su_type").isin(*rules.policy.loaned_su_types))


def _filter_test_cluster(billed: DataFrame, rules: Rulebook) -> DataFrame:
    return billed.where(col("cluster_name") == rules.policy.test_cluster)


def _aggregate_institution_projects(billed: DataFrame, rules: Rulebook) -> DataFrame:
    """Aggregate the subsidising institution's charged lines by month and base project.

    Columns that are not summed, including ``prepaid_used``, come from each group's first line.
    """
    first_line_columns = ", ".join(
        ["account", "cluster_name", *GROUP_COLUMNS, "prepaid_used"]
    )
    return (
        billed.where(IS_CHARGED)
        .where(col("institution") == rules.policy.subsidising_institution)
        .groupBy("invoice_month", "base_project")
        .agg(
            expr(f"min_by(struct({first_line_columns}), line_id) AS first_line"),
            expr("min(line_id) AS line_id"),
            *sum_columns("cost", "credit", "subsidy"),
            total("account_balance").alias("balance"),
        )
        .selectExpr("*", "first_line.*")
        .drop("first_line")
    )


def _build_statements(billed: DataFrame, rules: Rulebook) -> DataFrame:
    months = rules.months
    return statements.statement_rows(
        billed.where(IS_CHARGED), months.most_lines, months.line_count
    )


def managed_payments(rules: Rulebook) -> DataFrame:
    """Return prepay credits in the billed months for groups whose ``managed`` is exactly "Yes"."""
    managed_groups = rules.tables.prepay_contacts.where("managed = 'Yes'")
    return (
        rules.tables.prepay_entries.where("kind = 'credit'")
        .where(rules.months.contain("entry_month"))
        .transform(listed_in, managed_groups, "group_name")
        .selectExpr("entry_month AS invoice_month", "group_name", "amount AS credit")
    )


HARDWARE = Report(
    "report_hardware",
    _filter_loaned_hardware,
    columns=(
        "invoice_month",
        "project",
        "cluster_name",
        "institution",
        "su_hours",
        "su_type",
        "su_charge",
        "charge",
    ),
    total="charge",
    headers={"su_hours": "SU Hours"},
)
NONBILLABLE = Report(
    "report_nonbillable",
    lambda billed, _: billed.where("NOT is_billable"),
    USAGE_COLUMNS,
    total="cost",
)
BILLABLE = Report(
    "report_billable",
    lambda billed, _: billed.where(IS_CHARGED),
    CHARGE_COLUMNS,
    total="balance",
)
OPERATOR_TOTAL = Report(
    "report_operator_total",
    lambda billed, _: billed.where(f"{IS_CHARGED} AND (include_in_total OR managed)"),
    CHARGE_COLUMNS,
    total="balance",
)
INSTITUTION_PROJECTS = Report(
    "report_institution_projects",
    _aggregate_institution_projects,
    columns=(
        "invoice_month",
        "account",
        "cluster_name",
        "base_project",
        *GROUP_COLUMNS,
        "cost",
        "prepaid_used",
        "credit",
        "subsidy",
        "balance",
    ),
    total="balance",
)
STATEMENTS = Report(
    "account_statements",
    _build_statements,
    statements.PRINTED_CELLS,
    total="balance",
    order=statements.FILING_ORDER,
    headers={"label": DISPLAY_NAMES["invoice_month"]},
)
UNMANAGED_PREPAY = Report(
    "report_unmanaged_prepay",
    lambda billed, _: billed.where("NOT managed"),
    columns=tuple(name for name in CHARGE_COLUMNS if name != "cluster_name"),
    total="balance",
)
CREDIT_SNAPSHOT = Report(
    "prepay_credit_snapshot",
    lambda _, rules: managed_payments(rules),
    columns=("invoice_month", "group_name", "credit"),
    total="credit",
    order=("group_name", "credit"),
    headers={"invoice_month": "Month", "group_name": "Group Name"},
)
TEST_CLUSTER = Report(
    "report_test_cluster", _filter_test_cluster, USAGE_COLUMNS, total="cost"
)

REPORTS = (
    HARDWARE,
    NONBILLABLE,
    BILLABLE,
    OPERATOR_TOTAL,
    INSTITUTION_PROJECTS,
    STATEMENTS,
    UNMANAGED_PREPAY,
    CREDIT_SNAPSHOT,
    TEST_CLUSTER,
)
