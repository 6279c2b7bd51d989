"""Billing exclusion rules for accounts, projects, clusters and courses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr

from meterbook.functions.months import Months
from meterbook.functions.names import is_one_of
from meterbook.operators.joins import lookup_join
from meterbook.policy import Policy

# Whether a line's project and cluster are chargeable, regardless of its account.
PROJECT_IS_CHARGED = "(overridden OR NOT (excluded_project OR excluded_cluster))"
# Whether a flagged line is invoiced to an account.
IS_CHARGED = "(is_billable AND account IS NOT NULL)"


def _expand_exclusion_rules(project_exclusions: DataFrame, months: Months) -> DataFrame:
    """Return one row per entry and cluster, with the rule's effective months in ``holds``."""
    # An entry-level period overrides cluster-level periods. Months are compared as strings.
    period_expr = """CASE
        WHEN start_month <> '' THEN struct(start_month, end_month)
        WHEN cluster.start_month <> '' THEN struct(cluster.start_month, cluster.end_month) END"""
    months_in_period = months.array(
        "month BETWEEN period.start_month AND period.end_month"
    )
    return (
        project_exclusions.where("project IS NOT NULL")
        .selectExpr("*", "explode_outer(clusters) AS cluster")
        .selectExpr("*", f"{period_expr} AS period")
        .selectExpr(
            "lower(project) AS project",
            "cluster.name AS cluster_name",
            "period IS NOT NULL AS timed",
            "coalesce(is_billable, false) AS billable_override",
            f"IF(period IS NULL, {months.array()}, {months_in_period}) AS holds",
        )
    )


def build_exclusion_calendar(
    project_exclusions: DataFrame, months: Months
) -> DataFrame:
    """Return active exclusions by month, lowercase project and cluster (null means all clusters)."""
    return (
        _expand_exclusion_rules(project_exclusions, months)
        .selectExpr("*", "explode(holds) AS invoice_month")
        .groupBy("invoice_month", "project", "cluster_name")
        .agg(*(bool_or(flag).alias(flag) for flag in ("timed", "billable_override")))
    )


def filter_temporary_exclusions(calendar: DataFrame) -> DataFrame:
    """Return time-limited exclusions so that staff can review them before they expire."""
    return calendar.where("timed").drop("timed")


def join_project_rules(
    df: DataFrame, project_exclusions: DataFrame, months: Months
) -> DataFrame:
    """Add the excluded months and the billable-override months for each row's project."""

    def build_union_expr(months_expr: str) -> str:
        # The set stays small: the month count bounds the distinct periods, regardless of entry count.
        return f"array_distinct(flatten(collect_set({months_expr})))"

    rules = (
        _expand_exclusion_rules(project_exclusions, months)
        .groupBy(expr("project AS _lowered"), "cluster_name")
        .agg(
            expr(f"{build_union_expr('holds')} AS _excluded_here"),
            expr(
                f"{build_union_expr('IF(billable_override, holds, NULL)')} AS _overridden"
            ),
        )
    )
    all_cluster_rules = rules.where("cluster_name IS NULL").selectExpr(
        "_lowered", "_excluded_here AS _excluded_everywhere"
    )
    return (
        df.selectExpr("*", "lower(project) AS _lowered")
        .transform(lookup_join, all_cluster_rules, ["_lowered"])
        .transform(lookup_join, rules, ["_lowered", "cluster_name"], match_nulls=True)
        .drop("_lowered")
    )


def flag_projects(lines: DataFrame, policy: Policy) -> DataFrame:
    """Add the non-null flags ``excluded_project``, ``excluded_cluster`` and ``overridden``.

    An override requires an exact match on the line's cluster. An override defined for all clusters
    therefore bills lines with a null cluster and excludes the rest.
    """
    is_excluded = """array_contains(_excluded_here, invoice_month)
        OR array_contains(_excluded_everywhere, invoice_month)"""
    return lines.withColumns(
        {
            "excluded_project": expr(f"({is_excluded}) IS TRUE"),
            "excluded_cluster": is_one_of("cluster_name", policy.unbilled_clusters),
            "overridden": expr("array_contains(_overridden, invoice_month) IS TRUE"),
        }
    ).drop("_excluded_here", "_excluded_everywhere", "_overridden")


def join_account_exclusions(df: DataFrame, account_exclusions: DataFrame) -> DataFrame:
    """Flag accounts that are never billed: those with an entry whose SU type list is null."""
    excluded_accounts = (
        account_exclusions.where("non_billed_su_types IS NULL")
        .groupBy("account")
        .agg(expr("count(*) AS _entries"))
    )
    joined = lookup_join(df, excluded_accounts, ["account"])
    return joined.selectExpr(
        "* EXCEPT (_entries)", "_entries IS NOT NULL AS excluded_account"
    )


def flag_billable(lines: DataFrame) -> DataFrame:
    """Add ``excluded_course``, ``missing_account`` and the final ``is_billable`` flag.

    A line with no account can still be billable: its cost is owed but cannot be invoiced.
    """
    flagged_lines = lines.withColumns(
        {
            "excluded_course": expr("is_course AND courses_nonbillable IS TRUE"),
            "missing_account": expr("account IS NULL"),
        }
    )
    is_billable = f"NOT (excluded_account OR excluded_course) AND {PROJECT_IS_CHARGED}"
    return flagged_lines.withColumn("is_billable", expr(is_billable))
