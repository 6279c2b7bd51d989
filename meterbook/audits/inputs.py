"""Data quality checks for manually maintained inputs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, concat, explode, expr, when

from meterbook.billing.prepay import normalize_membership_months
from meterbook.functions.months import Months, normalize_month, months_since
from meterbook.operators.crowding import repartition_for_fanout
from meterbook.operators.joins import absent_from, lookup_join
from meterbook.sources.tables import Tables

PERIODS_PER_BLOCK = 256

_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
_DOMAIN_PATTERN = rf"\A{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++\z"


def find_directory_violations(institutions: DataFrame) -> DataFrame:
    """Return distinct directory violations as ``entry_no``, ``violation`` and ``item``."""
    entries = institutions.withColumn("partner_month", normalize_month("partner_since"))
    names = entries.selectExpr("entry_no", "0 AS place", "display_name AS item")
    domains = entries.selectExpr("entry_no", "posexplode(domains) AS (place, item)")
    extra_keys = entries.selectExpr("entry_no", "explode(extra_keys) AS item")

    def find_duplicates(items: DataFrame) -> DataFrame:
        first_seen = items.groupBy("item").agg(
            expr("min(struct(entry_no, place)) AS first")
        )
        return items.join(first_seen, "item").where("struct(entry_no, place) <> first")

    checks = [
        ("missing_field", entries.where("display_name IS NULL"), "'display_name'"),
        ("missing_field", entries.where("domains IS NULL"), "'domains'"),
        ("duplicate_name", find_duplicates(names), "item"),
        ("duplicate_domain", find_duplicates(domains), "item"),
        (
            "bad_domain",
            domains.where(f"(item RLIKE r'{_DOMAIN_PATTERN}') IS NOT TRUE"),
            "nvl(item, '')",
        ),
        ("bad_month", entries.where("partner_month IS NULL"), "partner_since"),
        ("unknown_key", extra_keys, "item"),
    ]
    violation_dfs = [
        df.selectExpr("entry_no", f"'{violation}' AS violation", f"{item_expr} AS item")
        for violation, df, item_expr in checks
    ]
    return (
        reduce(DataFrame.unionByName, violation_dfs)
        .where("item IS NOT NULL")
        .distinct()
    )


@dataclass(frozen=True)
class TableChecks:
    """Validation rules for one table.

    Attributes:
        faults: Row-level failure conditions, keyed by violation name.
        key: Optional string expression that must be unique; null for rows exempt from the check.
    """

    faults: Mapping[str, Column]
    key: Column | None = None

    @property
    def violations(self) -> list[str]:
        return [*self.faults, *([] if self.key is None else ["repeated_key"])]


def _is_invalid_month(column: str) -> Column:
    return normalize_month(column).isNull()


def _build_side_input_checks() -> dict[str, TableChecks]:
    debited_group = expr("IF(kind = 'debit', group_name, NULL)")
    return {
        "account_ledger": TableChecks(
            {
                "missing_key": expr("account IS NULL"),
                "bad_month": _is_invalid_month("first_month"),
                "missing_amount": expr(
                    "(initial_credit + first_used + second_used) IS NULL"
                ),
            },
            key=col("account"),
        ),
        "prepay_contacts": TableChecks(
            {
                "missing_key": expr("group_name IS NULL"),
                "bad_flag": expr("managed IS NULL OR managed NOT IN ('Yes', 'No')"),
            },
            key=col("group_name"),
        ),
        "prepay_projects": TableChecks(
            {
                "missing_key": expr("group_name IS NULL OR base_project IS NULL"),
                "bad_month": _is_invalid_month("start_month")
                | _is_invalid_month("end_month"),
                "reversed_period": normalize_month("start_month")
                > normalize_month("end_month"),
            }
        ),
        "prepay_entries": TableChecks(
            {
                "missing_key": expr("group_name IS NULL"),
                "bad_month": _is_invalid_month("entry_month"),
                "missing_amount": expr("amount IS NULL"),
            },
            key=concat(normalize_month("entry_month"), debited_group),
        ),
    }


def side_input_offenders(tables: Tables) -> DataFrame:
    """Return rows in the ledger and prepay tables that fail validation.

    Each result has the serialized ``row_json``, its ``source_table``, the ``violation``, and the
    ``row_count`` of identical rows it represents.
    """
    violation_dfs, keyed_dfs = [], []
    for name, checks in _build_side_input_checks().items():
        table = getattr(tables, name)
        position = "entry_no" if "entry_no" in table.columns else "0L"
        df = table.selectExpr(
            "*", f"'{name}' AS source_table", "to_json(struct(*)) AS row_json"
        )
        failures = [
            when(condition, violation) for violation, condition in checks.faults.items()
        ]
        violation = explode(array_compact(array(*failures))).alias("violation")
        violation_dfs.append(
            df.select("source_table", violation, "row_json", expr("1L AS row_count"))
        )
        if checks.key is not None:
            row_struct = expr(f"struct({position} AS position, row_json) AS row")
            keyed_dfs.append(
                df.select("source_table", checks.key.alias("key"), row_struct)
            )

    row_counts = reduce(DataFrame.unionByName, keyed_dfs).where("key IS NOT NULL")
    row_counts = row_counts.groupBy("source_table", "key", "row").count()
    key_stats = row_counts.groupBy("source_table", "key").agg(
        expr("min(row) AS first"), expr("sum(count) AS uses")
    )
    duplicates = lookup_join(
        row_counts, key_stats.where("uses > 1"), ["source_table", "key"], "inner"
    )
    duplicates = duplicates.selectExpr(
        "source_table",
        "'repeated_key' AS violation",
        "row.row_json",
        "count - int(row = first) AS row_count",
    )
    return reduce(
        DataFrame.unionByName, violation_dfs, duplicates.where("row_count > 0")
    )


def summarize_side_input_violations(violations: DataFrame) -> DataFrame:
    """Sum ``row_count`` per table and check, including checks with no violations."""
    zero_counts = ", ".join(
        f"('{name}', '{violation}', 0L)"
        for name, table_checks in _build_side_input_checks().items()
        for violation in table_checks.violations
    )
    return (
        violations.sparkSession.sql(
            f"VALUES {zero_counts} AS checks(source_table, violation, row_count)"
        )
        .unionByName(violations.drop("row_json"))
        .groupBy("source_table", "violation")
        .agg(expr("sum(row_count) AS row_count"))
    )


def _merge_overlapping_periods(projects: DataFrame) -> DataFrame:
    """Merge overlapping membership periods for each project and group."""
    memberships = projects.where("group_name IS NOT NULL AND base_project IS NOT NULL")
    window = "PARTITION BY base_project, group_name ORDER BY start_month"
    prev_max_end = f"max(end_month) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        normalize_membership_months(memberships)
        .groupBy("base_project", "group_name", "start_month")
        .agg(expr("max(end_month) AS end_month"))
        .selectExpr("*", f"start_month > {prev_max_end} AS follows_gap")
        .selectExpr("*", f"count_if(follows_gap) OVER ({window}) AS period")
        .groupBy("base_project", "group_name", "period")
        .agg(
            expr("min(start_month) AS start_month"), expr("max(end_month) AS end_month")
        )
    )


def find_overlapping_memberships(projects: DataFrame) -> DataFrame:
    """Return group pairs whose memberships in a base project overlap, with the shared months.

    Two periods overlap if and only if one starts within the other, so joining on the start month
    finds all overlaps without generating non-overlapping pairs. To mitigate skew, projects with
    many periods are salted into blocks, which spreads pair generation across tasks.
    """
    start_months = Months.of(
        normalize_membership_months(projects).selectExpr("start_month AS invoice_month")
    )
    periods = _merge_overlapping_periods(projects).selectExpr(
        "base_project", "struct(start_month, group_name, end_month) AS period"
    )
    num_blocks = expr(f"count(*) div {PERIODS_PER_BLOCK} + 1 AS blocks")
    # Hint sort-merge for both joins: Spark estimates their size from the compressed input
    # and would otherwise broadcast sides that are far larger.
    block_counts = periods.groupBy("base_project").agg(num_blocks).hint("merge")
    periods = lookup_join(periods, block_counts, ["base_project"])
    replicated = periods.selectExpr("*", "explode(sequence(0, blocks - 1)) AS block")
    replicated = repartition_for_fanout(
        replicated, "base_project", "period", "block"
    ).select(
        "base_project",
        "block",
        expr("period AS earlier"),
        start_months.each("month BETWEEN period.start_month AND period.end_month"),
    )
    salted = periods.selectExpr(
        "base_project",
        "pmod(xxhash64(period), blocks) AS block",
        "period AS later",
        "period.start_month AS invoice_month",
    )
    return (
        replicated.join(
            salted.hint("merge"), ["base_project", "invoice_month", "block"]
        )
        .where("earlier < later")
        .selectExpr(
            "base_project",
            "least(earlier.group_name, later.group_name) AS group_a",
            "greatest(earlier.group_name, later.group_name) AS group_b",
            "later.start_month AS shared_from",
            "least(earlier.end_month, later.end_month) AS shared_until",
        )
        .groupBy("base_project", "group_a", "group_b")
        .agg(
            expr("min(shared_from) AS first_month"),
            expr("max(shared_until) AS last_month"),
            F.sum(months_since("shared_from", "shared_until") + 1).alias(
                "shared_months"
            ),
        )
    )


def find_unused_rules(allocations: DataFrame, tables: Tables) -> DataFrame:
    """Return exclusion and membership names that match none of the identified ``allocations``."""
    # Table name -> (identifier column, join key expression).
    join_keys = {
        "account_exclusions": ("account", "account"),
        "project_exclusions": ("project", "lower(project)"),
        "prepay_projects": ("base_project", "base_project"),
    }
    rule_dfs = [
        getattr(tables, name).selectExpr(
            f"'{name}' AS source_table", f"{column} AS item", f"{key_expr} AS key"
        )
        for name, (column, key_expr) in join_keys.items()
    ]
    stack_args = ", ".join(
        f"'{name}', {key_expr}" for name, (_, key_expr) in join_keys.items()
    )
    used_keys = allocations.selectExpr(
        f"stack({len(join_keys)}, {stack_args}) AS (source_table, key)"
    )
    return (
        reduce(DataFrame.unionByName, rule_dfs)
        .where("item IS NOT NULL")
        .groupBy("source_table", "item", "key")
        .agg(expr("count(*) AS entry_count"))
        .transform(absent_from, used_keys, "source_table", "key")
        .select("source_table", "item", "entry_count")
    )
