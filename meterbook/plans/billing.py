"""Run billing stages over usage lines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from meterbook.operators.joins import look_up_distinct_values
from meterbook.plans.rulebook import Rulebook
from meterbook.plans.stages import (
    ALLOCATION_COLUMNS,
    BILLED,
    PROJECT_RULES,
    Stage,
    check_order,
)
from meterbook.schemas import LINE_COLUMNS, conform_to_schema
from meterbook.session import run_concurrently
from meterbook.storage.scratch import materialize

# The columns that billing adds to a line.
RESULT_COLUMNS = (
    "base_project",
    "is_course",
    "su_charge",
    "charge",
    "is_billable",
    "missing_account",
    "credit",
    "credit_code",
    "subsidy",
    "group_name",
    "group_institution",
    "managed",
    "group_balance",
    "prepaid_used",
    "account_balance",
    "balance",
)
BILLED_COLUMNS = (*LINE_COLUMNS, *RESULT_COLUMNS)

# Intermediate values that explain each bill, kept in the billed table for checks, ledgers and reports.
AUDIT_COLUMNS = (
    *PROJECT_RULES.makes,
    "excluded_account",
    "include_in_total",
    "age",
    "credit_eligible",
    "credit_budget",
    "new_credit",
)
# Source metadata for each line, kept in the billed table where available.
LINEAGE_COLUMNS = {
    "service": "string",
    "delivered_at": "timestamp",
    "upload_id": "bigint",
    "file_path": "string",
    "line_no": "bigint",
    "stated_month": "string",
    "extra_columns": "map<string,string>",
}


def look_up(rows: DataFrame, rules: Rulebook, stages: Sequence[Stage]) -> DataFrame:
    """Apply the lookup joins of ``stages`` to ``rows``, which must have ``ALLOCATION_COLUMNS``."""
    for stage in stages:
        if stage.look_up:
            rows = stage.look_up(rows, rules)
    return rows


def _with_lookups(
    usage: DataFrame, rules: Rulebook, stages: Sequence[Stage]
) -> DataFrame:
    if not any(stage.look_up for stage in stages):
        return usage
    apply_lookups = partial(look_up, rules=rules, stages=stages)
    agg_exprs = [expr for stage in stages for expr in stage.figures]
    return look_up_distinct_values(
        usage, ALLOCATION_COLUMNS, apply_lookups, rules.months.line_count, agg_exprs
    )


def run_stages(
    usage: DataFrame, rules: Rulebook, stages: Sequence[Stage], columns: Sequence[str]
) -> DataFrame:
    """Apply ``stages`` to ``usage`` and return ``columns``, with one row per usage line.

    The lookup tables grow with the usage, so in general none of them can be broadcast. They are
    joined to the distinct allocations instead, and the result is joined back to the lines once.
    ``usage`` must fall within the rulebook's months.
    """
    check_order(stages, usage.columns)
    prepare_rules = partial(
        rules.prepare, *{name for stage in stages for name in stage.uses}
    )
    lines, _ = run_concurrently(
        rules.spark, partial(_with_lookups, usage, rules, stages), prepare_rules
    )

    # Stages that spend budgets may materialize their input, which blocks Catalyst's column pruning.
    declared_columns = set(usage.columns)
    for index, stage in enumerate(stages):
        if stage.apply:
            required_columns = {
                *columns,
                *(name for pending in stages[index:] for name in pending.reads),
            }
            lines = stage.apply(lines.drop(*declared_columns - required_columns), rules)
        declared_columns.update(stage.makes)
    return lines.selectExpr(*(f"`{name}`" for name in columns))


def load_or_compute_lines(
    rules: Rulebook,
    stages: Sequence[Stage],
    *columns: str,
    usage_filter: Column | None = None,
) -> DataFrame:
    """Return the rulebook's stored billed lines, or call ``run_stages`` on its ``usage_lines``.

    ``usage_filter`` is a predicate on the raw usage, so the stages process only matching lines. Do
    not use it with stages that spend budgets.
    """
    if rules.billed is not None:
        return rules.billed.select(*columns)
    usage = rules.tables.usage_lines
    return run_stages(
        usage if usage_filter is None else usage.where(usage_filter),
        rules,
        stages,
        columns,
    )


def get_or_create_billed_table(rules: Rulebook) -> DataFrame:
    """Return the rulebook's billed table, or materialize one in scratch space if it has none."""
    if rules.billed is not None:
        return rules.billed
    return materialize(build_billed_table(rules.tables.usage_lines, rules))


def build_billed_table(usage: DataFrame, rules: Rulebook) -> DataFrame:
    """Bill ``usage`` and return the billed table's columns, followed by any extra input columns."""
    billed = bill(usage, rules, also=AUDIT_COLUMNS)
    lineage_exprs = {
        name: (col(name) if name in usage.columns else lit(None)).cast(data_type)
        for name, data_type in LINEAGE_COLUMNS.items()
    }
    columns = dict.fromkeys(
        [*BILLED_COLUMNS, *AUDIT_COLUMNS, *LINEAGE_COLUMNS, *usage.columns]
    )
    return billed.withColumns(lineage_exprs).selectExpr(
        *(f"`{name}`" for name in columns)
    )


def bill(usage: DataFrame, rules: Rulebook, also: Sequence[str] = ()) -> DataFrame:
    """Bill every line, processing each month independently against the rulebook's ledgers.

    Returns all columns of ``usage``, the ``RESULT_COLUMNS``, and any additional stage columns
    listed in ``also``. A line outside the rulebook's months fails the job, because it would
    otherwise be billed as if there were no rates or exclusions.
    """
    usage = conform_to_schema(usage, LINE_COLUMNS, "usage")
    month_error = F.expr(
        "raise_error('the rulebook was not made for month ' || invoice_month)"
    )
    validated_month = when(rules.months.contain(), col("invoice_month")).otherwise(
        month_error
    )
    usage = usage.withColumn("invoice_month", validated_month)
    return run_stages(usage, rules, BILLED, [*usage.columns, *RESULT_COLUMNS, *also])
