"""Data quality checks for usage lines."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from meterbook.functions.money import round_to_cents, compute_cost, total
from meterbook.operators.crowding import find_skewed_groups, repartition_by_row_count
from meterbook.operators.windows import add_window_aggregates
from meterbook.schemas import CONTENT_COLUMNS

SKEW_SPLIT_COUNT = 4096


def find_duplicate_lines(usage: DataFrame) -> DataFrame:
    """Return one row per set of duplicate lines, with the ``excess_cost`` of the extra copies.

    Nearly all lines are unique, so they are repartitioned by content hash before any aggregation.
    Skewed hashes are salted to spread their counting across tasks.
    """
    lines = usage.withColumn("_hash", xxhash64(*CONTENT_COLUMNS))
    is_skewed = "false"
    if (skewed_hashes := find_skewed_groups(lines, ["_hash"])) is not None:
        lines = lines.join(
            skewed_hashes.selectExpr("*", "true AS _is_crowded"), "_hash", "left"
        )
        is_skewed = "_is_crowded"
    # Negative buckets hold the salted rows of skewed hashes.
    bucket_expr = (
        f"IF({is_skewed}, ~pmod(hash(line_id), {SKEW_SPLIT_COUNT}), _hash >>> 1)"
    )
    return (
        repartition_by_row_count(
            lines.withColumn("_bucket", expr(bucket_expr)), usage.count(), "_bucket"
        )
        .groupBy("_bucket", *CONTENT_COLUMNS)
        .agg(
            expr("min(line_id) AS first_line_id"),
            expr("max(line_id) AS last_line_id"),
            expr("count(*) AS copies"),
        )
        .where("copies > 1 OR _bucket < 0")
        .groupBy(*CONTENT_COLUMNS)
        .agg(
            expr("min(first_line_id) AS first_line_id"),
            expr("max(last_line_id) AS last_line_id"),
            expr("sum(copies) AS copies"),
        )
        .where("copies > 1")
        .select(
            "first_line_id",
            "last_line_id",
            "invoice_month",
            "account",
            "project_id",
            "su_type",
            "copies",
            round_to_cents("coalesce(cost, 0) * (copies - 1)").alias("excess_cost"),
        )
    )


def find_mispriced_lines(usage: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Return lines with missing values, a non-list rate, or a cost error of more than one cent."""
    issue_expr = """CASE
        WHEN su_type IS NULL OR su_hours IS NULL OR rate IS NULL OR cost IS NULL THEN 'incomplete'
        WHEN list_rate IS NULL THEN 'no_list_rate'
        WHEN rate <> list_rate THEN 'wrong_rate'
        WHEN abs(cost - expected_cost) > 0.01 THEN 'wrong_cost' END"""
    return (
        usage.join(list_prices, ["invoice_month", "su_type"], "left")
        .withColumn("expected_cost", compute_cost("su_hours", "rate"))
        .selectExpr(
            "line_id",
            f"{issue_expr} AS issue",
            "rate",
            "list_rate",
            "cost",
            "expected_cost",
        )
        .where("issue IS NOT NULL")
    )


def find_ownership_gaps(flagged_lines: DataFrame) -> DataFrame:
    """Summarize usage that has no account, or whose account has no known institution."""
    issue_expr = """CASE
        WHEN account IS NULL THEN IF(is_billable, 'billable_no_account', 'nonbillable_no_account')
        ELSE 'no_institution' END AS issue"""
    return (
        flagged_lines.where("account IS NULL OR institution = ''")
        .groupBy("invoice_month", expr(issue_expr), "project", "account")
        .agg(expr("count(*) AS line_count"), total("cost").alias("cost"))
    )


def find_misspent_prepayments(billed_lines: DataFrame) -> DataFrame:
    """Return the groups and months in which prepaid funds were ``misspent`` on non-billable lines.

    A group's funds apply to all of its lines in order, which can leave billable lines ``unpaid``.
    """
    return (
        billed_lines.where("group_name IS NOT NULL")
        .groupBy("invoice_month", "group_name")
        .agg(
            expr("count_if(NOT is_billable AND prepaid_used <> 0) AS line_count"),
            total("prepaid_used", where="NOT is_billable").alias("misspent"),
            total("account_balance", where="is_billable").alias("unpaid"),
        )
        .where("line_count > 0")
    )


def draw_monetary_unit_sample(
    usage: DataFrame, start: Decimal, interval: Decimal, most_lines: int | None = None
) -> DataFrame:
    """Draw a deterministic sample of lines, weighted by cost.

    Each month's positive costs are accumulated in line order. Sampling points fall at ``start`` and
    every ``interval`` after it. A line is selected if its cumulative cost range contains a sampling
    point; ``hits`` is the number of points in that range.
    """
    if interval <= 0 or interval * 100 % 1:
        raise ValueError("the sampling interval must be a positive number of cents")

    def build_point_count_expr(amount_expr: str) -> str:
        offset_cents = f"(({amount_expr} - {start:f}) * 100)"
        interval_cents = int(interval * 100)
        # Bigint division is much faster than decimal division, and the value almost always fits.
        quotient = f"coalesce(try_cast({offset_cents} AS bigint) div {interval_cents}, {offset_cents} div {interval_cents})"
        return f"IF({amount_expr} < {start:f}, 0, {quotient} + 1)"

    charges = usage.where("cost > 0").select("line_id", "invoice_month", "cost")
    running_sums = {"running_cost": "cost"}
    hits_expr = f"{build_point_count_expr('running_cost')} - {build_point_count_expr('running_cost - cost')}"
    return (
        add_window_aggregates(
            charges, ["invoice_month"], ["line_id"], running_sums, most_rows=most_lines
        )
        .withColumn("running_cost", round_to_cents("running_cost"))
        .selectExpr(
            "line_id", "invoice_month", "cost", "running_cost", f"{hits_expr} AS hits"
        )
        .where("hits > 0")
    )
