"""Project memberships and balances of prepay groups.

Both vary by month. They are stored as one row per group or project with a map keyed by month. The
number of months bounds the map size, and usage lines need a single join however long the history is.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.billing.directory import Directory
from meterbook.functions.money import MONEY_TYPE, round_to_cents, total
from meterbook.functions.months import Months, normalize_month
from meterbook.functions.names import is_yes
from meterbook.operators.joins import lookup_join

# A string sort key that is <= a month exactly when the entry affects that month's opening balance.
# Debits take effect the following month, so rebilling a month starts from the same budget.
EFFECTIVE_FROM_EXPR = "IF(kind = 'credit', entry_month, entry_month || ' end')"


def groups(contacts: DataFrame) -> DataFrame:
    """Return one row per group, with its latest contact values and its first entry's position."""
    return (
        contacts.where("group_name IS NOT NULL")
        .groupBy("group_name")
        .agg(
            expr("min(entry_no) AS position"),
            expr("max_by(contact_email, entry_no) AS contact_email"),
            is_yes("nvl(max_by(managed, entry_no), '')").alias("managed"),
        )
    )


def with_institution(groups_df: DataFrame, directory: Directory) -> DataFrame:
    """Add ``group_institution``, looked up from each group's contact email."""
    return directory.match(groups_df, "contact_email", into="group_institution").drop(
        "domain"
    )


def normalize_entry_months(entries: DataFrame) -> DataFrame:
    """Normalize ``entry_month`` to ``YYYY-MM`` and drop entries without a valid month."""
    normalized = entries.withColumn("entry_month", normalize_month("entry_month"))
    return normalized.where("entry_month IS NOT NULL")


def normalize_membership_months(projects: DataFrame) -> DataFrame:
    """Normalize start and end months to ``YYYY-MM`` and drop invalid or empty ranges."""
    bounds = {name: normalize_month(name) for name in ("start_month", "end_month")}
    return projects.withColumns(bounds).where("start_month <= end_month")


def with_movements(
    groups_df: DataFrame, entries: DataFrame, months: Months
) -> DataFrame:
    """Add maps of each group's credit (``paid_in``) and debit (``spent``) totals.

    Each key is the index in ``months`` of the first month whose opening balance is affected.
    """
    sorted_months_sql = f"sort_array(array_append({months.array()}, counts_from))"
    movements = (
        normalize_entry_months(entries)
        .selectExpr("*", f"{EFFECTIVE_FROM_EXPR} AS counts_from")
        .groupBy(
            "group_name",
            expr(f"array_position({sorted_months_sql}, counts_from) - 1 AS index"),
        )
        .agg(
            total("amount", where="kind = 'credit'").alias("credit"),
            total("amount", where="kind = 'debit'").alias("debit"),
        )
        .groupBy("group_name")
        .agg(expr("collect_list(struct(index, credit, debit)) AS moved"))
        .selectExpr(
            "group_name",
            "map_from_arrays(moved.index, moved.credit) AS paid_in",
            "map_from_arrays(moved.index, moved.debit) AS spent",
        )
    )
    return groups_df.join(movements, "group_name", "left")


def _build_running_totals_sql(amount: str, months: Months) -> str:
    """Build SQL mapping each month to the running total of ``amount``, an expression on ``index``."""
    totals_sql = f"""aggregate(
        transform({months.array()}, (month, index) -> {amount}),
        array(CAST(0 AS {MONEY_TYPE})),
        (sums, next) -> array_append(sums, CAST(element_at(sums, -1) + next AS {MONEY_TYPE})))"""
    return f"map_from_arrays({months.array()}, slice({totals_sql}, 2, {len(months.names)}))"


def compute_opening_balances(
    contacts: DataFrame, entries: DataFrame, months: Months
) -> DataFrame:
    """Compute ``credits``, ``debits``, ``opening_balance`` and ``overdrawn`` per month and group."""
    return compute_balances_from_movements(
        with_movements(groups(contacts), entries, months), months
    )


def compute_balances_from_movements(movements: DataFrame, months: Months) -> DataFrame:
    """Compute opening balances from the output of ``with_movements``."""
    return (
        movements.selectExpr(
            "group_name",
            f"{_build_running_totals_sql('nvl(paid_in[index], 0)', months)} AS paid_in",
            f"{_build_running_totals_sql('nvl(spent[index], 0)', months)} AS spent",
        )
        .selectExpr("*", "explode(paid_in) AS (invoice_month, credits)")
        .selectExpr(
            "invoice_month", "group_name", "credits", "spent[invoice_month] AS debits"
        )
        .withColumns(
            {
                "opening_balance": round_to_cents("credits - debits"),
                "overdrawn": expr("credits < debits"),
            }
        )
    )


def with_budgets(groups_df: DataFrame, entries: DataFrame, months: Months) -> DataFrame:
    """Add ``budgets``, a map from month to the group's opening balance, floored at zero."""
    return compute_budgets_from_movements(
        with_movements(groups_df, entries, months), months
    )


def compute_budgets_from_movements(movements: DataFrame, months: Months) -> DataFrame:
    """Compute the ``budgets`` map from the output of ``with_movements``."""
    balances_sql = _build_running_totals_sql(
        "nvl(paid_in[index], 0) - nvl(spent[index], 0)", months
    )
    return movements.selectExpr(
        "* EXCEPT (paid_in, spent)",
        f"transform_values({balances_sql}, (month, balance) -> greatest(balance, 0)) AS budgets",
    )


def _build_project_claims(
    projects: DataFrame, groups_df: DataFrame, months: Months
) -> DataFrame:
    """Join memberships to known groups, returning a ``payer`` struct and the ``claimed`` months."""
    claimed_sql = months.array("month BETWEEN start_month AND end_month")
    payer_columns = ", ".join(name for name in groups_df.columns if name != "position")
    return (
        normalize_membership_months(projects.where("base_project IS NOT NULL"))
        .transform(lookup_join, groups_df, ["group_name"], "inner")
        .selectExpr(
            "base_project",
            "position",
            f"struct({payer_columns}) AS payer",
            f"{claimed_sql} AS claimed",
        )
    )


def payers(projects: DataFrame, groups_df: DataFrame, months: Months) -> DataFrame:
    """Build the monthly payer lookup used by ``with_payer``, with one row per ``base_project``.

    If several groups claim a project in the same month, the one with the highest ``position`` pays.
    """
    top_claim_sql = """array_max(transform(claims, (one, index) ->
        IF(array_contains(one.claimed, month), struct(one.position, index AS at), NULL))).at"""
    payer_indices_sql = (
        "transform(winners, winner -> int(array_position(paying, winner)) - 1)"
    )
    return (
        _build_project_claims(projects, groups_df, months)
        # Only one claim per set of months can pay, so deduplicate to bound the collected list.
        .groupBy("base_project", "claimed")
        .agg(expr("max_by(struct(position, claimed, payer), position) AS claim"))
        .groupBy("base_project")
        .agg(expr("collect_list(claim) AS claims"))
        .selectExpr("*", "array_distinct(flatten(claims.claimed)) AS covered")
        .selectExpr("*", f"transform(covered, month -> {top_claim_sql}) AS winners")
        .selectExpr("*", "array_distinct(winners) AS paying")
        .selectExpr(
            "base_project",
            "transform(paying, winner -> claims[winner].payer) AS _payers",
            f"map_from_arrays(covered, {payer_indices_sql}) AS _turns",
        )
    )


def with_payer(rows: DataFrame) -> DataFrame:
    """Replace the ``payers`` lookup columns with the paying group's columns for each row's month."""
    resolved = rows.selectExpr("*", "get(_payers, _turns[invoice_month]) AS _payer")
    return resolved.selectExpr("* EXCEPT (_payers, _turns, _payer)", "_payer.*")


def assign_line_payers(lines: DataFrame) -> DataFrame:
    """Resolve each line's paying group, if any, and use its contact as the ``invoice_email``."""
    invoice_email = expr("IF(group_name IS NULL, invoice_email, contact_email)")
    return (
        with_payer(lines)
        .withColumn("invoice_email", invoice_email)
        .drop("contact_email")
    )


def tag_lines_with_budget(lines: DataFrame) -> DataFrame:
    """Apply ``assign_line_payers`` and look up the month's ``group_budget`` in ``budgets``."""
    return assign_line_payers(lines).selectExpr(
        "* EXCEPT (budgets)", "budgets[invoice_month] AS group_budget"
    )


def resolve_monthly_payers(
    projects: DataFrame, groups_df: DataFrame, months: Months
) -> DataFrame:
    """Return the payer and number of claiming groups for each month and claimed project."""
    group_counts = (
        _build_project_claims(projects, groups_df, months)
        .groupBy("base_project", "position")
        .agg(expr("array_distinct(flatten(collect_set(claimed))) AS claimed"))
        .selectExpr("base_project", "explode(claimed) AS invoice_month")
        .groupBy("invoice_month", "base_project")
        .agg(expr("count(*) AS group_count"))
    )
    return with_payer(
        group_counts.join(payers(projects, groups_df, months), "base_project", "left")
    )
