"""Backfill that rebills the full history, starting from empty ledgers.

Each month depends on the ledger state left by earlier months, but months do not have to be billed
sequentially. Both ledgers can be computed first, from far less data, and all months are then billed
against them at once. The number of passes over the usage does not grow with the history.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, struct, when

from meterbook.billing import credits, discounts, ledgers, prepay
from meterbook.functions.money import MONEY_TYPE, round_to_cents, total
from meterbook.operators.crowding import repartition_by_row_count, is_large
from meterbook.operators.joins import lookup_join, salted_join
from meterbook.operators.windows import add_window_aggregates
from meterbook.plans import stages
from meterbook.plans.billing import load_or_compute_lines
from meterbook.plans.rulebook import Rulebook
from meterbook.schemas import TABLES, ddl
from meterbook.session import run_concurrently
from meterbook.storage.locations import Location
from meterbook.storage.monthly import replace_months
from meterbook.storage.scratch import materialize

REBILLED_COLUMNS = (
    "line_id",
    "invoice_month",
    "account",
    "is_billable",
    "credit",
    "credit_code",
    "subsidy",
    "group_name",
    "group_balance",
    "prepaid_used",
    "account_balance",
    "balance",
)
_GROUP_MONTH = ["invoice_month", "group_name"]


def _look_up_first_months(allocations: DataFrame, _: Rulebook) -> DataFrame:
    allocations = materialize(allocations)
    first_month = expr("left(string(min(_since)), 7) AS first_month")
    first_months = allocations.groupBy("account").agg(first_month)
    return lookup_join(allocations.drop("_since"), first_months, ["account"])


def _add_account_standing(lines: DataFrame, _: Rulebook) -> DataFrame:
    standing = struct("first_month", round_to_cents("0").alias("unspent"))
    standing_or_null = when(isnotnull("account"), standing)
    return lines.withColumn("standing", standing_or_null).drop("first_month")


_FIRST_MONTHS = stages.Stage(
    "first months",
    reads=("invoice_month", "account"),
    look_up=_look_up_first_months,
    apply=_add_account_standing,
    # min() on a date uses a hash aggregate, whereas min() on a string would sort all lines.
    figures=("min(to_date(invoice_month)) AS _since",),
)


class Backfill:
    """Rebills a rulebook's full usage history, ignoring the stored ledgers."""

    def __init__(self, rules: Rulebook):
        empty_ledger = rules.spark.createDataFrame(
            [], ddl(TABLES["account_ledger"])
        ).limit(0)
        payments = rules.tables.prepay_entries.where("kind = 'credit'")
        self.rules = rules.revised(account_ledger=empty_ledger, prepay_entries=payments)
        self.most_lines = rules.months.most_lines
        self.line_count = rules.months.line_count

    @cached_property
    def _entitled(self) -> DataFrame:
        """The lines before any discount, with their account's age but no credit carried over."""
        pipeline = [*stages.FLAGGED, stages.GROUPS, stages.ENTITLEMENTS]
        pipeline.insert(len(stages.IDENTIFIED), _FIRST_MONTHS)
        columns = [
            "line_id",
            "invoice_month",
            "account",
            "is_billable",
            "group_name",
            "cost",
        ]
        return materialize(
            load_or_compute_lines(
                self.rules, pipeline, *columns, *stages.ENTITLEMENTS.makes
            )
        )

    @cached_property
    def _first_entries(self) -> DataFrame:
        """Credit granted and used in each account's first month, which needs no prior state."""
        first_month_lines = self._entitled.where("account IS NOT NULL AND age = 0")
        credited_lines = discounts.apply_discounts(
            first_month_lines, discounts.CREDITS, self.most_lines
        )
        return materialize(
            ledgers.build_new_account_entries(
                credits.summarize_credit_by_account(credited_lines)
            )
        )

    @cached_property
    def _credited(self) -> DataFrame:
        """The lines after credits and subsidy."""
        credits_and_subsidy = [*discounts.CREDITS, discounts.SUBSIDY]
        standings = credits.compute_credit_standings(self._first_entries)
        # Only an account's second-month budget depends on earlier credit usage.
        second_month_lines = self._entitled.where("age = 1")
        second_month_lines = salted_join(
            second_month_lines, standings, ["account"], self.line_count
        )
        second_month_lines = materialize(
            credits.add_credit_budget(second_month_lines, self.rules.rates)
        )
        lines = self._entitled.where("age IS DISTINCT FROM 1").unionByName(
            second_month_lines
        )
        lines = discounts.apply_discounts_to_materialized(
            lines, credits_and_subsidy, self.most_lines
        )
        output_columns = [name for name in REBILLED_COLUMNS if name in lines.columns]
        return lines.selectExpr(
            *output_columns, "IF(age = 1, new_credit, NULL) AS second_used"
        )

    @cached_property
    def account_ledger(self) -> DataFrame:
        """The rebuilt account ledger."""
        second_month_credit = (
            self._credited.where("second_used IS NOT NULL")
            .groupBy("account")
            .agg(total("second_used").alias("second_used"))
        )
        return ledgers.assign_entry_numbers(
            self._first_entries.drop("second_used")
            .join(second_month_credit, "account", "left")
            .withColumn("second_used", round_to_cents("coalesce(second_used, 0)"))
        )

    @cached_property
    def group_history(self) -> DataFrame:
        """Per group and month: ``credits`` to date, ``demand``, ``group_budget`` and ``used``."""
        group_charges = self._credited.where("group_name IS NOT NULL")
        group_charges = group_charges.select(
            *_GROUP_MONTH, "line_id", "account_balance"
        )
        running_sums = {"claimed": "account_balance"}
        group_charges = add_window_aggregates(
            group_charges,
            _GROUP_MONTH,
            ["line_id"],
            running_sums,
            most_rows=self.most_lines,
            is_stored=True,
            shuffle=lambda df: repartition_by_row_count(
                df, self.line_count, *_GROUP_MONTH
            ),
        )
        monthly_demand = group_charges.groupBy(*_GROUP_MONTH).agg(
            round_to_cents("max(claimed)").alias("peak"),
            total("account_balance").alias("demand"),
        )
        tables = self.rules.tables
        months = self.rules.months
        opening_balances = prepay.compute_opening_balances(
            tables.prepay_contacts, tables.prepay_entries, months
        )
        return materialize(
            _carry_forward(opening_balances.join(monthly_demand, _GROUP_MONTH, "left"))
        )

    @property
    def debit_ledger(self) -> DataFrame:
        """The rebuilt debit ledger."""
        debits = self.group_history.where("used > 0")
        return debits.selectExpr(
            "group_name", "invoice_month AS entry_month", "used AS amount"
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The rebilled lines."""
        budgets = self.group_history.select(*_GROUP_MONTH, "group_budget")
        return (
            self._credited.where("group_name IS NOT NULL")
            .transform(salted_join, budgets, _GROUP_MONTH, self.line_count)
            .transform(
                discounts.apply_to_months, [discounts.PREPAYMENT], self.rules.months
            )
            .unionByName(
                self._credited.where("group_name IS NULL"), allowMissingColumns=True
            )
            .select(*REBILLED_COLUMNS)
        )

    def write(self, out: Location) -> DataFrame:
        """Overwrite the ``rebilled`` lines and ``rebuilt_ledgers`` in ``out``; return the lines.

        The live ledgers are unchanged until ``adopt`` replaces them with the rebuilt ones. The
        backfill never reads its own output, so it is safe to rerun after an interruption.
        """
        months, lines = self.rules.months, self.lines

        def write_ledgers() -> None:
            rebuilt_ledgers = ledgers.Ledgers(out / "rebuilt_ledgers")
            rebuilt_ledgers.store(self.account_ledger, self.debit_ledger, months.latest)

        def write_lines() -> DataFrame:
            should_repartition = not is_large(out.spark, self.line_count)
            return replace_months(
                lines, out / "rebilled", months, regroup=should_repartition
            )

        written_lines, _ = run_concurrently(out.spark, write_lines, write_ledgers)
        return written_lines


def _carry_forward(group_months: DataFrame) -> DataFrame:
    """Compute each group's monthly budget and spending, carrying the unspent balance forward.

    A month's lines use the whole budget if their running sum ever reaches it, and otherwise their
    total. The calculation therefore needs only each month's ``peak`` and ``demand``.
    """

    def build_budget_sql(month_expr: str, spent_expr: str) -> str:
        return f"greatest({month_expr}.credits - {spent_expr}, 0)"

    def build_used_sql(month_expr: str, spent_expr: str) -> str:
        budget = build_budget_sql(month_expr, spent_expr)
        return f"IF({budget} = 0 OR {month_expr}.peak >= {budget}, {budget}, coalesce({month_expr}.demand, 0))"

    history_sql = (
        "sort_array(collect_list(struct(invoice_month, credits, peak, demand)))"
    )
    prior_spend_sql = f"""aggregate(
        history,
        array(CAST(0 AS {MONEY_TYPE})),
        (sums, month) -> array_append(sums, CAST(
            element_at(sums, -1) + greatest({build_used_sql("month", "element_at(sums, -1)")}, 0)
            AS {MONEY_TYPE})))"""
    return (
        group_months.groupBy("group_name")
        .agg(expr(f"{history_sql} AS history"))
        .selectExpr("*", f"{prior_spend_sql} AS spent_before")
        .selectExpr("*", "posexplode(history) AS (index, month)")
        .select(
            "month.invoice_month",
            "group_name",
            "month.credits",
            round_to_cents("coalesce(month.demand, 0)").alias("demand"),
            round_to_cents(build_budget_sql("month", "spent_before[index]")).alias(
                "group_budget"
            ),
            round_to_cents(build_used_sql("month", "spent_before[index]")).alias(
                "used"
            ),
        )
    )
