"""Define the four discounts and apply them to line balances.

``account_balance`` is the amount the researcher still owes, and ``balance`` is the amount still
owed to the operator. The difference is paid by a third party.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.functions.money import round_to_cents
from meterbook.functions.months import Months
from meterbook.operators.budgets import (
    Budget,
    eligibility_condition,
    get_ineligible_lines,
    spend_budgets,
)
from meterbook.operators.crowding import is_large
from meterbook.storage.scratch import materialize


@dataclass(frozen=True)
class Discount(Budget):
    """A budget with rules for posting it to a line's balances.

    Attributes:
        operator_funded: Whether the operator funds the discount, which also reduces ``balance``.
        credit_code: If set, the amount is added to ``credit`` and this code to ``credit_code``.
    """

    operator_funded: bool = True
    credit_code: str | None = None


WAIVED_TYPES = Discount(
    "waived_credit", "account", "is_waived", None, credit_code="0005"
)
NEW_ACCOUNT = Discount(
    "new_credit", "account", "credit_eligible", "credit_budget", credit_code="0002"
)
SUBSIDY = Discount(
    "subsidy", "account", "subsidy_eligible", "subsidy_budget", operator_funded=False
)
PREPAYMENT = Discount(
    "prepaid_used",
    "group_name",
    "group_name IS NOT NULL",
    "group_budget",
    left="group_balance",
)

CREDITS = (WAIVED_TYPES, NEW_ACCOUNT)
ALL_DISCOUNTS = (*CREDITS, SUBSIDY, PREPAYMENT)

# Whether a line is eligible for any discount. Ineligible lines never affect other lines' charges.
IS_DISCOUNT_ELIGIBLE = eligibility_condition(ALL_DISCOUNTS)

# Values of the credit and balance columns before any discount is applied.
INITIAL_BALANCE_EXPRS = {
    "credit": "NULL",
    "credit_code": "NULL",
    "account_balance": "coalesce(cost, 0)",
    "balance": "coalesce(cost, 0)",
}


def apply_discounts(
    lines: DataFrame,
    discounts: Sequence[Discount],
    most_lines: int | None = None,
    period: Sequence[str] = ("invoice_month",),
) -> DataFrame:
    """Apply ``discounts`` in order against ``account_balance`` and post the amounts used.

    The ``INITIAL_BALANCE_EXPRS`` columns may be present from earlier discounts but are optional.
    """
    amount_due = _get_balance_exprs(lines)["account_balance"]
    return _post_discounts(
        spend_budgets(lines, discounts, amount_due, period, most_lines=most_lines),
        discounts,
    )


def apply_discounts_to_materialized(
    lines: DataFrame, discounts: Sequence[Discount], most_lines: int | None = None
) -> DataFrame:
    """Apply ``discounts`` to lines that are cheap to rescan. The result is also cheap to rescan.

    For each budget owner column, only the eligible lines are shuffled and materialized again.
    """
    for _, group in groupby(discounts, lambda discount: discount.owner):
        owner_discounts = list(group)
        discounted = materialize(
            apply_discounts(
                lines.where(eligibility_condition(owner_discounts)),
                owner_discounts,
                most_lines,
            )
        )
        lines = discounted.unionByName(
            _post_discounts(
                get_ineligible_lines(lines, owner_discounts), owner_discounts
            )
        )
    return lines


def apply_to_months(
    lines: DataFrame, discounts: Sequence[Discount], months: Months
) -> DataFrame:
    """Apply ``discounts`` to the lines of ``months``, materializing large inputs first."""
    if is_large(lines.sparkSession, months.line_count):
        return apply_discounts_to_materialized(
            materialize(lines), discounts, months.most_lines
        )
    return apply_discounts(lines, discounts, months.most_lines)


def _get_balance_exprs(lines: DataFrame) -> dict[str, str]:
    return {
        name: name if name in lines.columns else default
        for name, default in INITIAL_BALANCE_EXPRS.items()
    }


def _post_discounts(lines: DataFrame, discounts: Sequence[Discount]) -> DataFrame:
    prior_exprs = _get_balance_exprs(lines)

    def build_net_expr(column: str, deductions: Sequence[Discount]) -> str:
        return " - ".join(
            [
                prior_exprs[column],
                *(f"coalesce({discount.name}, 0)" for discount in deductions),
            ]
        )

    credit_discounts = [discount for discount in discounts if discount.credit_code]
    credit_exprs = [
        prior_exprs["credit"],
        *(discount.name for discount in credit_discounts),
    ]
    all_credits_null = " AND ".join(f"{credit} IS NULL" for credit in credit_exprs)
    total_credit = " + ".join(f"coalesce({credit}, 0)" for credit in credit_exprs)
    code_exprs = [prior_exprs["credit_code"]]
    code_exprs += [
        f"IF({discount.name} IS NULL, NULL, '{discount.credit_code}')"
        for discount in credit_discounts
    ]
    updated_columns = {
        "credit": round_to_cents(f"IF({all_credits_null}, NULL, {total_credit})"),
        "credit_code": expr(
            f"IF({all_credits_null}, NULL, concat_ws(',', {', '.join(code_exprs)}))"
        ),
        "account_balance": round_to_cents(build_net_expr("account_balance", discounts)),
        "balance": round_to_cents(
            build_net_expr(
                "balance",
                [discount for discount in discounts if discount.operator_funded],
            )
        ),
    }
    if SUBSIDY in discounts:
        updated_columns["subsidy"] = round_to_cents("coalesce(subsidy, 0)")
    return lines.withColumns(updated_columns)
