"""Effective-dated settings and list prices, and the hardware surcharge derived from them."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, try_element_at, when

from meterbook.functions.money import MONEY_TYPE, RATE_TYPE, round_to_cents
from meterbook.functions.months import Months, normalize_month
from meterbook.functions.names import literal_map
from meterbook.operators.crowding import broadcast_if_small
from meterbook.policy import Policy

# Names of the settings in the rate table.
NEW_ACCOUNT_CREDIT = "New Account Credit"
LIMIT_CREDIT_TO_PARTNERS = "Limit Credit To Partners"
INSTITUTION_SUBSIDY = "Institution Subsidy"
SURCHARGE_SUFFIX = " Charge"
LIST_PRICE_SUFFIX = " Rate"


def resolve_monthly_rates(
    rates: DataFrame,
    months: Months,
    overrides: Mapping[str, Decimal | bool | None] | None = None,
) -> DataFrame:
    """Return each rate's effective ``rate_value`` per month, and its ``amount`` rounded to cents.

    Uses the active entry with the latest start month, breaking ties by highest ``entry_no``. If none
    is active, the value is null and the amount 0. Overrides take precedence unless None, 0 or False.
    """
    entries = rates.where("rate_name IS NOT NULL").withColumns(
        {
            "starts": normalize_month("from_month"),
            "ends": normalize_month("until_month"),
        }
    )
    is_active_sql = """rate_value IS NOT NULL AND starts <= invoice_month
        AND (until_month IS NULL OR invoice_month <= ends)"""
    candidates = entries.select("*", months.each()).selectExpr(
        "invoice_month",
        "rate_name",
        f"IF({is_active_sql}, struct(false AS forced, starts, entry_no, rate_value), NULL) AS entry",
    )
    active_overrides = {
        name: Decimal(value) for name, value in (overrides or {}).items() if value
    }
    if active_overrides:
        override_values = explode(literal_map(active_overrides, RATE_TYPE)).alias(
            "rate_name", "rate_value"
        )
        candidates = candidates.unionByName(
            months.table(rates.sparkSession)
            .select("invoice_month", override_values)
            .selectExpr(
                "invoice_month",
                "rate_name",
                "struct(true AS forced, '' AS starts, 0L AS entry_no, rate_value) AS entry",
            )
        )
    return (
        candidates.groupBy("invoice_month", "rate_name")
        .agg(expr("max(entry).rate_value AS rate_value"))
        .withColumn("amount", round_to_cents("coalesce(rate_value, 0)"))
    )


def get_list_prices(rates: DataFrame, months: Months) -> DataFrame:
    """Return a lookup of non-null ``list_rate`` by month and ``su_type``, broadcast if small."""
    prices = rates.where(col("rate_name").endswith(LIST_PRICE_SUFFIX))
    return broadcast_if_small(
        resolve_monthly_rates(prices, months)
        .where("rate_value IS NOT NULL")
        .selectExpr(
            "invoice_month",
            f"left(rate_name, length(rate_name) - {len(LIST_PRICE_SUFFIX)}) AS su_type",
            "rate_value AS list_rate",
        )
    )


class RateCard:
    """Billing settings exposed as column expressions on ``invoice_month``.

    Only one row per setting and month is collected, regardless of the size of the rate table.
    """

    def __init__(self, rates: DataFrame, months: Months, policy: Policy):
        names = [NEW_ACCOUNT_CREDIT, LIMIT_CREDIT_TO_PARTNERS, INSTITUTION_SUBSIDY]
        names += [model + SURCHARGE_SUFFIX for model in policy.surcharged_hardware]
        settings = resolve_monthly_rates(rates, months, policy.rate_overrides)
        self._amounts = settings.where(col("rate_name").isin(names)).collect()

    def amount(self, name: str) -> Column:
        """Return the setting's amount for each row's month, defaulting to 0."""
        by_month = {
            row.invoice_month: row.amount
            for row in self._amounts
            if row.rate_name == name
        }
        monthly_amount = try_element_at(
            literal_map(by_month, MONEY_TYPE), "invoice_month"
        )
        return coalesce(monthly_amount, round_to_cents("0"))


def add_surcharge(lines: DataFrame, rates: RateCard, policy: Policy) -> DataFrame:
    """Add the hourly (``su_charge``) and total (``charge``) amounts owed to the hardware lender."""
    prices = [
        when(col("su_type").contains(model), rates.amount(model + SURCHARGE_SUFFIX))
        for model in policy.surcharged_hardware
    ]
    priced_lines = lines.withColumn("su_charge", coalesce(*prices, round_to_cents("0")))
    return priced_lines.withColumn("charge", round_to_cents("su_hours * su_charge"))
