"""Exact money arithmetic. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(21,2)"
RATE_TYPE = "decimal(21,13)"


def round_to_cents(amount: str) -> Column:
    """Round ``amount`` to two decimal places, with ties rounded away from zero."""
    return expr(f"CAST({amount} AS {MONEY_TYPE})")


def total(amount: str, where: str | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``, returning zero instead of null."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return round_to_cents(f"coalesce(sum({amount}){filter_clause}, 0)")


def sum_columns(*columns: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in columns]


def compute_cost(hours: str, rate: str) -> Column:
    """Multiply ``hours`` by ``rate``, rounding to cents exactly once.

    The direct product exceeds 38 digits of precision, so Spark would first reduce its scale to nine.
    Multiplying the rate's integer and fractional parts separately avoids that precision loss.
    """
    fractional_part = f"CAST({rate} % 1 AS decimal(13,13))"
    integer_part = f"CAST({rate} - {fractional_part} AS decimal(8,0))"
    return round_to_cents(
        f"{hours} * {integer_part} + CAST({hours} * {fractional_part} AS {MONEY_TYPE})"
    )
