"""Helpers for billing month strings. Manually maintained files may omit the leading zero."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

_MONTH_PATTERN = "[0-9]{4}-(0?[1-9]|1[0-2])"


def _when_valid(text: str, value: str) -> Column:
    return expr(rf"CASE WHEN {text} RLIKE r'\A{_MONTH_PATTERN}\z' THEN {value} END")


def normalize_month(text: str) -> Column:
    """Normalize ``text`` to ``YYYY-MM``, which sorts chronologically. Invalid months become null."""
    return _when_valid(
        text, f"concat(substr({text}, 1, 5), lpad(substr({text}, 6), 2, '0'))"
    )


def month_to_index(month: str) -> Column:
    """Convert ``month``, which must be valid or null, to months since January of year 0."""
    return expr(f"int(substr({month}, 1, 4)) * 12 + int(substr({month}, 6)) - 1")


def index_to_month(index: str) -> Column:
    """Convert an index from ``month_to_index`` back to ``YYYY-MM``."""
    return expr(f"format_string('%04d-%02d', ({index}) div 12, ({index}) % 12 + 1)")


def months_since(start: str, end: str) -> Column:
    """Count calendar months from ``start`` to ``end``; negative if ``end`` is earlier."""
    return month_to_index(end) - month_to_index(start)


def is_late() -> Column:
    """Check whether a line missed its cutoff of 14:00 UTC on the first day of the next month."""
    closing_day = "string(add_months(date(invoice_month), 1))"
    return expr(
        f"delivered_at >= CAST(concat({closing_day}, 'T14:00:00Z') AS timestamp_ltz)"
    )


def add_months(month: str, count: int = 0) -> str:
    """Add ``count`` months to ``month`` and return the result as ``YYYY-MM``.

    Raises:
        ValueError: if ``month`` is not a valid month.
    """
    if not isinstance(month, str) or not re.fullmatch(_MONTH_PATTERN, month):
        raise ValueError(f"not a month: {month!r}")
    year, index = divmod(int(month[:4]) * 12 + int(month[5:]) - 1 + count, 12)
    return f"{year:04d}-{index + 1:02d}"


def last_month(today: date | None = None) -> str:
    """Return the previous calendar month, which is normally the one being closed."""
    return add_months(f"{today or date.today():%Y-%m}", -1)


@dataclass(frozen=True)
class Months:
    """The billing months that a job processes.

    The list is small enough to embed in query plans as a literal, so effective-dated rules are
    expanded to months by exploding an array, without a join.

    Attributes:
        names: ``YYYY-MM`` months, ascending.
        most_lines: The maximum line count of any month, if known. It bounds the size of every
            group within a month, which can let operators skip skew detection.
        line_count: An upper bound on the total line count across all months, if known.
    """

    names: tuple[str, ...]
    most_lines: int | None = None
    line_count: int | None = None

    def __post_init__(self):
        for name in self.names:
            if add_months(name) != name:
                raise ValueError(
                    f"invoice months must be written YYYY-MM, not {name!r}"
                )

    @classmethod
    def of(cls, lines: DataFrame) -> "Months":
        """Collect the distinct months and their line counts in one scan of ``invoice_month``."""
        counts = dict(lines.groupBy("invoice_month").count().collect())
        sizes = counts.values()
        return cls(tuple(sorted(counts, key=str)), max(sizes, default=0), sum(sizes))

    @property
    def latest(self) -> str | None:
        """The latest month, or None if there are none."""
        return self.names[-1] if self.names else None

    def ending_with(self, month: str | None = None, count: int = 1) -> "Months":
        """Filter to the ``count`` calendar months ending with ``month`` (default: the latest)."""
        end = month or self.latest
        selected = [
            name
            for name in self.names
            if add_months(end, -count) < name <= add_months(end)
        ]
        return Months(
            tuple(selected),
            self.most_lines,
            self.most_lines and self.most_lines * len(selected),
        )

    def array(self, where: str | None = None) -> str:
        """Build SQL for an array of the months matching ``where``, a predicate on ``month``."""
        array_sql = (
            f"split('{' '.join(self.names)}', ' ')"
            if self.names
            else "slice(array(''), 1, 0)"
        )
        return f"filter({array_sql}, month -> {where})" if where else array_sql

    def each(self, where: str | None = None) -> Column:
        """Explode the months matching ``where`` into an ``invoice_month`` column."""
        return expr(f"explode({self.array(where)}) AS invoice_month")

    def contain(self, column: str = "invoice_month") -> Column:
        """Check whether ``column`` exactly matches one of the month strings."""
        return col(column).isin(*self.names)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``invoice_month`` row per month."""
        return spark.range(1, numPartitions=1).select(self.each())
