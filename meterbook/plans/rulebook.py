"""Everything besides the usage itself that decides a bill."""

from collections.abc import Callable
from functools import partial
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from meterbook.billing import prepay
from meterbook.billing.aliases import resolve_aliases
from meterbook.billing.directory import Directory
from meterbook.billing.rates import RateCard
from meterbook.functions.months import Months
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.session import run_concurrently
from meterbook.sources.registry import flatten_registry
from meterbook.sources.tables import Tables
from meterbook.storage.locations import Location
from meterbook.storage.monthly import read_months, stored_months
from meterbook.storage.scratch import materialize

_UNDATED_TABLES = ("registry", "aliases", "directory")


def _worked_out_once(method: Callable) -> property:
    """Like ``cached_property``, but threads that ask at the same time wait for one answer."""
    name = method.__name__

    def get(rules: "Rulebook"):
        with rules._locks.setdefault(name, Lock()):
            if name not in rules._known:
                rules._known[name] = method(rules)
        return rules._known[name]

    return property(get, doc=method.__doc__)


class Rulebook:
    """The side tables, prepared for some months. Each is worked out when it is first needed.

    Args:
        tables: The input tables.
        policy: The site's billing policy.
        months: The months to bill; by default those of the ``usage_lines`` table.

    Attributes:
        billed: The stored billed lines that stand in for billing the usage again, if any.
    """

    def __init__(
        self,
        tables: Tables,
        policy: Policy = DEFAULT_POLICY,
        months: Months | None = None,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.policy = policy
        self._known = {} if months is None else {"months": months}
        self._locks = {}
        self.billed: DataFrame | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        policy: Policy = DEFAULT_POLICY,
        billed_dir: str | None = None,
    ) -> Self:
        """The rulebook for all loaded usage in a folder of tables, or for a stored billed table."""
        if billed_dir is None:
            return cls(Tables(spark, data_dir), policy)
        table = Location(spark, billed_dir)
        rules = cls(Tables(spark, data_dir), policy, stored_months(table))
        rules.billed = read_months(table, rules.months)
        return rules

    def revised(self, months: Months | None = None, **tables: DataFrame) -> "Rulebook":
        """The same registry, aliases and directory, for other months or with other ledgers."""
        revised = Rulebook(
            self.tables.replace(**tables), self.policy, months or self.months
        )
        revised._known |= {
            name: self._known[name] for name in _UNDATED_TABLES if name in self._known
        }
        return revised

    def ending_with(self, month: str | None = None, count: int = 1) -> "Rulebook":
        """Narrowed to the usage of ``count`` calendar months up to ``month``, or to the latest."""
        months = self.months.ending_with(month, count)
        if self.billed is None:
            return self.revised(
                months, usage_lines=self.tables.usage_lines.where(months.contain())
            )
        narrowed = self.revised(months)
        narrowed.billed = self.billed.where(months.contain())
        return narrowed

    def prepare(self, *names: str) -> None:
        """Work out the named parts side by side, since several need a small Spark job first."""
        unknown = [name for name in names if name not in self._known]
        run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in unknown)
        )

    def store_lookups(self) -> None:
        """Compute the registry and the aliases once, for a job that bills many batches."""
        self.prepare(*_UNDATED_TABLES)
        self._known["registry"], self._known["aliases"] = run_concurrently(
            self.spark,
            lambda: materialize(self.registry),
            lambda: materialize(self.aliases),
        )

    def store_movements(self) -> None:
        """Sum up the prepay entries once, for a job that both spends and checks the balances."""
        self._known["movements"] = materialize(self.movements)

    @_worked_out_once
    def months(self) -> Months:
        """The months that dated rules are worked out for."""
        return Months.of(self.tables.usage_lines)

    @_worked_out_once
    def registry(self) -> DataFrame:
        """The current record of every allocation."""
        return flatten_registry(self.tables.registry_records, self.policy)

    @_worked_out_once
    def aliases(self) -> DataFrame:
        """The canonical name of every alias."""
        return resolve_aliases(self.tables.account_aliases)

    @_worked_out_once
    def directory(self) -> Directory:
        """The institutions."""
        return Directory(self.tables.institutions)

    @_worked_out_once
    def rates(self) -> RateCard:
        """The settings of each month."""
        return RateCard(self.tables.billing_rates, self.months, self.policy)

    @_worked_out_once
    def groups(self) -> DataFrame:
        """The prepay groups, with contact and institution."""
        return prepay.with_institution(
            prepay.groups(self.tables.prepay_contacts), self.directory
        )

    @_worked_out_once
    def movements(self) -> DataFrame:
        """The prepay groups, with what each has paid in and spent by month."""
        return prepay.with_movements(
            self.groups, self.tables.prepay_entries, self.months
        )

    @_worked_out_once
    def funded_groups(self) -> DataFrame:
        """The prepay groups, with their budgets as well."""
        return prepay.compute_budgets_from_movements(self.movements, self.months)

    @_worked_out_once
    def payers(self) -> DataFrame:
        """The groups that pay for each base project."""
        return prepay.payers(self.tables.prepay_projects, self.groups, self.months)

    @_worked_out_once
    def funded_payers(self) -> DataFrame:
        """The groups that pay for each base project, with their budgets."""
        return prepay.payers(
            self.tables.prepay_projects, self.funded_groups, self.months
        )
