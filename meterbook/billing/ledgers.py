"""Billing state persisted across months: new-account credit and prepaid debits."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.errors import BillingError, UnfinishedCloseError
from meterbook.functions.money import round_to_cents, total
from meterbook.operators.joins import absent_from
from meterbook.sources.tables import Tables
from meterbook.storage.locations import Location, time_stamp
from meterbook.storage.scratch import materialize
from meterbook.storage.versioned import VersionedTable


def upsert_account_entries(ledger: DataFrame, credit_usage: DataFrame) -> DataFrame:
    """Upsert one month of ``credits.summarize_credit_by_account`` output into the account ledger.

    Records the credit granted and used for new accounts, and the credit used for accounts in their
    second month. Existing entries keep their order; new entries are appended, sorted by account.
    """
    changes = materialize(credit_usage.where("age IN (0, 1)"))
    updated = ledger.join(changes, "account", "left").select(
        "entry_no",
        "account",
        expr("IF(age = 0, invoice_month, first_month) AS first_month"),
        expr("IF(age = 0, budget, initial_credit) AS initial_credit"),
        expr("IF(age = 0, used, first_used) AS first_used"),
        round_to_cents(
            "CASE age WHEN 0 THEN 0 WHEN 1 THEN used ELSE second_used END"
        ).alias("second_used"),
    )
    max_entry_no = ledger.selectExpr("max(entry_no)").first()[0] or 0
    new_entries = build_new_account_entries(absent_from(changes, ledger, "account"))
    return updated.unionByName(assign_entry_numbers(new_entries, after=max_entry_no))


def build_new_account_entries(credit_usage: DataFrame) -> DataFrame:
    """Build ledger entries, without ``entry_no``, from first-month ``credit_usage``."""
    return credit_usage.selectExpr(
        "account",
        "invoice_month AS first_month",
        "budget AS initial_credit",
        "used AS first_used",
    ).withColumn("second_used", round_to_cents("0"))


def assign_entry_numbers(entries: DataFrame, after: int = 0) -> DataFrame:
    """Assign an increasing ``entry_no``, possibly with gaps, ordered by first month and account."""
    sorted_entries = entries.orderBy("first_month", "account")
    return sorted_entries.selectExpr(
        f"{after} + 1L + monotonically_increasing_id() AS entry_no", "*"
    )


def get_debit_entries(prepay_entries: DataFrame) -> DataFrame:
    """Return the debit ledger: the ``group_name``, ``entry_month`` and ``amount`` of each debit."""
    return prepay_entries.where("kind = 'debit'").drop("kind")


def replace_debits(prepay_entries: DataFrame, debits: DataFrame) -> DataFrame:
    """Replace the debits in ``prepay_entries`` with ``debits``, keeping the credits."""
    credits = prepay_entries.where("kind = 'credit'")
    return credits.unionByName(debits.selectExpr("*", "'debit' AS kind"))


def upsert_debits(debits: DataFrame, billed_lines: DataFrame) -> DataFrame:
    """Upsert each group's monthly prepaid spending into ``debits``, for positive totals only."""
    join_keys = ["group_name", "entry_month"]
    spending = materialize(
        billed_lines.where("group_name IS NOT NULL")
        .groupBy("group_name", expr("invoice_month AS entry_month"))
        .agg(total("prepaid_used").alias("spent"))
        .where("spent > 0")
    )
    updated = debits.join(spending, join_keys, "left").selectExpr(
        *join_keys, "nvl(spent, amount) AS amount"
    )
    new_entries = absent_from(spending, debits, *join_keys).withColumnRenamed(
        "spent", "amount"
    )
    return updated.unionByName(new_entries)


class Ledgers:
    """The account and debit ledgers, stored as versioned tables in one directory.

    Each table is labelled with its last processed month. Until a ledger has been written here,
    reads fall back to the corresponding input table. Input tables are never modified.

    A monthly close appends an intent record to a write-ahead journal before any writes, and a commit
    record after all of them. In between, the ledgers may be inconsistent and no other month may use
    them.
    """

    def __init__(self, folder: Location):
        self.accounts = VersionedTable(folder / "accounts")
        self.debits = VersionedTable(folder / "debits")
        self.archive = folder / "archive"
        self.journal = folder / "journal"

    def applied_to(self, tables: Tables) -> Tables:
        """Return ``tables`` with each ledger replaced by its latest stored version, if any."""
        if self.accounts.exists():
            tables = tables.replace(account_ledger=self.accounts.read())
        if self.debits.exists():
            entries = replace_debits(tables.prepay_entries, self.debits.read())
            tables = tables.replace(prepay_entries=entries)
        return tables

    def unfinished_month(self) -> str | None:
        """Return the month whose close is uncommitted or was written to only one ledger, if any."""
        for filename in self._journal_names()[-1:]:
            if (record := json.loads((self.journal / filename).read_text()))[
                "step"
            ] == "intent":
                return record["month"]
        labels = {self.accounts.label(), self.debits.label()}
        return max(labels - {None}) if len(labels) > 1 else None

    def admit(self, month: str) -> None:
        """Raise ``UnfinishedCloseError`` if a different month has an unfinished close."""
        if (pending_month := self.unfinished_month()) not in (None, month):
            raise UnfinishedCloseError(
                f"close {pending_month} again before closing {month}"
            )

    def begin(self, month: str) -> None:
        """Append an intent record to the journal before the close of ``month`` writes anything."""
        self._enter(step="intent", month=month)

    def commit(self, month: str) -> None:
        """Append a commit record for ``month`` to the journal, with the resulting ledger versions."""
        accounts_version = self.accounts.latest_version()
        debits_version = self.debits.latest_version()
        self._enter(
            step="commit", month=month, accounts=accounts_version, debits=debits_version
        )

    def adopt(self, rebuilt_ledgers: "Ledgers") -> None:
        """Promote the ledgers of a completed backfill. Raise if the live ledgers are ahead of it."""
        month = rebuilt_ledgers.accounts.label()
        if month is None or rebuilt_ledgers.unfinished_month():
            raise BillingError("the backfill has not finished")
        if (live_month := self.accounts.label() or month) > month:
            raise BillingError(
                f"the live ledgers reach {live_month}, the rebuilt ones only {month}"
            )
        self.admit(month)
        self.store(
            rebuilt_ledgers.accounts.read(), rebuilt_ledgers.debits.read(), month
        )

    def store(self, accounts: DataFrame, debits: DataFrame, month: str) -> None:
        """Write and commit new versions of both ledgers, labelled with ``month``."""
        self.begin(month)
        self.accounts.replace(accounts, label=month)
        self.debits.replace(debits, label=month)
        self.commit(month)

    def correct(self, tables: Mapping[str, DataFrame]) -> None:
        """Write manually corrected ledgers as new versions. ``tables`` is keyed by input name."""
        if "account_ledger" in tables:
            self.accounts.replace(tables["account_ledger"], self.accounts.label())
        if "prepay_entries" in tables:
            self.debits.replace(
                get_debit_entries(tables["prepay_entries"]), self.debits.label()
            )

    def entries(self) -> DataFrame:
        """Return the union of both stored ledgers, with a ``ledger`` column identifying the source."""
        accounts = self.accounts.read().selectExpr(
            "'account' AS ledger",
            "account AS holder",
            "first_month AS entry_month",
            "initial_credit AS amount",
            "first_used",
            "second_used",
        )
        debits = self.debits.read().selectExpr(
            "'debit' AS ledger", "group_name AS holder", "entry_month", "amount"
        )
        return accounts.unionByName(debits, allowMissingColumns=True)

    def update_accounts(
        self, ledger: DataFrame, credit_usage: DataFrame, month: str
    ) -> None:
        """Upsert the month's credit usage into ``ledger``, then store and archive the result."""
        self.accounts.replace(upsert_account_entries(ledger, credit_usage), label=month)
        self.accounts.read().write.parquet(
            (self.archive / "accounts" / time_stamp()).path
        )

    def update_debits(
        self, debits: DataFrame, billed_lines: DataFrame, month: str
    ) -> None:
        """Archive the current ``debits``, then upsert the month's spending and store the result."""
        debits.write.parquet((self.archive / "debits" / time_stamp()).path)
        self.debits.replace(upsert_debits(debits, billed_lines), label=month)

    def _journal_names(self) -> list[str]:
        return [
            filename for filename in self.journal.names() if filename.endswith(".json")
        ]

    def _enter(self, **record: str | int) -> None:
        temp_file = self.journal / f"{time_stamp()}.draft"
        temp_file.write_text(json.dumps(record))
        temp_file.move_to(self.journal / f"{len(self._journal_names()) + 1:010d}.json")
