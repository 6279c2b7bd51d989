"""Close a month directly from a folder tree, without loading tables first.

Services upload to ``Invoices/<month>/Service Invoices``. ``Side Files`` has a file or a folder
of pages for each kind of manually maintained input, such as ``ledger.csv`` or ``registry/``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meterbook.audits.gate import to_findings
from meterbook.billing.ledgers import Ledgers
from meterbook.functions.money import sum_columns
from meterbook.functions.months import add_months, last_month
from meterbook.plans.close import MonthClose
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.sources.service_files import Delivery, service_coverage
from meterbook.sources.side_files import FILE_KINDS
from meterbook.sources.side_import import SideImport
from meterbook.sources.tables import Tables
from meterbook.storage.locations import Location
from meterbook.storage.monthly import Staging

SIDE_FOLDER = "Side Files"
_AMOUNT_COLUMNS = (
    "cost",
    "credit",
    "subsidy",
    "prepaid_used",
    "account_balance",
    "balance",
)


def close_folder(
    root: Location,
    out: Location,
    month: str | None = None,
    billing_rates: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Close ``month`` into ``out`` using ``MonthClose``, and return a summary per uploaded file.

    Each row has the file's status, line counts and billed amounts. A service with no accepted file
    gets a row with status "missing". Unreadable side-file entries are also recorded as findings.
    Rates come from ``billing_rates`` if provided. The ledgers are also exported as CSV to
    ``ledger_files``; nothing under ``root`` is modified.
    """
    month = add_months(month) if month else last_month()
    table_overrides = {} if billing_rates is None else {"billing_rates": billing_rates}
    kinds = [
        name for name, kind in FILE_KINDS.items() if kind.table not in table_overrides
    ]
    side_import = SideImport.of_folder(root / SIDE_FOLDER, kinds)
    rejects = side_import.rejects().withColumn("invoice_month", lit(month))
    close = MonthClose(
        Tables(root.spark, **side_import.tables(), **table_overrides),
        out,
        month,
        policy,
        read_files=lambda month: Delivery.of_tree(root, month, policy),
        input_findings=to_findings(rejects, "unreadable_entry", "kind"),
    )
    close.run(strict)
    export_ledgers(close.ledgers, out / "ledger_files")
    return _summarize_by_file(close)


def export_ledgers(ledgers: Ledgers, folder: Location) -> None:
    """Export both ledgers as re-importable CSV, with a copy in the ``archive`` subfolder."""
    staging = Staging(folder)
    for kind, ledger in (("ledger", ledgers.accounts), ("debits", ledgers.debits)):
        for relative_path in (f"archive/{staging.stamp}/{kind}", kind):
            FILE_KINDS[kind].write(ledger.read(), staging.folder / relative_path)
            staging.promote(relative_path, relative_path)


def _summarize_by_file(close: MonthClose) -> DataFrame:
    files = close.delivery.files
    lines = close.delivery.lines
    keys = ["file_path", "service"]
    coverage = service_coverage(files, lines, close.rules.months, close.policy)
    combined_df = files.select(*keys, "status")
    for df in (
        coverage.where("is_missing").selectExpr("service", "'missing' AS status"),
        lines.where("reason IS NOT NULL").select(*keys, "reason"),
        close.billed.select(*keys, "line_id", *_AMOUNT_COLUMNS),
    ):
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df.groupBy(*keys).agg(
        expr("max(status) AS status"),
        expr("count(line_id) AS line_count"),
        expr("count(reason) AS bad_lines"),
        *sum_columns(*_AMOUNT_COLUMNS),
    )
