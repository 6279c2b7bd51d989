"""Monthly close job that turns service usage files into bills, ledgers and reports."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterbook.audits.gate import to_findings, gate_findings, require_no_violations
from meterbook.audits.ledgers import find_second_month_overwrites
from meterbook.audits.usage import find_ownership_gaps
from meterbook.billing.credits import summarize_credit_by_account
from meterbook.billing.exclusions import (
    build_exclusion_calendar,
    filter_temporary_exclusions,
)
from meterbook.billing.ledgers import Ledgers, get_debit_entries
from meterbook.functions.months import Months, add_months, last_month
from meterbook.plans.billing import build_billed_table
from meterbook.plans.rulebook import Rulebook
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.reports.catalog import STATEMENTS
from meterbook.reports.printing import publish_pdfs
from meterbook.reports.publishing import publish
from meterbook.session import run_concurrently
from meterbook.sources.service_files import Delivery, service_coverage, upload_folder
from meterbook.sources.tables import Tables
from meterbook.storage.locations import Location
from meterbook.storage.monthly import Staging, month_folder, read_months, replace_months
from meterbook.storage.scratch import materialize

log = logging.getLogger(__name__)


class MonthClose:
    """Closes one billing month and writes the results to ``out``.

    The close is idempotent: a month's own ledger entries never change its bills, and every output
    is overwritten rather than appended to. Rerun an interrupted close to complete it; until then,
    no other month can be closed.

    Args:
        tables: Input tables. Their ledgers are used until ``out`` has ledgers of its own.
        out: Folder for all outputs, shared across months.
        month: The month to close; last month by default.
        policy: The site's billing policy, including any rate overrides.
        read_files: Custom reader for the month's files, used instead of the uploads table.
        input_findings: Additional data quality issues in the inputs, in the findings schema.
    """

    delivery: Delivery
    rules: Rulebook
    billed: DataFrame
    credit_use: DataFrame

    def __init__(
        self,
        tables: Tables,
        out: Location,
        month: str | None = None,
        policy: Policy = DEFAULT_POLICY,
        read_files: Callable[[str], Delivery] | None = None,
        input_findings: DataFrame | None = None,
    ):
        self.month = add_months(month) if month else last_month()
        self.out = out
        self.policy = policy
        self.read_files = read_files or self._read_uploads
        self.input_findings = input_findings
        self.staging = Staging(out)
        self.ledgers = Ledgers(out / "ledgers")
        self.ledgers.admit(self.month)
        self.tables = self.ledgers.applied_to(tables)

    def run(self, strict: bool = False) -> DataFrame:
        """Close the month and return its billed lines.

        Raises:
            FindingsError: if ``strict`` and there are findings. The findings and quarantined lines
                are still written, but bills, ledgers and reports are left unchanged.
        """
        self.bill()
        jobs = [self._settle, self.record_notices]
        if strict:
            findings = self.record_findings()
            error_message = f"{self.month} may not close"
            require_no_violations(
                findings, error_message, "finding", "subject", out_dir=self.out.path
            )
        else:
            jobs.append(self.record_findings)
        run_concurrently(self.out.spark, *jobs)

        partition_path = f"billed/{month_folder(self.month)}"
        self.staging.promote(partition_path, partition_path)
        self.billed = read_months(
            self.out / "billed", self.rules.months, self.billed.schema
        )
        self.ledgers.commit(self.month)
        return self.billed

    def bill(self) -> None:
        """Read and bill the month's files. Must run first; changes no published output."""
        rules = Rulebook(self.tables, self.policy, Months((self.month,)))
        self.delivery, _ = run_concurrently(
            self.out.spark,
            lambda: self.read_files(self.month).stored(),
            rules.store_lookups,
        )
        line_count = self.delivery.usage.count()
        self.rules = rules.revised(Months((self.month,), line_count, line_count))
        self.rules.store_movements()
        billed = build_billed_table(self.delivery.usage, self.rules)
        self.billed = replace_months(
            billed, self.staging.folder / "billed", self.rules.months
        )
        self.credit_use = materialize(summarize_credit_by_account(self.billed))
        log.info("billed %d lines for %s", line_count, self.month)

    def record_findings(self) -> DataFrame:
        """Write the month's quarantined lines and findings, and return the findings."""
        delivery = self.delivery
        months = self.rules.months
        quarantine = replace_months(
            delivery.quarantine, self.out / "quarantine", months
        )
        rejected_files = delivery.files.where("status = 'rejected'")
        rejected_files = rejected_files.select(
            "invoice_month", "file_path", "missing_columns"
        )
        findings = [
            gate_findings(self.billed, self.rules),
            to_findings(rejected_files, "rejected_file", "file_path"),
            to_findings(quarantine.drop("raw_line"), "quarantined_line", "file_path"),
        ]
        if self.input_findings is not None:
            findings.append(self.input_findings)
        if delivery.names_services:
            coverage = service_coverage(
                delivery.files, delivery.lines, months, self.policy
            )
            missing_services = coverage.where("is_missing")
            missing_services = missing_services.select(
                "invoice_month", "service", "rejected_files"
            )
            findings.append(to_findings(missing_services, "missing_service", "service"))
        return replace_months(
            reduce(DataFrame.unionByName, findings), self.out / "findings", months
        )

    def record_notices(self) -> None:
        """Write the month's informational notices for staff. These never block a close."""
        months = self.rules.months
        ledger = self.tables.account_ledger
        temporary_exclusions = filter_temporary_exclusions(
            build_exclusion_calendar(self.tables.project_exclusions, months)
        )
        credit_overwrites = find_second_month_overwrites(self.credit_use, ledger)
        notices = [
            to_findings(temporary_exclusions, "timed_exclusion", "project"),
            to_findings(find_ownership_gaps(self.billed), "ownership_gap", "project"),
            to_findings(credit_overwrites, "overwritten_credit_use", "account"),
        ]
        replace_months(
            reduce(DataFrame.unionByName, notices), self.out / "notices", months
        )

    def write_account_ledger(self) -> None:
        """Mark the close as in progress and upsert the account ledger.

        This is the first write that affects other months, so they are blocked until it commits.
        """
        self.ledgers.begin(self.month)
        self.ledgers.update_accounts(
            self.tables.account_ledger, self.credit_use, self.month
        )

    def write_debit_ledger(self) -> None:
        debits = get_debit_entries(self.tables.prepay_entries)
        self.ledgers.update_debits(debits, self.billed, self.month)

    def print_statements(self) -> DataFrame:
        """Publish the month's statements as PDF files, and return a DataFrame listing them."""
        return publish_pdfs(
            STATEMENTS.rows(self.billed, self.rules), self.out, self.rules.months
        )

    def _read_uploads(self, month: str) -> Delivery:
        month_filter = col("file_path").startswith(upload_folder(month))
        return Delivery.of_uploads(
            self.tables.usage_files.where(month_filter), self.policy
        )

    def _settle(self) -> None:
        """Write the ledgers, then publish the reports that depend on them."""
        self.write_account_ledger()
        self.write_debit_ledger()
        publish(self.billed, self.rules, self.out)
