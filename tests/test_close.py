"""Check the monthly close and the backfill against a month-by-month SQL reference."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from meterbook.analytics.funds import compute_balance_rollforward
from meterbook.audits.queries import account_ledger_reconciliation, debit_reconciliation
from meterbook.billing.ledgers import Ledgers
from meterbook.errors import FindingsError, UnfinishedCloseError
from meterbook.plans import close
from meterbook.plans.backfill import Backfill
from meterbook.plans.close import MonthClose
from meterbook.plans.queries import (
    close_resume_ledgers,
    history_backfill,
    monthly_close,
)
from meterbook.plans.rulebook import Rulebook
from meterbook.reports.catalog import REPORTS
from meterbook.sources.service_files import REQUIRED_HEADERS
from meterbook.sources.tables import Tables
from tests.month_by_month import closed_ledgers, rebilled_history
from tests.support import assert_same_rows, collect_sorted, write_tables


def test_resumed_close_produces_same_ledgers_as_uninterrupted_close(
    spark, untidy_dir, out
):
    assert_same_rows(
        close_resume_ledgers(spark, untidy_dir, out.path), closed_ledgers(untidy_dir)
    )

    ledgers = Ledgers(out / "ledgers")
    assert (ledgers.accounts.latest_version(), ledgers.debits.latest_version()) == (
        3,
        2,
    )
    for month in ("2026-01", "2026-02"):
        assert set((out / "reports" / month).names()) == {
            "archive",
            *(r.name for r in REPORTS),
        }
    notices_df = spark.read.parquet((out / "notices").path)
    assert set(collect_sorted(notices_df, "finding")) >= {
        "ownership_gap",
        "timed_exclusion",
    }

    def read_latest_archive(ledger_name):
        return spark.read.parquet(
            str(max((Path(ledgers.archive.path) / ledger_name).iterdir()))
        )

    assert_same_rows(read_latest_archive("accounts"), ledgers.accounts.read().toArrow())
    assert_same_rows(
        read_latest_archive("debits"), ledgers.debits.read(version=1).toArrow()
    )


def test_unfinished_close_blocks_other_months_and_rebills_identically(
    spark, untidy_dir, out
):
    tables = Tables(spark, untidy_dir)
    first_run = MonthClose(tables, out, "2026-1")
    first_run.bill()
    first_run.write_account_ledger()
    with pytest.raises(UnfinishedCloseError, match="close 2026-01 again"):
        MonthClose(tables, out, "2026-02")

    first_run.write_debit_ledger()
    rerun = MonthClose(tables, out, "2026-01")
    rerun.bill()
    assert_same_rows(rerun.billed, first_run.billed.toArrow())


def write_prepaid_tables(data_dir, cost):
    """Write a group with 1,000 prepaid, one loaded December line and one uploaded January line."""
    text = ",".join(REQUIRED_HEADERS.values()) + f"\n,p-1,,a,stack,,,,,1,CPU,1,{cost}"
    path = "Invoices/2026-01/Service Invoices/Storage 2026-01 1.csv"
    return write_tables(
        data_dir,
        usage_lines=[
            {"invoice_month": "2025-12", "project": "p-1", "account": "b", "cost": 5}
        ],
        usage_files=[(path, datetime(2026, 2, 1, tzinfo=UTC), text)],
        prepay_contacts=[("Pool",)],
        prepay_projects=[("Pool", "p", "2025-01", "2026-12")],
        prepay_entries=[("Pool", "2025-01", "credit", 1000)],
    )


def test_failed_strict_close_records_findings_without_publishing(
    spark, untidy_dir, out
):
    with pytest.raises(FindingsError, match="2026-02 may not close"):
        monthly_close(spark, untidy_dir, out.path, "2026-02", strict=True)

    assert out.names() == ["_staging", "findings", "offenders", "quarantine"]
    findings_df = spark.read.parquet((out / "findings").path)
    assert set(collect_sorted(findings_df, "finding")) >= {
        "missing_service",
        "overdrawn_group",
        "quarantined_line",
        "rejected_file",
        "uncovered_project",
        "unknown_group",
    }
    detail = findings_df.where("finding = 'quarantined_line'").first().detail
    assert json.loads(detail).keys() == {"line_no", "reason"}


@pytest.fixture(scope="module")
def history(untidy_dir):
    return rebilled_history(untidy_dir)


def test_backfill_matches_month_by_month_billing(spark, untidy_dir, history, out):
    backfill = Backfill(Rulebook.open(spark, untidy_dir))
    for _ in range(2):
        assert_same_rows(backfill.write(out), history["history_backfill"])
        assert_same_rows(Ledgers(out / "rebuilt_ledgers").entries(), history["ledgers"])
    assert_same_rows(
        compute_balance_rollforward(backfill.group_history),
        history["prepay_rollforward"],
    )


@pytest.mark.parametrize("query", [debit_reconciliation, account_ledger_reconciliation])
def test_ledger_reconciliation_matches_reference_sql(spark, untidy_dir, history, query):
    assert_same_rows(query(spark, untidy_dir), history[query.__name__])
