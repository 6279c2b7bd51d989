"""Tests for streaming jobs with out-of-order data and restarts."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterbook.plans.rulebook import Rulebook
from meterbook.sources.service_files import REQUIRED_HEADERS
from meterbook.streaming import intake, spending
from meterbook.streaming.replay import replay
from tests.support import input_table, collect_sorted, write_tables

START = datetime(2024, 2, 1, 13, tzinfo=UTC)


def line(line_id, cost, minute=0, month="2024-01", **overrides):
    metadata = {"delivered_at": START + timedelta(minutes=minute), "service": "Storage"}
    payload = {"invoice_month": month, "account": "a", "cost": cost}
    return {"line_id": line_id, **metadata, **payload, **overrides}


def deliver(job, *rows):
    """Write any rows to a file in the job's source directory and process all available data."""
    source_dir = job.folder / "feed"
    source_dir.make_folder()
    if rows:
        pq.write_table(
            input_table(job.source, rows),
            f"{source_dir}/{len(source_dir.names())}.parquet",
        )
    job.start(source_dir).awaitTermination()


def deliver_with_crash(job, *rows, once_written):
    """Run ``deliver`` with a failure just before or after the job's last write, then restart."""
    original_replace = job.table.replace

    def failing_replace(*args, **kwargs):
        if once_written:
            original_replace(*args, **kwargs)
        raise OSError("stopped on purpose")

    job.table.replace = failing_replace
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(job, *rows)
    job.table.replace = original_replace
    deliver(job)


@pytest.fixture
def rules(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        account_ledger=[("known", "2020-01")],
        billing_rates=[("New Account Credit", "2024-01", None, 100)],
        prepay_contacts=[("Pool",)],
        prepay_projects=[("Pool", "p", "2024-01", "2024-01")],
        prepay_entries=[("Pool", "2023-12", "credit", 50)],
    )
    return Rulebook.open(spark, data_dir)


def test_older_upload_never_replaces_newer_upload(out):
    def make_upload(
        upload_id, name, minute, *costs, header=",".join(REQUIRED_HEADERS.values())
    ):
        return {
            "upload_id": upload_id,
            "file_path": f"Invoices/2024-01/Service Invoices/Storage 2024-01 {name}.csv",
            "uploaded_at": START + timedelta(minutes=minute),
            "csv_text": "\n".join([header, *("," * 12 + cost for cost in costs)]),
        }

    job = intake.FileIngest(out)
    deliver(
        job, make_upload(1, "1", 10, "1", "not a cost"), make_upload(2, "2", 10, "2")
    )
    assert collect_sorted(job.quarantine.read(), "reason") == ["bad_cost"]

    corrections = [
        make_upload(3, "1", 20, "3", "4"),
        make_upload(4, "2", 20, "5", header="Cost"),
    ]
    deliver_with_crash(job, *corrections, once_written=False)
    deliver(job, make_upload(5, "1", 15, "6"), make_upload(6, "2", 15, "7"))
    assert collect_sorted(job.result(), "upload_id", "line_count", "cost") == [
        (3, 2, 7)
    ]
    assert job.quarantine.read().isEmpty()


def test_drops_arbitrarily_late_duplicates_across_restarts(out):
    job = intake.Deduplication(out)
    deliver_with_crash(
        job, line(1, 5), line(2, 5), line(3, 5, project=""), once_written=True
    )
    deliver(job, line(4, 5, minute=10**6), line(5, None))
    assert collect_sorted(job.result(), "line_count", "cost") == [(3, 10)]


def test_late_line_can_merge_two_sessions(out):
    job = intake.DeliverySessions(out, quiet_minutes=30)
    deliver(job, line(1, 1, minute=0), line(2, 2, minute=60), line(3, 4, minute=90.001))
    assert job.result().count() == 3
    deliver_with_crash(job, line(4, 8, minute=30), once_written=True)
    metrics = collect_sorted(
        job.result(), "line_count", "late_lines", "cost", by="first_delivered"
    )
    assert metrics == [(3, 1, 11), (1, 1, 4)]


@pytest.mark.parametrize("once_written", [False, True])
def test_retried_batch_is_counted_exactly_once(rules, out, once_written):
    job = spending.AccountTotals(out, rules)
    deliver(
        job, line(1, 1), line(2, 2, cluster_name="ocp-test"), line(3, 4, account=None)
    )
    deliver_with_crash(
        job, line(4, 8), line(5, 16, account=None), once_written=once_written
    )
    assert collect_sorted(
        job.result(), "account", "line_count", "billable_cost", "nonbillable_cost"
    ) == [
        (None, 2, 20, 0),
        ("a", 3, 9, 2),
    ]


def test_late_line_reallocates_credit_from_already_billed_lines(rules, out):
    job = spending.IncrementalBilling(out, rules)
    deliver(job, line(5, 80, project="p-1"), line(9, 10, month="2024-02"))
    february_files = job.table.read(["2024-02"]).inputFiles()
    deliver(job, line(1, 90))

    assert collect_sorted(
        job.table.read(), "line_id", "credit", "prepaid_used", "balance"
    ) == [
        (1, 90, None, 0),
        (5, 10, 50, 20),
        (9, 10, None, 0),
    ]
    assert job.table.read(["2024-02"]).inputFiles() == february_files


def test_late_line_rewrites_only_its_account_and_group_buckets(rules, out):
    job = spending.IncrementalBilling(out, rules, buckets=32)
    other_lines = [line(100 + i, 1, account=f"other{i}") for i in range(60)]
    deliver(
        job,
        line(5, 40, account="known", project="p-1"),
        line(6, 1, account=None),
        *other_lines,
    )
    files_before = set(job.table.read().inputFiles())
    deliver(job, line(1, 130, project="p-2"))

    assert (
        len(files_before) > 20
        and len(files_before - set(job.table.read().inputFiles())) <= 2
    )
    billed_rows = collect_sorted(job.table.read(), "line_id", "prepaid_used", "balance")
    assert len(billed_rows) == 63 and billed_rows[:3] == [
        (1, 30, 0),
        (5, 20, 20),
        (6, None, 1),
    ]


def test_late_line_backdates_first_month_of_new_account(rules, out):
    job = spending.NewAccounts(out, rules)
    deliver(
        job,
        line(1, 1, month="2024-03"),
        line(2, 1, account="known"),
        line(3, 1, account=None),
    )
    deliver(job, line(4, 1, minute=5))
    actual_df = job.result().selectExpr(
        "account", "first_month", "unix_seconds(first_delivered) AS at"
    )
    assert collect_sorted(actual_df) == [("a", "2024-01", START.timestamp())]

    files_before = job.table.read().inputFiles()
    deliver(job, line(5, 1, minute=9))
    assert job.table.read().inputFiles() == files_before


def test_refunds_reduce_prepay_drawdown(rules, out):
    job = spending.PrepayDrawdown(out, rules.tables)
    deliver(job, line(1, 70, project="p-1"), line(2, 9, project="p", month="2024-02"))
    assert collect_sorted(job.result()) == [("2024-01", "Pool", 1, 50, 70, 0, 20)]
    deliver(job, line(3, -30, project="p-2"))
    assert collect_sorted(job.result()) == [("2024-01", "Pool", 2, 50, 40, 10, 0)]


def test_alert_fires_once_even_if_refunds_drop_spend_below_threshold(
    out, any_group_size
):
    job = spending.SpendAlerts(out)
    deliver(
        job,
        *(line(20 - n, 50, minute=n // 2) for n in range(12)),
        line(30, -400, minute=9),
    )
    deliver_with_crash(
        job, *(line(n, 500, minute=20) for n in range(40, 52)), once_written=False
    )
    assert collect_sorted(job.result(), "threshold", "line_id", "running_cost") == [
        (500, 12, 500),
        (1000, 41, 1200),
        (5000, 49, 5200),
    ]


def test_running_job_processes_files_as_they_arrive(out):
    job = spending.SpendAlerts(out)
    source_dir = out / "feed"
    source_dir.make_folder()
    query = job.start(source_dir, every="100 milliseconds")
    try:
        for batch_id, expected in enumerate([[], [500], [500, 1000]]):
            staged_file = out / f"{batch_id}.parquet"
            pq.write_table(
                input_table("usage_lines", [line(batch_id, 400, batch_id)]),
                staged_file.path,
            )
            staged_file.move_to(source_dir / f"{batch_id}.parquet")
            while job.table.label() != batch_id:
                query.processAllAvailable()
            assert collect_sorted(job.result(), "threshold") == expected
    finally:
        query.stop()


def test_replay_runs_in_batches_and_processes_each_line_once(spark, out):
    history_df = spark.createDataFrame(
        input_table("usage_lines", [line(n, n, n) for n in range(20)])
    )
    for _ in range(2):
        job = intake.Deduplication(out)
        assert collect_sorted(
            replay(history_df, job, batches=4), "line_count", "cost"
        ) == [(20, 190)]
        assert job.table.latest_version() == 4

    extended_df = history_df.union(
        spark.createDataFrame(input_table("usage_lines", [line(20, 99, 3)]))
    )
    assert collect_sorted(
        replay(extended_df, intake.Deduplication(out)), "line_count", "cost"
    ) == [(21, 289)]
