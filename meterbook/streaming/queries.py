"""Entry points that run each streaming job over the historical data in a directory of tables.

Each function stores its job's tables and checkpoint under ``out_dir`` and returns the job's result.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from meterbook.plans.rulebook import Rulebook
from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.sources.tables import Tables
from meterbook.storage.scratch import output_folder
from meterbook.streaming import intake, spending
from meterbook.streaming.replay import replay


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Ingest service files as they are uploaded and return the final usage totals per file."""
    job = intake.FileIngest(output_folder(spark, out_dir) / "file_ingest", policy)
    return replay(Tables(spark, data_dir).usage_files, job)


def stream_dedup_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Deduplicate usage lines and return their totals by month and service.

    The first run fixes the number of state ``partitions``, which defaults to the session's setting.
    """
    job = intake.Deduplication(output_folder(spark, out_dir) / "distinct_lines")
    return replay(Tables(spark, data_dir).usage_lines, job, partitions=partitions)


def stream_delivery_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quiet_minutes: int = intake.SESSION_GAP_MINUTES,
) -> DataFrame:
    """Sessionize deliveries by service and month, and count the late lines in each session."""
    job = intake.DeliverySessions(
        output_folder(spark, out_dir) / "sessions", quiet_minutes
    )
    return replay(Tables(spark, data_dir).usage_lines, job)


def stream_account_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally aggregate billable and non-billable cost by account and month."""
    rules = Rulebook.open(spark, data_dir, policy)
    job = spending.AccountTotals(
        output_folder(spark, out_dir) / "account_totals", rules
    )
    return replay(rules.tables.usage_lines, job)


def stream_new_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Register accounts that are missing from the ledger as their usage arrives."""
    rules = Rulebook.open(spark, data_dir, policy)
    job = spending.NewAccounts(output_folder(spark, out_dir) / "new_accounts", rules)
    return replay(rules.tables.usage_lines, job)


def stream_incremental_billing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update a billed table and return its totals by month and account."""
    rules = Rulebook.open(spark, data_dir, policy)
    job = spending.IncrementalBilling(
        output_folder(spark, out_dir) / "running_bills", rules
    )
    return replay(rules.tables.usage_lines, job)


def stream_prepay_drawdown(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each prepay group's gross usage against its budget as usage arrives."""
    tables = Tables(spark, data_dir)
    job = spending.PrepayDrawdown(output_folder(spark, out_dir) / "drawdown", tables)
    return replay(tables.usage_lines, job)


def stream_spend_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Sequence[Decimal] = spending.ALERT_THRESHOLDS,
) -> DataFrame:
    """Emit an alert the first time an account's monthly cost reaches each threshold."""
    job = spending.SpendAlerts(
        output_folder(spark, out_dir) / "spend_alerts", thresholds
    )
    return replay(Tables(spark, data_dir).usage_lines, job)
