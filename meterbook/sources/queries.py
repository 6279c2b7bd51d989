"""Validate and ingest the raw inputs in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterbook.policy import DEFAULT_POLICY, Policy
from meterbook.sources import service_files
from meterbook.sources.registry import (
    COMPARED_COLUMNS,
    flatten_registry,
    registry_changes,
)
from meterbook.sources.side_files import LOADED
from meterbook.sources.side_import import (
    LEDGER_KINDS,
    RULE_KINDS,
    SideImport,
    flatten_rules,
)
from meterbook.sources.tables import Tables
from meterbook.storage.locations import Location
from meterbook.storage.monthly import replace_months
from meterbook.storage.scratch import output_folder, scratch_scope


def registry_flatten(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest valid registry record for each allocation."""
    return flatten_registry(Tables(spark, data_dir).registry_records, policy).drop(
        "stated_course"
    )


def usage_file_check(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each upload's status (ignored, superseded, rejected, accepted) and missing columns."""
    return service_files.check_uploads(
        Tables(spark, data_dir).usage_files, policy
    ).select(
        "upload_id",
        "file_path",
        "invoice_month",
        "service",
        "status",
        "missing_columns",
    )


def usage_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load the accepted uploads into ``usage`` and ``quarantine`` tables; return the usage."""
    uploads = Tables(spark, data_dir).usage_files
    months = service_files.pending_months(uploads, policy)
    output_location = output_folder(spark, out_dir)
    with scratch_scope():
        usage = service_files.Delivery.of_uploads(uploads, policy).load(
            output_location, months
        )
    return usage.select(
        "file_path",
        "line_no",
        "invoice_month",
        "service",
        *service_files.REQUIRED_HEADERS,
    )


def usage_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Quarantine and return invalid lines so that the services can correct them."""
    uploads = Tables(spark, data_dir).usage_files
    checked_uploads = service_files.check_uploads(uploads, policy)
    parsed_lines = service_files.parse_lines(
        service_files.extract_upload_lines(checked_uploads)
    )
    # explode() blocks predicate pushdown, which would move all the parsing below the shuffle.
    quarantined = parsed_lines.selectExpr(
        "invoice_month",
        "file_path",
        "line_no",
        "explode(array(reason)) AS reason",
        "raw_line",
    ).where("reason IS NOT NULL")
    table_location = output_folder(spark, out_dir) / "quarantine"
    months = service_files.pending_months(uploads, policy)
    return replace_months(quarantined, table_location, months).drop("invoice_month")


def service_file_coverage(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report which services have delivered usable files for each pending month."""
    uploads = Tables(spark, data_dir).usage_files
    checked_uploads = service_files.check_uploads(uploads, policy)
    months = service_files.pending_months(uploads, policy)
    parsed_lines = service_files.parse_lines(
        service_files.extract_upload_lines(checked_uploads)
    )
    return service_files.service_coverage(checked_uploads, parsed_lines, months, policy)


def _run_import(
    tables: Tables, kinds: Sequence[str], out_dir: str | None, folder: str | None
) -> SideImport:
    """Import from ``folder`` (default: the ``side_files`` table) into ``<out_dir>/tables``."""
    if folder is None:
        imported = SideImport.of_table(tables.side_files, kinds)
    else:
        imported = SideImport.of_folder(Location(tables.spark, folder), kinds)
    imported.write(output_folder(tables.spark, out_dir) / "tables")
    return imported


def ledger_file_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Import the account ledger, prepay and alias files, and return each line with its status."""
    entries = _run_import(
        Tables(spark, data_dir), LEDGER_KINDS, out_dir, folder
    ).all_entries()
    return entries.selectExpr(
        *("file_id", "place AS line_no", "kind", "status"),
        *("account", "first_month", "initial_credit", "first_used", "second_used"),
        *("group_name", "entry_month", "amount", "contact_email", "managed"),
        *("base_project", "start_month", "end_month", "alias_line"),
    )


def rule_file_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Import the exclusion and institution YAML files, and return each entry with its status."""
    imported = _run_import(Tables(spark, data_dir), RULE_KINDS, out_dir, folder)
    return flatten_rules(imported.all_entries())


def registry_dump_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Import a new registry dump and return its diff against the stored registry."""
    tables = Tables(spark, data_dir)
    entries = (
        _run_import(tables, ["registry"], out_dir, folder)
        .entries["registry"]
        .where(LOADED)
    )
    dump = entries.selectExpr(
        "struct(file_id, place AS entry_no) AS record_no", "record_json"
    )
    stored = flatten_registry(tables.registry_records, policy)
    return registry_changes(stored, flatten_registry(dump, policy)).select(
        *("project_id", "cluster_name", "change", *COMPARED_COLUMNS),
        *("record_no.*", "old_project", "old_account"),
    )
