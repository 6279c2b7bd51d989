"""Input table schemas and display names for CSV headers."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterbook.errors import MissingColumnsError
from meterbook.functions.money import MONEY_TYPE, RATE_TYPE

log = logging.getLogger(__name__)

# Columns that a service reports for each usage line, excluding the month.
SOURCE_COLUMNS = {
    "project": "string",
    "project_id": "string",
    "account": "string",
    "cluster_name": "string",
    "invoice_email": "string",
    "invoice_address": "string",
    "institution": "string",
    "institution_code": "string",
    "su_hours": "bigint",
    "su_type": "string",
    "rate": RATE_TYPE,
    "cost": MONEY_TYPE,
}

# Columns required for billing. Budgets are consumed in line_id order, so it must be unique.
LINE_COLUMNS = {"line_id": "bigint", "invoice_month": "string", **SOURCE_COLUMNS}

# Lines that match on all of these columns are duplicates.
CONTENT_COLUMNS = ("invoice_month", *SOURCE_COLUMNS, "service")

TABLES = {
    "usage_lines": {**LINE_COLUMNS, "service": "string", "delivered_at": "timestamp"},
    "usage_files": {
        "upload_id": "bigint",
        "file_path": "string",
        "uploaded_at": "timestamp",
        "csv_text": "string",
    },
    "registry_records": {"record_no": "bigint", "record_json": "string"},
    "account_aliases": {"line_no": "bigint", "alias_line": "string"},
    "institutions": {
        "entry_no": "bigint",
        "display_name": "string",
        "domains": "array<string>",
        "partner_since": "string",
        "include_in_total": "boolean",
        "courses_nonbillable": "boolean",
        "extra_keys": "array<string>",
    },
    "account_exclusions": {
        "entry_no": "bigint",
        "account": "string",
        "non_billed_su_types": "array<struct<name:string>>",
    },
    "project_exclusions": {
        "entry_no": "bigint",
        "project": "string",
        "start_month": "string",
        "end_month": "string",
        "is_billable": "boolean",
        "clusters": "array<struct<name:string,start_month:string,end_month:string>>",
    },
    "account_ledger": {
        "entry_no": "bigint",
        "account": "string",
        "first_month": "string",
        "initial_credit": MONEY_TYPE,
        "first_used": MONEY_TYPE,
        "second_used": MONEY_TYPE,
    },
    "prepay_contacts": {
        "entry_no": "bigint",
        "group_name": "string",
        "contact_email": "string",
        "managed": "string",
    },
    "prepay_projects": {
        "group_name": "string",
        "base_project": "string",
        "start_month": "string",
        "end_month": "string",
    },
    "prepay_entries": {
        "group_name": "string",
        "entry_month": "string",
        "kind": "string",
        "amount": MONEY_TYPE,
    },
    "billing_rates": {
        "entry_no": "bigint",
        "rate_name": "string",
        "from_month": "string",
        "until_month": "string",
        "rate_value": RATE_TYPE,
    },
    "side_files": {"file_id": "bigint", "kind": "string", "file_text": "string"},
}

# Column headers used in service files and reports.
DISPLAY_NAMES = {
    "invoice_month": "Invoice Month",
    "project": "Project - Allocation",
    "project_id": "Project - Allocation ID",
    "account": "Manager (PI)",
    "cluster_name": "Cluster Name",
    "invoice_email": "Invoice Email",
    "invoice_address": "Invoice Address",
    "institution": "Institution",
    "institution_code": "Institution - Specific Code",
    "su_hours": "SU Hours (GBhr or SUhr)",
    "su_type": "SU Type",
    "rate": "Rate",
    "cost": "Cost",
    "base_project": "Project",
    "su_charge": "SU Charge",
    "charge": "Charge",
    "credit": "Credit",
    "credit_code": "Credit Code",
    "subsidy": "Subsidy",
    "group_name": "Prepaid Group Name",
    "group_institution": "Prepaid Group Institution",
    "group_balance": "Prepaid Group Balance",
    "prepaid_used": "Prepaid Group Used",
    "balance": "Balance",
}


def ddl(schema: Mapping[str, str]) -> str:
    """Format ``schema`` as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source: str
) -> DataFrame:
    """Cast the columns of ``df`` to the types in ``schema``, preserving any extra columns.

    Raises:
        MissingColumnsError: If ``df`` lacks any schema columns. Lists every missing column.
    """
    dtypes = dict(df.dtypes)
    missing = [name for name in schema if name not in dtypes]
    if missing:
        raise MissingColumnsError(source, missing)
    casts = {}
    for name, data_type in schema.items():
        if dtypes[name] != data_type:
            log.warning(
                "%s.%s is %s; casting it to %s", source, name, dtypes[name], data_type
            )
            casts[name] = col(name).cast(data_type)
    return df.withColumns(casts) if casts else df
