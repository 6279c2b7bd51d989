"""Tests for importing manually maintained files and running month-end close from a directory.

All malformed input is synthetic.
"""

import csv
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from meterbook.errors import MissingInputError
from meterbook.plain_sql import plain_sql
from meterbook.plans.folder_close import close_folder
from meterbook.schemas import TABLES
from meterbook.sources.queries import (
    ledger_file_import,
    registry_dump_import,
    rule_file_import,
)
from meterbook.sources.service_files import REQUIRED_HEADERS
from meterbook.sources.side_files import FILE_KINDS
from meterbook.sources.side_import import LEDGER_KINDS, SideImport
from meterbook.sources.tables import Tables
from meterbook.storage.locations import Location
from tests.support import input_table, collect_sorted, open_duckdb, write_tables


def amount(text):
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        raise ValueError(text)
    if abs(Decimal(text)) >= 10**19 - Decimal("0.005"):
        raise ValueError(text)
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_with_csv_module(kind, text):
    """Yield the expected (line_no, status, values) tuples for a manually maintained file."""

    def parse_line(line):
        fields, *rest = csv.reader([line + "\n", "swallowed by an open quote"])
        return fields if rest else None

    lines = re.split(r"\r?\n", text or "")
    if kind == "aliases":
        lines = lines if lines[-1] else lines[:-1]
        yield from (
            (line_no, "loaded", {"alias_line": line})
            for line_no, line in enumerate(lines, 1)
        )
        return
    header = parse_line(lines[0].removeprefix("﻿")) or []
    required_headers = FILE_KINDS[kind].headers
    if not set(required_headers.values()) <= set(header):
        yield 0, "bad_file", {}
        return
    schema = TABLES[FILE_KINDS[kind].table]
    for line_no, fields in (
        (line_no, parse_line(line)) for line_no, line in enumerate(lines[1:], 2) if line
    ):
        if fields is None or len(fields) != len(header):
            yield line_no, "open_quote" if fields is None else "field_count", {}
            continue
        raw_values = {
            name: fields[header.index(label)]
            for name, label in required_headers.items()
        }
        parsers = {
            name: str if schema[name] == "string" else amount
            for name in required_headers
        }
        try:
            yield line_no, "loaded", {
                name: parsers[name](raw) for name, raw in raw_values.items() if raw
            }
        except ValueError:
            yield line_no, "bad_amount", {}


def test_ledger_import_matches_csv_module(spark, untidy_dir, out):
    files = open_duckdb(untidy_dir).sql("FROM side_files ORDER BY file_id").fetchall()
    expected = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "kind": kind,
            "status": status,
            **values,
        }
        for file_id, kind, text in files
        if kind in LEDGER_KINDS
        for line_no, status, values in parse_with_csv_module(kind, text)
    ]
    rows = (
        ledger_file_import(spark, untidy_dir, out.path)
        .orderBy("file_id", "line_no")
        .collect()
    )
    assert [
        {k: v for k, v in row.asDict().items() if v is not None} for row in rows
    ] == expected

    loaded = [row for row in rows if row.status == "loaded"]
    accounts = collect_sorted(
        Tables(spark, f"{out}/tables").account_ledger, "account", by="entry_no"
    )
    assert accounts == [row.account for row in loaded if row.kind == "ledger"]
    assert spark.read.parquet(f"{out}/tables/side_quarantine/*").count() == len(
        rows
    ) - len(loaded)


def test_ledger_import_requires_ledger_and_debits_files(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no debits file"):
        ledger_file_import(spark, write_tables(tmp_path, side_files=[("ledger", "")]))
    with pytest.raises(MissingInputError, match="no ledger file"):
        ledger_file_import(spark, str(tmp_path), folder=str(tmp_path / "absent"))


def test_rule_import_preserves_raw_text_and_quarantines_invalid_entries(
    spark, tmp_path, out
):
    accounts_yaml = """
    - {username: first, username: 0012, zeta: 1, alpha: }
    - {username: a, non_billed_su_types: []}
    - {username: b, non_billed_su_types: }
    - {username: c, non_billed_su_types: [{name: 1.50}, ~]}
    - {username: d, non_billed_su_types: [CPU]}
    - just text
    """
    projects_yaml = """
    - {name: p, start: 2024-01-05, is_billable: yes, clusters: [{name: stack, end: 2024-3}]}
    - {name: q, is_billable: "true"}
    - {name: [r]}
    """
    files = [
        ("account_exclusions", accounts_yaml),
        ("project_exclusions", projects_yaml),
    ]
    files += [
        ("institutions", text)
        for text in ("- domains: [a.b]", "[]", None, "a: b", "- [")
    ]
    actual_df = rule_file_import(
        spark, write_tables(tmp_path, side_files=files), out.path
    )
    columns = [
        "file_id",
        "entry_no",
        "item_no",
        "status",
        "name",
        "item_count",
        "extra_keys",
    ]
    nulls = (None, None, None)
    assert collect_sorted(actual_df, *columns) == [
        (1, 1, 0, "loaded", "0012", None, "alpha,zeta"),
        (1, 2, 0, "loaded", "a", 0, None),
        (1, 3, 0, "bad_entry", *nulls),
        (1, 4, 0, "loaded", "c", 2, None),
        (1, 4, 1, "loaded", "1.50", None, None),
        (1, 4, 2, "loaded", *nulls),
        *[(1, entry_no, 0, "bad_entry", *nulls) for entry_no in (5, 6)],
        (2, 1, 0, "loaded", "p", 1, None),
        (2, 1, 1, "loaded", "stack", None, None),
        *[(2, entry_no, 0, "bad_entry", *nulls) for entry_no in (2, 3)],
        (3, 1, 0, "loaded", None, 1, None),
        (3, 1, 1, "loaded", "a.b", None, None),
        *[(file_id, 0, 0, "bad_file", *nulls) for file_id in (5, 6, 7)],
    ]
    tables = Tables(spark, f"{out}/tables")
    assert collect_sorted(tables.project_exclusions) == [
        (1, "p", "2024-01-05", None, True, [("stack", None, "2024-3")])
    ]
    waived_su_types = collect_sorted(
        tables.account_exclusions, "non_billed_su_types", by="entry_no"
    )
    assert waived_su_types == [None, [], [("1.50",), None]]


def test_registry_import_diffs_dump_against_stored_registry(spark, untidy_dir):
    conn = open_duckdb(untidy_dir)
    positions = [None]
    records = []
    pages = conn.sql(
        "SELECT file_id, file_text FROM side_files WHERE kind = 'registry'"
    )
    for file_id, text in sorted(pages.fetchall()):
        try:
            page = json.loads(text or "")
        except ValueError:
            continue
        for entry_no, element in enumerate(
            page if isinstance(page, list) else [], start=1
        ):
            positions.append((file_id, entry_no))
            records.append((json.dumps(element),))

    def flatten_registry():
        return {
            row[:2]: row[2:]
            for row in conn.sql(plain_sql("registry_flatten")).fetchall()
        }

    stored = flatten_registry()
    conn.register("dump", input_table("registry_records", records))
    conn.execute("CREATE OR REPLACE TABLE registry_records AS FROM dump")
    dump, expected = flatten_registry(), []
    for key in sorted(stored.keys() | dump.keys()):
        old, new = stored.get(key), dump.get(key)
        change_type = "same" if old and new and old[:4] == new[:4] else "changed"
        change_type = "added" if not old else "absent" if not new else change_type
        new_values = (*new[:4], *positions[new[4]]) if new else [None] * 6
        expected.append((*key, change_type, *new_values, *(old or [None] * 2)[:2]))
    assert collect_sorted(registry_dump_import(spark, untidy_dir)) == expected
    assert {row[2] for row in expected} == {"added", "absent", "changed", "same"}


def test_close_folder_bills_in_service_order_and_reports_file_statuses(
    spark, tmp_path, out
):
    def make_service_csv(*costs):
        lines = (f",p-1,,jo,stack,,,,,1,CPU,1,{cost}" for cost in costs)
        return "\n".join([",".join(REQUIRED_HEADERS.values()), *lines])

    upload_dir = "Invoices/2026-02/Service Invoices/"
    files = {
        upload_dir + "Storage 2026-02 1.csv": make_service_csv(40, "many"),
        upload_dir + "academic 2026-02 1.csv": make_service_csv(30),
        upload_dir + "barcelona 2026-02 1.csv": "",
        upload_dir + "_notes.gz": "not a service file, and not zipped",
        upload_dir + "old=1/Storage 2026-02 2.csv": make_service_csv(999),
        "Side Files/ledger.csv": ",".join(FILE_KINDS["ledger"].headers.values()),
        "Side Files/debits/page1.csv": "Month,Group Name,Debit\n2026-01,g,lots",
        "Side Files/rates.csv": "Name,From,Until,Value\nNew Account Credit,2024-01,,50",
    }
    for path, text in files.items():
        (tmp_path / "tree" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / path).write_text(text)

    summary_df = close_folder(Location(spark, tmp_path / "tree"), out, "2026-2")
    missing_services = ["OpenStack", "barcelona", "ocp-prod", "ocp-test"]
    assert collect_sorted(summary_df, *summary_df.columns[:7]) == [
        *[(None, service, "missing", 0, 0, 0, 0) for service in missing_services],
        (upload_dir + "Storage 2026-02 1.csv", "Storage", "accepted", 1, 1, 40, 20),
        (upload_dir + "_notes.gz", None, "ignored", 0, 0, 0, 0),
        (upload_dir + "academic 2026-02 1.csv", "academic", "accepted", 1, 0, 30, 30),
        (upload_dir + "barcelona 2026-02 1.csv", "barcelona", "rejected", 0, 0, 0, 0),
    ]
    findings = set(collect_sorted(spark.read.parquet(f"{out}/findings"), "finding"))
    assert findings >= {
        "missing_service",
        "rejected_file",
        "quarantined_line",
        "unreadable_entry",
    }
    reimported = SideImport.of_folder(
        out / "ledger_files", ["ledger", "credits", "debits"]
    ).tables()
    assert collect_sorted(reimported["account_ledger"]) == [
        (1, "jo", "2026-02", 50, 50, 0)
    ]
    assert reimported["prepay_entries"].isEmpty()
