"""Tests for reading service files, the registry and reference files. Invalid input is synthetic."""

import csv
import json
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from meterbook.errors import MissingColumnsError, MissingInputError
from meterbook.functions.months import Months
from meterbook.schemas import LINE_COLUMNS, TABLES, conform_to_schema
from meterbook.session import session_settings
from meterbook.sources.delimited import field_text, number, split_fields
from meterbook.sources.registry import flatten_registry
from meterbook.sources.service_files import REQUIRED_HEADERS, Delivery, check_uploads
from meterbook.sources.side_import import SideImport
from meterbook.sources.tables import Tables
from meterbook.storage.locations import Location
from tests.support import make_df, input_table, collect_sorted

HEADER = ",".join(REQUIRED_HEADERS.values())


def csv_line(project="p", hours="1", rate="1", cost="1"):
    return f"2026-01,{project},id,who@uni.example,stack,,,,,{hours},CPU,{rate},{cost}"


def make_uploads(spark, *files):
    """Build an uploads DataFrame from (file name, upload day, text) tuples."""
    prefix = "Invoices/2026-01/Service Invoices/"
    rows = [
        (prefix + name, datetime(2026, 2, day, tzinfo=UTC), text)
        for name, day, text in files
    ]
    return spark.createDataFrame(input_table("usage_files", rows))


def test_field_splitting_matches_csv_module(spark):
    rng = random.Random(4)
    lines = {
        "".join(rng.choices('||,,a" é\\', k=rng.randrange(1, 10))) for _ in range(3000)
    }
    lines.add("|" + "long, ||" * 20_000 + "|,end")

    def parse_with_csv_module(line):
        # An unclosed quote makes the reader consume the second line as part of the field.
        first, *rest = csv.reader([line + "\n", "next"], quotechar="|")
        return [field or None for field in first] if rest else [None]

    csv.field_size_limit(1_000_000)
    lines_df = make_df(spark, "line string", [(line,) for line in lines])
    lines_df = lines_df.withColumn("fields", split_fields("line", "|"))
    fields_df = lines_df.selectExpr("line", "posexplode_outer(fields)")
    actual = {}
    for line, _, text in collect_sorted(
        fields_df.withColumn("col", field_text("col", "|"))
    ):
        actual.setdefault(line, []).append(text)
    assert actual == {line: parse_with_csv_module(line) for line in lines}


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "bigint",
            {"+7": 7, "-007": -7, "9223372036854775807": 2**63 - 1},
            ["12.5", "1e3", " 1", "1 ", "9223372036854775808", "٣", "-"],
        ),
        (
            "decimal(21,2)",
            {
                "1.005": "1.01",
                "-1.005": "-1.01",
                ".5": ".5",
                "5.": 5,
                "1.2E+2": 120,
                "0e99": 0,
            },
            [
                "$3.10",
                "1,5",
                "NaN",
                "1e",
                ".",
                "1e19",
                "1e999999999999",
                "9999999999999999999.995",
            ],
        ),
        (
            "decimal(21,13)",
            {"1.2e-05": "0.000012", "1e-999999999": 0},
            ["100000000", "1d"],
        ),
    ],
)
def test_malformed_or_overflowing_numbers_parse_to_null(spark, data_type, good, bad):
    expected = {
        **{text: Decimal(value) for text, value in good.items()},
        **dict.fromkeys(bad),
    }
    text_df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(text_df.select("text", number("text", data_type)).collect()) == expected


def test_only_latest_upload_per_service_path_is_considered(spark):
    checked_df = check_uploads(
        make_uploads(
            spark,
            ("Storage 2026-01 1.csv", 1, HEADER),
            ("Storage 2026-01 1.csv", 2, HEADER.replace("Rate,Cost", "rate,Cost ")),
            ("Storage 2026-01 2.csv", 1, None),
            ("Storage 2026-01 2.csv", 1, f"\ufeff{HEADER},Note\r\n"),
            ("Storage 2026-02 1.csv", 1, HEADER),
            ("Storage 2026-01 3.csv\n", 1, HEADER),
        )
    )
    assert collect_sorted(checked_df, "status", "missing_columns", by="upload_id") == [
        ("superseded", ""),
        ("rejected", "Rate, Cost"),
        ("superseded", HEADER.replace(",", ", ")),
        ("accepted", ""),
        ("ignored", ""),
        ("ignored", ""),
    ]


def test_files_merge_by_header_in_service_order_and_invalid_lines_are_quarantined(
    spark,
):
    reordered = [
        ",".join(reversed(line.split(","))) for line in (HEADER, csv_line("first"))
    ]
    invalid = [
        csv_line("|open"),
        csv_line("a,b"),
        HEADER,
        csv_line(rate="x"),
        csv_line(cost="$1"),
    ]
    delivery = Delivery.of_uploads(
        make_uploads(
            spark,
            (
                "Storage 2026-01 1.csv",
                1,
                "\r\n".join([HEADER, "", *invalid, csv_line("|a, ||b|")]),
            ),
            (
                "ocp-test 2026-01 1.csv",
                1,
                "Note,{},Cost\n|x,y|,{},9\n".format(*reordered),
            ),
        )
    )
    assert collect_sorted(
        delivery.usage, "project", "line_no", "cost", "extra_columns", by="line_id"
    ) == [
        ("first", 2, 1, {"Note": "x,y"}),
        ("a, |b", 8, 1, {}),
    ]
    reasons = ["open_quote", "field_count", "bad_hours", "bad_rate", "bad_cost"]
    assert collect_sorted(delivery.quarantine, "reason", "raw_line", by="line_no") == [
        *zip(reasons, invalid)
    ]


def test_reloading_corrected_month_clears_its_quarantine_partition(spark, out):
    for hours in ("many", "3"):
        text = f"{HEADER}\n{csv_line()}\n{csv_line(hours=hours)}"
        delivery = Delivery.of_uploads(
            make_uploads(spark, ("Storage 2026-01 1.csv", 1, text))
        )
        delivery.load(out, Months(("2026-01",)))
        if hours == "many":
            quarantine_df = spark.read.parquet((out / "quarantine").path)
            assert collect_sorted(quarantine_df, "reason", "raw_line") == [
                ("bad_hours", csv_line("p", hours))
            ]
    assert collect_sorted(spark.read.parquet((out / "usage").path), "su_hours") == [
        1,
        3,
    ]
    assert (out / "quarantine" / "invoice_month=2026-01").names() == []


def test_folder_read_preserves_file_and_line_order_across_splits(spark, tmp_path):
    sizes = {".hidden": 1, "_c": 2, "a+ %": 40, "b": 300}
    projects = {
        name: [f"{name}{n}" for n in range(size)] for name, size in sizes.items()
    }
    for name, lines in projects.items():
        (tmp_path / f"{name}.csv").write_text(
            "\r\n".join([HEADER, *map(csv_line, lines)])
        )
    (tmp_path / "notes.txt").write_text("nothing to bill")
    (tmp_path / "void.csv").touch()

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        delivery = Delivery.of_folder(Location(spark, tmp_path), "2026-01")
    assert collect_sorted(delivery.usage, "project", "line_no", by="line_id") == [
        (name, line_no)
        for lines in projects.values()
        for line_no, name in enumerate(lines, 2)
    ]
    assert collect_sorted(delivery.files, "file_path", "status") == [
        (f"file:{tmp_path}/.hidden.csv", "accepted"),
        (f"file:{tmp_path}/_c.csv", "accepted"),
        (f"file:{tmp_path}/a+ %.csv", "accepted"),
        (f"file:{tmp_path}/b.csv", "accepted"),
        (f"file:{tmp_path}/notes.txt", "rejected"),
        (f"file:{tmp_path}/void.csv", "rejected"),
    ]


def test_line_ids_are_unique_across_months(spark, sample_root):
    lines_df = Delivery.of_uploads(
        Tables(spark, str(sample_root / "sf0.001")).usage_files
    ).lines
    months = collect_sorted(lines_df, "invoice_month", by="line_id")
    assert months == sorted(months) and len(set(months)) == 2
    assert len(set(collect_sorted(lines_df, "line_id"))) == len(months)


def record(project_id, name="name", owner="who", cluster="SITE", **attributes):
    attributes = {
        "Allocated Project ID": project_id,
        "Allocated Project Name": name,
        **attributes,
    }
    return json.dumps(
        {
            "project": {"pi": owner, "tags": [{}]},
            "resource": {"name": cluster},
            "attributes": attributes,
        }
    )


def test_flatten_registry_keeps_latest_valid_record(spark):
    texts = [
        record("a", name="old"),
        record(
            "a",
            cluster="stack",
            **{"Is Course?": "YES", "Institution-Specific Code": None},
        ),
        record("a", name="cut off")[:-1],
        record("a", name="followed by more") + " {}",
        record("a", name="followed by a member") + ',"status":"Active"',
        record("a", name="closed early") + ',"read_to_end":true}',
        record("a", name="number as key").replace('"tags"', "1"),
        f"[{record('a', name='in a list')}]",
        record("a", name="single quotes").replace('"', "'"),
        record("a", name="no owner").replace('"pi"', '"lead"'),
        record(7, name=True, owner=None),
        record(None),
        "null",
        "",
        None,
    ]
    records_df = spark.createDataFrame(
        input_table("registry_records", [(text,) for text in texts])
    )
    assert collect_sorted(flatten_registry(records_df)) == [
        ("7", "stack", "true", None, "N/A", False, 11, None),
        ("a", "stack", "name", "who", None, True, 2, True),
    ]


def test_registry_numbers_preserve_original_formatting(spark):
    numbers = ["-0", "1.50", "12345678.90", "1e3"]
    texts = [
        record("id", name='7 "8" 9\\').replace('"id"', text)
        for text in [*numbers, "01"]
    ]
    records_df = spark.createDataFrame(input_table("registry_records", zip(texts)))
    actual = collect_sorted(flatten_registry(records_df), "project_id", "project")
    assert actual == [(text, '7 "8" 9\\') for text in numbers]


def test_conform_to_schema_casts_types_and_reports_all_missing_columns(spark):
    raw_df = spark.range(1).selectExpr(
        "id AS extra", *(f"'2' AS {name}" for name in LINE_COLUMNS)
    )
    typed_df = conform_to_schema(raw_df, LINE_COLUMNS, "usage")
    assert dict(typed_df.dtypes) == {"extra": "bigint", **LINE_COLUMNS}
    with pytest.raises(MissingColumnsError, match="account, cost"):
        conform_to_schema(raw_df.drop("cost", "account"), LINE_COLUMNS, "usage")


def test_missing_ledger_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="account_ledger"):
        Tables(spark, str(tmp_path)).account_ledger.count()


def import_side_tables(spark, input_dir, renames=None, **files):
    for name, text in files.values():
        (input_dir / name).write_text(text)
    paths = {kind: input_dir / name for kind, (name, _) in files.items()}
    return SideImport.of_paths(spark, paths, renames).tables()


def test_imports_reference_files_as_input_tables(spark, tmp_path):
    ledger = "First Invoice Month,PI,Initial Credits,1st Month Used,2nd Month Used\n"
    ledger += "2024-6,a,1000,1.5,\n"
    contacts = 'Group Name,Group Contact Email,Ours\n\n"A, ""B""",x@y,Yes'
    tables = import_side_tables(
        spark,
        tmp_path,
        renames={"Ours": "Managed", "since": "partner_since"},
        ledger=("ledger.csv", ledger),
        contacts=("contacts.csv", contacts),
        credits=("credits.csv", "Month,Group Name,Credit\r\n2024-01,g,10\r\n"),
        debits=("debits.csv", "Month,Group Name,Debit\n2024-02,g,4\n"),
        rates=("rates.csv", "Name,From,Until,Value\nCPU Rate,2024-01,,1e-3\n"),
        aliases=("aliases.csv", "a,b,c\n\nd\n"),
        registry=("registry.json", f"[\n{record('a')},\n{record('b')}\n]"),
        institutions=(
            "list.jsonl",
            '{"display_name":"U","domains":[],"since":"2024-1","x":1}',
        ),
    )
    assert all(dict(df.dtypes) == TABLES[name] for name, df in tables.items())
    assert collect_sorted(
        flatten_registry(tables.pop("registry_records")), "project_id", "record_no"
    ) == [
        ("a", 1),
        ("b", 2),
    ]
    assert {name: collect_sorted(df) for name, df in tables.items()} == {
        "account_ledger": [(1, "a", "2024-6", 1000, Decimal("1.5"), None)],
        "prepay_contacts": [(1, 'A, "B"', "x@y", "Yes")],
        "prepay_entries": [
            ("g", "2024-01", "credit", 10),
            ("g", "2024-02", "debit", 4),
        ],
        "billing_rates": [(1, "CPU Rate", "2024-01", None, Decimal("0.001"))],
        "account_aliases": [(1, "a,b,c"), (2, ""), (3, "d")],
        "institutions": [(1, "U", [], "2024-1", None, None, ["x"])],
    }


def test_imports_paginated_registry_dump(spark, tmp_path):
    (tmp_path / "page2.json").write_text(f"[{record('a', name='newer')}]")
    (tmp_path / "page1.json").write_text(
        f"[{record('b')}, {record('a', name='older')}]"
    )
    records_df = SideImport.of_paths(spark, {"registry": tmp_path}).tables()[
        "registry_records"
    ]
    assert collect_sorted(flatten_registry(records_df), "project", by="project_id") == [
        "newer",
        "name",
    ]


def test_imports_exclusions_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    projects = """
    - {name: p, start: 2024-01, end: 2024-06, is_billable: true}
    - name: q
      clusters: [{name: stack, end: 2024-03, start: 2024-02}]
    """
    accounts = "- username: a\n- username: b\n  non_billed_su_types: [{name: CPU}]"
    tables = import_side_tables(
        spark,
        tmp_path,
        project_exclusions=("free_projects.yaml", projects),
        account_exclusions=("accounts.yml", accounts),
    )
    assert collect_sorted(tables["project_exclusions"]) == [
        (1, "p", "2024-01", "2024-06", True, None),
        (2, "q", None, None, None, [("stack", "2024-02", "2024-03")]),
    ]
    assert collect_sorted(tables["account_exclusions"]) == [
        (1, "a", None),
        (2, "b", [("CPU",)]),
    ]
