"""End-to-end CLI tests, from importing manually maintained files to publishing bills."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterbook.billing.ledgers import Ledgers
from meterbook.cli import main
from meterbook.sources.service_files import REQUIRED_HEADERS
from meterbook.storage.locations import Location
from tests.support import input_table, collect_sorted, write_tables


def run(*args):
    return main([str(arg) for arg in args])


def test_closes_month_from_raw_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables")
    out = tmp_path / "out"
    services_dir = tmp_path / "services"
    attributes = {"Allocated Project ID": "id1", "Allocated Project Name": "genes-a1"}
    record = {
        "project": {"pi": "jo"},
        "resource": {"name": "stack"},
        "attributes": attributes,
    }
    header = ",".join(REQUIRED_HEADERS.values())
    files = {
        "registry.json": json.dumps([record]),
        "aliases.csv": "jo@uni.example,jo",
        "directory.json": json.dumps(
            [{"display_name": "Uni", "domains": ["uni.example"]}]
        ),
        "policy.json": json.dumps({"subsidising_institution": "Uni"}),
        "services/a.csv": f"{header}\n,id1,id1,,SITE,,,,,30,CPU,1,30\n",
        "services/b.csv": f"{header}\n,id1,id1,,stack,,,,,90,CPU,1,90\n",
    }
    services_dir.mkdir()
    for name, text in files.items():
        (tmp_path / name).write_text(text)

    import_files = {"registry": "registry.json", "aliases": "aliases.csv"}
    import_files["institutions"] = "directory.json"
    import_args = [f"{kind}={tmp_path / name}" for kind, name in import_files.items()]
    assert run("import", "--data", data_dir, *import_args) == 0
    assert run("check-directory", "--data", data_dir) == 0
    assert run("load", services_dir, "--month", "2024-6", "--out", out) == 0
    assert collect_sorted(
        spark.read.parquet(str(out / "usage")), "cost", by="line_id"
    ) == [30, 90]

    close_args = [
        "--data",
        data_dir,
        "--out",
        out,
        "--month",
        "2024-6",
        "--service-folder",
        services_dir,
    ]
    rate_args = ["--rate", "New Account Credit=50", "--rate", "Institution Subsidy=25"]
    policy_args = ["--policy", tmp_path / "policy.json"]
    assert run("close", *close_args, *rate_args, *policy_args, "--strict", "--pdf") == 0

    (report,) = (out / "reports/2024-06/report_institution_projects").glob("*.csv")
    (row,) = csv.DictReader(report.read_text().splitlines())
    headers = ["Manager (PI)", "Project", "Cost", "Credit", "Subsidy", "Balance"]
    actual = [row[name] for name in headers]
    assert actual == ["jo@uni.example", "genes", "120.00", "50.00", "25.00", "45.00"]
    assert (
        len(list((out / "pdf/2024-06").glob("Uni_jo@uni.example_2024-06_*.pdf"))) == 1
    )

    assert run("fetch-statements", "--out", out, "--to", tmp_path / "fetched") == 0
    (fetched_pdf,) = tmp_path.glob("fetched/2024-06/*.pdf")
    assert (
        fetched_pdf.read_bytes()
        == (out / "pdf/2024-06" / fetched_pdf.name).read_bytes()
    )

    Path(data_dir, "usage_lines.parquet").write_text("republishing must not open this")
    assert (
        run(
            "republish", "--data", data_dir, "--out", out, *policy_args, "--whole-files"
        )
        == 0
    )
    merged_csv = out / "Invoices/2024-06/institution_projects 2024-06.csv"
    assert merged_csv.read_text() == report.read_text()

    assert run("export-ledgers", "--out", out, "--to", tmp_path / "export") == 0
    (exported_csv,) = tmp_path.glob("export/ledger/*.csv")
    edited_csv = tmp_path / "edited.csv"
    edited_csv.write_text(
        exported_csv.read_text().replace("2024-06,50.00", "2024-06,80.00")
    )
    assert (
        run("import", "--data", data_dir, f"ledger={edited_csv}", "--correct", out) == 0
    )
    ledgers = Ledgers(Location(spark, out) / "ledgers")
    assert collect_sorted(ledgers.entries()) == [
        ("account", "jo@uni.example", "2024-06", 80, 50, 0)
    ]
    assert ledgers.unfinished_month() is None


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (["check-directory"], "(1, 'bad_domain', 'intranet')"),
        (["run", "registry_uncovered", "--strict"], "('p1', 'metal'), ('p2', 'metal')"),
        (
            ["run", "ledger_age_violations", "--strict"],
            "('early', '2024-03', '2024-04')",
        ),
        (["run", "prepay_unknown_groups", "--strict"], "('Nobody',)"),
        (["run", "close_gate", "--strict"], "('2024-03', 'overdrawn_group', 'Spent')"),
    ],
)
def test_strict_check_fails_and_logs_violations(tmp_path, caplog, command, complaint):
    data_dir = write_tables(
        tmp_path,
        usage_lines=[
            ("2024-03", project, None, "early", "metal") for project in ("p2", "p1")
        ],
        institutions=[("Uni", ["intranet"])],
        account_ledger=[("early", "2024-4")],
        prepay_contacts=[("Spent",)],
        prepay_entries=[
            ("Nobody", "2024-01", "credit", 1),
            ("Spent", "2024-02", "debit", 1),
        ],
    )
    assert run(*command, "--data", data_dir) == 1
    assert complaint in caplog.text


def test_strict_check_writes_all_violations_to_csv(tmp_path, caplog):
    entries = [(f"Uni {i}", [f"intranet{i}"]) for i in range(101)]
    data_dir = write_tables(tmp_path / "tables", institutions=entries)
    assert (
        run(
            "run",
            "directory_validation",
            "--strict",
            "--data",
            data_dir,
            "--out",
            tmp_path,
        )
        == 1
    )
    violations_dir = Path(caplog.text.partition("all 101 are listed in ")[2].strip())
    parts = (
        part.read_text().splitlines() for part in sorted(violations_dir.glob("*.csv"))
    )
    actual = [row["item"] for lines in parts for row in csv.DictReader(lines)]
    assert actual == [domain for _, (domain,) in entries]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("Name,From\n", "lacks required columns: Until, Value"),
        ("Name,From,Until,Value\nx,2024-01,,ten", "2, 'bad_amount', 'x,2024-01,,ten'"),
        ("Name,From,Until,Value\nx,2024-01,1", "2, 'field_count', 'x,2024-01,1'"),
    ],
)
def test_import_rejects_malformed_file(tmp_path, caplog, text, complaint):
    (tmp_path / "rates.csv").write_text(text)
    assert run("import", "--data", tmp_path, f"rates={tmp_path / 'rates.csv'}") == 1
    assert complaint in caplog.text
    assert not (tmp_path / "billing_rates.parquet").exists()


def test_saves_query_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", account_aliases=[("a,b",)])
    assert (
        run("run", "alias_resolve", "--data", data_dir, "--save", tmp_path / "result")
        == 0
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result"))) == [("b", "a")]


def test_streaming_job_ingests_feed(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    line = {"invoice_month": "2024-01", "account": "a", "cost": 600}
    pq.write_table(input_table("usage_lines", [line]), feed_dir / "first.parquet")
    assert (
        run(
            "stream",
            "spend_alerts",
            "--data",
            data_dir,
            "--feed",
            feed_dir,
            "--out",
            tmp_path,
        )
        == 0
    )
    alerts_df = spark.read.parquet(str(Path(tmp_path, "spend_alerts/alerts/data/*")))
    assert collect_sorted(alerts_df, "account", "threshold") == [("a", 500)]
