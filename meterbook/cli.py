"""Command-line interface: ``python -m meterbook <command>``."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal, InvalidOperation
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterbook.audits.gate import require_no_violations
from meterbook.audits.queries import close_gate, directory_validation
from meterbook.billing.ledgers import Ledgers
from meterbook.errors import BillingError
from meterbook.functions.months import Months, add_months
from meterbook.plans.close import MonthClose
from meterbook.plans.folder_close import close_folder, export_ledgers
from meterbook.plans.rulebook import Rulebook
from meterbook.policy import Policy
from meterbook.reports.delivery import deliver
from meterbook.reports.printing import fetch_pdfs
from meterbook.reports.publishing import publish
from meterbook.session import start_session
from meterbook.sources.service_files import Delivery
from meterbook.sources.side_files import FILE_KINDS
from meterbook.sources.side_import import SideImport
from meterbook.sources.tables import Tables
from meterbook.storage.locations import Location, time_stamp
from meterbook.streaming import intake, spending
from meterbook.streaming.job import StreamJob

log = logging.getLogger("meterbook")

_QUERY_PACKAGES = (
    "sources",
    "billing",
    "plans",
    "reports",
    "audits",
    "analytics",
    "models",
    "streaming",
)
_STREAM_JOBS: dict[str, Callable[[Location, Rulebook], StreamJob]] = {
    "file_ingest": lambda folder, rules: intake.FileIngest(folder, rules.policy),
    "distinct_lines": lambda folder, _: intake.Deduplication(folder),
    "sessions": lambda folder, _: intake.DeliverySessions(folder),
    "account_totals": spending.AccountTotals,
    "new_accounts": spending.NewAccounts,
    "running_bills": spending.IncrementalBilling,
    "drawdown": lambda folder, rules: spending.PrepayDrawdown(folder, rules.tables),
    "spend_alerts": lambda folder, _: spending.SpendAlerts(folder),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = importlib.import_module(f"meterbook.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def _load_policy(args: argparse.Namespace) -> Policy:
    policy = Policy(**json.loads(args.policy.read_text())) if args.policy else Policy()
    return dataclasses.replace(
        policy, rate_overrides={**policy.rate_overrides, **dict(args.rate)}
    )


def _close(spark: SparkSession, args: argparse.Namespace) -> None:
    """Close a month: bill its service files, update both ledgers and publish the reports."""
    tables = Tables(spark, args.data)
    out = Location(spark, args.out)
    read_files = None
    if args.service_folder:
        read_files = partial(Delivery.of_folder, Location(spark, args.service_folder))
    month_close = MonthClose(tables, out, args.month, _load_policy(args), read_files)
    month_close.run(args.strict)
    if args.pdf:
        month_close.print_statements()


def _close_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Close a month from a folder tree of service uploads and hand-kept files."""
    root = Location(spark, args.root)
    out = Location(spark, args.out)
    files = close_folder(
        root, out, args.month, policy=_load_policy(args), strict=args.strict
    )
    files.groupBy("service", "status").sum("line_count", "balance").orderBy(
        "service"
    ).show(100)


def _republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a month's reports again from its stored bills, without billing anything."""
    out = Location(spark, args.out)
    rules = Rulebook.open(spark, args.data, _load_policy(args), (out / "billed").path)
    rules = rules.ending_with(args.month)
    if not rules.months.names:
        raise BillingError(f"{args.month} has not been billed")
    (deliver if args.whole_files else publish)(rules.billed, rules, out)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy statements out of the PDF archive, as they stood at a given time."""
    out = Location(spark, args.out)
    target = Location(spark, args.to)
    fetched = fetch_pdfs(
        out, args.as_of or time_stamp(), target, args.month, args.account
    )
    log.info("fetched %d statements", fetched.count())


def _adopt_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the ledgers that a backfill rebuilt the live ones, unless those are further on."""
    out = Location(spark, args.out)
    Ledgers(out / "ledgers").adopt(Ledgers(out / "rebuilt_ledgers"))


def _gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write what would stop a strict close of each loaded month."""
    summary = close_gate(spark, args.data, args.out, args.strict, _load_policy(args))
    summary.orderBy("invoice_month", ascending=False).show()


def _check_directory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if anything is wrong with the institution directory."""
    directory_validation(spark, args.data, strict=True)
    log.info("the directory is valid")


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn hand-kept CSV, JSON, YAML and alias files into input tables."""
    imported = SideImport.of_paths(spark, dict(args.files), dict(args.rename))
    if not args.set_aside:
        rejects = imported.rejects()
        require_no_violations(
            rejects, "these cannot be read", *rejects.columns, out_dir=args.data
        )
    imported.write(Location(spark, args.data))
    if args.correct:
        Ledgers(Location(spark, args.correct) / "ledgers").correct(imported.tables())


def _export_ledgers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write both ledgers as CSV, in the form that the import command reads."""
    export_ledgers(
        Ledgers(Location(spark, args.out) / "ledgers"), Location(spark, args.to)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every CSV file in a folder, in name order, as one month's usage."""
    delivery = Delivery.of_folder(Location(spark, args.folder), args.month)
    delivery.load(Location(spark, args.out), Months((args.month,)))
    delivery.files.groupBy("status", "missing_columns").count().show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a folder of arriving Parquet files with one of the streaming jobs."""
    rules = Rulebook.open(spark, args.data, _load_policy(args))
    job = _STREAM_JOBS[args.job](Location(spark, args.out) / args.job, rules)
    job.start(Location(spark, args.feed), args.every).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any query by name, and show or save its result."""
    query = discover_queries()[args.query]
    cli_options = {
        "out_dir": args.out,
        "policy": _load_policy(args),
        "strict": args.strict,
    }
    cli_options["billed_dir"] = args.billed
    query_params = inspect.signature(query).parameters
    if args.strict and "strict" not in query_params:
        raise BillingError(f"{args.query} has no strict mode")
    if args.billed and "billed_dir" not in query_params:
        raise BillingError(f"{args.query} cannot read a billed table")
    query_kwargs = {
        name: value for name, value in cli_options.items() if name in query_params
    }
    result = query(spark, args.data, **query_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _rate(text: str) -> tuple[str, Decimal]:
    name, value = _pair(text)
    try:
        return name, Decimal(value)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a number: {value!r}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterbook", description="Usage billing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_options = {
        "data": {"required": True, "help": "the folder of input tables"},
        "out": {"required": True, "help": "the folder for outputs"},
        "strict": {"action": "store_true", "help": "fail on any finding"},
        "policy": {"type": Path, "help": "a JSON file of Policy fields"},
        "rate": {
            "type": _rate,
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "override a rate",
        },
    }

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **shared_options[option])
        return subparser

    close_cmd = add_command("close", _close, *shared_options)
    close_cmd.add_argument(
        "--month", type=add_months, help="YYYY-MM; last month by default"
    )
    close_cmd.add_argument(
        "--service-folder", help="bill this folder's files instead of the uploads"
    )
    close_cmd.add_argument(
        "--pdf", action="store_true", help="also print the statements"
    )

    close_folder_cmd = add_command(
        "close-folder", _close_folder, "out", "strict", "policy", "rate"
    )
    close_folder_cmd.add_argument(
        "root", help='the folder that holds "Invoices" and "Side Files"'
    )
    close_folder_cmd.add_argument(
        "--month", type=add_months, help="YYYY-MM; last month by default"
    )

    republish_cmd = add_command(
        "republish", _republish, "data", "out", "policy", "rate"
    )
    republish_cmd.add_argument(
        "--month", type=add_months, help="YYYY-MM; the latest by default"
    )
    republish_cmd.add_argument(
        "--whole-files", action="store_true", help="one file for each report"
    )

    fetch_cmd = add_command("fetch-statements", _fetch, "out")
    fetch_cmd.add_argument("--to", required=True, help="a new folder for the PDF files")
    fetch_cmd.add_argument(
        "--as-of", help="a time such as 20260201T000000Z; now by default"
    )
    fetch_cmd.add_argument("--month", type=add_months, help="only this month's")
    fetch_cmd.add_argument("--account", help="only this account's")

    add_command("adopt-backfill", _adopt_backfill, "out")
    add_command("gate", _gate, *shared_options)
    add_command("check-directory", _check_directory, "data")

    import_cmd = add_command("import", _import, "data")
    import_cmd.add_argument(
        "files",
        nargs="+",
        type=_pair,
        metavar="KIND=PATH",
        help=f"one of {', '.join(FILE_KINDS)}",
    )
    import_cmd.add_argument(
        "--rename",
        type=_pair,
        action="append",
        default=[],
        metavar="OWN_HEADER=EXPECTED",
    )
    import_cmd.add_argument(
        "--correct",
        metavar="OUT",
        help="let the imported ledgers replace those of earlier closes",
    )
    import_cmd.add_argument(
        "--set-aside",
        action="store_true",
        help="quarantine what cannot be read instead of failing",
    )

    export_cmd = add_command("export-ledgers", _export_ledgers, "out")
    export_cmd.add_argument("--to", required=True, help="the folder for the CSV files")

    load_cmd = add_command("load", _load, "out")
    load_cmd.add_argument("folder")
    load_cmd.add_argument("--month", type=add_months, required=True, help="YYYY-MM")

    stream_cmd = add_command("stream", _stream, "data", "out", "policy", "rate")
    stream_cmd.add_argument("job", choices=_STREAM_JOBS)
    stream_cmd.add_argument(
        "--feed", required=True, help="the folder in which files arrive"
    )
    stream_cmd.add_argument(
        "--every", help='keep running, with a batch every, say, "5 minutes"'
    )

    run_cmd = add_command("run", _run, "data", "strict", "policy", "rate")
    run_cmd.add_argument(
        "query", choices=sorted(discover_queries()), metavar="query", help="%(choices)s"
    )
    run_cmd.add_argument("--out", help="keep what the query writes in this folder")
    run_cmd.add_argument(
        "--billed", help="read this billed table instead of billing the usage again"
    )
    run_cmd.add_argument(
        "--save", help="write the result as Parquet to this new folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 on a ``BillingError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.handler(SparkSession.getActiveSession() or start_session(), args)
    except BillingError as error:
        log.error("%s", error)
        return 1
    return 0
