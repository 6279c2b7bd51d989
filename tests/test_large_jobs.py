"""Tests that large jobs produce the same bills as small ones and shuffle only required lines."""

from copy import copy
from functools import partial
from threading import get_ident

import pytest

from meterbook.analytics.funds import compute_balance_rollforward
from meterbook.billing import discounts
from meterbook.cli import discover_queries
from meterbook.operators import joins
from meterbook.operators.crowding import TASK_ROWS_SETTING
from meterbook.plans import backfill as backfills
from meterbook.plans.backfill import Backfill
from meterbook.plans.rulebook import Rulebook
from meterbook.storage.locations import Location
from meterbook.streaming.spending import IncrementalBilling
from tests.support import make_df, collect_sorted, write_tables
from tests.test_scaling import get_query_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session in which three lines are enough to trigger the large-job code path."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "1")
    return session


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write inputs where lines 1-2 use new-account credit, 3 prepaid funds, and 4-5 neither."""
    usage = [
        {"invoice_month": "2024-01", "cost": 30},
        {"invoice_month": "2024-02", "cost": 90},
        {"invoice_month": "2024-03", "cost": 40, "project": "p-1"},
        {"invoice_month": "2024-03", "cost": 7},
        {"invoice_month": "2024-03", "cost": 5, "cluster_name": "ocp-test"},
    ]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        usage_lines=[line | {"account": "a"} for line in usage],
        account_ledger=[("a", "2024-01", 100, 30)],
        billing_rates=[("New Account Credit", "2024-01", None, 100)],
        prepay_contacts=[("Pool",)],
        prepay_projects=[("Pool", "p", "2024-03", "2024-03")],
        prepay_entries=[("Pool", "2023-12", "credit", 50)],
    )


def calls_to(monkeypatch, owner, name):
    """Spy on a function, recording the first argument of each call from the current thread."""
    original = getattr(owner, name)
    thread_id = get_ident()
    calls = []

    def spy(first_arg, *args, **kwargs):
        if get_ident() == thread_id:
            calls.append(first_arg)
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(owner, name, spy)
    return calls


@pytest.fixture
def record(monkeypatch):
    return partial(calls_to, monkeypatch)


def line_ids(dfs):
    return [collect_sorted(df, "line_id") for df in dfs]


def test_skipping_lines_without_budget_does_not_change_discounts(large):
    schema = """line_id bigint, invoice_month string, account string, cost decimal(21,2),
        is_waived boolean, credit_eligible boolean, credit_budget int, subsidy_eligible boolean,
        subsidy_budget int, group_name string, group_budget int"""
    rows = [
        (9, False, True, 4, True, 2, "rich", 5),
        (-1, True, False, 4, False, 2, None, None),
        (8, None, None, 4, None, 2, "rich", 5),
        (None, False, False, 4, False, 2, "empty", 0),
        (3, False, False, 4, False, 2, "unknown", None),
    ]
    lines_df = make_df(
        large, schema, [(i, "2024-01", "a", *row) for i, row in enumerate(rows)]
    )
    expected_df = discounts.apply_discounts(lines_df, discounts.ALL_DISCOUNTS, 5)
    actual_df = discounts.apply_discounts_to_materialized(
        lines_df, discounts.ALL_DISCOUNTS, 5
    )
    assert sorted(actual_df.dtypes) == sorted(expected_df.dtypes)
    assert collect_sorted(actual_df, *expected_df.columns) == collect_sorted(
        expected_df
    )


def test_large_batch_applies_budgets_only_to_eligible_lines(
    large, data_dir, tmp_path, record
):
    rules = Rulebook.open(large, data_dir)
    spend_inputs = record(discounts, "spend_budgets")
    job = IncrementalBilling(Location(large, tmp_path), rules)
    usage_df = rules.tables.usage_lines
    job.merge(usage_df, 0)
    assert line_ids(spend_inputs) == [[1, 2], [3]]
    assert collect_sorted(job.table.read(), "balance", by="line_id") == [0, 20, 0, 7, 5]

    job.merge(usage_df.withColumn("line_id", usage_df.line_id - 10), 1)
    assert collect_sorted(job.table.read(), "balance", by="line_id") == [
        0,
        20,
        0,
        7,
        5,
        0,
        90,
        30,
        7,
        5,
    ]


def test_top_accounts_prunes_rows_and_columns_before_applying_budgets(
    large, data_dir, record
):
    spend_inputs = record(discounts, "spend_budgets")
    top_accounts_df = discover_queries()["top_accounts_by_institution"](large, data_dir)
    assert collect_sorted(top_accounts_df, "balance", by="invoice_month") == [0, 20, 7]
    assert (
        line_ids(spend_inputs) == [[1, 2], [3]]
        and "su_hours" not in spend_inputs[0].columns
    )


@pytest.fixture(scope="module")
def history(large, data_dir):
    """Return a backfill and the line IDs it passed to each join and `spend_budgets` call."""
    with pytest.MonkeyPatch.context() as patch:
        join_inputs = calls_to(patch, joins, "_join_by_value")
        spend_inputs = calls_to(patch, discounts, "spend_budgets")
        backfill = Backfill(Rulebook.open(large, data_dir))
        assert backfill.lines.count() == 5
    return backfill, line_ids(join_inputs), line_ids(spend_inputs)


def test_backfill_finds_first_months_without_joining_lines(large, history, tmp_path):
    backfill, join_line_ids, _ = history
    written_df = backfill.write(Location(large, tmp_path))
    assert collect_sorted(written_df, "balance", by="line_id") == [0, 20, 0, 7, 5]
    assert len(join_line_ids) == 2


def test_waterfall_prunes_rows_and_columns_before_applying_budgets(
    large, data_dir, record
):
    spend_inputs = record(discounts, "spend_budgets")
    totals_df = discover_queries()["revenue_waterfall"](large, data_dir).where(
        "grain = 'all'"
    )
    assert collect_sorted(totals_df) == [("all", None, None, 172, 5, 0, 100, 0, 40, 27)]
    assert (
        line_ids(spend_inputs) == [[1, 2], [3]]
        and "su_hours" not in spend_inputs[0].columns
    )


def test_debit_replay_applies_budgets_only_to_eligible_lines(history):
    backfill, _, spend_line_ids = history
    assert collect_sorted(backfill.debit_ledger) == [("Pool", "2024-03", 40)]
    assert spend_line_ids == [[1], [1, 2], [3]]


def test_group_history_partition_count_scales_with_line_count(history, record, capsys):
    backfill = copy(history[0])
    del backfill.group_history
    backfill.line_count, materialize_inputs = 201, record(backfills, "materialize")
    assert collect_sorted(
        compute_balance_rollforward(backfill.group_history),
        "closing",
        by="invoice_month",
    ) == [50, 50, 10]
    assert ", 201), REPARTITION_BY_NUM" in get_query_plan(*materialize_inputs, capsys)


def test_only_second_month_lines_are_joined_to_remaining_credit(history):
    backfill, join_line_ids, _ = history
    assert collect_sorted(backfill.account_ledger.drop("entry_no")) == [
        ("a", "2024-01", 100, 30, 70)
    ]
    assert join_line_ids == [[2], [3]]


def test_file_listing_avoids_per_file_jvm_calls(large, tmp_path, record):
    names = sorted(f"é {i}.csv" for i in range(300))
    for name in [*names, ".sum.crc"]:
        (tmp_path / name).write_text("a\nb\n")
    (tmp_path / "folder").mkdir()
    jvm_calls = record(
        type(large.sparkContext._gateway._gateway_client), "send_command"
    )
    assert Location(large, tmp_path).file_paths() == [
        f"file:{tmp_path}/{name}" for name in names
    ]
    assert len(jvm_calls) < len(names)


def test_prepayments_are_applied_only_to_lines_of_funded_groups(
    large, data_dir, record
):
    spend_inputs = record(discounts, "spend_budgets")
    actual_df = discover_queries()["prepay_apply"](large, data_dir)
    assert collect_sorted(actual_df, "balance", by="line_id") == [30, 90, 0, 7, 5]
    assert line_ids(spend_inputs) == [[3]]
