"""Tests for the resource usage of large jobs: disk space, per-task load and broadcasts."""

import re
from datetime import datetime
from pathlib import Path
from threading import get_ident

import pytest
from pyspark.sql.functions import expr, spark_partition_id
from meterbook.audits.inputs import find_overlapping_memberships
from meterbook.audits.usage import find_duplicate_lines
from meterbook.billing import discounts
from meterbook.cli import discover_queries
from meterbook.operators import joins
from meterbook.operators.budgets import Budget, spend_budgets
from meterbook.session import session_settings
from meterbook.storage.scratch import materialize
from tests.support import make_df, input_table, collect_sorted, write_tables
from tests.test_scaling import NO_BROADCAST, get_query_plan

FLAT_BUDGET = Budget("taken", "account", "true", "5")


@pytest.fixture
def lines(spark):
    columns = [
        "string(id div 200) AS invoice_month",
        "string(id % 100) AS account",
        "2 AS cost",
    ]
    return spark.range(2_000).selectExpr("id AS line_id", *columns)


@pytest.fixture
def patch_here(monkeypatch):
    """Patch a function for the current thread only, since other queries run concurrently."""

    def patch(module, name, replacement):
        original = getattr(module, name)
        thread_id = get_ident()

        def dispatch(*args, **kwargs):
            return (replacement if get_ident() == thread_id else original)(
                *args, **kwargs
            )

        monkeypatch.setattr(module, name, dispatch)

    return patch


def shuffled(df, capsys):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df, capsys))


def test_finds_overlapping_memberships_without_broadcast(spark, capsys):
    schema = (
        "group_name string, base_project string, start_month string, end_month string"
    )
    periods = [("a", "p", "2024-01", "2024-06"), ("b", "p", "2024-05", "2025-01")]
    overlaps_df = find_overlapping_memberships(make_df(spark, schema, periods))
    assert list(map(tuple, overlaps_df.collect())) == [
        ("p", "a", "b", "2024-05", "2024-06", 2)
    ]
    assert "Broadcast" not in get_query_plan(overlaps_df, capsys)


def test_materialize_cleans_up_upstream_shuffle_files(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    (local_dir,) = (Path(str(local_dir)) for local_dir in block_manager.localDirs())

    def find_large_shuffle_files():
        paths = local_dir.glob("*/shuffle_*.data")
        return {path for path in paths if path.exists() and path.stat().st_size > 15e6}

    files_before = find_large_shuffle_files()
    df = spark.range(0, 150_000, 1, 1).selectExpr("sha2(string(id), 512) AS text")
    materialized_df = materialize(df.repartition(2, "text"))
    assert find_large_shuffle_files() <= files_before
    assert materialized_df.count() == 150_000


def test_lookup_join_shuffles_lines_without_value_columns(spark, lines, capsys):
    with session_settings(spark, NO_BROADCAST):
        joined_df = joins.look_up_distinct_values(lines, ["account"], lambda df: df)
        (columns,) = (
            inputs for inputs in shuffled(joined_df, capsys) if "line_id" in inputs
        )
    assert not re.search("account|_value#", columns)


def test_lookup_join_handles_hash_collisions(lines, patch_here):
    original_keyed = joins._keyed
    weak_hash = expr("_value_hash % 3")
    patch_here(
        joins,
        "_keyed",
        lambda *args: original_keyed(*args).withColumn("_value_hash", weak_hash),
    )
    joined_df = joins.look_up_distinct_values(lines, ["account"], lambda df: df)
    assert collect_sorted(joined_df, *lines.columns) == collect_sorted(lines)


def test_all_months_of_an_account_share_a_partition(spark, lines):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        spent_df = spend_budgets(lines, [FLAT_BUDGET], "cost")
        rows = spent_df.select("account", spark_partition_id(), "taken").collect()
    assert len({row[:2] for row in rows}) == 100
    assert sum(row.taken for row in rows) == 4_000


def test_budget_partition_count_scales_with_row_count(spark, lines):
    with session_settings(spark, {"spark.meterbook.taskRows": "25"}):
        assert spend_budgets(lines, [FLAT_BUDGET], "cost").rdd.getNumPartitions() == 80


def test_repartitions_lines_before_counting_duplicates(spark, capsys, any_group_size):
    pairs = [("x", None)] * 20 + [(None, "x")] + [("y", "y")] * 2 + [("z", "z")] * 57
    rows = [
        {"project": project, "project_id": project_id, "cost": 1}
        for project, project_id in pairs
    ]
    with session_settings(spark, {"spark.meterbook.taskRows": "1"}):
        duplicates_df = find_duplicate_lines(
            spark.createDataFrame(input_table("usage_lines", rows))
        )
    assert ", 80), REPARTITION_BY_NUM" in get_query_plan(duplicates_df, capsys)
    actual = collect_sorted(
        duplicates_df, "first_line_id", "last_line_id", "copies", "excess_cost"
    )
    assert actual == [(1, 20, 20, 19), (22, 23, 2, 1), (24, 80, 57, 56)]


@pytest.fixture
def spent_on(spark, tmp_path, patch_here):
    """Capture the account of each line a query passes to ``spend_budgets``. Only "b" has a budget."""
    line = {
        "invoice_month": "2024-06",
        "su_type": "CPU",
        "delivered_at": datetime(2024, 6, 20),
    }
    usage = [line | {"account": account} for account in "ab"]
    waivers = [("b", [{"name": "CPU"}])]
    ledger = [{"account": "b", "first_month": "2024-05"}]
    data_dir = write_tables(
        tmp_path, usage_lines=usage, account_exclusions=waivers, account_ledger=ledger
    )

    def capture_and_abort(lines, *_, **__):
        raise InterruptedError(collect_sorted(lines, "account"))

    def get_accounts(query_name):
        with pytest.raises(InterruptedError) as exc_info:
            discover_queries()[query_name](spark, data_dir)
        return exc_info.value.args[0]

    patch_here(discounts, "spend_budgets", capture_and_abort)
    return get_accounts


def test_only_lines_with_a_budget_are_billed_with_and_without_late_usage(spent_on):
    assert spent_on("late_usage_adjustments") == ["a", "b", "b"]


def test_prepayment_audit_applies_budgets_only_to_relevant_lines(spent_on):
    assert spent_on("prepaid_on_unbilled_lines") == ["b"]


def test_overwrite_audit_applies_budgets_only_to_second_month_lines(spent_on):
    assert spent_on("ledger_overwrite_audit") == ["b"]
