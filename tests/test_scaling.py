"""Tests for physical query plans, and for correctness with skewed keys and no broadcast joins."""

import re

import pytest

from meterbook.analytics.queries import top_accounts_by_institution
from meterbook.billing.queries import billable_flags
from meterbook.cli import discover_queries
from meterbook.operators import budgets, joins
from meterbook.operators.crowding import GROUP_LIMIT_SETTING
from meterbook.plain_sql import plain_sql
from meterbook.plans import stages
from meterbook.plans.billing import bill, look_up
from meterbook.plans.rulebook import Rulebook
from meterbook.session import session_settings
from meterbook.storage.scratch import materialize
from tests.support import assert_same_rows, open_duckdb

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["bill_usage_lines", "prepay_apply", "audit_sample_by_value"]
)
def test_results_with_skewed_groups_match_reference_sql(spark, untidy_dir, name):
    with session_settings(spark, {GROUP_LIMIT_SETTING: "32", **NO_BROADCAST}):
        actual = discover_queries()[name](spark, untidy_dir).toArrow()
    assert_same_rows(
        actual, open_duckdb(untidy_dir).sql(plain_sql(name)).to_arrow_table()
    )


def test_billing_shuffles_lines_three_times_without_python_udfs(
    spark, untidy_dir, capsys
):
    with session_settings(spark, NO_BROADCAST):
        rules = Rulebook.open(spark, untidy_dir)
        plan = get_query_plan(bill(rules.tables.usage_lines, rules), capsys)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        len([cols for cols in shuffle_inputs if re.search(r"\b(line_id|_line)#", cols)])
        == 3
    )
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|SinglePartition", plan)


def test_skewed_billing_adds_no_line_shuffles_and_does_not_materialize_lines(
    spark, untidy_dir, capsys, monkeypatch
):
    materialized_cols = []

    def materialize_spy(df):
        materialized_cols.extend(df.columns)
        return materialize(df)

    for module in (budgets, joins):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    with session_settings(spark, {GROUP_LIMIT_SETTING: "64", **NO_BROADCAST}):
        rules = Rulebook.open(spark, untidy_dir)
        plan = get_query_plan(bill(rules.tables.usage_lines, rules), capsys)
    assert "_is_crowded" in materialized_cols and not {
        "_line",
        "line_id",
        "_position",
    } & set(materialized_cols)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        len([cols for cols in shuffle_inputs if re.search(r"\b(line_id|_line)#", cols)])
        == 3
    )
    assert len(re.findall(r"ReadSchema: .*line_id", plan)) == 1


def test_all_allocation_lookups_support_aqe_skew_join(spark, untidy_dir, capsys):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_key_exprs = [
        f"string(id div 1000000) AS {name}" for name in stages.ALLOCATION_COLUMNS
    ]
    allocations_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "sha1(string(id))", *skewed_key_exprs
    )
    with session_settings(spark, {**skew_settings, **NO_BROADCAST}):
        joined_df = look_up(
            allocations_df, Rulebook.open(spark, untidy_dir), stages.BILLED
        )
        assert len(joined_df.collect()) == 20_000
        assert (
            len(
                re.findall(
                    r"\) SortMergeJoin\(skew=true\)", get_query_plan(joined_df, capsys)
                )
            )
            == 7
        )


def test_billable_flags_prunes_unused_columns(spark, untidy_dir, capsys):
    plan = get_query_plan(billable_flags(spark, untidy_dir), capsys)
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "line_id" in read_schemas
    assert not re.search(
        "invoice_address|invoice_email|cost|su_hours|institution_code", read_schemas
    )


def test_top_accounts_applies_partial_window_limit_before_shuffle(
    spark, sample_root, capsys
):
    plan = get_query_plan(
        top_accounts_by_institution(spark, str(sample_root / "sf0.001")), capsys
    )
    assert "row_number(), 5, Partial" in plan
