"""Tests comparing the generic operators with brute-force implementations on random data."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import spark_partition_id, struct, to_json, upper

from meterbook.operators.budgets import Budget, spend_budgets
from meterbook.operators.components import connected_components
from meterbook.operators.crowding import GROUP_LIMIT_SETTING
from meterbook.operators.joins import look_up_distinct_values, salted_join
from meterbook.operators.near_matches import match_within_one_edit
from meterbook.operators.windows import add_window_aggregates
from meterbook.session import session_settings
from tests.support import make_df, collect_sorted

LINE_SCHEMA = """line_id bigint, invoice_month string, account string, team string, kind int,
    due decimal(21,2)"""


def reference_spend(charges, budget):
    applied_amounts = []
    for charge in charges:
        applied_amounts.append(min(charge, budget) if budget != 0 else None)
        budget -= applied_amounts[-1] or 0
    return applied_amounts, budget


def random_ids(rng, count):
    """Return sorted unique IDs sampled from a dense range and a sparse range."""
    dense_ids = rng.sample(range(-count, count), count // 2)
    return sorted({*dense_ids, *rng.sample(range(2**12), count // 2)})


@pytest.mark.parametrize(
    ("budget", "dues", "taken", "left"),
    [
        (1000, [600, -100, 700, -50], [600, -100, 500, None], 0),
        (100, [40, 40, 40, 40], [40, 40, 20, None], 0),
        (100, [100, -30, 10], [100, None, None], 0),
        (100, [0, None, 30], [0, 0, 30], 70),
        (0, [-5, 5], [None, None], 0),
        (-10, [-30, 5, 50, 1], [-30, 5, 15, None], 0),
    ],
)
def test_budget_is_applied_in_order_until_exhausted(spark, budget, dues, taken, left):
    lines_df = make_df(
        spark,
        LINE_SCHEMA,
        [(i, "2024-01", "a", None, 0, due) for i, due in enumerate(dues)],
    )
    fixed_budget = Budget("taken", "account", "true", str(budget), left="rest")
    actual_df = spend_budgets(lines_df, [fixed_budget], "due", most_lines=len(dues))
    assert collect_sorted(actual_df, "taken", "rest", by="line_id") == [
        (amount, left) for amount in taken
    ]


def test_chained_budgets_match_reference(spark, any_group_size):
    rng = random.Random(1)
    owners = ["big"] * 30 + [None] * 5 + [f"small{n}" for n in range(60)]
    rows = [
        {
            "line_id": line_id,
            "invoice_month": rng.choice(["2024-01", "2024-02", "2024-03"]),
            "account": rng.choice(owners),
            "team": rng.choice(owners),
            "kind": rng.randrange(4),
            "due": rng.choice([None, 0, *range(-30, 60, 5), Decimal("0.01")]),
        }
        for line_id in random_ids(rng, 900)
    ]
    budget_specs = {
        "whole": ("account", (0, 1), None),
        "small": ("account", (1, 2), 45),
        "shared": ("team", (0, 1, 2, 3), 150),
        "ample": ("account", (3,), 100_000),
    }
    budgets = [
        Budget(
            name,
            owner_col,
            f"{owner_col} IS NOT NULL AND kind IN ({', '.join(map(str, kinds))})",
            amount and str(amount),
            left=f"{name}_left",
        )
        for name, (owner_col, kinds, amount) in budget_specs.items()
    ]
    lines_df = make_df(spark, LINE_SCHEMA, rng.sample(rows, len(rows)))
    actual_df = spend_budgets(lines_df, budgets, "due", most_lines=len(rows))

    balances = {row["line_id"]: row["due"] or 0 for row in rows}
    for name, (owner_col, kinds, amount) in budget_specs.items():
        groups = defaultdict(list)
        for row in rows:
            row[name] = row[f"{name}_left"] = None
            if row[owner_col] is not None and row["kind"] in kinds:
                groups[row["invoice_month"], row[owner_col]].append(row)
        for group_rows in groups.values():
            charges = [balances[row["line_id"]] for row in group_rows]
            amounts, remaining = reference_spend(
                charges, sum(charges) if amount is None else amount
            )
            for row, applied_amount in zip(group_rows, amounts):
                row[name], row[f"{name}_left"] = applied_amount, remaining
                balances[row["line_id"]] -= applied_amount or 0
    assert [row.asDict() for row in actual_df.orderBy("line_id").collect()] == rows


def test_skewed_key_supports_line_ids_across_full_bigint_range(spark):
    rng = random.Random(5)
    ids = sorted(
        {-(2**63), 2**63 - 1, *(rng.randrange(-(2**63), 2**63) for _ in range(3000))}
    )
    charges = [rng.randrange(-40, 50) for _ in ids]
    rows = [
        (line_id, "2024-01", "a", None, 0, charge)
        for line_id, charge in zip(ids, charges)
    ]
    budgets = [Budget("taken", "account", "true", "9000")]
    with session_settings(spark, {GROUP_LIMIT_SETTING: "1024"}):
        actual_df = spend_budgets(make_df(spark, LINE_SCHEMA, rows), budgets, "due")
    assert (
        collect_sorted(actual_df, "taken", by="line_id")
        == reference_spend(charges, 9000)[0]
    )


def test_max_decimal_amount_preserves_precision(spark):
    max_amount = Decimal("9999999999999999999.99")
    rows = [
        (line_id, "2024-01", "a", None, 0, due)
        for line_id, due in enumerate(["0.01", max_amount])
    ]
    budgets = [Budget("taken", "account", "true", str(max_amount))]
    actual_df = spend_budgets(
        make_df(spark, LINE_SCHEMA, rows), budgets, "due", most_lines=2
    )
    assert collect_sorted(actual_df, "taken", by="line_id") == [
        Decimal("0.01"),
        max_amount - Decimal("0.01"),
    ]


@pytest.mark.parametrize("order", [["id"], ["moment", "id"]])
def test_running_sums_match_reference(spark, any_group_size, order):
    rng = random.Random(2)
    rows = [
        {
            "id": row_id,
            "key": rng.choice([None, None, "big", "big", f"small{rng.randrange(40)}"]),
            "moment": rng.choice([5, 5, rng.randrange(100)]),
            "amount": rng.randrange(-9, 10),
        }
        for row_id in rng.sample(range(-2000, 2000), 400)
    ]
    df = make_df(spark, "id bigint, key string, moment bigint, amount bigint", rows)
    running_sums = {"so_far": "amount", "place": "1"}
    actual_df = add_window_aggregates(
        df, ["key"], order, running_sums, overall={"size": "count(*)"}
    )

    expected = []
    for key in {row["key"] for row in rows}:
        group = [row for row in rows if row["key"] == key]
        group.sort(key=lambda row: [row[name] for name in order])
        sums = accumulate(row["amount"] for row in group)
        for row_number, (row, running_sum) in enumerate(zip(group, sums), start=1):
            expected.append((row["id"], running_sum, row_number, len(group)))
    assert collect_sorted(actual_df, "id", "so_far", "place", "size") == sorted(
        expected
    )
    assert actual_df.columns == [*df.columns, "so_far", "place", "size"]


def test_salted_join_is_null_safe_left_join(spark, any_group_size):
    keys = ["big"] * 50 + [None] * 20 + ["small", "absent"]
    lines_df = make_df(spark, "line_id bigint, key string", list(enumerate(keys)))
    lookup = {"big": 1, None: 2, "small": 3, "unused": 4}
    joined_df = salted_join(
        lines_df, make_df(spark, "key string, value int", lookup.items()), ["key"]
    )
    assert collect_sorted(joined_df, "key", "value", by="line_id") == [
        (key, lookup.get(key)) for key in keys
    ]


def test_all_skewed_keys_are_salted_regardless_of_key_count(spark):
    lines_df = spark.range(150 * 40).selectExpr("id AS line_id", "id % 150 AS key")
    settings = {
        GROUP_LIMIT_SETTING: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = salted_join(
            lines_df, spark.range(150).selectExpr("id key", "id value"), ["key"]
        )
        partition_counts_df = (
            joined_df.select("value", spark_partition_id())
            .distinct()
            .groupBy("value")
            .count()
        )
        assert partition_counts_df.where("count > 4").count() == 150


def test_distinct_value_lookup_matches_per_row_lookup(spark, any_group_size):
    pairs = [("x", None)] * 30 + [(None, "x"), ("", "x"), ("x", ""), (None, None)] * 2
    rows = [(line_id, *pair) for line_id, pair in enumerate(pairs)]
    lines_df = make_df(spark, "line_id bigint, a string, b string", rows)

    def look_up(df):
        return df.withColumns({"a": upper("a"), "both": to_json(struct("a", "b"))})

    columns = ["line_id", "a", "b", "both"]
    actual_df = look_up_distinct_values(lines_df, ["a", "b"], look_up)
    assert collect_sorted(actual_df, *columns) == collect_sorted(
        look_up(lines_df), *columns
    )


def test_connected_components_match_reference(spark, any_group_size):
    rng = random.Random(3)
    chain = [(f"c{n}", f"c{n + 1}") for n in range(150)]
    star = [("", f"s{n}") for n in range(80)]
    random_edges = [
        (f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(120)
    ]
    edges = [*chain, *star, *random_edges, ("alone", "alone"), *chain[:5]]

    reachable = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = reachable[a] | reachable[b]
        reachable.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(make_df(spark, "a string, b string", edges))
    ):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(
        map(sorted, set(map(frozenset, reachable.values())))
    )


def test_matches_all_names_within_edit_distance_one(spark):
    names = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé😀", repeat=length)
    ]

    def generate_edits(name):
        splits = [(name[:i], name[i:]) for i in range(len(name) + 1)]
        return {
            a + char + b[skip:]
            for a, b in splits
            for char in ["", *"aé😀"]
            for skip in (0, 1)
        }

    expected = [
        (a, b, int(a != b)) for a in names for b in generate_edits(a) & set(names)
    ]
    rows = [(name,) for name in [*names, None, "a"]]
    actual_df = match_within_one_edit(
        make_df(spark, "one string", rows), make_df(spark, "other string", rows)
    )
    assert collect_sorted(actual_df) == sorted(expected)
