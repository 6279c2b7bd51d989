"""Tests for the billing rules, using cases small enough to verify by hand."""

import random
from decimal import Decimal

import pytest

from meterbook.billing import discounts
from meterbook.billing.aliases import resolve_aliases
from meterbook.billing.credits import summarize_credit_by_account
from meterbook.billing.directory import Directory
from meterbook.billing.ledgers import (
    get_debit_entries,
    upsert_account_entries,
    upsert_debits,
)
from meterbook.billing.queries import billable_flags, exclusion_calendar
from meterbook.billing.rates import resolve_monthly_rates
from meterbook.errors import StageOrderError
from meterbook.functions.months import Months
from meterbook.plans import stages
from meterbook.plans.billing import bill
from meterbook.plans.rulebook import Rulebook
from meterbook.policy import Policy
from meterbook.schemas import LINE_COLUMNS
from meterbook.storage.scratch import materialize
from tests.support import make_df, input_table, collect_sorted, write_tables


def alias_table(spark, lines, step=1):
    rows = [
        {"line_no": step * index, "alias_line": line}
        for index, line in enumerate(lines)
    ]
    return spark.createDataFrame(input_table("account_aliases", rows))


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (["B,A", "A,x"], {"A": "B", "x": "A"}),
        (["A,x", "B,A"], {"A": "B", "x": "B"}),
        (["A,B", "B,A"], {"A": "B", "B": "B"}),
        (
            ["A,old", "B,A", " A,new, y,\r\n", ""],
            {"A": "B", "new": "B", " y": "B", "": "B"},
        ),
    ],
)
def test_aliases_apply_in_line_order(spark, lines, expected):
    assert dict(resolve_aliases(alias_table(spark, lines)).collect()) == expected


@pytest.mark.parametrize("step", [1, 1000, 10**15])
def test_long_alias_chains_match_reference_regardless_of_line_number_gaps(spark, step):
    rng = random.Random(6)
    lines = [
        [f"n{rng.randrange(80)}" for _ in range(rng.randrange(1, 5))]
        for _ in range(120)
    ]
    lines += [[f"chain{n + 1}", f"chain{n}"] for n in range(70)]
    alias_rules = {canonical: aliases for canonical, *aliases in lines}
    expected = {alias: alias for aliases in alias_rules.values() for alias in aliases}
    for canonical, aliases in alias_rules.items():
        expected |= {
            alias: canonical for alias, name in expected.items() if name in aliases
        }
    aliases_df = alias_table(spark, map(",".join, lines), step)
    assert collect_sorted(resolve_aliases(aliases_df)) == sorted(expected.items())


@pytest.mark.parametrize("inline_limit", [1000, 2])
def test_matches_institution_by_longest_domain_suffix(spark, inline_limit):
    entries = [
        ("Old Name", ["uni.example"]),
        ("Eye Clinic", ["eye.uni.example", None]),
        ("University", ["uni.example", "intranet"]),
        ("", ["uni.example"]),
    ]
    directory = Directory(
        spark.createDataFrame(input_table("institutions", entries)), inline_limit
    )
    expected = {
        "a@x.eye.uni.example": "Eye Clinic",
        "a@b@lab.uni.example": "University",
        "intranet": "University",
        "a@xuni.example": "",
        "a@UNI.example": "",
        "a@uni.example.": "",
        "": "",
        None: "",
    }
    addresses_df = make_df(
        spark, "address string", [(address,) for address in expected]
    )
    matched_df = directory.match(addresses_df, "address", into="home")
    assert dict(matched_df.select("address", "home").collect()) == expected


def test_uses_latest_effective_rate_unless_overridden(spark):
    entries = [
        ("Fee", "2024-1", None, "1.005"),
        ("Fee", "2024-02", "2024-2", 2),
        ("Fee", "2024-2", "2024-02", 3),
        ("Fee", "2024-03", "never", 4),
        ("Fee", "2024-03", None, None),
        ("Tip", "2024-03", None, 5),
    ]
    rates_df = spark.createDataFrame(input_table("billing_rates", entries))
    months = Months(("2024-01", "2024-02", "2024-10"))

    def resolve_amounts(overrides):
        resolved_df = resolve_monthly_rates(rates_df, months, overrides)
        return [
            str(row[2])
            for row in collect_sorted(
                resolved_df, "rate_name", "invoice_month", "amount"
            )
        ]

    base_amounts = ["1.01", "3.00", "1.01", "0.00", "0.00", "5.00"]
    assert (
        resolve_amounts({"Fee": Decimal(0), "Tip": False, "Other": None})
        == base_amounts
    )
    overridden = resolve_amounts({"Tip": Decimal(7), "Unlisted": True})
    assert overridden == base_amounts[:3] + ["7.00"] * 3 + ["1.00"] * 3


def test_applies_project_exclusions_and_overrides(spark, tmp_path, out):
    cases = [
        ("Everywhere", "stack", False),
        ("one-cluster", "stack", False),
        ("one-cluster", "metal", True),
        ("lapsed", "stack", True),
        ("timed", "stack", False),
        ("no-end", "stack", True),
        ("other", "ocp-test", False),
        ("paid-test", "ocp-test", True),
        ("paid-everywhere", "stack", False),
        ("paid-everywhere", None, True),
        (None, None, True),
    ]
    data_dir = write_tables(
        tmp_path,
        usage_lines=[
            {"invoice_month": "2024-06", "project": project, "cluster_name": cluster}
            for project, cluster, _ in cases
        ],
        project_exclusions=[
            ("EVERYWHERE",),
            ("everywhere", "", None, None, []),
            ("one-cluster", None, None, None, [{"name": "stack"}]),
            ("lapsed", "2024-01", "2024-05"),
            (
                "timed",
                "2024-06",
                "2024-06",
                None,
                [{"name": "stack", "start_month": "2030-01"}],
            ),
            ("no-end", "2024-01", None),
            ("paid-test", None, None, True, [{"name": "ocp-test"}]),
            ("paid-everywhere", None, None, True),
        ],
    )
    flags_df = billable_flags(spark, data_dir)
    assert collect_sorted(flags_df, "is_billable", by="line_id") == [
        billable for *_, billable in cases
    ]
    assert exclusion_calendar(spark, data_dir, out.path).count() == 5
    timed_exclusions_df = spark.read.parquet((out / "timed_exclusions").path)
    assert collect_sorted(timed_exclusions_df) == [("timed", "stack", False, "2024-06")]


def test_discount_adds_to_existing_line_credit(spark):
    lines_df = spark.sql(
        """SELECT 1L AS line_id, '2024-06' AS invoice_month, 'a' AS account, true AS is_waived,
        100 AS cost, 10 AS credit, '0003' AS credit_code, 90 AS account_balance, 95 AS balance"""
    )
    discounted_df = discounts.apply_discounts(
        lines_df, [discounts.WAIVED_TYPES], most_lines=1
    )
    assert collect_sorted(discounted_df, *discounts.INITIAL_BALANCE_EXPRS) == [
        (100, "0003,0005", 0, 5)
    ]


def test_stage_order_check_rejects_missing_inputs_and_duplicate_outputs():
    stages.check_order(stages.BILLED, LINE_COLUMNS)
    with pytest.raises(StageOrderError, match="billability reads is_course"):
        stages.check_order([stages.BILLABILITY, *stages.ENRICHED], LINE_COLUMNS)
    with pytest.raises(
        StageOrderError, match="makes su_charge, which comes from hardware"
    ):
        stages.check_order([stages.SURCHARGE, stages.SURCHARGE], LINE_COLUMNS)


class TestOneMonth:
    """Billing tests for July 2024, with a new-account credit of 1000 and a subsidy of 100."""

    USAGE = [
        ("new", "solo-1", "CPU", 600),
        ("new", "solo-1", "OpenShift GPUH100", 600),
        ("new", "solo-1", None, 600),
        ("only-gpu", "solo-2", "OpenStack GPUH100", 600),
        ("second", "solo-3", "CPU", 800),
        ("second", "solo-3", "CPU", 500),
        ("old", "pooled-1", "CPU", 1000),
        ("all@uni.example", "pooled-2", "Storage", 30),
        ("all@uni.example", "pooled-2", "CPU", 2000),
        ("old", "broke-1", "CPU", 10),
    ]

    @pytest.fixture(scope="class")
    @classmethod
    def rules(cls, spark, tmp_path_factory):
        data_dir = write_tables(
            tmp_path_factory.mktemp("july"),
            usage_lines=[
                dict(zip(["account", "project", "su_type", "cost"], line))
                | {"invoice_month": "2024-07", "su_hours": 10}
                for line in cls.USAGE
            ],
            institutions=[("The University", ["uni.example"])],
            account_exclusions=[("all@uni.example", [{"name": "Storage"}])],
            account_ledger=[
                ("second", "2024-6", 1000, 500, 123),
                ("old", "2024-01", 1000, None, None),
                ("second", "2020-01", 1, 1, 1),
            ],
            prepay_contacts=[
                ("Pool", "pool@uni.example", "yes"),
                ("Broke", None, None),
            ],
            prepay_projects=[
                ("Pool", "pooled", "2024-7", "2024-12"),
                ("Pool", "broke", "2024-01", "2024-12"),
                ("Broke", "broke", "2024-01", "2024-07"),
            ],
            prepay_entries=[
                ("Pool", "2024-04", "credit", 1700),
                ("Pool", "2024-05", "debit", 200),
                ("Pool", "2024-07", "debit", 77),
                ("Pool", "2024-08", "credit", 9999),
                ("Broke", "2024-01", "debit", 5),
            ],
            billing_rates=[
                ("New Account Credit", "2024-01", None, 1000),
                ("Institution Subsidy", "2024-01", None, 100),
                ("GPUH100 Charge", "2024-01", None, "2.5"),
            ],
        )
        return Rulebook.open(
            spark, data_dir, Policy(subsidising_institution="The University")
        )

    @pytest.fixture(scope="class")
    @classmethod
    def billed(cls, rules):
        intermediate_columns = ["age", "credit_eligible", "credit_budget", "new_credit"]
        usage_df = rules.tables.usage_lines.selectExpr("*", "'kept' AS `Ticket No.`")
        return materialize(bill(usage_df, rules, also=intermediate_columns))

    def test_discounts_apply_in_order(self, billed):
        columns = [
            "credit",
            "credit_code",
            "subsidy",
            "prepaid_used",
            "account_balance",
            "balance",
        ]
        assert collect_sorted(billed, *columns, by="line_id") == [
            (600, "0002", 0, None, 0, 0),
            (None, None, 0, None, 600, 600),
            (400, "0002", 0, None, 200, 200),
            (None, None, 0, None, 600, 600),
            (500, "0002", 0, None, 300, 300),
            (None, None, 0, None, 500, 500),
            (None, None, 0, 1000, 0, 0),
            (30, "0005,0002", 0, 0, 0, 0),
            (1000, "0002", 100, 500, 400, 500),
            (None, None, 0, None, 10, 10),
        ]

    def test_prepaid_projects_are_invoiced_to_their_group(self, billed):
        columns = [
            "group_name",
            "invoice_email",
            "group_institution",
            "managed",
            "group_balance",
        ]
        assert collect_sorted(billed.where("line_id >= 9"), *columns, by="line_id") == [
            ("Pool", "pool@uni.example", "The University", True, 0),
            ("Broke", None, "", False, 0),
        ]

    def test_loaned_hardware_is_surcharged(self, billed):
        assert collect_sorted(billed.where("charge <> 0"), "line_id", "charge") == [
            (2, 25),
            (4, 25),
        ]

    def test_preserves_extra_columns(self, billed):
        assert set(collect_sorted(billed, "`Ticket No.`")) == {"kept"}

    def test_rejects_lines_from_other_months(self, rules):
        august_df = rules.tables.usage_lines.replace("2024-07", "2024-08")
        with pytest.raises(Exception, match="not made for month 2024-08"):
            bill(august_df, rules).collect()

    def test_account_ledger_upsert_preserves_order_and_is_idempotent(
        self, rules, billed
    ):
        expected = [
            ("second", "2024-6", 1000, 500, 500),
            ("old", "2024-01", 1000, None, None),
            ("second", "2020-01", 1, 1, 500),
            ("all@uni.example", "2024-07", 1000, 1000, 0),
            ("new", "2024-07", 1000, 1000, 0),
            ("only-gpu", "2024-07", 0, 0, 0),
        ]
        ledger_df = rules.tables.account_ledger
        for _ in range(2):
            ledger_df = materialize(
                upsert_account_entries(ledger_df, summarize_credit_by_account(billed))
            )
            assert (
                collect_sorted(ledger_df, *ledger_df.columns[1:], by="entry_no")
                == expected
            )

    def test_debit_upsert_replaces_entry_for_billed_month(self, rules, billed):
        assert collect_sorted(
            upsert_debits(get_debit_entries(rules.tables.prepay_entries), billed)
        ) == [
            ("Broke", "2024-01", 5),
            ("Pool", "2024-05", 200),
            ("Pool", "2024-07", 1500),
        ]
