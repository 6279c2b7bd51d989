"""Worked examples of how credits and prepayments update the ledgers over one billing month."""

import pytest

from meterbook.errors import MissingInputError
from meterbook.plans.queries import (
    account_ledger_upsert,
    bill_usage_lines,
    debit_ledger_upsert,
)
from tests.support import collect_sorted, write_tables

JUNE, JULY = "2024-06", "2024-07"
NO_CREDIT_SU_TYPE = "OpenShift GPUH100"

# Per account: ledger entry before July, July line costs (or an ineligible SU type), expected
# credit per line, and expected ledger entry (None if unchanged).
CREDIT_CASES = {
    "long-standing": (("2024-01", 1000, None, None), [100, 100], [None, None], None),
    "new": (None, [100], [100], (JULY, 1000, 100, 0)),
    "rerun-higher": (
        (JULY, 1000, 100, 0),
        [500, 1000],
        [500, 500],
        (JULY, 1000, 1000, 0),
    ),
    "rerun-lower": (
        (JULY, 1000, 1000, 0),
        [500, 400],
        [500, 400],
        (JULY, 1000, 900, 0),
    ),
    "rerun-other-grant": (
        (JULY, 5000, 4000, 7),
        [1500, 500],
        [1000, None],
        (JULY, 1000, 1000, 0),
    ),
    "second-month": ((JUNE, 1000, 500, 0), [200], [200], (JUNE, 1000, 500, 200)),
    "second-month-rerun": (
        (JUNE, 1000, 500, 200),
        [600],
        [500],
        (JUNE, 1000, 500, 500),
    ),
    "mixed-types": (
        None,
        [600, NO_CREDIT_SU_TYPE, 600],
        [600, None, 400],
        (JULY, 1000, 1000, 0),
    ),
    "nothing-eligible": (None, [NO_CREDIT_SU_TYPE], [None], (JULY, 0, 0, 0)),
    "granted-nothing": ((JUNE, 0, 0, 0), [800], [None], None),
    "overspent": ((JUNE, 100, 300, 0), [800], [None], None),
    "unreadable": (("summer", 1000, 0, 0), [800], [None], None),
    "not-yet": (("2024-08", 1000, 0, 0), [800], [None], None),
    "not-a-partner@later.example": ((JUNE, 1000, 500, 0), [500], [None], None),
}

# Per group: credits by month, debits by month, July line costs, expected prepaid amount per line,
# expected remaining balance, and expected July debit.
PREPAY_CASES = {
    "ample": ({"2024-01": 5000}, {}, [1000, 2000], [1000, 2000], 2000, 3000),
    "short": ({"2024-04": 1500}, {}, [1000, 2000], [1000, 500], 0, 1500),
    "pays-later": ({"2026-04": 5000}, {}, [1000, 2000], [None, None], 0, None),
    "has-spent": (
        {"2024-4": 700, JULY: 1000},
        {"2024-05": 200},
        [1000],
        [1000],
        500,
        1000,
    ),
    "rerun": ({"2024-04": 5000}, {JULY: 2000}, [1000], [1000], 4000, 1000),
    "refunded": ({"2024-04": 100}, {JULY: 60}, [-40], [-40], 140, 60),
}


def address(name):
    return name if "@" in name else f"{name}@partner.example"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    lines = [
        {"account": address(name)}
        | ({"su_type": cost} if cost == NO_CREDIT_SU_TYPE else {"cost": cost})
        for name, (_, costs, *_) in CREDIT_CASES.items()
        for cost in costs
    ]
    lines += [
        {"project": f"{name}-1", "cost": cost}
        for name, (_, _, costs, *_) in PREPAY_CASES.items()
        for cost in costs
    ]
    return write_tables(
        tmp_path_factory.mktemp("ledgers"),
        usage_lines=[{"invoice_month": JULY, "cost": 600, **line} for line in lines],
        account_ledger=[
            (address(name), *entry)
            for name, (entry, *_) in CREDIT_CASES.items()
            if entry
        ],
        institutions=[
            ("A", ["partner.example"], "2024-7"),
            ("B", ["later.example"], "2024-11"),
        ],
        billing_rates=[
            ("New Account Credit", "2024-01", None, 1000),
            ("Limit Credit To Partners", "2024-01", None, 1),
        ],
        prepay_contacts=[(name,) for name in PREPAY_CASES],
        prepay_projects=[(name, name, JULY, JULY) for name in PREPAY_CASES],
        prepay_entries=[
            (name, month, kind, amount)
            for name, case in PREPAY_CASES.items()
            for kind, amounts in zip(["credit", "debit"], case)
            for month, amount in amounts.items()
        ],
    )


@pytest.fixture(scope="module")
def billed(spark, data_dir):
    return bill_usage_lines(spark, data_dir).orderBy("line_id").collect()


@pytest.fixture(scope="module")
def entries(spark, data_dir):
    return {
        row[0]: row[1:]
        for row in collect_sorted(account_ledger_upsert(spark, data_dir))
    }


@pytest.fixture(scope="module")
def debits(spark, data_dir):
    return {
        row[:2]: row[2] for row in collect_sorted(debit_ledger_upsert(spark, data_dir))
    }


@pytest.mark.parametrize("name", CREDIT_CASES)
def test_new_account_credit(name, billed, entries):
    initial_entry, _, expected_credits, updated_entry = CREDIT_CASES[name]
    assert [
        line.credit for line in billed if line.account == address(name)
    ] == expected_credits
    assert entries[address(name)] == (updated_entry or initial_entry)


@pytest.mark.parametrize("name", PREPAY_CASES)
def test_prepayment(name, billed, debits):
    *_, expected_amounts, expected_balance, expected_debit = PREPAY_CASES[name]
    actual = [
        (line.prepaid_used, line.group_balance)
        for line in billed
        if line.group_name == name
    ]
    assert actual == [(amount, expected_balance) for amount in expected_amounts]
    assert debits.get((name, JULY)) == expected_debit


def test_upsert_raises_and_writes_nothing_when_ledgers_are_missing(
    spark, tmp_path, out
):
    for upsert in (account_ledger_upsert, debit_ledger_upsert):
        with pytest.raises(MissingInputError):
            upsert(spark, str(tmp_path), out.path)
    assert not out.exists()
