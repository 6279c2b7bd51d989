from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from meterbook.functions.money import compute_cost
from meterbook.functions.months import (
    Months,
    add_months,
    normalize_month,
    is_late,
    last_month,
    months_since,
)
from meterbook.functions.names import base_project, resolve_cluster_name
from meterbook.policy import DEFAULT_POLICY
from meterbook.session import session_settings
from tests.support import make_df


def applied(spark, column, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column).collect())


def test_normalize_month_accepts_only_valid_formats(spark):
    valid = {"2024-6": "2024-06", "2024-06": "2024-06", "0000-12": "0000-12"}
    invalid = [
        "2024-13",
        "2024-0",
        "2024-006",
        " 2024-06",
        "2024-06\n",
        "24-06",
        "",
        None,
    ]
    invalid.append("\N{FULLWIDTH DIGIT TWO}024-06")
    expected = {**valid, **dict.fromkeys(invalid)}
    assert applied(spark, normalize_month("text"), expected) == expected


def test_months_since_handles_year_boundaries(spark):
    expected = {"2024-03": 9, "2023-3": 21, "2025-03": -3, None: None}
    assert applied(spark, months_since("text", "'2024-12'"), expected) == expected


def test_month_arithmetic_on_python_strings():
    assert add_months("2024-6") == "2024-06"
    assert add_months("2024-11", 14) == "2026-01"
    assert last_month(date(2026, 1, 31)) == "2025-12"
    with pytest.raises(ValueError, match="2024-16"):
        add_months("2024-16")


def test_trailing_window_uses_calendar_months():
    months = Months(("2024-01", "2024-03", "2024-05"))
    assert months.ending_with(count=3).names == ("2024-03", "2024-05")
    assert months.ending_with("2024-3").names == ("2024-03",)
    assert Months(()).ending_with().names == ()
    with pytest.raises(ValueError):
        Months(("2024-1",))


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_late_arrival_cutoff_is_independent_of_session_time_zone(spark, zone):
    timestamps = [
        datetime(2025, 1, 1, 13, 59, 59, 999999, UTC),
        datetime(2025, 1, 1, 14, tzinfo=UTC),
    ]
    schema = "invoice_month string, delivered_at timestamp"
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        lines_df = make_df(
            spark, schema, [("2024-12", timestamp) for timestamp in timestamps]
        )
        assert [late for (late,) in lines_df.select(is_late()).collect()] == [
            False,
            True,
        ]


def test_base_project_ends_at_the_last_hyphen(spark):
    expected = {
        "a-b-c": "a-b",
        "a-": "a",
        "a": "a",
        "-a": "",
        "é-\n": "é",
        "": "",
        None: None,
    }
    assert applied(spark, base_project("text"), expected) == expected


def test_resolve_cluster_name_maps_only_legacy_names(spark):
    expected = {"SITE": "stack", "SITE-OCP-EDU": "academic", "site": "site", None: None}
    resolved_col = resolve_cluster_name(DEFAULT_POLICY.cluster_renames, "text")
    assert applied(spark, resolved_col, expected) == expected


def test_compute_cost_rounds_half_up_without_double_rounding(spark):
    cases = {
        (1, "0.0049999999999"): "0.00",
        (1, "0.005"): "0.01",
        (-3, "1.005"): "-3.02",
        (3, "-1.005"): "-3.02",
        (9_000_000_000_000_000_001, "1.0000000000001"): "9000000000000900001.00",
    }
    df = make_df(spark, "hours bigint, rate decimal(21,13)", cases)
    actual = [cost for (cost,) in df.select(compute_cost("hours", "rate")).collect()]
    assert actual == list(map(Decimal, cases.values()))
