"""Program membership of stores that left, joined again or lost the zeros of their key.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from deckhand.operators.membership import current_members
from deckhand.plans.sellers import _year_before

ROSTER = [
    ("0000000a", "2023-01-05", "2023-12-31"),
    ("0000000a", "6/1/2024", None),              # joined again
    ("b", "2023-01-05", None),                   # lost its leading zeros
    ("0000000C ", "2023-01-05", "2024-01-01"),
    ("0000000c", "2023-01-05", None),            # the same term, its end lost
    ("0000000d", "N/A", None),
    (None, "2023-01-05", None),
]


@pytest.mark.parametrize("day, members", [
    (dt.date(2022, 1, 1), set()),
    (dt.date(2023, 6, 1), {1, 2, 3}),
    (dt.date(2024, 3, 1), {2}),
    (dt.date(2025, 1, 1), {1, 2}),
])
def test_members_on_a_day(spark, day, members):
    roster = spark.createDataFrame(
        ROSTER, "seller_key string, wpn_activation_date string, wpn_deactivation_date string")
    sellers = spark.createDataFrame(
        [(1, "0000000a"), (2, "0000000b"), (3, "0000000c"), (4, "0000000d")], "id long, key string")
    assert {r.seller_id for r in current_members(roster, sellers, day).collect()} == members


def test_year_before_a_leap_day():
    assert _year_before(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)
    assert _year_before(dt.date(2025, 2, 28)) == dt.date(2024, 2, 28)
