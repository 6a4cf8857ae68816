"""Visits at the edges of pauses, slots and days, over made-up events."""

from __future__ import annotations

import datetime as dt

from deckhand.plans.visits import session_conversion
from deckhand.sources import SCHEMAS, Tables

NIGHT = dt.datetime(2025, 6, 1, 23, 50)


def after(minutes: int, micros: int = 0) -> dt.datetime:
    return NIGHT + dt.timedelta(minutes=minutes, microseconds=micros)


def test_visit_lasts_until_a_longer_pause(spark):
    views = [("v1", "a", NIGHT), ("v1", "a", NIGHT), ("v2", "a", after(30)), ("v3", "", NIGHT), ("v4", None, NIGHT)]
    funnel = [("f1", "a", "marketplace_filter_selected", after(5)), ("f2", "a", "order_submitted", after(60)),
              ("f3", "a", "order_submitted", after(90, 1))]
    t = Tables.of(
        spark, product_views=spark.createDataFrame(views, "id string, user_id string, received_at timestamp_ntz"),
        funnel_events=spark.createDataFrame(
            funnel, "id string, user_id string, event_name string, received_at timestamp_ntz"),
        cart_adds=spark.createDataFrame([], SCHEMAS["cart_adds"]))
    got = {tuple(r) for r in session_conversion(t).collect()}
    assert got == {(dt.date(2025, 6, 1), True, 1, 1, 1, 0, 1, 1.0), (dt.date(2025, 6, 2), False, 1, 1, 0, 0, 1, 1.0)}
