"""Stock-outs and repurchases on small made-up tables, by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from deckhand.plans.repurchase import repurchase_curve
from deckhand.plans.stockouts import stockout_demand
from deckhand.sources import Tables

DAY = dt.date(2025, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def test_gaps_between_sellers_are_stockouts(spark, tmp_path):
    # SKU 1: seller 1 has stock on days 2 to 4 and 10 to 14 (held for 5 days), seller 2 on days 4 to 6.
    inventory = [(1, 1, day(2), 5, True), (1, 1, day(5), 0, True), (1, 1, day(10), 1, True),
                 (1, 2, day(4), 2, True), (1, 2, day(4), 0, True), (1, 2, day(7), 3, False),
                 # SKU 2 was in stock before the period; SKU 3 never was; SKU 4 is seen too late.
                 (2, 1, day(-3), 1, True), (3, 1, day(1), None, None), (4, 1, day(20), 1, True)]
    items = [(1, day(3), 4), (1, day(8), 100), (1, day(14), 1), (2, day(1), 7), (2, day(2), 50), (3, day(2), 9)]
    t = Tables.of(
        spark,
        seller_inventory_daily=spark.createDataFrame(
            inventory + inventory[:3], "sku_id long, seller_id long, date_et date, quantity long, is_seller_live boolean"),
        order_items=spark.createDataFrame(items, "product_condition_id long, day date, quantity long").selectExpr(
            "product_condition_id", "CAST(day AS TIMESTAMP_NTZ) AS ordered_at_et", "quantity"))
    found = {r[0]: tuple(r)[1:] for r in stockout_demand(t, str(tmp_path), day(0), day(20), hold=5).collect()}
    assert found == {1: (10, 8, 2, 5, 5, pytest.approx(0.5)), 2: (2, 18, 1, 18, 7, pytest.approx(3.5)),
                     3: (0, 19, 1, 19, 0, None)}
    written = spark.read.parquet(f"{tmp_path}/stockouts").collect()
    assert sorted(map(tuple, written)) == [(1, day(7), day(9)), (1, day(15), day(19)), (2, day(2), day(19)),
                                           (3, day(1), day(19))]


def test_curve_counts_buyers_only_while_they_are_watched(spark):
    # Buyers and the days of their purchases; the last day that counts is 9.
    bought = {1: [0, 2], 2: [0, 0, 5], 3: [0], 4: [8], 5: [0, 20], 6: [7, 7]}
    checkouts = [(b * 10 + i, b, day(d), True) for b, days in bought.items() for i, d in enumerate(days)]
    checkouts += [(99, 3, day(1), False), (98, None, day(1), True)]
    t = Tables.of(
        spark,
        checkouts=spark.createDataFrame(checkouts, "id long, buyer_id long, day date, is_complete boolean").selectExpr(
            "id", "buyer_id", "CAST(day AS TIMESTAMP_NTZ) AS ordered_at_et", "is_complete"),
        seller_orders=spark.createDataFrame([(61, 1), (11, 1)], "order_id long, seller_id long"),
        sellers=spark.createDataFrame([(1, "a")], "id long, key string"),
        program_roster=spark.createDataFrame([("a",)], "seller_key string"))
    found = {(r.cohort, r.day): (r.at_risk, r.repeats, round(r.repurchased_share, 6)) for r in
             repurchase_curve(t, day(10), days=6).collect()}
    assert found == {
        # Buyer 4 is watched for one day after its start; buyers 3 and 5 to the end.
        **{("other", d): (5, 0, 0) for d in (0, 1)}, ("other", 2): (4, 1, 0.25), ("other", 3): (3, 0, 0.25),
        ("other", 4): (3, 0, 0.25), ("other", 5): (3, 1, 0.5), ("other", 6): (2, 0, 0.5),
        **{("program", d): (1, 0, 0) for d in (0, 1, 2)}}
