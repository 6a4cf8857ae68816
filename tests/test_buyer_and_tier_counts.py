"""Active buyers and tier moves on a few made-up rows, with figures worked out by hand."""

from __future__ import annotations

import datetime as dt

from deckhand.plans.active_buyers import active_buyers
from deckhand.plans.tier_moves import seller_tier_moves
from deckhand.sources import Tables


def test_a_buyer_stays_active_for_twelve_months(spark):
    def at(text: str) -> dt.datetime:
        return dt.datetime.fromisoformat(text)

    checkouts = [(1, 7, True, at("2024-01-31T23:59:59")), (2, 7, True, at("2024-03-01")), (3, 8, True, at("2024-03-05")),
                 (4, 9, False, at("2024-03-05")), (5, None, True, at("2024-03-05")), (6, 7, True, at("2025-06-01"))]
    items = [(1, "magic"), (1, " Magic"), (2, "Pokemon"), (3, "MAGIC "), (3, None), (4, "magic"), (5, "magic"), (6, None)]
    t = Tables.of(
        spark, checkouts=spark.createDataFrame(
            checkouts, "id long, buyer_id long, is_complete boolean, ordered_at_et timestamp_ntz"),
        order_items=spark.createDataFrame(items, "order_id long, product_line string"))
    found = {(r[0].isoformat()[:7], r[1]): tuple(r[2:]) for r in
             active_buyers(t, dt.date(2024, 2, 1), dt.date(2025, 7, 1)).collect()}
    assert found["2024-02", "magic"] == (0, 1, 0)
    assert found["2024-03", "magic"] == (1, 2, 1)
    assert found["2024-12", "magic"] == (0, 2, 0)
    assert found["2025-01", "magic"] == (0, 1, 0)
    assert ("2025-03", "magic") not in found
    assert found["2024-03", "All"] == (2, 2, 1)
    assert ("2025-04", "All") not in found
    assert found["2025-06", "All"] == (1, 1, 0)
    assert {line for _, line in found} == {"magic", "pokemon", "All"}


def test_sales_count_for_the_months_whose_window_holds_them(spark):
    # 1 May counts sales after midnight of 31 January, up to midnight of 30 April.
    orders = [(1, 10, "2024-01-31T00:00:00", "3000"), (2, 10, "2024-04-30T00:00:00", "90000"),
              (3, 11, "2024-04-30T00:00:01", "30"), (4, 12, "2024-04-02T00:00:00", None)]
    rows = [(i, i, seller, "Complete", dt.datetime.fromisoformat(at), amount) for i, seller, at, amount in orders]
    t = Tables.of(
        spark,
        seller_orders=spark.createDataFrame(
            rows, "id long, order_id long, seller_id long, seller_order_status string, ordered_at_et timestamp_ntz, "
                  "order_amount_usd string").selectExpr("* except (order_amount_usd)",
                                                        "cast(order_amount_usd as decimal(18,2)) order_amount_usd"),
        checkouts=spark.createDataFrame([(i, "Marketplace") for i in range(1, 5)], "id long, channel string"),
        sellers=spark.createDataFrame([(10, 1), (11, 2), (12, 3)], "id long, entity_id long"))
    found = sorted(tuple(r) for r in seller_tier_moves(t, dt.date(2024, 2, 1), dt.date(2024, 7, 1)).collect())
    assert found == [
        (dt.date(2024, 2, 1), "None", "Pre-Professional", 1, 0.0, 1000.0),
        (dt.date(2024, 3, 1), "Pre-Professional", "Pre-Professional", 1, 1000.0, 1000.0),
        (dt.date(2024, 4, 1), "Pre-Professional", "Pre-Professional", 1, 1000.0, 1000.0),
        (dt.date(2024, 5, 1), "Pre-Professional", "Enterprise", 1, 1000.0, 30000.0),
        (dt.date(2024, 6, 1), "Enterprise", "Enterprise", 1, 30000.0, 30000.0),
        (dt.date(2024, 6, 1), "None", "Hobbyist", 1, 0.0, 10.0),
    ]
