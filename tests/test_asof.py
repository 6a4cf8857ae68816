"""The as-of join against looking up each event by itself."""

from __future__ import annotations

import datetime as dt
import random

from deckhand.operators.asof import last_known


def test_every_event_meets_the_latest_earlier_value(spark):
    rng = random.Random(5)
    begin = dt.date(2024, 1, 1)

    def day():
        return begin + dt.timedelta(days=rng.randrange(500))

    # Product 0 is hot; product 9 has no value, and some rows lack a key or a time.
    values = [(rng.choice([0, 0, 1, 2, None]), day(), rng.randrange(100)) for _ in range(80)] + [(1, None, 5), (2, day(), None)]
    events = [(i, rng.choice([0, 0, 0, 1, 2, 9, None]), rng.choice([day(), day(), day(), None]), "x") for i in range(400)]
    found = last_known(spark.createDataFrame(events, "id long, sku long, day date, `_value` string"),
                       spark.createDataFrame(values, "sku long, day date, price int"), ["sku"], "day", "price").collect()
    want = []
    for event in events:
        earlier = [(d, p) for sku, d, p in values if None not in (sku, d, p, event[2]) and sku == event[1] and d <= event[2]]
        want.append((*event, max(earlier)[1] if earlier else None))
    assert sorted(map(tuple, found)) == sorted(want)


def test_a_hot_key_is_spread_over_slots(spark):
    events = spark.range(1000).selectExpr("id", "1L AS sku", "DATE'2024-01-01' + CAST(id % 360 AS INT) AS day")
    values = events.limit(1).selectExpr("sku", "day", "7 AS price")
    found = last_known(events, values, ["sku"], "day", "price")
    assert found.filter("price = 7").count() == 1000
    assert "hashpartitioning(sku" in found._jdf.queryExecution().toString() and "_slot" in found._jdf.queryExecution().toString()
