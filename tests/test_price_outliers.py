"""Usual prices from merged sketches, against exact medians over many listings."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from deckhand.operators.sketches import daily_sketches, period_quantiles
from deckhand.plans.price_outliers import listing_price_outliers
from deckhand.sources import Tables

DAY = dt.date(2025, 8, 1)


def test_quantiles_of_a_period_come_from_daily_sketches(spark):
    rows = spark.range(60_000).selectExpr(
        "id % 2 as sku_id", "date_add(date'2025-08-01', cast(id % 30 as int)) as day", "xxhash64(id) % 100000 as price")
    found = {r["sku_id"]: r for r in period_quantiles(
        daily_sketches(rows, ["sku_id"], "day", rows["price"]), ["sku_id"], "day", DAY, DAY + dt.timedelta(days=20),
        [0.25, 0.5, 0.75]).collect()}
    for sku in (0, 1):
        prices = sorted(r[0] for r in rows.filter(f"sku_id = {sku} and day < date'2025-08-21'").select("price").collect())
        assert found[sku]["values"] == len(prices) == 20_000
        for share, value in zip((0.25, 0.5, 0.75), found[sku]["quantiles"]):
            assert abs(bisect_left(prices, value) / len(prices) - share) < 0.01


def test_a_busy_sku_is_judged_by_its_median(spark):
    rng = random.Random(4)
    listed = [(DAY - dt.timedelta(days=i % 40), 1, i, f"{rng.lognormvariate(2, 0.5):.2f}", 1, "Marketplace")
              for i in range(20_000)]
    listed += [(DAY, 1, -i, price, 1, "Marketplace") for i, price in enumerate(("0.05", "7.40", "900.00"), 1)]
    # No earlier listing, none left in stock, another channel, and no price.
    listed += [(DAY, 2, -9, "500.00", 1, "Marketplace"), (DAY, 1, -9, "500.00", 0, "Marketplace"),
               (DAY, 1, -9, "500.00", 1, "Storefront"), (DAY, 1, -9, None, 1, "Marketplace")]
    inventory = spark.createDataFrame(
        listed, "date_et date, sku_id long, seller_id long, price_usd string, quantity long, channel string"
    ).withColumn("price_usd", F.col("price_usd").cast("decimal(18,2)"))
    found = listing_price_outliers(Tables.of(spark, seller_inventory_daily=inventory), DAY, DAY + dt.timedelta(days=1))
    rows = {r["seller_id"]: r for r in found.collect()}
    assert {-1, -3} <= rows.keys() and not {-2, -9} & rows.keys()
    earlier = sorted(float(r[3]) for r in listed[:20_000] if 1 <= (DAY - r[0]).days <= 30)
    usual = float(rows[-1]["usual_price"])
    assert rows[-1]["earlier_listings"] == len(earlier)
    assert bisect_left(earlier, usual) <= 0.51 * len(earlier) and bisect_right(earlier, usual) >= 0.49 * len(earlier)
