"""Listings whose price is far from what their SKU was listed for lately.

Job
---
``listing_price_outliers``  listings priced well above or below the median of the days before,
                            to find typing errors and dumping.

The prices of each SKU and day go into one sketch.  The median before a day comes from
merging the sketches of its window, so that a SKU with very many listings takes no longer
window than any other, and the only rows shuffled whole are listings on their way to
the median of their SKU and day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.operators.sketches import daily_sketches, merged
from deckhand.sources import Tables

START = dt.date(2025, 7, 1)
END = dt.date(2026, 4, 1)
WINDOW_DAYS = 30
FACTOR = 1.5


def listing_price_outliers(t: Tables, start: dt.date = START, end: dt.date = END, window: int = WINDOW_DAYS,
                           factor: float = FACTOR) -> DataFrame:
    """In-stock marketplace listings from ``[start, end)`` off the usual price by more than ``factor``.

    The usual price is the median over the SKU's listings, of any seller, on the ``window``
    days before, the day itself excluded.  A listing without earlier ones can't be judged and is left out.
    """
    listings = t.seller_inventory_daily.filter(
        (F.col("quantity") > 0) & (F.col("price_usd") > 0) & (F.col("channel") == "Marketplace")
        & (F.col("date_et") >= F.lit(start - dt.timedelta(days=window))) & (F.col("date_et") < F.lit(end)))
    before = Window.partitionBy("sku_id").orderBy(F.unix_date("date_et")).rangeBetween(-window, -1)
    usual = (
        daily_sketches(listings, ["sku_id"], "date_et", F.col("price_usd"))
        .select("sku_id", "date_et", F.sum("values").over(before).alias("earlier_listings"),
                merged().over(before).alias("earlier"))
        .filter((F.col("earlier_listings") > 0) & (F.col("date_et") >= F.lit(start)))
        .select("sku_id", "date_et", "earlier_listings",
                F.kll_sketch_get_quantile_double("earlier", F.lit(0.5)).cast("decimal(18,2)").alias("usual_price"))
    )
    price, times = F.col("price_usd"), F.lit(Decimal(str(factor)))
    return (
        listings.filter(F.col("date_et") >= F.lit(start)).join(usual, ["sku_id", "date_et"])
        .filter((price > F.col("usual_price") * times) | (price * times < F.col("usual_price")))
        .select("date_et", "sku_id", "seller_id", "price_usd", "quantity", "earlier_listings", "usual_price",
                (price.cast("double") / F.col("usual_price").cast("double")).alias("price_ratio"))
    )


def run_listing_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return listing_price_outliers(Tables(spark, root))


# Equal to the job as long as no SKU has more listings in a window than a sketch keeps.
LISTING_PRICE_OUTLIERS_SQL = """
WITH listed AS (
  SELECT * FROM seller_inventory_daily WHERE quantity > 0 AND price_usd > 0 AND channel = 'Marketplace'
), days AS (
  SELECT DISTINCT sku_id, date_et FROM listed WHERE date_et >= DATE '2025-07-01' AND date_et < DATE '2026-04-01'
), usual AS (
  SELECT d.sku_id, d.date_et, count(*) AS n, quantile_disc(e.price_usd, 0.5) AS price
  FROM days d JOIN listed e ON e.sku_id = d.sku_id AND e.date_et < d.date_et AND e.date_et >= d.date_et - 30
  GROUP BY d.sku_id, d.date_et
)
SELECT l.date_et, l.sku_id, l.seller_id, l.price_usd, l.quantity, u.n, u.price,
  CAST(l.price_usd AS DOUBLE) / CAST(u.price AS DOUBLE)
FROM listed l JOIN usual u ON u.sku_id = l.sku_id AND u.date_et = l.date_et
WHERE l.price_usd > 1.5 * u.price OR l.price_usd * 1.5 < u.price
"""
