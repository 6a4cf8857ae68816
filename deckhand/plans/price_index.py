"""What sellers' prices are worth against the market.

Job
---
``seller_price_index``  per seller and month: value of its sales against the last market
                        price known for the same SKUs at the time.

Sales are first summed per seller, SKU and day, since all of these have one market price.  The
as-of join then carries each SKU's price forward, month by month, so that a SKU with a tenth
of all sales is spread over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.operators.asof import last_known
from deckhand.sources import Tables

START, END = dt.date(2025, 7, 1), dt.date(2026, 4, 1)


def market_prices(t: Tables) -> DataFrame:
    """``sku_id, day, market_price``: the lowest listing of each SKU on every day that has one."""
    return t.seller_inventory_daily.filter("quantity >= 1 AND price_usd > 0").groupBy(
        "sku_id", F.col("date_et").alias("day")).agg(F.min("price_usd").alias("market_price"))


def seller_price_index(t: Tables, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Per seller and month of ``[start, end)``: items, and what they brought against the market.

    An item's market price is that of the latest day with a listing, its own or an earlier one.
    Only items that have one count in the two values; ``price_index`` is NULL without them.
    """
    at = F.col("ordered_at_et")
    value = F.col("unit_price_usd") * F.col("quantity")
    sold = t.order_items.filter((at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz"))).select(
        "seller_order_id", F.col("product_condition_id").alias("sku_id"), F.to_date(at).alias("day"), "quantity",
        value.alias("value"))
    sellers = t.seller_orders.select(F.col("id").alias("seller_order_id"), "seller_id")
    daily = sold.join(sellers, "seller_order_id").groupBy("seller_id", "sku_id", "day").agg(
        F.count("*").alias("items"), F.sum("quantity").alias("units"), F.sum("value").alias("value"))
    priced = last_known(daily, market_prices(t).filter(F.col("day") < F.lit(end)), ["sku_id"], "day", "market_price")
    has_price = F.col("market_price").isNotNull()
    money = "decimal(38,2)"

    def total(amount: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(has_price, amount)), F.lit(0)).cast(money)

    return priced.groupBy("seller_id", F.trunc("day", "month").alias("month_start")).agg(
        F.sum("items").alias("items"),
        F.coalesce(F.sum(F.when(has_price, F.col("items"))), F.lit(0)).cast("long").alias("priced_items"),
        total(F.col("value")).alias("sold_value_usd"),
        total(F.col("market_price") * F.col("units")).alias("market_value_usd"),
    ).withColumn("price_index", F.when(F.col("market_value_usd") != 0, F.col("sold_value_usd").cast("double")
                                       / F.col("market_value_usd").cast("double")))


def run_seller_price_index(spark: SparkSession, root: str) -> DataFrame:
    return seller_price_index(Tables(spark, root))


SELLER_PRICE_INDEX_SQL = """
WITH market AS (
  SELECT sku_id, date_et, min(price_usd) AS price FROM seller_inventory_daily
  WHERE quantity >= 1 AND price_usd > 0 GROUP BY ALL
), sold AS (
  SELECT o.seller_id, i.ordered_at_et::DATE AS day, i.quantity, i.unit_price_usd, i.product_condition_id AS sku_id
  FROM order_items i JOIN seller_orders o ON o.id = i.seller_order_id
  WHERE i.ordered_at_et >= TIMESTAMP '2025-07-01' AND i.ordered_at_et < TIMESTAMP '2026-04-01'
), priced AS (
  SELECT s.*, m.price FROM sold s ASOF LEFT JOIN market m ON m.sku_id = s.sku_id AND m.date_et <= s.day
), summed AS (
  SELECT seller_id, date_trunc('month', day)::DATE AS month_start, count(*) AS items, count(price) AS priced_items,
    coalesce(sum(unit_price_usd * quantity) FILTER (price IS NOT NULL), 0) AS sold,
    coalesce(sum(price * quantity), 0) AS market
  FROM priced GROUP BY ALL
)
SELECT seller_id, month_start, items, priced_items, CAST(sold AS DECIMAL(38,2)) AS sold_value_usd,
  CAST(market AS DECIMAL(38,2)) AS market_value_usd,
  CASE WHEN market <> 0 THEN CAST(sold AS DOUBLE) / CAST(market AS DOUBLE) END AS price_index
FROM summed
"""
