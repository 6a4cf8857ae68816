"""Stock against demand: what runs short, and what sellers list without selling.

Jobs
----
``restock_plan``         per SKU in demand: stock of all sellers, weeks of cover, units to restock.
``seller_sell_through``  per seller: SKUs listed and sold, and the value of what did not sell.

Inventory is a daily snapshot per seller, so stock is what stands in each seller's latest
one.  A window per seller and SKU finds it.  Its groups hold a seller's rows for one SKU, so
no popular SKU or large seller fills a task, and repeated rows are removed in the same
partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.sources import Tables

AS_OF = dt.date(2026, 4, 1)
PERIOD_START = dt.date(2025, 4, 1)
PERIOD_END = dt.date(2026, 4, 1)
DEMAND_WEEKS = 8
STOCK_DAYS = 91


def latest_day(inventory: DataFrame) -> DataFrame:
    """The distinct rows of each seller's latest day with a SKU."""
    last = F.max("date_et").over(Window.partitionBy("seller_id", "sku_id"))
    return inventory.withColumn("_last", last).where(F.col("date_et") == F.col("_last")).drop("_last").distinct()


def restock_plan(t: Tables, as_of: dt.date = AS_OF, horizon: int = 4) -> DataFrame:
    """Per SKU sold in the eight weeks before ``as_of``: demand, stock, cover and units to restock.

    ``restock_units`` is what ``horizon`` weeks of that demand need beyond the stock of all
    live sellers.  A seller whose latest day shows nothing adds nothing.  Unknown
    quantities count as 0.
    """
    at = F.col("ordered_at_et")
    first = as_of - dt.timedelta(weeks=DEMAND_WEEKS)
    demand = (
        t.order_items.where((at >= F.lit(first).cast("timestamp_ntz")) & (at < F.lit(as_of).cast("timestamp_ntz")))
        .groupBy(F.col("product_condition_id").alias("sku_id"))
        .agg((F.sum("quantity") / DEMAND_WEEKS).alias("weekly_units")).where("weekly_units > 0")
    )
    recent = t.seller_inventory_daily.where(
        F.col("date_et").between(F.lit(as_of - dt.timedelta(days=STOCK_DAYS)), F.lit(as_of)))
    stock = (
        latest_day(recent).where("is_seller_live")
        .groupBy("seller_id", "sku_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
        .groupBy("sku_id").agg(F.sum("units").alias("stock_units"), F.count_if(F.col("units") > 0).alias("sellers"))
    )
    units = F.coalesce("stock_units", F.lit(0))
    return demand.join(stock, "sku_id", "left").select(
        "sku_id", "weekly_units", units.alias("stock_units"),
        F.coalesce("sellers", F.lit(0)).alias("sellers_in_stock"),
        (units / F.col("weekly_units")).alias("weeks_of_cover"),
        F.greatest(F.ceil(F.col("weekly_units") * horizon - units), F.lit(0)).cast("long").alias("restock_units"))


def seller_sell_through(t: Tables, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Per seller, for the days in ``[start, end)``: SKUs listed and sold, and the value of unsold stock.

    Unsold stock is priced as on the last day that the seller listed it.  Sales count by
    the day of their seller order, whatever its status.
    """
    listed = (
        latest_day(t.seller_inventory_daily.where(
            (F.col("quantity") > 0) & (F.col("date_et") >= F.lit(start)) & (F.col("date_et") < F.lit(end))))
        .groupBy("seller_id", "sku_id").agg(F.sum(F.col("price_usd") * F.col("quantity")).alias("value"))
        .withColumn("listed", F.lit(1))
    )
    at = F.col("ordered_at_et")
    orders = t.seller_orders.where(
        (at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz"))
    ).select(F.col("id").alias("seller_order_id"), "seller_id")
    sold = (
        t.order_items.where("quantity > 0").select("seller_order_id", F.col("product_condition_id").alias("sku_id"))
        .join(orders, "seller_order_id").select("seller_id", "sku_id").distinct().withColumn("sold", F.lit(1))
    )
    unsold = F.when(F.col("sold").isNull(), F.col("value"))
    return (
        listed.join(sold, ["seller_id", "sku_id"], "full").groupBy("seller_id").agg(
            F.count("listed").alias("skus_listed"), F.count("sold").alias("skus_sold"),
            F.count(F.col("listed") + F.col("sold")).alias("listed_skus_sold"),
            F.coalesce(F.sum(unsold), F.lit(0)).cast("decimal(38,2)").alias("unsold_value_usd"))
        .select("seller_id", "skus_listed", "skus_sold", "listed_skus_sold",
                F.when(F.col("skus_listed") > 0, F.col("listed_skus_sold") / F.col("skus_listed")).alias("sell_through"),
                "unsold_value_usd")
    )


def run_restock_plan(spark: SparkSession, root: str) -> DataFrame:
    return restock_plan(Tables(spark, root))


def run_seller_sell_through(spark: SparkSession, root: str) -> DataFrame:
    return seller_sell_through(Tables(spark, root))


RESTOCK_PLAN_SQL = """
WITH demand AS (
  SELECT product_condition_id AS sku_id, sum(quantity) AS sold FROM order_items
  WHERE ordered_at_et >= TIMESTAMP '2026-02-04' AND ordered_at_et < TIMESTAMP '2026-04-01'
  GROUP BY ALL HAVING sum(quantity) > 0
), latest AS (
  SELECT seller_id, sku_id, max(date_et) AS date_et FROM seller_inventory_daily
  WHERE date_et BETWEEN DATE '2025-12-31' AND DATE '2026-04-01' GROUP BY ALL
), held AS (
  SELECT seller_id, sku_id, sum(coalesce(quantity, 0)) AS units
  FROM (SELECT DISTINCT * FROM seller_inventory_daily) JOIN latest USING (seller_id, sku_id, date_et)
  WHERE is_seller_live GROUP BY ALL
), stock AS (
  SELECT sku_id, sum(units) AS units, count(*) FILTER (units > 0) AS sellers FROM held GROUP BY ALL
)
SELECT sku_id, sold / 8, CAST(coalesce(units, 0) AS BIGINT), coalesce(sellers, 0), coalesce(units, 0) / (sold / 8),
  CAST(greatest(ceil(sold / 2 - coalesce(units, 0)), 0) AS BIGINT)
FROM demand LEFT JOIN stock USING (sku_id)
"""

SELLER_SELL_THROUGH_SQL = """
WITH stocked AS (
  SELECT DISTINCT * FROM seller_inventory_daily
  WHERE quantity > 0 AND date_et >= DATE '2025-04-01' AND date_et < DATE '2026-04-01'
), sold AS (
  SELECT DISTINCT seller_id, product_condition_id AS sku_id
  FROM order_items i JOIN seller_orders o ON o.id = i.seller_order_id
  WHERE i.quantity > 0 AND o.ordered_at_et >= TIMESTAMP '2025-04-01' AND o.ordered_at_et < TIMESTAMP '2026-04-01'
), skus AS (
  SELECT seller_id, sku_id, max(l) AS listed, max(s) AS sold FROM (
    SELECT seller_id, sku_id, 1 AS l, 0 AS s FROM stocked UNION ALL SELECT seller_id, sku_id, 0, 1 FROM sold)
  GROUP BY ALL
), unsold AS (
  SELECT seller_id, sum(price_usd * quantity) AS value FROM stocked s
  WHERE date_et = (SELECT max(date_et) FROM stocked x WHERE x.seller_id = s.seller_id AND x.sku_id = s.sku_id)
    AND NOT EXISTS (SELECT 1 FROM sold x WHERE x.seller_id = s.seller_id AND x.sku_id = s.sku_id)
  GROUP BY ALL
)
SELECT seller_id, CAST(sum(listed) AS BIGINT), CAST(sum(sold) AS BIGINT), CAST(sum(listed * sold) AS BIGINT),
  CASE WHEN sum(listed) > 0 THEN sum(listed * sold) / sum(listed) END,
  CAST(coalesce(any_value(value), 0) AS DECIMAL(38, 2))
FROM skus LEFT JOIN unsold USING (seller_id) GROUP BY seller_id
"""
