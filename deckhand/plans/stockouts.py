"""When SKUs were out of stock, and what they sell while they are not.

Job
---
``stockout_demand``  per SKU: days in and out of stock, and demand per day in stock; writes
                     each stock-out with its first and last day.

Snapshots show a seller's stock until its next one.  These stretches are reduced to the longest
one that begins on each day of a SKU, so that neither many sellers nor many listings make a
group large, and then joined into unbroken periods in one ordered pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.functions.columns import is_true
from deckhand.operators.asof import last_known
from deckhand.session import output_dir, shared_dir
from deckhand.sources import Tables

START, END = dt.date(2025, 7, 1), dt.date(2026, 4, 1)
HOLD_DAYS = 91


def stock_periods(inventory: DataFrame, start: dt.date, end: dt.date, hold: int = HOLD_DAYS) -> DataFrame:
    """Unbroken periods ``[from_day, to_day)`` within ``[start, end)`` in which a SKU had stock.

    Also gives ``observed_from``, the later of ``start`` and the SKU's first snapshot.  A SKU
    without stock has one row whose period is NULL.
    """
    daily = inventory.filter(F.col("date_et") < F.lit(end)).groupBy("sku_id", "seller_id", "date_et").agg(
        F.max((F.coalesce("quantity", F.lit(0)) > 0) & is_true("is_seller_live")).alias("stocked"))
    following = F.lead("date_et").over(Window.partitionBy("sku_id", "seller_id").orderBy("date_et"))
    low = F.greatest("date_et", F.lit(start))
    high = F.least(following, F.date_add("date_et", hold), F.lit(end))
    # By day: the longest stretch of stock that begins on it, if any.
    stretches = daily.select("sku_id", "date_et", low.alias("low"), F.when(F.col("stocked"), high).alias("high")).groupBy(
        "sku_id", "low").agg(F.max(F.when(F.col("high") > F.col("low"), F.col("high"))).alias("high"),
                             F.min("date_et").alias("seen"))
    by_day = Window.partitionBy("sku_id").orderBy("low")
    covered = F.max("high").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("high").isNotNull() & (covered.isNull() | (F.col("low") > covered))
    numbered = stretches.select("sku_id", "low", "high", "seen", begins.alias("begins")).withColumn(
        "period", F.sum(F.col("begins").cast("int")).over(by_day)).withColumn(
        "observed_from", F.greatest(F.min("seen").over(Window.partitionBy("sku_id")), F.lit(start)))
    stocked = F.col("high").isNotNull()
    return numbered.groupBy("sku_id", "observed_from", "period").agg(
        F.min(F.when(stocked, F.col("low"))).alias("from_day"), F.max("high").alias("to_day"),
        (F.col("period") == 0).alias("none")).withColumn(
        "periods", F.count("from_day").over(Window.partitionBy("sku_id"))).filter(
        "from_day IS NOT NULL OR periods = 0").select("sku_id", "observed_from", "from_day", "to_day")


def stockouts(periods: DataFrame, end: dt.date) -> DataFrame:
    """``sku_id, first_day, last_day`` of each unbroken run of observed days without stock."""
    gap = F.struct
    runs = periods.groupBy("sku_id", "observed_from").agg(
        F.sort_array(F.collect_list(F.when(F.col("from_day").isNotNull(), gap("from_day", "to_day")))).alias("held"))
    # Between the observed days' borders and the periods, every second stretch is a gap.
    starts = F.concat(F.array("observed_from"), F.transform("held", lambda p: p["to_day"]))
    ends = F.concat(F.transform("held", lambda p: p["from_day"]), F.array(F.lit(end)))
    return runs.select("sku_id", F.inline(F.arrays_zip(starts.alias("first_day"), ends.alias("next_day")))).filter(
        "next_day > first_day").select("sku_id", "first_day", F.date_sub("next_day", 1).alias("last_day"))


def stockout_demand(t: Tables, out_dir: str, start: dt.date = START, end: dt.date = END,
                    hold: int = HOLD_DAYS) -> DataFrame:
    """Per SKU with a snapshot before ``end``: its stock-outs in ``[start, end)`` and demand while in stock.

    A snapshot counts for at most ``hold`` days.  The stock-outs are written to
    ``<out_dir>/stockouts``, which is replaced whole.
    """
    shared_dir(t.spark)
    periods = stock_periods(t.seller_inventory_daily, start, end, hold).checkpoint()
    stockouts(periods, end).write.mode("overwrite").parquet(f"{out_dir}/stockouts")

    def days(first: str, last: Column) -> Column:
        return F.coalesce(F.datediff(last, F.col(first)), F.lit(0)).cast("long")

    stocked = periods.groupBy("sku_id", "observed_from").agg(F.sum(days("from_day", F.col("to_day"))).alias("days_in_stock"))
    out = t.spark.read.parquet(f"{out_dir}/stockouts").groupBy("sku_id").agg(
        F.count("*").alias("stockouts"), F.max(days("first_day", F.col("last_day")) + 1).alias("longest_stockout"))
    at = F.col("ordered_at_et")
    sold = t.order_items.filter((at >= F.lit(start).cast("timestamp_ntz")) & (at < F.lit(end).cast("timestamp_ntz"))).groupBy(
        F.col("product_condition_id").alias("sku_id"), F.to_date(at).alias("day")).agg(F.sum("quantity").alias("units"))
    # The latest period that began by then tells whether a day had stock.
    known = periods.select("sku_id", F.col("from_day").alias("day"), "to_day")
    units = last_known(sold, known, ["sku_id"], "day", "to_day").filter(F.col("day") < F.col("to_day")).groupBy(
        "sku_id").agg(F.sum("units").alias("units"))

    def count(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("long").alias(column)

    return stocked.join(out, "sku_id", "left").join(units, "sku_id", "left").select(
        "sku_id", "days_in_stock", (days("observed_from", F.lit(end)) - F.col("days_in_stock")).alias("days_out"),
        count("stockouts"), count("longest_stockout"), count("units").alias("units_in_stock"),
        F.when(F.col("days_in_stock") > 0, count("units") / F.col("days_in_stock")).alias("demand_per_day"))


def run_stockout_demand(spark: SparkSession, root: str) -> DataFrame:
    return stockout_demand(Tables(spark, root), output_dir(spark, "tables", "stockouts", root))


STOCKOUT_DEMAND_SQL = """
WITH shown AS (
  SELECT sku_id, seller_id, date_et, bool_or(coalesce(quantity, 0) > 0 AND coalesce(is_seller_live, false)) AS stocked
  FROM seller_inventory_daily WHERE date_et < DATE '2026-04-01' GROUP BY ALL
), stretches AS (
  SELECT *, least(coalesce(lead(date_et) OVER (PARTITION BY sku_id, seller_id ORDER BY date_et), DATE '2026-04-01'),
                  date_et + 91, DATE '2026-04-01') AS next_day FROM shown
), days AS (
  SELECT k.sku_id, d::DATE AS day FROM (SELECT sku_id, min(date_et) AS first FROM shown GROUP BY sku_id) k,
    generate_series(greatest(k.first, DATE '2025-07-01'), DATE '2026-03-31', INTERVAL 1 DAY) g(d)
), stock AS (
  SELECT DISTINCT sku_id, d::DATE AS day
  FROM stretches, generate_series(date_et, next_day - 1, INTERVAL 1 DAY) g(d) WHERE stocked
), state AS (
  SELECT d.*, s.day IS NOT NULL AS stocked FROM days d LEFT JOIN stock s ON s.sku_id = d.sku_id AND s.day = d.day
), runs AS (
  SELECT sku_id, count(*) AS n FROM (
    SELECT sku_id, day - row_number() OVER (PARTITION BY sku_id ORDER BY day)::INTEGER AS run FROM state WHERE NOT stocked)
  GROUP BY sku_id, run
), sold AS (
  SELECT s.sku_id, sum(i.quantity) AS units FROM state s JOIN order_items i
    ON i.product_condition_id = s.sku_id AND i.ordered_at_et::DATE = s.day WHERE s.stocked GROUP BY s.sku_id
)
SELECT s.sku_id, count(*) FILTER (s.stocked) AS days_in_stock, count(*) FILTER (NOT s.stocked) AS days_out,
  coalesce(any_value(r.runs), 0) AS stockouts, coalesce(any_value(r.longest), 0) AS longest_stockout,
  coalesce(any_value(o.units), 0)::BIGINT AS units_in_stock,
  coalesce(any_value(o.units), 0) / nullif(count(*) FILTER (s.stocked), 0) AS demand_per_day
FROM state s LEFT JOIN (SELECT sku_id, count(*) AS runs, max(n) AS longest FROM runs GROUP BY sku_id) r ON r.sku_id = s.sku_id
LEFT JOIN sold o ON o.sku_id = s.sku_id GROUP BY s.sku_id
"""
