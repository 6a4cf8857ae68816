"""How many buyers are active, and how many are new.

Job
---
``active_buyers``  per month and product line, and for the whole marketplace: buyers of the month,
                   of the last twelve months, and buyers who bought for the first time.

Purchases are reduced to the months in which each buyer bought.  After a purchase a buyer
counts as active for twelve months or until the next one, so each month of purchase adds
one where that span begins and takes one away where it ends.  Running sums of these
changes give the yearly figures without counting anyone twice, and without
copying purchases into every window that they belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.sources import Tables

START = dt.date(2024, 1, 1)
END = dt.date(2026, 4, 1)
# Line of all items together.  Real lines are in lower case.
ALL_LINES = "All"
ACTIVE_MONTHS = 12


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def buying_months(t: Tables, end: dt.date) -> DataFrame:
    """``buyer_id, product_line, months`` (numbers, in rising order) of completed purchases before ``end``."""
    checkouts = t.checkouts.filter(
        F.col("is_complete") & F.col("buyer_id").isNotNull()
        & (F.col("ordered_at_et") < F.lit(end).cast("timestamp_ntz"))
    ).select(F.col("id").alias("order_id"), "buyer_id", _month_number(F.col("ordered_at_et")).alias("month"))
    items = t.order_items.select("order_id", F.lower(F.trim("product_line")).alias("product_line"))
    by_line = items.join(checkouts, "order_id").groupBy("buyer_id", "product_line").agg(
        F.collect_set("month").alias("months"))
    overall = by_line.groupBy("buyer_id").agg(F.array_distinct(F.flatten(F.collect_list("months"))).alias("months"))
    return (by_line.filter(F.col("product_line").isNotNull())
            .unionByName(overall.withColumn("product_line", F.lit(ALL_LINES)))
            .withColumn("months", F.array_sort("months")))


def active_buyers(t: Tables, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Per month from ``[start, end)`` and product line: ``buyers``, ``buyers_12m`` and ``new_buyers``.

    Both dates are first days of months.  Items without a line count for the whole
    marketplace only.  A month without a purchase in it or the eleven before has no row.
    """
    first, last = (day.year * 12 + day.month - 1 for day in (start, end))
    bought = buying_months(t, end).select("product_line", "months", F.posexplode("months").alias("place", "month"))
    lapse = F.least(F.col("month") + ACTIVE_MONTHS, F.try_element_at("months", F.col("place") + 2))
    changes = bought.select("product_line", F.inline(F.array(
        F.struct("month", F.lit(1).alias("buyers"), (F.col("place") == 0).cast("int").alias("new_buyers"),
                 F.lit(1).alias("change")),
        F.struct(lapse.alias("month"), F.lit(0).alias("buyers"), F.lit(0).alias("new_buyers"),
                 F.lit(-1).alias("change")))))
    # From here on, one row at most for each line and month.
    by_month = changes.filter(F.col("month") < last).groupBy("product_line", "month").agg(
        *(F.sum(name).alias(name) for name in ("buyers", "new_buyers", "change")))
    in_order = Window.partitionBy("product_line").orderBy("month")
    spans = by_month.select(
        "product_line", "month", "buyers", "new_buyers", F.sum("change").over(in_order).alias("buyers_12m"),
        F.least(F.lead("month").over(in_order), F.lit(last)).alias("until"),
    ).filter((F.col("buyers_12m") > 0) & (F.col("until") > first))
    shown = spans.withColumn("shown", F.explode(F.sequence(F.greatest("month", F.lit(first)), F.col("until") - 1)))

    def that_month(name: str) -> Column:
        return F.when(F.col("shown") == F.col("month"), F.col(name)).otherwise(0).cast("bigint").alias(name)

    return shown.select(
        F.make_date(F.floor(F.col("shown") / 12).cast("int"), F.col("shown") % 12 + 1, F.lit(1)).alias("month_start"),
        "product_line", that_month("buyers"), "buyers_12m", that_month("new_buyers"))


def run_active_buyers(spark: SparkSession, root: str) -> DataFrame:
    return active_buyers(Tables(spark, root))


ACTIVE_BUYERS_SQL = """
WITH bought AS (
  SELECT c.buyer_id, date_trunc('month', c.ordered_at_et)::DATE AS m, lower(trim(i.product_line, ' ')) AS line
  FROM order_items i JOIN checkouts c ON c.id = i.order_id
  WHERE c.is_complete AND c.buyer_id IS NOT NULL
), lined AS (
  SELECT DISTINCT buyer_id, m, line FROM bought WHERE line IS NOT NULL
  UNION SELECT DISTINCT buyer_id, m, 'All' FROM bought
), firsts AS (SELECT line, buyer_id, min(m) AS m FROM lined GROUP BY line, buyer_id),
months AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-03-01', INTERVAL 1 MONTH))::DATE AS month_start)
SELECT k.month_start, l.line, count(DISTINCT CASE WHEN l.m = k.month_start THEN l.buyer_id END),
  count(DISTINCT l.buyer_id),
  (SELECT count(*) FROM firsts f WHERE f.line = l.line AND f.m = k.month_start)
FROM months k JOIN lined l ON l.m <= k.month_start AND l.m > k.month_start - INTERVAL 12 MONTH
GROUP BY k.month_start, l.line
"""
