"""Businesses that moved between GMV tiers.

Job
---
``seller_tier_moves``  per month: how many selling businesses went from each GMV tier to each other
                       one, new and lost businesses included.

Tiers are those of the GMV cohorts, taken on the first day of every month.  A sale counts
towards the three or four of these days whose window it falls into.  Sales are summed by
seller and by the days they count for before they are copied to each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.plans.audiences import GMV_MONTHS, gmv_tier, marketplace_seller_orders
from deckhand.sources import Tables

START = dt.date(2024, 1, 1)
END = dt.date(2026, 5, 1)
NO_TIER = "None"


def _month_before(day: dt.date) -> dt.date:
    return (day - dt.timedelta(days=1)).replace(day=1)


def monthly_tiers(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """``entity_id, day, average, tier`` for each first day of a month in ``[start, end)``.

    ``average`` is the business's mean monthly GMV over the 90 days before, as in the GMV cohorts.
    """
    at = F.col("ordered_at_et")
    # The first midnight at least a day later, and the last one less than 91 days later.
    earliest = F.to_date(at + F.expr("INTERVAL 1 DAY - INTERVAL 1 MICROSECOND"))
    latest = F.to_date(at + F.expr("INTERVAL 91 DAYS - INTERVAL 1 MICROSECOND"))
    first = F.greatest(F.add_months(F.trunc(earliest, "month"), 1), F.lit(start))
    last = F.least(F.trunc(latest, "month"), F.lit(_month_before(end)))
    midnight = dt.datetime.min.time()
    orders = marketplace_seller_orders(
        t, dt.datetime.combine(start - dt.timedelta(days=91), midnight), dt.datetime.combine(end, midnight)
    ).withColumns({"first": first, "last": last}).filter("first <= last")
    sales = orders.groupBy("seller_id", "first", "last").agg(F.sum("order_amount_usd").alias("gmv"))
    sellers = t.sellers.filter("entity_id is not null").select(F.col("id").alias("seller_id"), "entity_id")
    return (
        sales.join(sellers, "seller_id")
        .select("entity_id", "gmv", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("day"))
        .groupBy("entity_id", "day")
        .agg((F.sum("gmv") / F.lit(GMV_MONTHS)).cast("decimal(38,6)").alias("average"))
        .withColumn("tier", gmv_tier(F.col("average")))
    )


def seller_tier_moves(t: Tables, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Businesses by month, tier a month before and tier now, with their mean monthly GMV at both times.

    ``start`` and ``end`` are first days of months; ``end`` is excluded.  A business without sales has tier
    ``None``, as has one whose sales have no amounts.
    """
    tiers = monthly_tiers(t, _month_before(start), end)

    def side(month: Column, before: bool) -> Column:
        tier, average, none = F.col("tier"), F.col("average"), F.lit(None)
        return F.struct(month.alias("month_start"),
                        (tier if before else none.cast("string")).alias("from_tier"),
                        (none.cast("string") if before else tier).alias("to_tier"),
                        (average if before else none.cast("decimal(38,6)")).alias("before"),
                        (none.cast("decimal(38,6)") if before else average).alias("after"))

    # Each tier is where one month's move ends and the next one's begins.
    ends = tiers.select("entity_id", F.inline(F.array(
        side(F.col("day"), before=False), side(F.add_months("day", 1), before=True))))
    moves = (
        ends.filter((F.col("month_start") >= F.lit(start)) & (F.col("month_start") < F.lit(end)))
        .groupBy("entity_id", "month_start")
        .agg(*(F.coalesce(F.max(name), F.lit(NO_TIER)).alias(name) for name in ("from_tier", "to_tier")),
             *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in ("before", "after")))
        .filter((F.col("from_tier") != NO_TIER) | (F.col("to_tier") != NO_TIER))
    )
    return moves.groupBy("month_start", "from_tier", "to_tier").agg(
        F.count("*").alias("businesses"), F.sum("before").cast("double").alias("before_usd"),
        F.sum("after").cast("double").alias("after_usd"))


def run_seller_tier_moves(spark: SparkSession, root: str) -> DataFrame:
    return seller_tier_moves(Tables(spark, root))


SELLER_TIER_MOVES_SQL = """
WITH days AS (
  SELECT unnest(generate_series(DATE '2023-12-01', DATE '2026-04-01', INTERVAL 1 MONTH))::DATE AS day
), sums AS (
  SELECT d.day, s.entity_id, sum(o.order_amount_usd) AS gmv
  FROM days d JOIN seller_orders o ON o.ordered_at_et > d.day - INTERVAL 91 DAY AND o.ordered_at_et <= d.day - INTERVAL 1 DAY
  JOIN checkouts c ON c.id = o.order_id AND c.channel = 'Marketplace'
  JOIN sellers s ON s.id = o.seller_id
  WHERE o.seller_order_status IN ('Complete', 'Partial Refund', 'Full Refund') AND s.entity_id IS NOT NULL
  GROUP BY d.day, s.entity_id
), tiers AS (
  SELECT day, entity_id, round(CAST(gmv AS DOUBLE) / 3, 6) AS average,
    CASE WHEN gmv >= 90000 THEN 'Enterprise' WHEN gmv >= 22500 THEN 'Professional'
         WHEN gmv >= 3000 THEN 'Pre-Professional' WHEN gmv < 3000 THEN 'Hobbyist' ELSE 'None' END AS tier
  FROM sums
), moves AS (
  SELECT coalesce(b.day, CAST(a.day + INTERVAL 1 MONTH AS DATE)) AS month_start,
    coalesce(a.tier, 'None') AS from_tier, coalesce(b.tier, 'None') AS to_tier,
    coalesce(a.average, 0) AS before, coalesce(b.average, 0) AS after
  FROM tiers a FULL JOIN tiers b ON b.entity_id = a.entity_id AND b.day = a.day + INTERVAL 1 MONTH
)
SELECT month_start, from_tier, to_tier, count(*), sum(before), sum(after)
FROM moves
WHERE month_start >= DATE '2024-01-01' AND month_start < DATE '2026-05-01' AND (from_tier <> 'None' OR to_tier <> 'None')
GROUP BY month_start, from_tier, to_tier
"""
