"""How soon buyers come back.

Job
---
``repurchase_curve``  share of buyers who have bought again by each day after their first
                      purchase, program buyers against others.

Buyers who started lately have had less time to return.  The curve is a Kaplan-Meier estimate:
each day's rate is taken over the buyers who were still watched on it, so they neither count as
lost nor have to be left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.operators.membership import bounded_broadcast, listed_sellers
from deckhand.sources import Tables

AS_OF = dt.date(2026, 4, 1)
DAYS = 90


def first_purchases(t: Tables, as_of: dt.date) -> DataFrame:
    """``in_program, start, again`` of each buyer: the days of its first purchase and of the next later one.

    A buyer's checkouts are ranked by time and only the first two times kept, also before the
    shuffle, so a reseller with very many checkouts takes no more room than others.
    """
    at = F.col("ordered_at_et")
    checkouts = t.checkouts.filter(
        F.col("is_complete") & F.col("buyer_id").isNotNull() & (at < F.lit(as_of).cast("timestamp_ntz")))
    place = F.dense_rank().over(Window.partitionBy("buyer_id").orderBy("ordered_at_et"))
    early = checkouts.select("id", "buyer_id", "ordered_at_et").withColumn("place", place).filter("place <= 2")
    members = bounded_broadcast(listed_sellers(t.program_roster, t.sellers).select("seller_id"))
    program = t.seller_orders.join(members, "seller_id", "left_semi").select(
        F.col("order_id").alias("id")).distinct().withColumn("in_program", F.lit(True))
    first = F.col("place") == 1
    return early.join(program, "id", "left").groupBy("buyer_id").agg(
        F.coalesce(F.max(first & F.col("in_program")), F.lit(False)).alias("in_program"),
        F.to_date(F.min("ordered_at_et")).alias("start"), F.to_date(F.max(F.when(~first, at))).alias("again"))


def repurchase_curve(t: Tables, as_of: dt.date = AS_OF, days: int = DAYS) -> DataFrame:
    """Per cohort and day after the start: buyers at risk, those who return, and the share returned so far.

    A buyer belongs to the program if its first purchase was from a seller on the roster (exact
    key).  Buyers are watched through the day before ``as_of``.
    """
    cohort = F.when(F.col("in_program"), "program").otherwise("other").alias("cohort")
    watched = F.datediff(F.lit(as_of), F.col("start")) - 1
    back = F.datediff("again", "start")
    # A buyer is at risk from day 0 to its last one: that of the return, or the last watched.
    left = first_purchases(t, as_of).groupBy(cohort, F.least(F.coalesce(back, watched), F.lit(days + 1)).alias("day")).agg(
        F.count("*").alias("leaving"), F.count_if(back <= days).alias("repeats"))
    every_day = left.select("cohort").distinct().select(
        "cohort", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day"), F.lit(0).alias("leaving"),
        F.lit(0).alias("repeats"))
    by_day = Window.partitionBy("cohort").orderBy("day")
    still = F.sum("leaving").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    curve = left.unionByName(every_day).groupBy("cohort", "day").agg(
        F.sum("leaving").alias("leaving"), F.sum("repeats").alias("repeats")).withColumn("at_risk", still)
    return curve.filter((F.col("day") <= days) & (F.col("at_risk") > 0)).select(
        "cohort", "day", "at_risk", "repeats",
        (1 - F.product(1 - F.col("repeats") / F.col("at_risk")).over(by_day)).alias("repurchased_share"))


def run_repurchase_curve(spark: SparkSession, root: str) -> DataFrame:
    return repurchase_curve(Tables(spark, root))


REPURCHASE_CURVE_SQL = """
WITH bought AS (
  SELECT id, buyer_id, ordered_at_et AS ts FROM checkouts
  WHERE is_complete AND buyer_id IS NOT NULL AND ordered_at_et < TIMESTAMP '2026-04-01'
), starts AS (SELECT buyer_id, min(ts) AS first FROM bought GROUP BY buyer_id),
program AS (
  SELECT DISTINCT b.buyer_id FROM bought b JOIN starts s ON s.buyer_id = b.buyer_id AND s.first = b.ts
  JOIN seller_orders o ON o.order_id = b.id JOIN sellers x ON x.id = o.seller_id
  WHERE x.key IN (SELECT seller_key FROM program_roster)
), buyers AS (
  SELECT CASE WHEN p.buyer_id IS NULL THEN 'other' ELSE 'program' END AS cohort,
    DATE '2026-03-31' - s.first::DATE AS watched, min(b.ts)::DATE - s.first::DATE AS back
  FROM starts s LEFT JOIN program p ON p.buyer_id = s.buyer_id
  LEFT JOIN bought b ON b.buyer_id = s.buyer_id AND b.ts > s.first
  GROUP BY s.buyer_id, p.buyer_id, s.first
), curve AS (
  SELECT cohort, d::INTEGER AS day, count(*) AS at_risk, count(*) FILTER (back = d) AS repeats
  FROM buyers, range(91) r(d) WHERE watched >= d AND (back IS NULL OR back >= d) GROUP BY cohort, d
)
SELECT *, 1 - product(1 - repeats / at_risk) OVER (PARTITION BY cohort ORDER BY day) AS repurchased_share FROM curve
"""
