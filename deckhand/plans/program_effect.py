"""What joining the store program changed in seller GMV.

Job
---
``program_effect``  difference in differences per activation cohort and seller segment.

Each cohort is compared with all sellers outside the program over the same months.  Copying
these sellers once for each cohort would multiply the largest group, so they are not:

* their GMV is summed per segment and day first, and only these few sums meet the cohorts;
* a seller's order day counts for a run of neighbouring cohorts.  Overlapping runs of a
  seller are cut to the part that is new, and each remaining run adds 1 at its first cohort
  and takes it away after its last.  Running totals then give the sellers of every cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.functions.columns import is_true, normalise_key, parse_loose_date
from deckhand.operators.membership import bounded_broadcast
from deckhand.plans.program import LOOSE_DATE_SQL
from deckhand.session import shared_dir
from deckhand.sources import Tables

MONTHS = 3


def seller_groups(t: Tables) -> DataFrame:
    """``seller_id, seller_segment, in_program, activation_date`` of every real seller.

    The activation is the earliest of a seller's roster rows, null if none has a date.
    """
    roster = t.program_roster.select(
        normalise_key("seller_key").alias("key"), parse_loose_date("wpn_activation_date").alias("activation_date")
    ).filter(F.col("key").isNotNull()).groupBy("key").agg(F.min("activation_date").alias("activation_date"),
                                                          F.lit(True).alias("in_program"))
    real = ~(is_true("is_test_seller") | is_true("is_internal_seller") | is_true("is_employee"))
    segment = F.coalesce(F.nullif(F.trim("seller_segment"), F.lit("")), F.lit("Unknown"))
    return t.sellers.filter(real).select("key", F.col("id").alias("seller_id"), segment.alias("seller_segment")).join(
        bounded_broadcast(roster), "key", "left").select(
        "seller_id", "seller_segment", is_true("in_program").alias("in_program"), "activation_date")


def daily_gmv(t: Tables) -> DataFrame:
    """``seller_id, day, gmv`` of paid, completed marketplace orders."""
    counted = (F.col("is_complete") & F.col("is_marketplace_order") & ~is_true("is_internal_seller")
               & F.coalesce("has_buyer_paid", F.lit(True)))
    gmv = F.coalesce("net_order_sales_usd", "order_amount_usd", F.lit(0).cast("decimal(18,2)"))
    return t.seller_orders.filter(counted).groupBy("seller_id", F.to_date("ordered_at_et").alias("day")).agg(
        F.sum(gmv).alias("gmv"))


def _split(day: Column, activation: Column) -> list[Column]:
    """GMV before and from the activation on."""
    none = F.lit(0).cast("decimal(28,2)")
    return [F.sum(F.when(day < activation, F.col("gmv")).otherwise(none)).alias("before"),
            F.sum(F.when(day >= activation, F.col("gmv")).otherwise(none)).alias("after")]


def seller_steps(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Where the number of sellers with an order in a cohort's months changes from one cohort to the next.

    ``daily`` has ``seller_id, seller_segment, day``.  ``calendar`` has a row for each cohort
    and day of its months.  A day belongs to neighbouring cohorts, a later day to the same or
    later ones.  The running total of ``step`` over ``number`` is the number of sellers.
    """
    runs = calendar.groupBy("day").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("seller_id").orderBy("day"))
    new = daily.join(F.broadcast(runs), "day").withColumn(
        "first", F.greatest("first", earlier + 1)).filter("first <= last")
    return new.select("seller_segment", F.inline(F.array(
        F.struct(F.col("first").alias("number"), F.lit(1).alias("step")),
        F.struct((F.col("last") + 1).alias("number"), F.lit(-1).alias("step")))))


def program_effect(t: Tables, months: int = MONTHS) -> DataFrame:
    """Per activation date and segment: mean GMV of program and comparison sellers before and after.

    Before and after are the ``months`` on either side of the activation.  A seller counts if
    it has an order in either.  ``effect_usd`` is the change of program sellers less that of
    comparison sellers, who are on no roster row; null without any.
    """
    groups = seller_groups(t)
    shared_dir(t.spark)
    # Read three times, and much smaller than the orders.
    daily = daily_gmv(t).join(bounded_broadcast(groups), "seller_id").checkpoint()
    activation = F.col("activation_date")
    from_, to = F.add_months(activation, -months), F.add_months(activation, months)

    members = daily.filter(F.col("in_program") & (F.col("day") >= from_) & (F.col("day") < to)).groupBy(
        "activation_date", "seller_segment", "seller_id").agg(*_split(F.col("day"), activation)).groupBy(
        "activation_date", "seller_segment").agg(
        F.count("*").alias("program_sellers"), F.sum("before").alias("before"), F.sum("after").alias("after"))

    # One row for each activation date: at most a few thousand.
    cohorts = groups.filter(activation.isNotNull()).select("activation_date").distinct().withColumn(
        "number", F.row_number().over(Window.orderBy("activation_date")))
    calendar = cohorts.select("activation_date", "number", F.explode(F.sequence(from_, F.date_sub(to, 1))).alias("day"))
    others = daily.filter(~F.col("in_program"))
    sums = others.groupBy("seller_segment", "day").agg(F.sum("gmv").alias("gmv")).join(
        F.broadcast(calendar), "day").groupBy("activation_date", "number", "seller_segment").agg(
        *_split(F.col("day"), activation))
    so_far = Window.partitionBy("seller_segment").orderBy("number")
    compared = sums.unionByName(seller_steps(others, calendar), allowMissingColumns=True).groupBy(
        "seller_segment", "number").agg(
        F.max("activation_date").alias("activation_date"), F.sum("before").alias("other_before"),
        F.sum("after").alias("other_after"), F.sum("step").alias("step")).withColumn(
        "comparison_sellers", F.sum(F.coalesce("step", F.lit(0))).over(so_far)).filter(activation.isNotNull()).drop(
        "number", "step")

    def mean(total: str, sellers: str) -> Column:
        return F.col(total).cast("double") / F.col(sellers)

    return members.join(compared, ["activation_date", "seller_segment"], "left").select(
        "activation_date", "seller_segment", "program_sellers",
        F.coalesce("comparison_sellers", F.lit(0)).cast("long").alias("comparison_sellers"),
        mean("before", "program_sellers").alias("program_before_usd"),
        mean("after", "program_sellers").alias("program_after_usd"),
        mean("other_before", "comparison_sellers").alias("comparison_before_usd"),
        mean("other_after", "comparison_sellers").alias("comparison_after_usd"),
    ).withColumn("effect_usd", F.col("program_after_usd") - F.col("program_before_usd")
                 - (F.col("comparison_after_usd") - F.col("comparison_before_usd")))


def run_program_effect(spark: SparkSession, root: str) -> DataFrame:
    return program_effect(Tables(spark, root))


PROGRAM_EFFECT_SQL = f"""
WITH roster AS (
  SELECT lower(CASE WHEN length(trim(seller_key)) >= 8 THEN left(trim(seller_key), 8)
                    ELSE lpad(trim(seller_key), 8, '0') END) AS key,
    min({LOOSE_DATE_SQL.format(c='wpn_activation_date')}) AS cohort
  FROM program_roster WHERE seller_key IS NOT NULL GROUP BY 1
), people AS (
  SELECT s.id, r.key IS NOT NULL AS joined, r.cohort,
    coalesce(nullif(trim(s.seller_segment), ''), 'Unknown') AS segment
  FROM sellers s LEFT JOIN roster r ON r.key = s.key
  WHERE NOT coalesce(s.is_test_seller, false) AND NOT coalesce(s.is_internal_seller, false)
    AND NOT coalesce(s.is_employee, false)
), sales AS (
  SELECT p.*, o.ordered_at_et::DATE AS day, coalesce(o.net_order_sales_usd, o.order_amount_usd, 0) AS gmv
  FROM seller_orders o JOIN people p ON p.id = o.seller_id
  WHERE o.is_complete AND o.is_marketplace_order AND NOT coalesce(o.is_internal_seller, false)
    AND coalesce(o.has_buyer_paid, true)
), per_cohort AS (
  SELECT c.cohort, s.segment, s.joined, count(DISTINCT s.id) AS n,
    coalesce(sum(gmv) FILTER (day < c.cohort), 0)::DOUBLE AS before,
    coalesce(sum(gmv) FILTER (day >= c.cohort), 0)::DOUBLE AS after
  FROM (SELECT DISTINCT cohort FROM people WHERE cohort IS NOT NULL) c
  JOIN sales s ON s.day >= c.cohort - INTERVAL 3 MONTH AND s.day < c.cohort + INTERVAL 3 MONTH
    AND (NOT s.joined OR s.cohort = c.cohort)
  GROUP BY ALL
)
SELECT a.cohort AS activation_date, a.segment AS seller_segment, a.n AS program_sellers,
  coalesce(b.n, 0) AS comparison_sellers, a.before / a.n AS program_before_usd, a.after / a.n AS program_after_usd,
  b.before / b.n AS comparison_before_usd, b.after / b.n AS comparison_after_usd,
  a.after / a.n - a.before / a.n - (b.after / b.n - b.before / b.n) AS effect_usd
FROM per_cohort a LEFT JOIN per_cohort b ON b.cohort = a.cohort AND b.segment = a.segment AND NOT b.joined
WHERE a.joined
"""
