"""Visits to the marketplace across page views, carts and orders.

``session_conversion`` counts visits per day, and those that led to an order, for visits
that used a seller filter against the rest.

A user's events are first reduced to time slots no longer than the allowed pause, whose
events always belong to one visit.  Only slots are put in order, so a user with a large part
of all events (a crawler, a shared account) costs its task no more than the slots of the
period.  Repeated deliveries of an event fall into the same slot and change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.sources import Tables

START = dt.date(2025, 1, 1)
END = dt.date(2026, 4, 1)
GAP = dt.timedelta(minutes=30)


def session_conversion(t: Tables, start: dt.date = START, end: dt.date = END, gap: dt.timedelta = GAP) -> DataFrame:
    """Per day and ``used_filter``: sessions, users, and sessions with a view, a cart add and an order.

    A session ends when its user does nothing for longer than ``gap`` (a second at least).
    It counts on the day of its first event, which lies in ``[start, end)``; its later events
    count too.  Events without a user id are left out.
    """
    event = F.col("event_name")
    no = F.lit(False)
    logs = (
        t.product_views.select("user_id", "received_at", F.lit(True).alias("viewed"), no.alias("cart"),
                               no.alias("ordered"), no.alias("used_filter"))
        .union(t.cart_adds.select("user_id", "received_at", no, F.lit(True), no, no))
        .union(t.funnel_events.select("user_id", "received_at", no, no, event == "order_submitted",
                                      event == "marketplace_filter_selected"))
    )
    flags = ["viewed", "cart", "ordered", "used_filter"]
    at = F.col("received_at")
    second = F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at)
    slots = logs.where(F.col("user_id") != "").groupBy(
        "user_id", F.to_date(at).alias("day"), F.floor(second / int(gap.total_seconds())).alias("slot")
    ).agg(F.min(at).alias("first_at"), F.max(at).alias("last_at"), *[F.max(c).alias(c) for c in flags])
    order = Window.partitionBy("user_id").orderBy("first_at")
    opens = F.coalesce(F.col("first_at") > F.lag("last_at").over(order) + F.lit(gap), F.lit(True))
    sessions = (
        slots.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(order))
        .groupBy("user_id", "session")
        .agg(F.to_date(F.min("first_at")).alias("session_date"), *[F.max(c).alias(c) for c in flags])
        .where((F.col("session_date") >= F.lit(start)) & (F.col("session_date") < F.lit(end)))
    )
    return sessions.groupBy("session_date", "used_filter").agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("user_id").alias("users"),
        F.count_if("viewed").alias("viewed_sessions"), F.count_if("cart").alias("cart_sessions"),
        F.count_if("ordered").alias("converted_sessions"),
    ).withColumn("conversion_rate", F.col("converted_sessions") / F.col("sessions"))


def run_session_conversion(spark: SparkSession, root: str) -> DataFrame:
    return session_conversion(Tables(spark, root))


SESSION_CONVERSION_SQL = """
WITH events AS (
  SELECT user_id, received_at, 1 AS v, 0 AS c, 0 AS o, 0 AS f FROM product_views
  UNION ALL SELECT user_id, received_at, 0, 1, 0, 0 FROM cart_adds
  UNION ALL SELECT user_id, received_at, 0, 0, (event_name = 'order_submitted')::INT,
    (event_name = 'marketplace_filter_selected')::INT FROM funnel_events
), marked AS (
  SELECT *, CASE WHEN received_at <= lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at)
                      + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM events WHERE user_id <> ''
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY received_at) AS session FROM marked
), sessions AS (
  SELECT user_id, min(received_at)::DATE AS day, max(v) AS v, max(c) AS c, max(o) AS o, max(f) = 1 AS f
  FROM numbered GROUP BY user_id, session
)
SELECT day, f, count(*), count(DISTINCT user_id), CAST(sum(v) AS BIGINT), CAST(sum(c) AS BIGINT),
  CAST(sum(o) AS BIGINT), sum(o) / count(*)
FROM sessions WHERE day >= DATE '2025-01-01' AND day < DATE '2026-04-01' GROUP BY ALL
"""
