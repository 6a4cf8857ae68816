"""Store-program (WPN) roster, cohorts, before/after comparisons and the filter funnel.

Jobs
----
``roster_resolution``       clean the roster: normalised key, parsed dates, seller match, status;
                            writes the usable rows and a quarantine of the rest.
``program_roster_sellers``  roster rows (optionally one cohort) beside seller attributes.
``program_buyers``          distinct buyers of a line from roster sellers in a period.
``line_buyer_count``        distinct buyers of a line in a period, as the baseline.
``cohort_order_amounts``    distinct (seller key, product amount) of a cohort's completed orders.
``pre_post_summary``        sellers, GMV and mean item GMV before and after a cohort's activation.
``seller_pre_post_lift``    per cohort seller: GMV before and after, change and lift.
``program_daily_sales``     daily sales of roster sellers per product category.
``filter_events``           events that selected a seller filter.
``filter_funnel``           filter users, their search add-to-carts and their orders.
``funnel_baseline``         the same three stages for all users.

The roster is a small lookup table (one row per enrolled store) and is broadcast
behind a size check; every fact table is read with pushed-down date predicates.
Funnel stages are semi joins on the user id, not event-to-event joins, so a user
with many events costs a hash lookup per event rather than a quadratic pairing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.functions.columns import normalise_key, parse_loose_date
from deckhand.operators.membership import bounded_broadcast, listed_sellers
from deckhand.session import output_dir
from deckhand.sources import Tables

LINE = "Magic"
COHORT_TEXT = "2025-06-11"
COHORT_DATE = dt.date(2025, 6, 11)
PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2025, 12, 31)
FUNNEL_FILTER = "WPN Store"
FUNNEL_START = dt.datetime(2025, 1, 1)
FUNNEL_END = dt.datetime(2026, 3, 31)


def _closed_day_range(col: str, start: dt.date, end: dt.date) -> Column:
    """``col`` between midnight of ``start`` and midnight of ``end``, both included."""
    return F.col(col).between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))


def _whole_days(col: str, start: dt.date, end: dt.date) -> Column:
    """``col`` on one of the days ``start`` to ``end``, the last one to its end."""
    return (F.col(col) >= F.lit(start).cast("timestamp_ntz")) & (
        F.col(col) < F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz"))


# Roster resolution ------------------------------------------------------------------

ROSTER_STATUSES = ("no_key", "unknown_seller", "no_activation", "ok")


def roster_resolution(t: Tables) -> DataFrame:
    """One row per roster row: normalised key, matched seller, parsed dates and a status."""
    rows = t.program_roster.select(
        "seller_key", "wpn_activation_date", "wpn_deactivation_date",
        normalise_key("seller_key").alias("norm_key"),
        parse_loose_date("wpn_activation_date").alias("activation_date"),
        parse_loose_date("wpn_deactivation_date").alias("deactivation_date"),
    )
    sellers = t.sellers.select(F.col("key").alias("norm_key"), F.col("id").alias("seller_id"))
    status = (
        F.when(F.col("norm_key").isNull(), "no_key")
        .when(F.col("seller_id").isNull(), "unknown_seller")
        .when(F.col("activation_date").isNull(), "no_activation")
        .otherwise("ok")
    )
    return rows.join(sellers, "norm_key", "left").select(
        "seller_key", "wpn_activation_date", "wpn_deactivation_date", "norm_key", "seller_id",
        "activation_date", "deactivation_date", status.alias("status"))


def write_roster_resolution(resolved: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write usable rows to ``<out_dir>/roster_resolved`` and the rest to a quarantine table.

    Both are overwritten whole, so a rerun after a stop leaves the same two tables.
    """
    ok_path, bad_path = f"{out_dir}/roster_resolved", f"{out_dir}/roster_quarantine"
    resolved.filter(F.col("status") == "ok").write.mode("overwrite").parquet(ok_path)
    resolved.filter(F.col("status") != "ok").write.mode("overwrite").parquet(bad_path)
    return ok_path, bad_path


def run_roster_resolution(spark: SparkSession, root: str) -> DataFrame:
    out_dir = output_dir(spark, "tables", "roster", root)
    ok_path, bad_path = write_roster_resolution(roster_resolution(Tables(spark, root)), out_dir)
    return spark.read.parquet(ok_path).unionByName(spark.read.parquet(bad_path))


# Roster and buyers --------------------------------------------------------------------

def program_roster_sellers(t: Tables, activation_date: str | None = None) -> DataFrame:
    """Roster rows, optionally one activation cohort, left-joined to sellers on the raw key."""
    roster = t.program_roster
    if activation_date is not None:
        roster = roster.filter(F.col("wpn_activation_date") == activation_date)
    sellers = t.sellers.select(
        F.col("key").alias("seller_key"), F.col("id").alias("seller_id"),
        F.col("name").alias("seller_name"), "seller_segment", "is_direct")
    return roster.join(sellers, "seller_key", "left").select(
        "seller_key", "wpn_activation_date", "wpn_deactivation_date", "test_group",
        "seller_id", "seller_name", "seller_segment", "is_direct")


def _with_line_item(orders: DataFrame, t: Tables, line: str) -> DataFrame:
    """Those of some seller orders that have at least one item of ``line``."""
    items = t.order_items.filter(F.col("product_line") == line).select(
        F.col("seller_order_id").alias("id"))
    return orders.join(items, "id", "left_semi")


def program_buyers(t: Tables, line: str = LINE, start: dt.date = PERIOD_START,
                   end: dt.date = PERIOD_END) -> DataFrame:
    """Distinct buyers of ``line`` from roster sellers, seller order time in [start, end]."""
    members = bounded_broadcast(listed_sellers(t.program_roster, t.sellers).select("seller_id"))
    orders = t.seller_orders.filter(_closed_day_range("ordered_at_et", start, end)).join(
        members, "seller_id", "left_semi")
    return (
        _with_line_item(orders, t, line)
        .select("buyer_id").filter(F.col("buyer_id").isNotNull()).distinct()
    )


def line_buyer_count(t: Tables, line: str = LINE, start: dt.date = PERIOD_START,
                     end: dt.date = PERIOD_END) -> DataFrame:
    """One row: distinct buyers of ``line`` with seller order time in [start, end]."""
    orders = t.seller_orders.filter(_closed_day_range("ordered_at_et", start, end))
    return _with_line_item(orders, t, line).agg(F.countDistinct("buyer_id").alias("buyers"))


# Cohorts ------------------------------------------------------------------------------

def _cohort_sellers(t: Tables, activation_text: str) -> DataFrame:
    roster = t.program_roster.filter(F.col("wpn_activation_date") == activation_text)
    return listed_sellers(roster, t.sellers)


def cohort_order_amounts(t: Tables, line: str = LINE, activation_date: str = COHORT_TEXT) -> DataFrame:
    """Distinct (seller_key, product_amount_usd) of a cohort's completed orders with a line item."""
    sellers = bounded_broadcast(_cohort_sellers(t, activation_date))
    orders = t.seller_orders.filter(F.col("seller_order_status") == "Complete").join(sellers, "seller_id")
    return _with_line_item(orders, t, line).select("seller_key", "product_amount_usd").distinct()


def pre_post_summary(t: Tables, line: str = LINE, activation_date: str = COHORT_TEXT,
                     months: int = 3) -> DataFrame:
    """Per period (pre, post): sellers, GMV and mean item GMV of a cohort's line items.

    Seller orders are taken within ``months`` either side of activation (closed, on the
    order time); each item is labelled by its own date, so activation day is post.
    """
    cohort = bounded_broadcast(_cohort_sellers(t, activation_date))
    act = parse_loose_date(F.lit(activation_date))
    orders = t.seller_orders.filter(
        (F.col("seller_order_status") == "Complete")
        & F.col("ordered_at_et").between(F.add_months(act, -months).cast("timestamp_ntz"),
                                         F.add_months(act, months).cast("timestamp_ntz"))
    ).select(F.col("id").alias("seller_order_id"), "seller_id")
    items = t.order_items.filter(F.col("product_line") == line).select(
        "seller_order_id", F.col("ordered_at_et").alias("item_at"), "total_usd")
    rows = (
        orders.join(cohort, "seller_id")
        .join(items, "seller_order_id")
        .withColumn("period", F.when(F.to_date("item_at") < act, f"pre_{months}_months")
                    .otherwise(f"post_{months}_months"))
    )
    return rows.groupBy("period").agg(
        F.countDistinct("seller_key").alias("sellers"),
        F.sum("total_usd").alias("total_gmv"),
        F.avg("total_usd").alias("avg_item_gmv"),
    ).orderBy("period")


def seller_pre_post_lift(t: Tables, activation_date: dt.date = COHORT_DATE,
                         months: int = 3) -> DataFrame:
    """Per cohort seller: completed order GMV ``months`` before and after activation."""
    act = F.lit(activation_date)
    cohort = bounded_broadcast(
        t.program_roster.filter(parse_loose_date("wpn_activation_date") == act)
        .select("seller_key").distinct()
        .join(t.sellers.select(F.col("key").alias("seller_key"), F.col("id").alias("seller_id")),
              "seller_key"))
    day = F.to_date("ordered_at_et")
    pre = (day >= F.add_months(act, -months)) & (day < act)
    post = (day >= act) & (day < F.add_months(act, months))
    # The dates reach the scan and the cohort is broadcast, so only its own orders are
    # aggregated; sellers without any come back in the last join.
    at = F.col("ordered_at_et")
    orders = t.seller_orders.filter(
        (F.col("seller_order_status") == "Complete")
        & (at >= F.add_months(act, -months).cast("timestamp_ntz"))
        & (at < F.add_months(act, months).cast("timestamp_ntz")))
    amount = F.col("order_amount_usd")
    sums = orders.join(cohort.select("seller_id"), "seller_id", "left_semi").groupBy("seller_id").agg(
        F.sum(F.when(pre, amount)).alias("pre"), F.sum(F.when(post, amount)).alias("post"))
    per_seller = cohort.join(sums, "seller_id", "left").select(
        "seller_id", "seller_key",
        F.coalesce("pre", F.lit(0)).cast("decimal(28,2)").alias("pre_gmv"),
        F.coalesce("post", F.lit(0)).cast("decimal(28,2)").alias("post_gmv"),
    )
    return (
        per_seller.withColumn("gmv_change", (F.col("post_gmv") - F.col("pre_gmv")).cast("decimal(29,2)"))
        .withColumn("lift", F.when(F.col("pre_gmv") != 0,
                                   F.col("post_gmv").cast("double") / F.col("pre_gmv").cast("double") - 1))
        .orderBy(F.col("lift").desc_nulls_last(), F.col("seller_id"))
    )


def program_daily_sales(t: Tables, category: str | None = None, start: dt.date = PERIOD_START,
                        end: dt.date = PERIOD_END) -> DataFrame:
    """Per day in [start, end], roster seller and product category: orders, units and GMV.

    Counts the items of completed seller orders of sellers listed on the roster (exact key),
    on the day of the seller order.  The category of an item is its product line as stored,
    which may be NULL; ``category`` keeps one of them.  An order with items of several
    categories counts once in each.  ``is_direct`` is the seller's current Direct flag.
    """
    members = bounded_broadcast(listed_sellers(t.program_roster, t.sellers).join(
        t.sellers.select(F.col("id").alias("seller_id"), "is_direct"), "seller_id"))
    orders = t.seller_orders.filter(
        (F.col("seller_order_status") == "Complete") & _whole_days("ordered_at_et", start, end)
    ).select(F.col("id").alias("seller_order_id"), "seller_id", F.to_date("ordered_at_et").alias("order_date"))
    items = t.order_items if category is None else t.order_items.filter(F.col("product_line") == category)
    # Sums per order and category first: orders become plain counts, and the join's partitioning serves both.
    per_order = orders.join(members, "seller_id").join(
        items.select("seller_order_id", "product_line", "quantity", "total_usd"), "seller_order_id").groupBy(
        "seller_order_id", "order_date", "seller_id", "seller_key", "is_direct",
        F.col("product_line").alias("product_category")).agg(
        F.sum("quantity").alias("units"), F.sum("total_usd").alias("gmv"))
    return per_order.groupBy("order_date", "seller_id", "seller_key", "product_category", "is_direct").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("gmv").alias("gmv")).select(
        "order_date", "seller_id", "seller_key", "product_category", "orders", "units",
        F.coalesce("gmv", F.lit(0)).cast("decimal(28,2)").alias("gmv"), "is_direct")


# Funnel ---------------------------------------------------------------------------------

def filter_events(t: Tables, value: str = FUNNEL_FILTER, start: dt.datetime = FUNNEL_START,
                  end: dt.datetime = FUNNEL_END) -> DataFrame:
    """Filter-selection events for ``value`` (exact) with arrival time in [start, end]."""
    return t.funnel_events.filter(
        (F.col("event_name") == "marketplace_filter_selected")
        & (F.col("seller_filter") == value)
        & F.col("received_at").between(F.lit(start), F.lit(end))
    )


def _stage(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.countDistinct("id").alias("events"),
                  F.countDistinct("user_id").alias("users")).select(
        F.lit(name).alias("stage"), "events", "users")


def filter_funnel(t: Tables, value: str = FUNNEL_FILTER, start: dt.datetime = FUNNEL_START,
                  end: dt.datetime = FUNNEL_END) -> DataFrame:
    """Three stages: filter selections, those users' search carts, and their orders."""
    window = F.col("received_at").between(F.lit(start), F.lit(end))
    chose = filter_events(t, value, start, end)
    users = chose.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    carts = t.cart_adds.filter((F.col("cart_source") == "marketplace_search") & window) \
        .join(users, "user_id", "left_semi")
    orders = t.funnel_events.filter((F.col("event_name") == "order_submitted") & window) \
        .join(users, "user_id", "left_semi")
    return _stage(chose, "filter").unionByName(_stage(carts, "cart")).unionByName(
        _stage(orders, "order"))


def funnel_baseline(t: Tables, start: dt.datetime = FUNNEL_START,
                    end: dt.datetime = FUNNEL_END) -> DataFrame:
    """The three funnel stages over all users."""
    window = F.col("received_at").between(F.lit(start), F.lit(end))
    events = t.funnel_events.filter(window)
    return (
        _stage(events.filter(F.col("event_name") == "marketplace_filter_selected"), "filter")
        .unionByName(_stage(t.cart_adds.filter(
            window & (F.col("cart_source") == "marketplace_search")), "cart"))
        .unionByName(_stage(events.filter(F.col("event_name") == "order_submitted"), "order"))
    )


def run_program_roster_sellers(spark: SparkSession, root: str) -> DataFrame:
    return program_roster_sellers(Tables(spark, root))


def run_program_buyers(spark: SparkSession, root: str) -> DataFrame:
    return program_buyers(Tables(spark, root))


def run_line_buyer_count(spark: SparkSession, root: str) -> DataFrame:
    return line_buyer_count(Tables(spark, root))


def run_cohort_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    return cohort_order_amounts(Tables(spark, root))


def run_pre_post_summary(spark: SparkSession, root: str) -> DataFrame:
    return pre_post_summary(Tables(spark, root))


def run_seller_pre_post_lift(spark: SparkSession, root: str) -> DataFrame:
    return seller_pre_post_lift(Tables(spark, root))


def run_program_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return program_daily_sales(Tables(spark, root))


def run_filter_events(spark: SparkSession, root: str) -> DataFrame:
    return filter_events(Tables(spark, root))


def run_filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    return filter_funnel(Tables(spark, root))


def run_funnel_baseline(spark: SparkSession, root: str) -> DataFrame:
    return funnel_baseline(Tables(spark, root))


LOOSE_DATE_SQL = """CASE
  WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(trim({c}), '%Y-%m-%d')::DATE
  WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(trim({c}), '%m/%d/%Y')::DATE
END"""

ROSTER_RESOLUTION_SQL = f"""
WITH r AS (
  SELECT seller_key, wpn_activation_date, wpn_deactivation_date,
    lower(CASE WHEN length(trim(seller_key)) >= 8 THEN left(trim(seller_key), 8)
               ELSE lpad(trim(seller_key), 8, '0') END) AS norm_key,
    {LOOSE_DATE_SQL.format(c='wpn_activation_date')} AS activation_date,
    {LOOSE_DATE_SQL.format(c='wpn_deactivation_date')} AS deactivation_date
  FROM program_roster
)
SELECT r.seller_key, r.wpn_activation_date, r.wpn_deactivation_date, r.norm_key,
  s.id AS seller_id, r.activation_date, r.deactivation_date,
  CASE WHEN r.norm_key IS NULL THEN 'no_key' WHEN s.id IS NULL THEN 'unknown_seller'
       WHEN r.activation_date IS NULL THEN 'no_activation' ELSE 'ok' END AS status
FROM r LEFT JOIN sellers s ON s.key = r.norm_key
"""

PROGRAM_ROSTER_SELLERS_SQL = """
SELECT r.seller_key, r.wpn_activation_date, r.wpn_deactivation_date, r.test_group,
  s.id AS seller_id, s.name AS seller_name, s.seller_segment, s.is_direct
FROM program_roster r LEFT JOIN sellers s ON s.key = r.seller_key
"""

PROGRAM_BUYERS_SQL = """
SELECT DISTINCT so.buyer_id FROM seller_orders so JOIN sellers s ON s.id = so.seller_id
WHERE s.key IN (SELECT seller_key FROM program_roster)
  AND so.ordered_at_et BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31'
  AND so.id IN (SELECT seller_order_id FROM order_items WHERE product_line = 'Magic')
  AND so.buyer_id IS NOT NULL
"""

LINE_BUYER_COUNT_SQL = """
SELECT count(DISTINCT so.buyer_id) AS buyers FROM seller_orders so
WHERE so.ordered_at_et BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31'
  AND so.id IN (SELECT seller_order_id FROM order_items WHERE product_line = 'Magic')
"""

COHORT_ORDER_AMOUNTS_SQL = """
SELECT DISTINCT r.seller_key, so.product_amount_usd
FROM program_roster r JOIN sellers s ON s.key = r.seller_key
JOIN seller_orders so ON so.seller_id = s.id
WHERE r.wpn_activation_date = '2025-06-11' AND so.seller_order_status = 'Complete'
  AND so.id IN (SELECT seller_order_id FROM order_items WHERE product_line = 'Magic')
"""

SELLER_PRE_POST_LIFT_SQL = f"""
WITH cohort AS (
  SELECT DISTINCT s.id AS seller_id, s.key AS seller_key
  FROM program_roster r JOIN sellers s ON s.key = r.seller_key
  WHERE {LOOSE_DATE_SQL.format(c='r.wpn_activation_date')} = DATE '2025-06-11'
), agg AS (
  SELECT c.seller_id, c.seller_key,
    CAST(coalesce(sum(CASE WHEN so.ordered_at_et::DATE >= DATE '2025-03-11'
         AND so.ordered_at_et::DATE < DATE '2025-06-11' THEN so.order_amount_usd END), 0) AS DECIMAL(28,2)) AS pre_gmv,
    CAST(coalesce(sum(CASE WHEN so.ordered_at_et::DATE >= DATE '2025-06-11'
         AND so.ordered_at_et::DATE < DATE '2025-09-11' THEN so.order_amount_usd END), 0) AS DECIMAL(28,2)) AS post_gmv
  FROM cohort c LEFT JOIN seller_orders so ON so.seller_id = c.seller_id AND so.seller_order_status = 'Complete'
  GROUP BY c.seller_id, c.seller_key
)
SELECT seller_id, seller_key, pre_gmv, post_gmv, CAST(post_gmv - pre_gmv AS DECIMAL(29,2)) AS gmv_change,
  CASE WHEN pre_gmv <> 0 THEN CAST(post_gmv AS DOUBLE) / CAST(pre_gmv AS DOUBLE) - 1 END AS lift
FROM agg
"""

FILTER_EVENTS_SQL = """
SELECT * FROM funnel_events
WHERE event_name = 'marketplace_filter_selected' AND seller_filter = 'WPN Store'
  AND received_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2026-03-31'
"""

FILTER_FUNNEL_SQL = """
WITH f AS (
  SELECT * FROM funnel_events
  WHERE event_name = 'marketplace_filter_selected' AND seller_filter = 'WPN Store'
    AND received_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2026-03-31'
), u AS (SELECT DISTINCT user_id FROM f WHERE user_id IS NOT NULL)
SELECT 'filter' AS stage, count(DISTINCT id) AS events, count(DISTINCT user_id) AS users FROM f
UNION ALL
SELECT 'cart', count(DISTINCT id), count(DISTINCT user_id) FROM cart_adds
WHERE cart_source = 'marketplace_search' AND user_id IN (SELECT user_id FROM u)
  AND received_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2026-03-31'
UNION ALL
SELECT 'order', count(DISTINCT id), count(DISTINCT user_id) FROM funnel_events
WHERE event_name = 'order_submitted' AND user_id IN (SELECT user_id FROM u)
  AND received_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2026-03-31'
"""

FUNNEL_BASELINE_SQL = """
SELECT 'filter' AS stage, count(DISTINCT id) AS events, count(DISTINCT user_id) AS users
FROM funnel_events WHERE event_name = 'marketplace_filter_selected'
  AND received_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2026-03-31'
UNION ALL
SELECT 'cart', count(DISTINCT id), count(DISTINCT user_id) FROM cart_adds
WHERE cart_source = 'marketplace_search'
  AND received_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2026-03-31'
UNION ALL
SELECT 'order', count(DISTINCT id), count(DISTINCT user_id) FROM funnel_events
WHERE event_name = 'order_submitted'
  AND received_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2026-03-31'
"""

PRE_POST_SUMMARY_SQL = f"""
WITH cohort AS (
  SELECT DISTINCT s.id AS seller_id, r.seller_key,
    {LOOSE_DATE_SQL.format(c='r.wpn_activation_date')} AS activation_date
  FROM program_roster r JOIN sellers s ON s.key = r.seller_key
  WHERE r.wpn_activation_date = '2025-06-11'
), rows AS (
  SELECT c.seller_key, i.total_usd,
    CASE WHEN i.ordered_at_et::DATE < c.activation_date THEN 'pre_3_months' ELSE 'post_3_months' END AS period
  FROM cohort c JOIN seller_orders so ON so.seller_id = c.seller_id
  JOIN order_items i ON i.seller_order_id = so.id
  WHERE so.seller_order_status = 'Complete' AND i.product_line = 'Magic'
    AND so.ordered_at_et BETWEEN CAST(c.activation_date - INTERVAL 3 MONTH AS TIMESTAMP)
                             AND CAST(c.activation_date + INTERVAL 3 MONTH AS TIMESTAMP)
)
SELECT period, count(DISTINCT seller_key) AS sellers, CAST(sum(total_usd) AS DECIMAL(28,2)) AS total_gmv,
  CAST((CAST(sum(total_usd) * 100 AS HUGEINT) * 20000 + count(total_usd)) // (2 * count(total_usd)) AS DECIMAL(38,0))
    * CAST(0.000001 AS DECIMAL(38,6)) AS avg_item_gmv
FROM rows GROUP BY period
"""

PROGRAM_DAILY_SALES_SQL = """
SELECT so.ordered_at_et::DATE AS order_date, s.id AS seller_id, s.key AS seller_key,
  i.product_line AS product_category, count(DISTINCT so.id) AS orders, sum(i.quantity)::BIGINT AS units,
  CAST(coalesce(sum(i.total_usd), 0) AS DECIMAL(28,2)) AS gmv, s.is_direct
FROM order_items i JOIN seller_orders so ON so.id = i.seller_order_id JOIN sellers s ON s.id = so.seller_id
WHERE so.seller_order_status = 'Complete' AND so.ordered_at_et::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND s.key IN (SELECT seller_key FROM program_roster)
GROUP BY ALL
"""
