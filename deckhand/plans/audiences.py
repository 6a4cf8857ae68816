"""Audience and contact lists for surveys, CRM outreach and seller tiering.

Jobs
----
``buyer_purchase_history``  items of completed marketplace checkouts since a cutoff, with email.
``direct_order_values``     checkout subtotal beside the value of its Direct-fulfilled items.
``recent_orders``           all columns of completed marketplace checkouts of the last months.
``contact_directory``       buyer contact list, as stored.
``seller_gmv_cohorts``      per seller business: mean monthly GMV of the last 90 days and a tier.
``contacted_sellers``       seller businesses reached by a completed meeting or call.
``open_deal_sellers``       businesses with an open deal in chosen sales pipelines.
``seller_survey_audience``  each selling business once, with its tier and recent contacts.
``direct_seller_count``     number of sellers enrolled in Direct.
``support_ticket_contacts`` seller businesses and e-mails from recent seller support tickets.
``table_preview``           the first rows of any source table, in key order.

Every cutoff is an argument (``as_of``), never the clock, so a rerun is reproducible.
Filters are plain column predicates, so they reach the Parquet scan as pushed filters.
Aggregates run before joins wherever the grain allows (Direct value per checkout,
GMV per seller), so the joins see one row per key instead of one per item.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.functions.columns import is_true
from deckhand.operators.membership import bounded_broadcast
from deckhand.sources import Tables

AS_OF = dt.date(2026, 4, 1)

# GMV tiers of a seller business by mean monthly GMV, highest first.
GMV_TIERS = [("Enterprise", 30000), ("Professional", 7500), ("Pre-Professional", 1000)]
GMV_TIER_FLOOR = "Hobbyist"
# Months over which the GMV of a tier is averaged.
GMV_MONTHS = 3
GOOD_SELLER_ORDER_STATUSES = ["Complete", "Partial Refund", "Full Refund"]

# Names of the support-desk forms whose tickets concern sellers.
SELLER_TICKET_FORMS = ["Seller Help - Orders", "Seller Help - Account"]

OPEN_DEAL_PIPELINES = ["seller_growth", "direct_onboarding", "store_program", "enterprise_sales"]
CLOSED_DEAL_STAGES = ["closedwon", "closedlost"]


def _since(col: str, as_of: dt.date, months: int) -> Column:
    """``col`` at or after midnight of ``as_of`` minus ``months`` calendar months."""
    cutoff = F.add_months(F.lit(as_of), -months).cast("timestamp_ntz")
    return F.col(col) >= cutoff


def _completed_marketplace(checkouts: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    return checkouts.filter(
        (F.col("status") == "Complete")
        & (F.col("channel") == "Marketplace")
        & _since("ordered_at_et", as_of, months)
    )


def buyer_purchase_history(t: Tables, as_of: dt.date = AS_OF, months: int = 24) -> DataFrame:
    """One row per item of a completed marketplace checkout since the cutoff, with email."""
    checkouts = _completed_marketplace(t.checkouts, as_of, months).select(
        F.col("id").alias("order_id"), "buyer_id", "ordered_at_et")
    items = t.order_items.select(
        "order_id", F.col("id").alias("order_item_id"), "total_usd", "product_line",
        "product_type", "quantity")
    buyers = t.buyers.select(F.col("id").alias("buyer_id"), "email_address")
    return (
        checkouts.join(items, "order_id")
        .join(buyers, "buyer_id")
        .select("buyer_id", "order_id", "order_item_id", "email_address", "ordered_at_et",
                "total_usd", "product_line", "product_type", "quantity")
    )


def direct_order_values(t: Tables, as_of: dt.date = AS_OF, months: int = 24) -> DataFrame:
    """Per checkout since the cutoff with a Direct item: subtotal and Direct item value."""
    direct = (
        t.order_items.filter(F.col("is_direct_order"))
        .groupBy("order_id")
        .agg(F.sum("total_usd").alias("direct_product_value_usd"))
    )
    checkouts = t.checkouts.filter(_since("ordered_at_et", as_of, months)).select(
        "buyer_id", F.col("id").alias("order_id"), "subtotal_usd")
    return checkouts.join(direct, "order_id").select(
        "buyer_id", "order_id", "subtotal_usd", "direct_product_value_usd")


def recent_orders(t: Tables, as_of: dt.date = AS_OF, months: int = 12) -> DataFrame:
    """All columns of completed marketplace checkouts of the last ``months`` (6, 12 or 24)."""
    return _completed_marketplace(t.checkouts, as_of, months)


def contact_directory(t: Tables) -> DataFrame:
    """Every buyer account: id, email, creation time and external id, uncleaned."""
    return t.buyers.select("id", "email_address", "created_at_et", "external_user_id")


def gmv_tier(amount: Column) -> Column:
    expr = None
    for label, floor in GMV_TIERS:
        cond = amount >= floor
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(amount < GMV_TIERS[-1][1], GMV_TIER_FLOOR)


def _tier_order(tier: Column) -> Column:
    expr = None
    for i, label in enumerate([lbl for lbl, _ in GMV_TIERS] + [GMV_TIER_FLOOR], start=1):
        expr = F.when(tier == label, i) if expr is None else expr.when(tier == label, i)
    return expr.otherwise(len(GMV_TIERS) + 2)


def marketplace_seller_orders(t: Tables, after: dt.datetime, until: dt.datetime) -> DataFrame:
    """Seller orders of marketplace checkouts, paid or refunded, ordered after ``after`` and up to ``until``."""
    at = F.col("ordered_at_et")
    marketplace = t.checkouts.filter(F.col("channel") == "Marketplace").select(F.col("id").alias("order_id"))
    return t.seller_orders.filter(
        (at > F.lit(after).cast("timestamp_ntz")) & (at <= F.lit(until).cast("timestamp_ntz"))
        & F.col("seller_order_status").isin(GOOD_SELLER_ORDER_STATUSES)).join(marketplace, "order_id", "left_semi")


def seller_gmv_cohorts(t: Tables, as_of: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    """Per seller business: 90-day GMV / 3, contact fields (each its own max) and a tier."""
    orders = marketplace_seller_orders(t, as_of - dt.timedelta(days=91), as_of - dt.timedelta(days=1))
    per_seller = orders.groupBy("seller_id").agg(F.sum("order_amount_usd").alias("gmv"))
    sellers = t.sellers.select(
        F.col("id").alias("seller_id"), "entity_id", "key", "entity_name",
        "contact_person_name", "contact_phone_number", "contact_email")
    avg = (F.sum("gmv") / F.lit(GMV_MONTHS)).cast("decimal(38,6)")
    out = (
        per_seller.join(sellers, "seller_id")
        .groupBy("entity_id")
        .agg(
            F.max("key").alias("seller_key"),
            F.max("entity_name").alias("entity_name"),
            avg.alias("average_30_day_sales_past_90"),
            F.max("contact_person_name").alias("name"),
            F.max("contact_phone_number").alias("phone_number"),
            F.max("contact_email").alias("email"),
        )
        .withColumn("gmv_cohort", gmv_tier(F.col("average_30_day_sales_past_90")))
    )
    return out.orderBy(_tier_order(F.col("gmv_cohort")), F.col("entity_id"))


def contacted_sellers(t: Tables, kind: str = "MEETING", as_of: dt.date = AS_OF,
                      months: int = 3) -> DataFrame:
    """Entity id per completed engagement of ``kind`` and matching seller account."""
    engagements = t.crm_engagements.filter(
        (F.col("engagement_type") == kind)
        & (F.col("outcome") == "COMPLETED")
        & _since("created_at", as_of, months)
    ).select(F.col("company_id").alias("entity_id"))
    return engagements.join(t.sellers.select("entity_id"), "entity_id").select("entity_id")


def support_ticket_contacts(t: Tables, forms: Sequence[str] = tuple(SELLER_TICKET_FORMS),
                            as_of: dt.date = AS_OF, months: int = 3) -> DataFrame:
    """Distinct (entity, seller contact, requester e-mail, account e-mail) of seller tickets.

    Tickets on one of ``forms`` received since ``as_of`` minus ``months`` are kept.  The
    order number, trimmed and in upper case, leads to the seller order and its seller's
    business.  A ticket without an order number, or with one of no order, is kept with a
    NULL entity and seller contact.  Addresses are trimmed and in lower case.
    """
    def address(name: str) -> Column:
        return F.lower(F.trim(name)).alias(name)

    tickets = t.support_tickets.filter(F.col("form_name").isin(list(forms)) & _since("received_at", as_of, months))
    orders = t.seller_orders.select(F.upper(F.trim("order_number")).alias("order_number"), "seller_id").distinct()
    sellers = t.sellers.select(F.col("id").alias("seller_id"), "entity_id", "contact_email")
    return (
        tickets.select(F.upper(F.trim("order_number")).alias("order_number"), address("requester_email"),
                       address("account_email")).distinct()
        .join(orders, "order_number", "left").join(sellers, "seller_id", "left")
        .select("entity_id", "contact_email", "requester_email", "account_email").distinct()
    )


def open_deal_sellers(t: Tables, pipelines: Sequence[str] = tuple(OPEN_DEAL_PIPELINES),
                      excluded_stages: Sequence[str] = tuple(CLOSED_DEAL_STAGES)) -> DataFrame:
    """Distinct companies with a deal in ``pipelines`` at a stage not excluded."""
    stage = F.col("deal_pipeline_stage_id")
    return (
        t.crm_deals.filter(
            F.col("deal_pipeline_id").isin(list(pipelines))
            & stage.isNotNull() & ~stage.isin(list(excluded_stages)))
        .select(F.col("company_id").alias("gap_sellers"))
        .distinct()
        .withColumn("is_gap_seller", F.lit("Yes"))
    )


def seller_survey_audience(t: Tables, as_of: dt.datetime = dt.datetime(2026, 4, 1),
                           forms: Sequence[str] = tuple(SELLER_TICKET_FORMS),
                           pipelines: Sequence[str] = tuple(OPEN_DEAL_PIPELINES),
                           excluded_stages: Sequence[str] = tuple(CLOSED_DEAL_STAGES)) -> DataFrame:
    """Each selling business once: contact, GMV tier, and what contact there was with it lately.

    Businesses are those of :func:`seller_gmv_cohorts`.  The flags, never NULL, tell of a
    completed meeting or call, a support ticket and an open deal.
    """
    day = as_of.date()
    groups = {
        "had_meeting": contacted_sellers(t, "MEETING", day).select("entity_id"),
        "had_call": contacted_sellers(t, "CALL", day).select("entity_id"),
        "had_ticket": support_ticket_contacts(t, forms, day).select("entity_id"),
        "is_gap_seller": open_deal_sellers(t, pipelines, excluded_stages).select(
            F.col("gap_sellers").alias("entity_id")),
    }
    out = seller_gmv_cohorts(t, as_of).filter(F.col("entity_id").isNotNull())
    for name, entities in groups.items():
        out = out.join(entities.distinct().withColumn(name, F.lit(True)), "entity_id", "left")
    return out.select("entity_id", "entity_name", "name", "email", "average_30_day_sales_past_90", "gmv_cohort",
                      *[F.coalesce(name, F.lit(False)).alias(name) for name in groups])


def direct_seller_count(t: Tables) -> DataFrame:
    """One row: distinct sellers with ``is_direct`` true."""
    return t.sellers.filter(is_true("is_direct")).agg(
        F.countDistinct("id").alias("direct_sellers"))


def table_preview(t: Tables, table: str = "order_items", n: int = 100) -> DataFrame:
    """The first ``n`` rows of a source table in key order, all columns.

    Sorting by the table's first column (its unique id) makes the preview repeatable;
    Spark plans ``orderBy`` plus ``limit`` as a top-n, so each task keeps only ``n`` rows.
    """
    df = getattr(t, table)
    return df.orderBy(F.col(df.columns[0]).asc_nulls_last()).limit(n)


def run_table_preview(spark: SparkSession, root: str) -> DataFrame:
    return table_preview(Tables(spark, root))


def run_buyer_purchase_history(spark: SparkSession, root: str) -> DataFrame:
    return buyer_purchase_history(Tables(spark, root))


def run_direct_order_values(spark: SparkSession, root: str) -> DataFrame:
    return direct_order_values(Tables(spark, root))


def run_recent_orders(spark: SparkSession, root: str) -> DataFrame:
    return recent_orders(Tables(spark, root))


def run_contact_directory(spark: SparkSession, root: str) -> DataFrame:
    return contact_directory(Tables(spark, root))


def run_seller_gmv_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return seller_gmv_cohorts(Tables(spark, root))


def run_contacted_sellers(spark: SparkSession, root: str) -> DataFrame:
    return contacted_sellers(Tables(spark, root))


def run_support_ticket_contacts(spark: SparkSession, root: str) -> DataFrame:
    return support_ticket_contacts(Tables(spark, root))


def run_open_deal_sellers(spark: SparkSession, root: str) -> DataFrame:
    return open_deal_sellers(Tables(spark, root))


def run_seller_survey_audience(spark: SparkSession, root: str) -> DataFrame:
    return seller_survey_audience(Tables(spark, root))


def run_direct_seller_count(spark: SparkSession, root: str) -> DataFrame:
    return direct_seller_count(Tables(spark, root))


BUYER_PURCHASE_HISTORY_SQL = """
SELECT c.buyer_id, c.id AS order_id, i.id AS order_item_id, b.email_address, c.ordered_at_et,
  i.total_usd, i.product_line, i.product_type, i.quantity
FROM checkouts c JOIN order_items i ON i.order_id = c.id JOIN buyers b ON b.id = c.buyer_id
WHERE c.status = 'Complete' AND c.channel = 'Marketplace'
  AND c.ordered_at_et >= TIMESTAMP '2024-04-01'
"""

DIRECT_ORDER_VALUES_SQL = """
SELECT c.buyer_id, c.id AS order_id, c.subtotal_usd,
  CAST(sum(i.total_usd) AS DECIMAL(28,2)) AS direct_product_value_usd
FROM checkouts c JOIN order_items i ON i.order_id = c.id
WHERE c.ordered_at_et >= TIMESTAMP '2024-04-01' AND i.is_direct_order
GROUP BY c.buyer_id, c.id, c.subtotal_usd
"""

RECENT_ORDERS_SQL = """
SELECT * FROM checkouts
WHERE status = 'Complete' AND channel = 'Marketplace' AND ordered_at_et >= TIMESTAMP '2025-04-01'
"""

CONTACT_DIRECTORY_SQL = "SELECT id, email_address, created_at_et, external_user_id FROM buyers"

SELLER_GMV_COHORTS_SQL = """
WITH per_seller AS (
  SELECT so.seller_id, sum(so.order_amount_usd) AS gmv
  FROM seller_orders so
  WHERE so.ordered_at_et > TIMESTAMP '2026-04-01' - INTERVAL 91 DAY
    AND so.ordered_at_et <= TIMESTAMP '2026-04-01' - INTERVAL 1 DAY
    AND so.seller_order_status IN ('Complete', 'Partial Refund', 'Full Refund')
    AND so.order_id IN (SELECT id FROM checkouts WHERE channel = 'Marketplace')
  GROUP BY so.seller_id
), ent AS (
  SELECT s.entity_id, max(s.key) AS seller_key, max(s.entity_name) AS entity_name,
    CAST((CAST(sum(p.gmv) * 100 AS HUGEINT) * 20000 + 3) // 6 AS DECIMAL(38,0))
      * CAST(0.000001 AS DECIMAL(38,6)) AS average_30_day_sales_past_90,
    max(s.contact_person_name) AS name, max(s.contact_phone_number) AS phone_number,
    max(s.contact_email) AS email
  FROM per_seller p JOIN sellers s ON s.id = p.seller_id
  GROUP BY s.entity_id
)
SELECT entity_id, seller_key, entity_name, average_30_day_sales_past_90, name, phone_number, email,
  CASE WHEN average_30_day_sales_past_90 >= 30000 THEN 'Enterprise'
       WHEN average_30_day_sales_past_90 >= 7500 THEN 'Professional'
       WHEN average_30_day_sales_past_90 >= 1000 THEN 'Pre-Professional'
       WHEN average_30_day_sales_past_90 < 1000 THEN 'Hobbyist' END AS gmv_cohort
FROM ent
"""

CONTACTED_SELLERS_SQL = """
SELECT s.entity_id FROM crm_engagements e JOIN sellers s ON s.entity_id = e.company_id
WHERE e.engagement_type = 'MEETING' AND e.outcome = 'COMPLETED'
  AND e.created_at >= TIMESTAMP '2026-01-01'
"""

OPEN_DEAL_SELLERS_SQL = """
SELECT DISTINCT company_id AS gap_sellers, 'Yes' AS is_gap_seller FROM crm_deals
WHERE deal_pipeline_id IN ('seller_growth', 'direct_onboarding', 'store_program', 'enterprise_sales')
  AND deal_pipeline_stage_id IS NOT NULL
  AND deal_pipeline_stage_id NOT IN ('closedwon', 'closedlost')
"""

DIRECT_SELLER_COUNT_SQL = "SELECT count(DISTINCT id) AS direct_sellers FROM sellers WHERE is_direct"

TABLE_PREVIEW_SQL = "SELECT * FROM order_items ORDER BY id NULLS LAST LIMIT 100"

SELLER_SURVEY_AUDIENCE_SQL = f"""
WITH tiers AS ({SELLER_GMV_COHORTS_SQL.strip().rstrip(';')}),
contacts AS (
  SELECT company_id, engagement_type FROM crm_engagements
  WHERE outcome = 'COMPLETED' AND created_at >= TIMESTAMP '2026-01-01'
), tickets AS (
  SELECT s.entity_id FROM support_tickets k
  JOIN seller_orders o ON upper(trim(o.order_number)) = upper(trim(k.order_number))
  JOIN sellers s ON s.id = o.seller_id
  WHERE k.form_name IN ({", ".join(f"'{name}'" for name in SELLER_TICKET_FORMS)})
    AND k.received_at >= TIMESTAMP '2026-01-01'
), deals AS (
  SELECT company_id FROM crm_deals
  WHERE deal_pipeline_id IN ({", ".join(f"'{name}'" for name in OPEN_DEAL_PIPELINES)})
    AND deal_pipeline_stage_id NOT IN ({", ".join(f"'{name}'" for name in CLOSED_DEAL_STAGES)})
)
SELECT entity_id, entity_name, name, email, average_30_day_sales_past_90, gmv_cohort,
  EXISTS (SELECT 1 FROM contacts WHERE company_id = entity_id AND engagement_type = 'MEETING'),
  EXISTS (SELECT 1 FROM contacts WHERE company_id = entity_id AND engagement_type = 'CALL'),
  EXISTS (SELECT 1 FROM tickets k WHERE k.entity_id = tiers.entity_id),
  EXISTS (SELECT 1 FROM deals WHERE company_id = entity_id)
FROM tiers WHERE entity_id IS NOT NULL
"""
