"""Listing price competition per SKU and day.

Jobs
----
``listing_competition``        per listing: price rank in its SKU-day, gap to lowest, competitors.
``sku_day_share``              every inventory row with its seller's share of SKU-day sales.
``competition_panel``          listing competition with zero-filled sales and shares.
``program_competition_panel``  the panel ranked among program sellers' listings only.
``demand_competition_panel``   SKU-days with sales: each seller's best listing, cheapest N kept.
``high_demand_competition_panel`` the same for SKU-days with GMV of at least a floor.

Plan shape: listings are filtered at the scan (channel, line, dates, stock, price),
then all per-SKU-day statistics come from one window partitioned by (sku, day), so
rank, minimum and competitor count cost one sort of each SKU-day's listings.  A
SKU-day holds at most one listing per seller and day, so even the hottest SKU stays
a bounded partition.  Sales are aggregated to (day, sku, seller) before they meet
the listings, and the roster-derived program flags are a broadcast of one row per
program seller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.functions.columns import div_or_zero
from deckhand.operators.membership import bounded_broadcast, member_on, member_since
from deckhand.sources import Tables

LINE = "Magic"
PANEL_START = dt.date(2025, 6, 2)
PANEL_END = dt.date(2026, 1, 1)
TOP_N = 50
HIGH_DEMAND_GMV = 50


def _listings(t: Tables, line: str, start: dt.date, end: dt.date) -> DataFrame:
    return t.seller_inventory_daily.filter(
        (F.col("quantity") > 0) & (F.col("price_usd") > 0)
        & (F.col("channel") == "Marketplace") & (F.col("product_line") == line)
        & F.col("date_et").between(F.lit(start), F.lit(end))
    )


def _with_badges(listings: DataFrame, t: Tables) -> DataFrame:
    """Add 0/1 ``is_wpn`` (member on the listing day) and ``is_direct`` (current flag).

    Both come from one small table of the sellers that have either.
    """
    direct = t.sellers.filter(F.col("is_direct")).select(F.col("id").alias("seller_id"), F.lit(1).alias("is_direct"))
    badges = member_since(t.program_roster, t.sellers).join(direct, "seller_id", "full")
    return (
        listings.join(bounded_broadcast(badges), "seller_id", "left")
        .withColumns({"is_wpn": member_on(F.col("date_et")), "is_direct": F.coalesce(F.col("is_direct"), F.lit(0))})
        .drop("always", "member_from")
    )


def _ranked(listings: DataFrame) -> DataFrame:
    w = Window.partitionBy("sku_id", "date_et")
    price = F.col("price_usd")
    low = F.min(price).over(w)
    return listings.withColumns({
        "price_rank": F.rank().over(w.orderBy(price)),
        "_low": low,
        "competitors": F.count(F.lit(1)).over(w),
    }).withColumns({
        "is_lowest": F.when(price == F.col("_low"), 1).otherwise(0),
        "gap_to_lowest": price - F.col("_low"),
        "pct_gap_to_lowest": F.when(F.col("_low") != 0, (price - F.col("_low")).cast("double")
                                    / F.col("_low").cast("double")),
        "wpn_x_direct": F.col("is_wpn") * F.col("is_direct"),
    })


def listing_competition(t: Tables, line: str = LINE, start: dt.date = PANEL_START,
                        end: dt.date = PANEL_END) -> DataFrame:
    """Per listing row of SKU-days with at least two listings: rank, gap, competitors, badges."""
    ranked = _ranked(_with_badges(_listings(t, line, start, end), t))
    return ranked.filter(F.col("competitors") >= 2).select(
        "date_et", "sku_id", "seller_id", "price_usd", "quantity", "price_rank", "is_lowest",
        "gap_to_lowest", "competitors", "is_wpn", "is_direct", "wpn_x_direct")


def seller_day_sales(t: Tables, line: str, start: dt.date, end: dt.date) -> DataFrame:
    """Sales of ``line`` per (day, sku, seller) with the SKU-day totals over all sellers."""
    orders = t.seller_orders.select(F.col("id").alias("seller_order_id"), "seller_id")
    items = t.order_items.filter(
        (F.col("product_line") == line)
        & F.to_date("ordered_at_et").between(F.lit(start), F.lit(end))
    ).select("seller_order_id", F.to_date("ordered_at_et").alias("date_et"),
             F.col("product_condition_id").alias("sku_id"), "total_usd", "quantity")
    per_seller = items.join(orders, "seller_order_id", "left").groupBy(
        "date_et", "sku_id", "seller_id").agg(
        F.sum("total_usd").alias("seller_gmv"), F.sum("quantity").alias("seller_units"))
    all_sellers = Window.partitionBy("date_et", "sku_id")
    return per_seller.withColumns({
        "sku_day_gmv": F.sum("seller_gmv").over(all_sellers).cast("decimal(28,2)"),
        "sku_day_units": F.sum("seller_units").over(all_sellers)})


def _attach_sales(rows: DataFrame, sales: DataFrame) -> DataFrame:
    keys = ["date_et", "sku_id", "seller_id"]
    zero_money = F.lit(0).cast("decimal(28,2)")
    out = rows.join(sales.select(*keys, "seller_gmv", "seller_units", "sku_day_gmv",
                                 "sku_day_units"), keys, "left")
    return out.withColumns({
        "gmv_share": F.coalesce(div_or_zero(F.col("seller_gmv"), F.col("sku_day_gmv")), F.lit(0.0)),
        "unit_share": F.coalesce(div_or_zero(F.col("seller_units"), F.col("sku_day_units")),
                                 F.lit(0.0)),
    }).withColumns({
        "seller_gmv": F.coalesce(F.col("seller_gmv"), zero_money),
        "seller_units": F.coalesce(F.col("seller_units"), F.lit(0).cast("bigint")),
    })


def sku_day_share(t: Tables, line: str = LINE, start: dt.date = PANEL_START,
                  end: dt.date = PANEL_END) -> DataFrame:
    """Every inventory row of the line and range with its seller's share of SKU-day sales."""
    inv = t.seller_inventory_daily.filter(
        (F.col("product_line") == line) & F.col("date_et").between(F.lit(start), F.lit(end))
    ).select("date_et", "sku_id", "seller_id", "price_usd", "quantity")
    return _attach_sales(inv, seller_day_sales(t, line, start, end)).select(
        "date_et", "sku_id", "seller_id", "price_usd", "quantity", "seller_gmv", "seller_units",
        "gmv_share", "unit_share")


_PANEL_COLUMNS = ["date_et", "sku_id", "seller_id", "is_wpn", "is_direct", "wpn_x_direct",
                  "quantity", "price_usd", "price_rank", "gap_to_lowest", "pct_gap_to_lowest",
                  "is_lowest", "competitors", "seller_gmv", "seller_units", "gmv_share",
                  "unit_share"]


def competition_panel(t: Tables, line: str = LINE, start: dt.date = PANEL_START,
                      end: dt.date = PANEL_END) -> DataFrame:
    """Listing competition rows with the seller's sales and shares, 0 when none; 17 columns."""
    ranked = _ranked(_with_badges(_listings(t, line, start, end), t)).filter(
        F.col("competitors") >= 2)
    return _attach_sales(ranked, seller_day_sales(t, line, start, end)).select(*_PANEL_COLUMNS)


def program_competition_panel(t: Tables, line: str = LINE, start: dt.date = PANEL_START,
                              end: dt.date = PANEL_END) -> DataFrame:
    """The panel with ranks, minimum and competitors computed among program listings only.

    Keeping program listings first changes every rank and count, so this is its own
    job rather than a filter on :func:`competition_panel`.
    """
    badged = _with_badges(_listings(t, line, start, end), t).filter(F.col("is_wpn") == 1)
    ranked = _ranked(badged).filter(F.col("competitors") >= 2)
    return _attach_sales(ranked, seller_day_sales(t, line, start, end)).select(*_PANEL_COLUMNS)


def _demand_panel(t: Tables, line: str, start: dt.date, end: dt.date, top_n: int,
                  demand: Column) -> DataFrame:
    sales = seller_day_sales(t, line, start, end)
    days = sales.select("date_et", "sku_id", "sku_day_gmv", "sku_day_units").distinct().filter(demand)
    listings = _listings(t, line, start, end).join(days, ["date_et", "sku_id"])
    best = F.max(F.struct(
        F.col("quantity"), (-F.col("price_usd")).alias("neg_price"),
        (-F.col("sku_id")).alias("neg_sku"), (-F.coalesce(F.col("reserve_quantity"), F.lit(0)))
        .alias("neg_reserve"), F.col("price_usd"))).alias("best")
    totals = ["sku_day_gmv", "sku_day_units"]
    one = listings.groupBy("date_et", "sku_id", "seller_id").agg(best, *[F.max(c).alias(c) for c in totals]).select(
        "date_et", "sku_id", "seller_id", *totals, F.col("best.price_usd").alias("price_usd"),
        F.col("best.quantity").alias("quantity"))
    w = Window.partitionBy("sku_id", "date_et")
    ranked = one.withColumns({
        "price_rank": F.row_number().over(w.orderBy("price_usd", "seller_id")),
        "competitors": F.count(F.lit(1)).over(w),
    }).filter(F.col("price_rank") <= top_n).withColumn(
        "is_lowest", F.when(F.col("price_rank") == 1, 1).otherwise(0))
    badged = _with_badges(ranked, t)
    keys = ["date_et", "sku_id", "seller_id"]
    out = badged.join(
        sales.select(*keys, "seller_gmv", "seller_units"), keys, "left")
    return out.select(
        "date_et", "sku_id", "seller_id", "price_usd", "quantity", "price_rank", "is_lowest",
        "competitors", "is_wpn", "is_direct", "sku_day_gmv", "sku_day_units",
        F.coalesce(F.col("seller_gmv"), F.lit(0).cast("decimal(28,2)")).alias("seller_gmv"),
        F.coalesce(F.col("seller_units"), F.lit(0).cast("bigint")).alias("seller_units"),
        F.coalesce(div_or_zero(F.col("seller_gmv"), F.col("sku_day_gmv")), F.lit(0.0))
        .alias("gmv_share"),
    )


def demand_competition_panel(t: Tables, line: str = LINE, start: dt.date = PANEL_START,
                             end: dt.date = PANEL_END, top_n: int = TOP_N,
                             min_gmv: float = 0) -> DataFrame:
    """SKU-days with GMV above ``min_gmv``: each seller's best listing, the cheapest ``top_n``.

    Competitors are counted before the cut, so a SKU-day with 80 sellers reports 80
    even though only the cheapest ``top_n`` rows are kept.
    """
    return _demand_panel(t, line, start, end, top_n, F.col("sku_day_gmv") > F.lit(min_gmv))


def high_demand_competition_panel(t: Tables, line: str = LINE, start: dt.date = PANEL_START,
                                  end: dt.date = PANEL_END, top_n: int = TOP_N,
                                  min_gmv: float = HIGH_DEMAND_GMV) -> DataFrame:
    """The demand panel on SKU-days with GMV of at least ``min_gmv``."""
    return _demand_panel(t, line, start, end, top_n, F.col("sku_day_gmv") >= F.lit(min_gmv))


def run_listing_competition(spark: SparkSession, root: str) -> DataFrame:
    return listing_competition(Tables(spark, root))


def run_sku_day_share(spark: SparkSession, root: str) -> DataFrame:
    return sku_day_share(Tables(spark, root))


def run_competition_panel(spark: SparkSession, root: str) -> DataFrame:
    return competition_panel(Tables(spark, root))


def run_program_competition_panel(spark: SparkSession, root: str) -> DataFrame:
    return program_competition_panel(Tables(spark, root))


def run_demand_competition_panel(spark: SparkSession, root: str) -> DataFrame:
    return demand_competition_panel(Tables(spark, root))


def run_high_demand_competition_panel(spark: SparkSession, root: str) -> DataFrame:
    return high_demand_competition_panel(Tables(spark, root))


_MEMBERS_SQL = """
members AS (
  SELECT s.id AS seller_id, bool_or(a IS NULL) AS always, min(a) AS member_from
  FROM (SELECT r.seller_key, CASE
      WHEN regexp_full_match(trim(r.wpn_activation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(trim(r.wpn_activation_date), '%Y-%m-%d')::DATE
      WHEN regexp_full_match(trim(r.wpn_activation_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(trim(r.wpn_activation_date), '%m/%d/%Y')::DATE END AS a
    FROM program_roster r) r
  JOIN sellers s ON s.key = r.seller_key
  GROUP BY s.id
)"""

_LISTINGS_SQL = """
listings AS (
  SELECT i.date_et, i.sku_id, i.seller_id, i.price_usd, i.quantity, i.reserve_quantity,
    CASE WHEN m.always OR m.member_from <= i.date_et THEN 1 ELSE 0 END AS is_wpn,
    CASE WHEN s.is_direct THEN 1 ELSE 0 END AS is_direct
  FROM seller_inventory_daily i LEFT JOIN members m ON m.seller_id = i.seller_id
  LEFT JOIN sellers s ON s.id = i.seller_id
  WHERE i.quantity > 0 AND i.price_usd > 0 AND i.channel = 'Marketplace' AND i.product_line = 'Magic'
    AND i.date_et BETWEEN DATE '2025-06-02' AND DATE '2026-01-01'
)"""

_SALES_SQL = """
sales AS (
  SELECT oi.ordered_at_et::DATE AS date_et, oi.product_condition_id AS sku_id, so.seller_id,
    CAST(sum(oi.total_usd) AS DECIMAL(28,2)) AS seller_gmv, CAST(sum(oi.quantity) AS BIGINT) AS seller_units
  FROM order_items oi LEFT JOIN seller_orders so ON so.id = oi.seller_order_id
  WHERE oi.product_line = 'Magic' AND oi.ordered_at_et::DATE BETWEEN DATE '2025-06-02' AND DATE '2026-01-01'
  GROUP BY 1, 2, 3
), totals AS (
  SELECT date_et, sku_id, CAST(sum(seller_gmv) AS DECIMAL(28,2)) AS sku_day_gmv,
    CAST(sum(seller_units) AS BIGINT) AS sku_day_units
  FROM sales GROUP BY 1, 2
)"""

LISTING_COMPETITION_SQL = f"""
WITH {_MEMBERS_SQL}, {_LISTINGS_SQL}, ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY sku_id, date_et ORDER BY price_usd) AS INTEGER) AS price_rank,
    min(price_usd) OVER (PARTITION BY sku_id, date_et) AS low,
    count(*) OVER (PARTITION BY sku_id, date_et) AS competitors
  FROM listings
)
SELECT date_et, sku_id, seller_id, price_usd, quantity, price_rank,
  CASE WHEN price_usd = low THEN 1 ELSE 0 END AS is_lowest,
  CAST(price_usd - low AS DECIMAL(19,2)) AS gap_to_lowest, competitors, is_wpn, is_direct,
  is_wpn * is_direct AS wpn_x_direct
FROM ranked WHERE competitors >= 2
"""

SKU_DAY_SHARE_SQL = f"""
WITH {_SALES_SQL.strip()}
SELECT i.date_et, i.sku_id, i.seller_id, i.price_usd, i.quantity,
  coalesce(s.seller_gmv, 0) AS seller_gmv, coalesce(s.seller_units, 0) AS seller_units,
  coalesce(CASE WHEN t.sku_day_gmv > 0 THEN CAST(s.seller_gmv AS DOUBLE) / CAST(t.sku_day_gmv AS DOUBLE) END, 0) AS gmv_share,
  coalesce(CASE WHEN t.sku_day_units > 0 THEN CAST(s.seller_units AS DOUBLE) / CAST(t.sku_day_units AS DOUBLE) END, 0) AS unit_share
FROM seller_inventory_daily i
LEFT JOIN sales s ON s.date_et = i.date_et AND s.sku_id = i.sku_id AND s.seller_id = i.seller_id
LEFT JOIN totals t ON t.date_et = i.date_et AND t.sku_id = i.sku_id
WHERE i.product_line = 'Magic' AND i.date_et BETWEEN DATE '2025-06-02' AND DATE '2026-01-01'
"""

DEMAND_COMPETITION_PANEL_SQL = f"""
WITH {_MEMBERS_SQL}, {_LISTINGS_SQL}, {_SALES_SQL.strip()},
days AS (SELECT * FROM totals WHERE sku_day_gmv > 0),
one AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.date_et, l.sku_id, l.seller_id
      ORDER BY l.quantity DESC, l.price_usd ASC, l.sku_id ASC, coalesce(l.reserve_quantity, 0) ASC) AS rn
    FROM listings l JOIN days d ON d.date_et = l.date_et AND d.sku_id = l.sku_id) WHERE rn = 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sku_id, date_et ORDER BY price_usd, seller_id) AS INTEGER) AS price_rank,
    count(*) OVER (PARTITION BY sku_id, date_et) AS competitors
  FROM one
)
SELECT r.date_et, r.sku_id, r.seller_id, r.price_usd, r.quantity, r.price_rank,
  CASE WHEN r.price_rank = 1 THEN 1 ELSE 0 END AS is_lowest, r.competitors, r.is_wpn, r.is_direct,
  d.sku_day_gmv, d.sku_day_units, coalesce(s.seller_gmv, 0) AS seller_gmv,
  coalesce(s.seller_units, 0) AS seller_units,
  coalesce(CAST(s.seller_gmv AS DOUBLE) / CAST(d.sku_day_gmv AS DOUBLE), 0) AS gmv_share
FROM ranked r JOIN days d ON d.date_et = r.date_et AND d.sku_id = r.sku_id
LEFT JOIN sales s ON s.date_et = r.date_et AND s.sku_id = r.sku_id AND s.seller_id = r.seller_id
WHERE r.price_rank <= 50
"""

_PANEL_SQL = """
WITH {members}, {listings}, {sales},
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY sku_id, date_et ORDER BY price_usd) AS INTEGER) AS price_rank,
    min(price_usd) OVER (PARTITION BY sku_id, date_et) AS low,
    count(*) OVER (PARTITION BY sku_id, date_et) AS competitors
  FROM listings WHERE {which}
)
SELECT r.date_et, r.sku_id, r.seller_id, r.is_wpn, r.is_direct, r.is_wpn * r.is_direct AS wpn_x_direct,
  r.quantity, r.price_usd, r.price_rank, CAST(r.price_usd - r.low AS DECIMAL(19,2)) AS gap_to_lowest,
  CAST(r.price_usd - r.low AS DOUBLE) / CAST(r.low AS DOUBLE) AS pct_gap_to_lowest,
  CASE WHEN r.price_usd = r.low THEN 1 ELSE 0 END AS is_lowest, r.competitors,
  coalesce(s.seller_gmv, 0) AS seller_gmv, coalesce(s.seller_units, 0) AS seller_units,
  coalesce(CASE WHEN t.sku_day_gmv > 0 THEN CAST(s.seller_gmv AS DOUBLE) / CAST(t.sku_day_gmv AS DOUBLE) END, 0) AS gmv_share,
  coalesce(CASE WHEN t.sku_day_units > 0 THEN CAST(s.seller_units AS DOUBLE) / CAST(t.sku_day_units AS DOUBLE) END, 0) AS unit_share
FROM ranked r
LEFT JOIN sales s ON s.date_et = r.date_et AND s.sku_id = r.sku_id AND s.seller_id = r.seller_id
LEFT JOIN totals t ON t.date_et = r.date_et AND t.sku_id = r.sku_id
WHERE r.competitors >= 2
"""

COMPETITION_PANEL_SQL = _PANEL_SQL.format(
    members=_MEMBERS_SQL.strip(), listings=_LISTINGS_SQL.strip(), sales=_SALES_SQL.strip(), which="TRUE")

PROGRAM_COMPETITION_PANEL_SQL = _PANEL_SQL.format(
    members=_MEMBERS_SQL.strip(), listings=_LISTINGS_SQL.strip(), sales=_SALES_SQL.strip(),
    which="is_wpn = 1")

HIGH_DEMAND_COMPETITION_PANEL_SQL = DEMAND_COMPETITION_PANEL_SQL.replace(
    "days AS (SELECT * FROM totals WHERE sku_day_gmv > 0)",
    "days AS (SELECT * FROM totals WHERE sku_day_gmv >= 50)")
