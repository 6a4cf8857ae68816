"""Prices paid to program sellers, repurchases and buyer retention.

Jobs
----
``price_delta_same_seller``  each post-activation purchase against the buyer's last
                             pre-activation purchase of that SKU from the same seller.
``price_delta_any_seller``   the same, with the earlier purchase from any seller.
``repurchase_pairs``         per program-seller item after a cutover: the buyer's earlier
                             purchases of that product and SKU, summarised.
``price_premium``            price paid against the SKU's cheapest listing that day.
``price_quartile_buckets``   price paid placed among that day's listing price quartiles.
``approx_price_quartiles``   approximate listing price quartiles per SKU and day.
``buyer_cohort_retention``   repeat rate, orders, spend and span: program buyers against others.

The as-of match is anchored on the activation date, not on the later purchase, so
"the latest pre-activation purchase" is one aggregate per (buyer, seller, SKU,
activation): a ``max`` over a (time, id) struct, computed with map-side combining,
then a plain equi-join to the post purchases.  No band join and no pairing of every
earlier item with every later one is needed, however many purchases a reseller makes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.operators.membership import bounded_broadcast, listed_sellers, roster_activations
from deckhand.sources import Tables

LINE = "Magic"
PREMIUM_START = dt.date(2025, 6, 1)
BUCKET_END = dt.date(2026, 3, 31)
CUTOVER = dt.datetime(2025, 6, 1)
REPURCHASE_FROM = dt.datetime(2025, 1, 1)

# Bucket labels of a price among the day's listing quartiles; the dashes are U+2013.
QUARTILE_BUCKETS = ["below-min", "min–q1", "q1–median", "median–q3", "q3–max",
                    "above-max"]


def _line_items(t: Tables, line: str, sellers: DataFrame | None = None, dates: Column | None = None) -> DataFrame:
    """Items of ``line`` with their seller order's buyer and seller.

    ``sellers`` (with ``seller_id``) keeps only theirs, adding its columns, before the
    join of orders and items; ``dates`` is a condition on the items' ``ordered_at_et``.
    """
    orders = t.seller_orders.select(F.col("id").alias("seller_order_id"), "buyer_id", "seller_id")
    if sellers is not None:
        orders = orders.join(sellers, "seller_id")
    items = t.order_items.filter(F.col("product_line") == line)
    if dates is not None:
        items = items.filter(dates)
    items = items.select(
        F.col("id").alias("item_id"), "seller_order_id", "product_id",
        F.col("product_condition_id").alias("sku_id"), "ordered_at_et", "unit_price_usd",
        "quantity")
    return items.join(orders, "seller_order_id")


def _activations(t: Tables) -> DataFrame:
    acts = roster_activations(t.program_roster, t.sellers).filter(
        F.col("activation_date").isNotNull()).select("seller_id", "activation_date").distinct()
    return bounded_broadcast(acts)


def _near_activations(acts: DataFrame, days: int) -> Column:
    """Items from ``days`` before the first activation to ``days`` after the last."""
    first, last = acts.agg(F.min("activation_date"), F.max("activation_date")).first()
    if first is None:
        return F.lit(False)
    span = dt.timedelta(days=days)
    return (F.col("ordered_at_et") >= F.lit(first - span).cast("timestamp_ntz")) & (
        F.col("ordered_at_et") < F.lit(last + span).cast("timestamp_ntz"))


def _post_items(items: DataFrame, days: int) -> DataFrame:
    start = F.col("activation_date").cast("timestamp_ntz")
    post = items.filter(
        (F.col("ordered_at_et") >= start)
        & (F.col("ordered_at_et") < F.date_add("activation_date", days).cast("timestamp_ntz")))
    return post.select("buyer_id", "seller_id", "sku_id", "activation_date",
                       F.col("item_id").alias("post_item_id"),
                       F.col("unit_price_usd").alias("post_price"))


def _in_pre_window(days: int) -> Column:
    act = F.col("activation_date")
    return (F.col("ordered_at_et") >= F.date_sub(act, days).cast("timestamp_ntz")) & (
        F.col("ordered_at_et") < act.cast("timestamp_ntz"))


def _latest(keys: list[str], with_seller: bool) -> list[Column]:
    fields = [F.col("ordered_at_et"), F.col("item_id"), F.col("unit_price_usd")]
    if with_seller:
        fields.append(F.col("seller_id").alias("pre_seller"))
    return [F.max(F.struct(*fields)).alias("pre")]


def price_delta_same_seller(t: Tables, line: str = LINE, days: int = 90) -> DataFrame:
    """Post-activation purchases against the last pre-activation one, same buyer, seller, SKU."""
    acts = _activations(t)
    items = _line_items(t, line, acts, _near_activations(acts, days))
    post = _post_items(items, days)
    keys = ["buyer_id", "seller_id", "sku_id", "activation_date"]
    pre = (
        items.filter(_in_pre_window(days))
        .groupBy(*keys).agg(*_latest(keys, with_seller=False))
    )
    return post.join(pre, keys).select(
        "buyer_id", "seller_id", "sku_id", "activation_date", "post_item_id", "post_price",
        F.col("pre.item_id").alias("pre_item_id"),
        F.col("pre.unit_price_usd").alias("pre_price"),
        (F.col("post_price") - F.col("pre.unit_price_usd")).alias("price_delta"),
    )


def price_delta_any_seller(t: Tables, line: str = LINE, days: int = 90) -> DataFrame:
    """As the same-seller delta, but the earlier purchase may come from any seller."""
    acts = _activations(t)
    dates = _near_activations(acts, days)
    post = _post_items(_line_items(t, line, acts, dates), days)
    wanted = post.select("buyer_id", "sku_id", "activation_date").distinct()
    keys = ["buyer_id", "sku_id", "activation_date"]
    pre = (
        _line_items(t, line, dates=dates).join(wanted, ["buyer_id", "sku_id"]).filter(_in_pre_window(days))
        .groupBy(*keys).agg(*_latest(keys, with_seller=True))
    )
    return post.join(pre, keys).select(
        "buyer_id", "seller_id", "sku_id", "activation_date", "post_item_id", "post_price",
        F.col("pre.item_id").alias("pre_item_id"),
        F.col("pre.pre_seller").alias("pre_seller_id"),
        F.col("pre.unit_price_usd").alias("pre_price"),
        (F.col("post_price") - F.col("pre.unit_price_usd")).alias("price_delta"),
    )


def repurchase_pairs(t: Tables, line: str = LINE, start: dt.datetime = REPURCHASE_FROM,
                     cutover: dt.datetime = CUTOVER) -> DataFrame:
    """Per roster-seller item of ``line`` from ``cutover``: the buyer's earlier purchases.

    Earlier purchases are items of the line from any seller with the same buyer, product
    and SKU in ``[start, cutover)``, so no item matches itself.  Instead of one row per
    (later, earlier) pair, each later item gets one row: how many earlier items match, the
    latest of them, and their price range.
    The earlier side is aggregated per (buyer, product, SKU) before the join, so the
    output and every intermediate stay linear in the number of items.
    """
    items = _line_items(t, line)
    members = bounded_broadcast(listed_sellers(t.program_roster, t.sellers).select("seller_id"))
    keys = ["buyer_id", "product_id", "sku_id"]
    post = items.filter(F.col("ordered_at_et") >= F.lit(cutover)).join(
        members, "seller_id", "left_semi")
    pre = (
        items.filter((F.col("ordered_at_et") >= F.lit(start)) & (F.col("ordered_at_et") < F.lit(cutover)))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("earlier_items"),
            F.max(F.struct("ordered_at_et", "item_id", "unit_price_usd", "quantity")).alias("last"),
            F.min("unit_price_usd").alias("earlier_min_price"),
            F.max("unit_price_usd").alias("earlier_max_price"),
        )
    )
    return post.join(pre, keys).select(
        "buyer_id", "product_id", "sku_id",
        F.col("item_id").alias("post_order_item_id"),
        F.col("ordered_at_et").alias("post_ordered_at_et"),
        F.col("unit_price_usd").alias("post_unit_price_usd"),
        "earlier_items",
        F.col("last.item_id").alias("last_pre_order_item_id"),
        F.col("last.ordered_at_et").alias("last_pre_ordered_at_et"),
        F.col("last.unit_price_usd").alias("last_pre_unit_price_usd"),
        F.col("last.quantity").alias("last_pre_quantity"),
        "earlier_min_price", "earlier_max_price",
        (F.col("unit_price_usd") - F.col("last.unit_price_usd")).alias("price_delta_vs_last"),
    )


def _program_sales(t: Tables, line: str) -> DataFrame:
    members = bounded_broadcast(listed_sellers(t.program_roster, t.sellers).select("seller_id"))
    return _line_items(t, line, members).withColumn(
        "order_date", F.to_date("ordered_at_et"))


def _listings(t: Tables) -> DataFrame:
    return t.seller_inventory_daily.filter(
        (F.col("price_usd") > 0) & (F.col("quantity") >= 1)).select(
        "sku_id", F.col("date_et").alias("order_date"), "price_usd")


def price_premium(t: Tables, line: str = LINE, start: dt.date = PREMIUM_START) -> DataFrame:
    """Per roster-seller item of ``line`` from ``start``: price against the day's cheapest listing."""
    sales = _program_sales(t, line).filter(F.col("ordered_at_et") >= F.lit(start).cast("timestamp_ntz"))
    floor = (
        _listings(t).filter(F.col("order_date") >= F.lit(start))
        .groupBy("sku_id", "order_date").agg(F.min("price_usd").alias("min_listing_price"))
    )
    price, low = F.col("unit_price_usd"), F.col("min_listing_price")
    return sales.join(floor, ["sku_id", "order_date"], "left").select(
        F.col("item_id").alias("order_item_id"), "seller_id", "sku_id", "order_date",
        "unit_price_usd", "min_listing_price",
        (price - low).alias("premium"),
        (price.cast("double") / low.cast("double") - 1).alias("premium_pct"),
        F.when(price < low, "LOWER").when(price == low, "EQUAL").when(price > low, "HIGHER")
        .alias("position"),
    )


def price_quartile_buckets(t: Tables, line: str = LINE, start: dt.date = PREMIUM_START,
                           end: dt.date = BUCKET_END, exact: bool = True) -> DataFrame:
    """Place each roster-seller sale among the day's listing price quartiles of its SKU.

    Only SKU-days that have such a sale are summarised: the listings are semi-joined to
    the sales' (SKU, day) keys before the percentile aggregate, which holds each
    group's prices.  ``exact=False`` uses ``percentile_approx`` (rank error under 1%).
    """
    sales = _program_sales(t, line).filter(
        (F.col("unit_price_usd") > 0) & F.col("order_date").between(F.lit(start), F.lit(end)))
    keys = ["sku_id", "order_date"]
    price = F.col("price_usd").cast("double")
    probs = [0.25, 0.5, 0.75]
    q = (F.percentile(price, F.array(*[F.lit(p) for p in probs])) if exact
         else F.percentile_approx(price, probs, 1000).cast("array<double>"))
    quartiles = (
        _listings(t).filter(F.col("order_date").between(F.lit(start), F.lit(end)))
        .join(sales.select(*keys).distinct(), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.min(price).alias("min_price"), q.alias("_q"), F.max(price).alias("max_price"))
        .select(*keys, "min_price", F.col("_q")[0].alias("q1_price"),
                F.col("_q")[1].alias("median_price"), F.col("_q")[2].alias("q3_price"), "max_price")
    )
    p = F.col("unit_price_usd").cast("double")
    labels = QUARTILE_BUCKETS
    bucket = (
        F.when(p < F.col("min_price"), labels[0]).when(p < F.col("q1_price"), labels[1])
        .when(p < F.col("median_price"), labels[2]).when(p < F.col("q3_price"), labels[3])
        .when(p <= F.col("max_price"), labels[4]).otherwise(labels[5])
    )
    return sales.join(quartiles, keys).select(
        F.col("item_id").alias("order_item_id"), "sku_id", "order_date", "unit_price_usd",
        "min_price", "q1_price", "median_price", "q3_price", "max_price", bucket.alias("bucket"))


def approx_price_quartiles(t: Tables) -> DataFrame:
    """Approximate q1, median and q3 of in-stock listing prices per SKU and day.

    ``percentile_approx`` keeps a bounded sketch per group (accuracy 1000: rank error
    at most 0.1% of the group), merges sketches across partitions, and returns actual
    listing prices.
    """
    price = F.col("price_usd").cast("double")
    q = F.percentile_approx(price, [0.25, 0.5, 0.75], 1000)
    return (
        t.seller_inventory_daily.filter((F.col("quantity") > 0) & (F.col("price_usd") > 0))
        .groupBy("sku_id", "date_et").agg(q.alias("_q"))
        .select("sku_id", "date_et", F.col("_q")[0].alias("q1_price"),
                F.col("_q")[1].alias("median_price"), F.col("_q")[2].alias("q3_price"))
    )


def buyer_cohort_retention(t: Tables, days: int = 90) -> DataFrame:
    """Per cohort (program or other buyers): buyers, repeat rate, orders, spend and span.

    Means are rounded half-up: the repeat rate to 4 decimals, the rest to 2.
    """
    members = bounded_broadcast(listed_sellers(t.program_roster, t.sellers).select("seller_id"))
    program = (
        t.seller_orders.join(members, "seller_id", "left_semi")
        .select("buyer_id").filter(F.col("buyer_id").isNotNull()).distinct()
        .withColumn("is_program", F.lit(True))
    )
    checkouts = t.checkouts.filter(F.col("is_complete") & F.col("buyer_id").isNotNull()).select(
        "buyer_id", "id", "ordered_at_et", "subtotal_usd")
    per_buyer = checkouts.groupBy("buyer_id").agg(
        F.min("ordered_at_et").alias("first_at"),
        F.max("ordered_at_et").alias("last_at"),
        F.count("id").alias("orders"),
        F.sum("subtotal_usd").alias("spend"),
    )
    first = per_buyer.select("buyer_id", "first_at")
    repeat = (
        checkouts.join(first, "buyer_id")
        .filter((F.col("ordered_at_et") > F.col("first_at"))
                & (F.datediff(F.to_date("ordered_at_et"), F.to_date("first_at")) <= days))
        .select("buyer_id").distinct().withColumn("repeated", F.lit(1))
    )
    buyers = (
        per_buyer.join(repeat, "buyer_id", "left").join(program, "buyer_id", "left")
        .withColumn("cohort", F.when(F.col("is_program"), "program").otherwise("other"))
        .withColumn("span", F.datediff(F.to_date("last_at"), F.to_date("first_at")))
    )
    n = F.count(F.lit(1))
    return buyers.groupBy("cohort").agg(
        n.alias("buyers"),
        F.round(F.sum(F.coalesce(F.col("repeated"), F.lit(0))).cast("decimal(20,0)")
                / n.cast("decimal(20,0)"), 4).cast("double").alias("repeat_rate"),
        F.round(F.sum("orders").cast("decimal(20,0)") / n.cast("decimal(20,0)"), 2).cast("double")
        .alias("avg_orders"),
        F.round(F.sum("spend") / F.count("spend").cast("decimal(20,0)"), 2).cast("double")
        .alias("avg_spend"),
        F.round(F.sum("span").cast("decimal(20,0)") / n.cast("decimal(20,0)"), 2).cast("double")
        .alias("avg_days_between_orders"),
    )


def run_price_delta_same_seller(spark: SparkSession, root: str) -> DataFrame:
    return price_delta_same_seller(Tables(spark, root))


def run_price_delta_any_seller(spark: SparkSession, root: str) -> DataFrame:
    return price_delta_any_seller(Tables(spark, root))


def run_repurchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    return repurchase_pairs(Tables(spark, root))


def run_price_premium(spark: SparkSession, root: str) -> DataFrame:
    return price_premium(Tables(spark, root))


def run_price_quartile_buckets(spark: SparkSession, root: str) -> DataFrame:
    return price_quartile_buckets(Tables(spark, root))


def run_approx_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_price_quartiles(Tables(spark, root))


def run_buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return buyer_cohort_retention(Tables(spark, root))


_LOOSE = """CASE
  WHEN regexp_full_match(trim(r.wpn_activation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN try_strptime(trim(r.wpn_activation_date), '%Y-%m-%d')::DATE
  WHEN regexp_full_match(trim(r.wpn_activation_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    THEN try_strptime(trim(r.wpn_activation_date), '%m/%d/%Y')::DATE
END"""

_DELTA_BASE = f"""
WITH acts AS (
  SELECT DISTINCT s.id AS seller_id, {_LOOSE} AS activation_date
  FROM program_roster r JOIN sellers s ON s.key = r.seller_key
), acts2 AS (SELECT * FROM acts WHERE activation_date IS NOT NULL),
items AS (
  SELECT i.id AS item_id, i.product_condition_id AS sku_id, i.ordered_at_et, i.unit_price_usd,
    so.buyer_id, so.seller_id
  FROM order_items i JOIN seller_orders so ON so.id = i.seller_order_id
  WHERE i.product_line = 'Magic'
), post AS (
  SELECT i.*, a.activation_date FROM items i JOIN acts2 a ON a.seller_id = i.seller_id
  WHERE i.ordered_at_et >= a.activation_date AND i.ordered_at_et < a.activation_date + INTERVAL 90 DAY
)
"""

PRICE_DELTA_SAME_SELLER_SQL = _DELTA_BASE + """
, matched AS (
  SELECT p.buyer_id, p.seller_id, p.sku_id, p.activation_date, p.item_id AS post_item_id,
    p.unit_price_usd AS post_price, q.item_id AS pre_item_id, q.unit_price_usd AS pre_price,
    row_number() OVER (PARTITION BY p.item_id, p.activation_date
                       ORDER BY q.ordered_at_et DESC, q.item_id DESC) AS rn
  FROM post p JOIN items q ON q.buyer_id = p.buyer_id AND q.seller_id = p.seller_id
    AND q.sku_id = p.sku_id
    AND q.ordered_at_et >= p.activation_date - INTERVAL 90 DAY AND q.ordered_at_et < p.activation_date
)
SELECT buyer_id, seller_id, sku_id, activation_date, post_item_id, post_price, pre_item_id,
  pre_price, CAST(post_price - pre_price AS DECIMAL(19,2)) AS price_delta
FROM matched WHERE rn = 1
"""

PRICE_DELTA_ANY_SELLER_SQL = _DELTA_BASE + """
, matched AS (
  SELECT p.buyer_id, p.seller_id, p.sku_id, p.activation_date, p.item_id AS post_item_id,
    p.unit_price_usd AS post_price, q.item_id AS pre_item_id, q.seller_id AS pre_seller_id,
    q.unit_price_usd AS pre_price,
    row_number() OVER (PARTITION BY p.item_id, p.activation_date
                       ORDER BY q.ordered_at_et DESC, q.item_id DESC) AS rn
  FROM post p JOIN items q ON q.buyer_id = p.buyer_id AND q.sku_id = p.sku_id
    AND q.ordered_at_et >= p.activation_date - INTERVAL 90 DAY AND q.ordered_at_et < p.activation_date
)
SELECT buyer_id, seller_id, sku_id, activation_date, post_item_id, post_price, pre_item_id,
  pre_seller_id, pre_price, CAST(post_price - pre_price AS DECIMAL(19,2)) AS price_delta
FROM matched WHERE rn = 1
"""

_PROGRAM_SALES_SQL = """
WITH sales AS (
  SELECT i.id AS order_item_id, so.seller_id, i.product_condition_id AS sku_id,
    i.ordered_at_et::DATE AS order_date, i.ordered_at_et, i.unit_price_usd
  FROM order_items i JOIN seller_orders so ON so.id = i.seller_order_id
  WHERE i.product_line = 'Magic'
    AND so.seller_id IN (SELECT s.id FROM sellers s WHERE s.key IN (SELECT seller_key FROM program_roster))
)
"""

PRICE_PREMIUM_SQL = _PROGRAM_SALES_SQL + """
, floor AS (
  SELECT sku_id, date_et, min(price_usd) AS min_listing_price FROM seller_inventory_daily
  WHERE price_usd > 0 AND quantity >= 1 GROUP BY sku_id, date_et
)
SELECT s.order_item_id, s.seller_id, s.sku_id, s.order_date, s.unit_price_usd, f.min_listing_price,
  CAST(s.unit_price_usd - f.min_listing_price AS DECIMAL(19,2)) AS premium,
  CAST(s.unit_price_usd AS DOUBLE) / CAST(f.min_listing_price AS DOUBLE) - 1 AS premium_pct,
  CASE WHEN s.unit_price_usd < f.min_listing_price THEN 'LOWER'
       WHEN s.unit_price_usd = f.min_listing_price THEN 'EQUAL'
       WHEN s.unit_price_usd > f.min_listing_price THEN 'HIGHER' END AS position
FROM sales s LEFT JOIN floor f ON f.sku_id = s.sku_id AND f.date_et = s.order_date
WHERE s.ordered_at_et >= TIMESTAMP '2025-06-01'
"""

PRICE_QUARTILE_BUCKETS_SQL = _PROGRAM_SALES_SQL + """
, q AS (
  SELECT sku_id, date_et, min(CAST(price_usd AS DOUBLE)) AS min_price,
    quantile_cont(CAST(price_usd AS DOUBLE), 0.25) AS q1_price,
    quantile_cont(CAST(price_usd AS DOUBLE), 0.5) AS median_price,
    quantile_cont(CAST(price_usd AS DOUBLE), 0.75) AS q3_price,
    max(CAST(price_usd AS DOUBLE)) AS max_price
  FROM seller_inventory_daily WHERE price_usd > 0 AND quantity >= 1 GROUP BY sku_id, date_et
)
SELECT s.order_item_id, s.sku_id, s.order_date, s.unit_price_usd, q.min_price, q.q1_price,
  q.median_price, q.q3_price, q.max_price,
  CASE WHEN CAST(s.unit_price_usd AS DOUBLE) < q.min_price THEN 'below-min'
       WHEN CAST(s.unit_price_usd AS DOUBLE) < q.q1_price THEN 'min' || chr(8211) || 'q1'
       WHEN CAST(s.unit_price_usd AS DOUBLE) < q.median_price THEN 'q1' || chr(8211) || 'median'
       WHEN CAST(s.unit_price_usd AS DOUBLE) < q.q3_price THEN 'median' || chr(8211) || 'q3'
       WHEN CAST(s.unit_price_usd AS DOUBLE) <= q.max_price THEN 'q3' || chr(8211) || 'max'
       ELSE 'above-max' END AS bucket
FROM sales s JOIN q ON q.sku_id = s.sku_id AND q.date_et = s.order_date
WHERE s.unit_price_usd > 0 AND s.order_date BETWEEN DATE '2025-06-01' AND DATE '2026-03-31'
"""

BUYER_COHORT_RETENTION_SQL = """
WITH program AS (
  SELECT DISTINCT so.buyer_id FROM seller_orders so JOIN sellers s ON s.id = so.seller_id
  WHERE s.key IN (SELECT seller_key FROM program_roster) AND so.buyer_id IS NOT NULL
), c AS (
  SELECT buyer_id, id, ordered_at_et, subtotal_usd FROM checkouts
  WHERE is_complete AND buyer_id IS NOT NULL
), b AS (
  SELECT buyer_id, min(ordered_at_et) AS first_at, max(ordered_at_et) AS last_at,
    count(id) AS orders, sum(subtotal_usd) AS spend
  FROM c GROUP BY buyer_id
), r AS (
  SELECT DISTINCT c.buyer_id FROM c JOIN b ON b.buyer_id = c.buyer_id
  WHERE c.ordered_at_et > b.first_at AND c.ordered_at_et::DATE - b.first_at::DATE <= 90
), x AS (
  SELECT b.*, CASE WHEN p.buyer_id IS NOT NULL THEN 'program' ELSE 'other' END AS cohort,
    CASE WHEN r.buyer_id IS NOT NULL THEN 1 ELSE 0 END AS repeated,
    b.last_at::DATE - b.first_at::DATE AS span
  FROM b LEFT JOIN program p ON p.buyer_id = b.buyer_id LEFT JOIN r ON r.buyer_id = b.buyer_id
)
SELECT cohort, count(*) AS buyers,
  ((CAST(sum(repeated) AS HUGEINT) * 20000 + count(*)) // (2 * count(*))) / 10000.0 AS repeat_rate,
  ((CAST(sum(orders) AS HUGEINT) * 200 + count(*)) // (2 * count(*))) / 100.0 AS avg_orders,
  ((CAST(sum(spend) * 100 AS HUGEINT) * 2 + count(spend)) // (2 * count(spend))) / 100.0 AS avg_spend,
  ((CAST(sum(span) AS HUGEINT) * 200 + count(*)) // (2 * count(*))) / 100.0 AS avg_days_between_orders
FROM x GROUP BY cohort
"""

# The summary built the slow way: every (later, earlier) pair, then grouped per later item.
REPURCHASE_PAIRS_SQL = """
WITH items AS (
  SELECT i.id AS item_id, i.product_id, i.product_condition_id AS sku_id, i.ordered_at_et,
    i.unit_price_usd, i.quantity, so.buyer_id, so.seller_id
  FROM order_items i JOIN seller_orders so ON so.id = i.seller_order_id
  WHERE i.product_line = 'Magic'
), post AS (
  SELECT * FROM items WHERE ordered_at_et >= TIMESTAMP '2025-06-01'
    AND seller_id IN (SELECT s.id FROM sellers s WHERE s.key IN (SELECT seller_key FROM program_roster))
), pre AS (
  SELECT * FROM items WHERE ordered_at_et >= TIMESTAMP '2025-01-01' AND ordered_at_et < TIMESTAMP '2025-06-01'
), pairs AS (
  SELECT p.*, q.item_id AS q_id, q.ordered_at_et AS q_at, q.unit_price_usd AS q_price,
    q.quantity AS q_qty,
    row_number() OVER (PARTITION BY p.item_id ORDER BY q.ordered_at_et DESC, q.item_id DESC,
                       q.unit_price_usd DESC, q.quantity DESC) AS rn
  FROM post p JOIN pre q ON q.buyer_id = p.buyer_id AND q.product_id = p.product_id
    AND q.sku_id = p.sku_id
)
SELECT buyer_id, product_id, sku_id, item_id AS post_order_item_id,
  ordered_at_et AS post_ordered_at_et, unit_price_usd AS post_unit_price_usd,
  count(*) AS earlier_items,
  max(CASE WHEN rn = 1 THEN q_id END) AS last_pre_order_item_id,
  max(CASE WHEN rn = 1 THEN q_at END) AS last_pre_ordered_at_et,
  max(CASE WHEN rn = 1 THEN q_price END) AS last_pre_unit_price_usd,
  max(CASE WHEN rn = 1 THEN q_qty END) AS last_pre_quantity,
  min(q_price) AS earlier_min_price, max(q_price) AS earlier_max_price,
  CAST(unit_price_usd - max(CASE WHEN rn = 1 THEN q_price END) AS DECIMAL(19,2)) AS price_delta_vs_last
FROM pairs GROUP BY buyer_id, product_id, sku_id, item_id, ordered_at_et, unit_price_usd
"""
