"""Buyer affinity: which product lines each buyer favours, and item classification.

Jobs
----
``product_type_counts``      item rows per product type (optionally per line), largest first.
``classified_transactions``  completed items labelled Singles, Sealed, Supplies or Other.
``buyer_affinity_by_gmv``    each buyer's top three lines by GMV, the rest and their shares.
``buyer_affinity_by_orders`` the same pivot ranked by order count, over a date range and
                             a type-group filter.

Plan shape: items join their checkout on ``order_id`` (a shuffle join; Catalyst may
broadcast when the filtered checkouts are small enough, which AQE decides at run
time from real sizes).  Per (buyer, line) measures are aggregated with map-side
partial aggregation, so a hot buyer or hot line is pre-combined before the
shuffle.  The ranking window and the pivot reuse one partitioning by buyer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.functions.columns import product_type_group
from deckhand.operators.topk import top_k_share_pivot
from deckhand.sources import Tables

SLOTS = ("dominant", "secondary", "third")


def product_type_counts(t: Tables, by_line: bool = False) -> DataFrame:
    """Number of order item rows per product type (and line), largest first."""
    keys = ["product_type", "product_line"] if by_line else ["product_type"]
    return (
        t.order_items.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("item_count"))
        .orderBy(F.col("item_count").desc())
    )


def _complete_items(t: Tables) -> DataFrame:
    checkouts = (
        t.checkouts.filter(F.col("is_complete"))
        .select(F.col("id").alias("order_id"), "buyer_id")
    )
    return t.order_items.join(checkouts, "order_id")


def classified_transactions(t: Tables) -> DataFrame:
    """One row per item of a completed checkout, with its product type group."""
    return _complete_items(t).select(
        "buyer_id",
        "order_id",
        F.col("id").alias("order_item_id"),
        "product_line",
        "product_type",
        product_type_group("product_type").alias("product_type_group"),
        F.col("ordered_at_et").alias("order_date"),
        F.col("total_usd").alias("gmv"),
    )


def _affinity(items: DataFrame, by_orders: bool) -> DataFrame:
    per_line = items.groupBy("buyer_id", "product_line").agg(
        F.sum("total_usd").alias("gmv"),
        F.countDistinct("order_id").alias("orders"),
    )
    gmv, orders = F.col("gmv").desc_nulls_last(), F.col("orders").desc_nulls_last()
    first = [orders, gmv] if by_orders else [gmv, orders]
    return top_k_share_pivot(
        per_line,
        group="buyer_id",
        member="product_line",
        measures=["gmv", "orders"],
        order_by=first + [F.col("product_line").asc_nulls_last()],
        slot_names=SLOTS,
    )


def buyer_affinity_by_gmv(t: Tables) -> DataFrame:
    """Per buyer: top three product lines by GMV (then orders, then line), and the rest."""
    return _affinity(_complete_items(t), by_orders=False)


def buyer_affinity_by_orders(
    t: Tables,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2026, 1, 1),
    types: Sequence[str] | str = "All",
) -> DataFrame:
    """Per buyer: top three lines by distinct checkouts in ``[start, end)`` and type groups.

    ``types`` is a list of type groups (Singles, Sealed, Supplies, Other) or ``'All'``.
    """
    items = _complete_items(t).filter(
        (F.col("ordered_at_et") >= F.lit(start)) & (F.col("ordered_at_et") < F.lit(end))
    )
    if types != "All":
        groups = [types] if isinstance(types, str) else list(types)
        items = items.filter(product_type_group("product_type").isin(groups))
    return _affinity(items, by_orders=True)


# Runners over a folder of tables, with default parameters.

def run_product_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return product_type_counts(Tables(spark, root), by_line=True)


def run_classified_transactions(spark: SparkSession, root: str) -> DataFrame:
    return classified_transactions(Tables(spark, root))


def run_buyer_affinity_by_gmv(spark: SparkSession, root: str) -> DataFrame:
    return buyer_affinity_by_gmv(Tables(spark, root))


def run_buyer_affinity_by_orders(spark: SparkSession, root: str) -> DataFrame:
    return buyer_affinity_by_orders(Tables(spark, root))


# Independent statements of the same results in DuckDB SQL, used as test oracles.
# Shares use integer cents so that half-up rounding is exact.

PRODUCT_TYPE_COUNTS_SQL = """
SELECT product_type, product_line, count(*) AS item_count
FROM order_items GROUP BY product_type, product_line
"""

CLASSIFIED_TRANSACTIONS_SQL = """
SELECT c.buyer_id, i.order_id, i.id AS order_item_id, i.product_line, i.product_type,
  CASE WHEN lower(i.product_type) LIKE '%singles%' THEN 'Singles'
       WHEN lower(i.product_type) LIKE '%sealed%' THEN 'Sealed'
       WHEN lower(i.product_type) LIKE '%supplies%' THEN 'Supplies'
       WHEN i.product_type IN ('Cards', 'Card') THEN 'Singles'
       ELSE 'Other' END AS product_type_group,
  i.ordered_at_et AS order_date, i.total_usd AS gmv
FROM order_items i JOIN checkouts c ON c.id = i.order_id
WHERE c.is_complete
"""

_AFFINITY_SQL = """
WITH items AS (
  SELECT c.buyer_id, i.order_id, i.product_line, i.total_usd, i.product_type, i.ordered_at_et
  FROM order_items i JOIN checkouts c ON c.id = i.order_id WHERE c.is_complete
), filtered AS (SELECT * FROM items WHERE {where}),
lines AS (
  SELECT buyer_id, product_line, sum(total_usd) AS gmv, count(DISTINCT order_id) AS orders
  FROM filtered GROUP BY buyer_id, product_line
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY buyer_id ORDER BY {order}, product_line ASC NULLS LAST) AS rk
  FROM lines
), folded AS (
  SELECT buyer_id,
    CAST(sum(gmv) AS DECIMAL(28,2)) AS total_gmv, CAST(sum(orders) AS BIGINT) AS total_orders,
    max(CASE WHEN rk=1 THEN product_line END) AS l1, max(CASE WHEN rk=1 THEN gmv END) AS g1,
    max(CASE WHEN rk=1 THEN orders END) AS o1,
    max(CASE WHEN rk=2 THEN product_line END) AS l2, max(CASE WHEN rk=2 THEN gmv END) AS g2,
    max(CASE WHEN rk=2 THEN orders END) AS o2,
    max(CASE WHEN rk=3 THEN product_line END) AS l3, max(CASE WHEN rk=3 THEN gmv END) AS g3,
    max(CASE WHEN rk=3 THEN orders END) AS o3,
    CAST(coalesce(sum(CASE WHEN rk>3 THEN gmv END), 0) AS DECIMAL(28,2)) AS g4,
    CAST(coalesce(sum(CASE WHEN rk>3 THEN orders END), 0) AS BIGINT) AS o4,
    count(product_line) AS distinct_product_lines
  FROM ranked GROUP BY buyer_id
)
SELECT buyer_id, total_gmv, total_orders,
  l1 AS dominant_product_line, g1 AS dominant_gmv, o1 AS dominant_orders,
  CASE WHEN total_gmv <> 0 THEN ((CAST(g1*100 AS HUGEINT)*20000 + CAST(total_gmv*100 AS HUGEINT)) // (2*CAST(total_gmv*100 AS HUGEINT))) / 10000.0 END AS dominant_gmv_pct,
  CASE WHEN total_orders <> 0 THEN ((CAST(o1 AS HUGEINT)*20000 + total_orders) // (2*total_orders)) / 10000.0 END AS dominant_orders_pct,
  l2 AS secondary_product_line, g2 AS secondary_gmv, o2 AS secondary_orders,
  CASE WHEN total_gmv <> 0 THEN ((CAST(g2*100 AS HUGEINT)*20000 + CAST(total_gmv*100 AS HUGEINT)) // (2*CAST(total_gmv*100 AS HUGEINT))) / 10000.0 END AS secondary_gmv_pct,
  CASE WHEN total_orders <> 0 THEN ((CAST(o2 AS HUGEINT)*20000 + total_orders) // (2*total_orders)) / 10000.0 END AS secondary_orders_pct,
  l3 AS third_product_line, g3 AS third_gmv, o3 AS third_orders,
  CASE WHEN total_gmv <> 0 THEN ((CAST(g3*100 AS HUGEINT)*20000 + CAST(total_gmv*100 AS HUGEINT)) // (2*CAST(total_gmv*100 AS HUGEINT))) / 10000.0 END AS third_gmv_pct,
  CASE WHEN total_orders <> 0 THEN ((CAST(o3 AS HUGEINT)*20000 + total_orders) // (2*total_orders)) / 10000.0 END AS third_orders_pct,
  g4 AS rest_gmv, o4 AS rest_orders,
  CASE WHEN total_gmv <> 0 THEN ((CAST(g4*100 AS HUGEINT)*20000 + CAST(total_gmv*100 AS HUGEINT)) // (2*CAST(total_gmv*100 AS HUGEINT))) / 10000.0 END AS rest_gmv_pct,
  CASE WHEN total_orders <> 0 THEN ((CAST(o4 AS HUGEINT)*20000 + total_orders) // (2*total_orders)) / 10000.0 END AS rest_orders_pct,
  distinct_product_lines
FROM folded
"""

BUYER_AFFINITY_BY_GMV_SQL = _AFFINITY_SQL.format(
    where="TRUE", order="gmv DESC NULLS LAST, orders DESC NULLS LAST")

BUYER_AFFINITY_BY_ORDERS_SQL = _AFFINITY_SQL.format(
    where="ordered_at_et >= TIMESTAMP '2025-01-01' AND ordered_at_et < TIMESTAMP '2026-01-01'",
    order="orders DESC NULLS LAST, gmv DESC NULLS LAST")
