"""Loaders that land source tables as partitioned, validated, rerunnable Parquet tables.

Jobs
----
``order_facts_load``          checkouts, seller orders and items: keys and links validated, bad
                              rows quarantined with a reason, good rows partitioned by order day.
``clickstream_load``          the three event logs, one row per event id, partitioned by event day.
``inventory_snapshot_merge``  daily inventory merged to one row per SKU, day, seller and price.

Every write uses dynamic partition overwrite: a rerun (after a stop, or of the same
input) replaces exactly the partitions it produces, so tables never gain duplicate
rows and never lose partitions the run did not touch.  Each job returns its report
computed from the tables it wrote, so the report describes what landed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.session import output_dir
from deckhand.sources.tables import Tables


def _write_by_day(df: DataFrame, path: str, day_col: str, whole: bool = False) -> None:
    """Write ``df`` partitioned by ``day_col``, replacing only the days it holds.

    The rebalance hint shuffles rows by day and lets adaptive execution size the
    write tasks: small days are packed together and a very large day is split over
    several tasks, so a day is a few files instead of one file per upstream task.
    """
    (df.hint("rebalance", day_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy(day_col).parquet(path))


# Order facts ------------------------------------------------------------------------------

def _reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for cond, label in checks:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def _id_copies(df: DataFrame) -> DataFrame:
    return df.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_copies"))


def validate_order_facts(t: Tables) -> dict[str, DataFrame]:
    """Each fact table with a ``reject_reason`` column, NULL for good rows.

    Reasons, first that applies: ``null_id``; ``repeated_id`` (every copy);
    ``unknown_checkout`` (seller order whose order id is no checkout id);
    ``unknown_seller_order`` (item whose seller order id is no seller order id);
    ``order_mismatch`` (item whose order id differs from its seller order's).
    Links are checked against the tables as read, before any row is dropped.
    """
    checkouts, seller_orders, items = t.checkouts, t.seller_orders, t.order_items
    null_id, repeated = F.col("id").isNull(), F.col("_copies") > 1

    c = checkouts.join(_id_copies(checkouts), "id", "left")
    c = c.withColumn("reject_reason", _reason((null_id, "null_id"), (repeated, "repeated_id"))) \
        .drop("_copies")

    checkout_ids = checkouts.select(F.col("id").alias("order_id")).filter(
        F.col("order_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    so = seller_orders.join(_id_copies(seller_orders), "id", "left") \
        .join(checkout_ids, "order_id", "left")
    so = so.withColumn("reject_reason", _reason(
        (null_id, "null_id"), (repeated, "repeated_id"),
        (F.col("_known").isNull(), "unknown_checkout"))).drop("_copies", "_known")

    links = seller_orders.select(F.col("id").alias("seller_order_id"),
                                 F.col("order_id").alias("_so_order_id")).filter(
        F.col("seller_order_id").isNotNull())
    orders_of = links.groupBy("seller_order_id").agg(F.collect_set("_so_order_id").alias("_orders"))
    it = items.join(_id_copies(items), "id", "left").join(orders_of, "seller_order_id", "left")
    it = it.withColumn("reject_reason", _reason(
        (null_id, "null_id"), (repeated, "repeated_id"),
        (F.col("_orders").isNull(), "unknown_seller_order"),
        (~F.coalesce(F.array_contains("_orders", F.col("order_id")), F.lit(False)), "order_mismatch"))) \
        .drop("_copies", "_orders")
    return {"checkouts": c, "seller_orders": so, "order_items": it}


def load_order_facts(t: Tables, out_dir: str) -> DataFrame:
    """Write good rows to ``<out_dir>/<table>`` and bad rows to ``<out_dir>/<table>_quarantine``.

    Both are partitioned by ``order_day`` and replaced whole, so that a row that was
    corrected since the last load is in one of them only.  The report has one row per table.
    """
    spark = t.spark
    reports = []
    for name, df in validate_order_facts(t).items():
        source_cols = [c for c in df.columns if c != "reject_reason"]
        # Both writes read the validated rows; keeping them on executor disk once means
        # the scan and the key-check shuffles run once, not once per output table.
        # Lost blocks are recomputed from the lineage, so an executor loss is survivable.
        dated = df.withColumn("order_day", F.to_date("ordered_at_et")).persist(StorageLevel.DISK_ONLY)
        good, bad = f"{out_dir}/{name}", f"{out_dir}/{name}_quarantine"
        good_rows = dated.filter(F.col("reject_reason").isNull()).select(*source_cols, "order_day")
        bad_rows = dated.filter(F.col("reject_reason").isNotNull())
        _write_by_day(good_rows, good, "order_day", whole=True)
        _write_by_day(bad_rows, bad, "order_day", whole=True)
        dated.unpersist()
        landed = (
            spark.read.schema(good_rows.schema).parquet(good).select(F.lit(0).alias("_bad"))
            .unionByName(spark.read.schema(bad_rows.schema).parquet(bad).select(F.lit(1).alias("_bad")))
        )
        reports.append(landed.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.sum(1 - F.col("_bad")).cast("bigint").alias("rows_written"),
            F.sum("_bad").cast("bigint").alias("rows_quarantined"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_written", "rows_quarantined"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def run_order_facts_load(spark: SparkSession, root: str) -> DataFrame:
    return load_order_facts(Tables(spark, root), output_dir(spark, "tables", "order_facts", root))


# Clickstream -----------------------------------------------------------------------------------

# Event logs and the time column that decides each event's day.
EVENT_LOGS = {"product_views": "timestamp", "cart_adds": "timestamp", "funnel_events": "received_at"}


def load_clickstream(t: Tables, out_dir: str) -> DataFrame:
    """Write each log with one row per event id to ``<out_dir>/<log>``, partitioned by day.

    Repeated deliveries of an event are copies of one row, so keeping any one of them
    per id loses nothing.  The report counts rows read and written per log and day.
    """
    spark = t.spark
    reports = []
    for log, ts in EVENT_LOGS.items():
        raw = getattr(t, log).withColumn("event_day", F.to_date(ts))
        path = f"{out_dir}/{log}"
        _write_by_day(raw.filter(F.col("id").isNotNull()).dropDuplicates(["id"]), path, "event_day")
        read = raw.groupBy("event_day").agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.parquet(path).groupBy("event_day").agg(
            F.count(F.lit(1)).alias("rows_written"))
        reports.append(read.join(written, "event_day", "full").select(
            F.lit(log).alias("log"), "event_day",
            F.coalesce(F.col("rows_read"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.col("rows_written"), F.lit(0)).alias("rows_written"),
        ).withColumn("duplicates_dropped", F.col("rows_read") - F.col("rows_written")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def run_clickstream_load(spark: SparkSession, root: str) -> DataFrame:
    return load_clickstream(Tables(spark, root), output_dir(spark, "tables", "clickstream", root))


# Inventory ---------------------------------------------------------------------------------------

INVENTORY_KEY = ["date_et", "sku_id", "seller_id", "price_usd"]


def merge_inventory_snapshots(snapshots: DataFrame, table_dir: str) -> DataFrame:
    """Upsert snapshot days into ``table_dir``: one row per (day, sku, seller, price).

    A NULL price is its own value.  Quantities are the largest among the merged rows
    and ``rows`` counts them.  Each day present in ``snapshots`` replaces that day's
    partition, so merging a day twice leaves the same table.
    """
    merged = snapshots.groupBy(*INVENTORY_KEY).agg(
        F.max("quantity").alias("quantity"),
        F.max("reserve_quantity").alias("reserve_quantity"),
        F.count(F.lit(1)).alias("rows"),
    )
    _write_by_day(merged, table_dir, "date_et")
    return snapshots.sparkSession.read.parquet(table_dir).select(
        *INVENTORY_KEY, "quantity", "reserve_quantity", "rows")


def run_inventory_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    return merge_inventory_snapshots(Tables(spark, root).seller_inventory_daily,
                                     output_dir(spark, "tables", "inventory_daily", root))


ORDER_FACTS_LOAD_SQL = """
WITH c AS (
  SELECT id, count(*) OVER (PARTITION BY id) AS n FROM checkouts
), so AS (
  SELECT s.id, count(*) OVER (PARTITION BY s.id) AS n,
    s.order_id IN (SELECT id FROM checkouts WHERE id IS NOT NULL) AS known
  FROM seller_orders s
), it AS (
  SELECT i.id, count(*) OVER (PARTITION BY i.id) AS n,
    i.seller_order_id IN (SELECT id FROM seller_orders WHERE id IS NOT NULL) AS so_known,
    EXISTS (SELECT 1 FROM seller_orders s WHERE s.id = i.seller_order_id AND s.order_id = i.order_id) AS pair_ok
  FROM order_items i
)
SELECT 'checkouts' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE id IS NOT NULL AND n = 1) AS rows_written,
  count(*) FILTER (WHERE id IS NULL OR n > 1) AS rows_quarantined FROM c
UNION ALL
SELECT 'seller_orders', count(*),
  count(*) FILTER (WHERE id IS NOT NULL AND n = 1 AND coalesce(known, FALSE)),
  count(*) FILTER (WHERE NOT (id IS NOT NULL AND n = 1 AND coalesce(known, FALSE))) FROM so
UNION ALL
SELECT 'order_items', count(*),
  count(*) FILTER (WHERE id IS NOT NULL AND n = 1 AND coalesce(so_known, FALSE) AND pair_ok),
  count(*) FILTER (WHERE NOT (id IS NOT NULL AND n = 1 AND coalesce(so_known, FALSE) AND pair_ok)) FROM it
"""

CLICKSTREAM_LOAD_SQL = """
SELECT 'product_views' AS log, timestamp::DATE AS event_day, count(*) AS rows_read,
  count(DISTINCT id) AS rows_written, count(*) - count(DISTINCT id) AS duplicates_dropped
FROM product_views GROUP BY 2
UNION ALL
SELECT 'cart_adds', timestamp::DATE, count(*), count(DISTINCT id), count(*) - count(DISTINCT id)
FROM cart_adds GROUP BY 2
UNION ALL
SELECT 'funnel_events', received_at::DATE, count(*), count(DISTINCT id), count(*) - count(DISTINCT id)
FROM funnel_events GROUP BY 2
"""

INVENTORY_SNAPSHOT_MERGE_SQL = """
SELECT date_et, sku_id, seller_id, price_usd, max(quantity) AS quantity,
  max(reserve_quantity) AS reserve_quantity, count(*) AS rows
FROM seller_inventory_daily GROUP BY date_et, sku_id, seller_id, price_usd
"""
