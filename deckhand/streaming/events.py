"""Structured Streaming jobs over the event and inventory logs.

Jobs
----
``streaming_view_counts``      page views and distinct viewers per product and event hour.
``streaming_inventory_floor``  lowest in-stock marketplace price and seller count per SKU-day.
``current_offers``             each seller's current offer per SKU.
``streaming_funnel_sessions``  funnel and cart events sessionised per user by inactivity gap.

Counting streams use stateful aggregations in update mode.  Repeated deliveries are
removed by ``dropDuplicates`` on the event id before counting; no watermark is set
on them, so an event counts however late it arrives.  The de-duplication state keeps
every id seen, partitioned by key across executors; ``build_session`` selects the
RocksDB state store so that this state lives on executor disk, not in the JVM heap
(under spark-submit, set ``spark.sql.streaming.stateStore.providerClass`` the same
way).  Each micro-batch's updated rows go into a :class:`~deckhand.streaming.keyed.KeyedTable`,
which keeps the latest row of each key.  A restart neither loses nor double-counts events.

Sessions need a watermark to know when a session has closed; the stream drops
repeated deliveries within that watermark and appends closed sessions to a Parquet
sink (exactly-once through the checkpoint).  The same transformation runs in batch
over the whole table, which is what the job returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.functions.columns import viewer_id
from deckhand.operators.joins import null_safe_join
from deckhand.session import output_dir
from deckhand.sources import Tables, stream_table
from deckhand.streaming.keyed import KeyedTable, latest_batch

SESSION_GAP = "30 minutes"
SESSION_WATERMARK = "1 day"


def _run_dir(spark: SparkSession, name: str, root: str) -> str:
    """Checkpoint and sink folder of one job over one input folder."""
    return output_dir(spark, "streams", name, root)


# View counts ------------------------------------------------------------------------------------

def view_count_streams(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two streaming aggregates: distinct events, and distinct viewers, per product and hour."""
    hourly = views.withColumn("hour", F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz"))
    counts = hourly.dropDuplicates(["id"]).groupBy("product_id", "hour").agg(
        F.count(F.lit(1)).alias("views"))
    viewers = (
        hourly.withColumn("viewer", viewer_id()).filter(F.col("viewer").isNotNull())
        .dropDuplicates(["product_id", "hour", "viewer"])
        .groupBy("product_id", "hour").agg(F.count(F.lit(1)).alias("viewers"))
    )
    return counts, viewers


def view_count_tables(out_dir: str) -> tuple[KeyedTable, KeyedTable]:
    merge = latest_batch("product_id", "hour")
    return KeyedTable(f"{out_dir}/views", merge), KeyedTable(f"{out_dir}/viewers", merge)


def run_view_count_streams(spark: SparkSession, root: str, out_dir: str,
                           available_now: bool = True) -> list:
    streams = view_count_streams(stream_table(spark, root, "product_views"))
    return [table.start(stream, available_now=available_now)
            for table, stream in zip(view_count_tables(out_dir), streams)]


def view_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    views, viewers = (table.read(spark) for table in view_count_tables(out_dir))
    return null_safe_join(views, viewers, ["product_id", "hour"], "left").select(
        "product_id", "hour", "views", F.coalesce(F.col("viewers"), F.lit(0)).alias("viewers"))


def streaming_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the view-count streams over ``root`` until caught up; return the current counts."""
    out_dir = _run_dir(spark, "view_counts", root)
    for q in run_view_count_streams(spark, root, out_dir):
        q.awaitTermination()
    return view_counts_result(spark, out_dir)


# Inventory floor --------------------------------------------------------------------------------

def inventory_floor_streams(inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    listed = inventory.filter((F.col("quantity") > 0) & (F.col("price_usd") > 0)
                              & (F.col("channel") == "Marketplace"))
    floor = listed.groupBy("sku_id", "date_et").agg(F.min("price_usd").alias("floor_price"))
    sellers = listed.dropDuplicates(["sku_id", "date_et", "seller_id"]).groupBy(
        "sku_id", "date_et").agg(F.count(F.lit(1)).alias("sellers"))
    return floor, sellers


def streaming_inventory_floor(spark: SparkSession, root: str) -> DataFrame:
    """Run the floor-price streams over ``root`` until caught up; return floor and sellers."""
    out_dir = _run_dir(spark, "inventory_floor", root)
    merge = latest_batch("sku_id", "date_et")
    tables = [KeyedTable(f"{out_dir}/{name}", merge) for name in ("floor", "sellers")]
    streams = inventory_floor_streams(stream_table(spark, root, "seller_inventory_daily"))
    for q in [table.start(stream) for table, stream in zip(tables, streams)]:
        q.awaitTermination()
    floor, sellers = (table.read(spark) for table in tables)
    return floor.join(sellers, ["sku_id", "date_et"]).select("sku_id", "date_et", "floor_price", "sellers")


# Current offers -----------------------------------------------------------------------------------

def latest_offers(rows: DataFrame) -> DataFrame:
    """The distinct offers of each seller's latest day with a SKU.

    A day without an offer leaves one row, with ``offer`` NULL, so that an earlier day that
    arrives later does not bring a sold-out offer back.
    """
    last = F.max("date_et").over(Window.partitionBy("sku_id", "seller_id"))
    # Repeated rows can come in different batches.
    return rows.withColumn("last", last).filter("date_et = last").groupBy(
        "sku_id", "seller_id", "date_et", "offer").agg(F.max("batch_id").alias("batch_id"))


def offer_rows(inventory: DataFrame) -> DataFrame:
    """``sku_id, seller_id, date_et, offer``: the whole inventory row if it is an offer, else NULL."""
    is_offer = (F.col("quantity") > 0) & (F.col("price_usd") > 0) & (F.col("channel") == "Marketplace") & F.col(
        "is_seller_live")
    return inventory.select("sku_id", "seller_id", "date_et", F.when(is_offer, F.struct("*")).alias("offer"))


def current_offers(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Follow the inventory under ``root`` until caught up; return each seller's current offer per SKU.

    Only a seller's latest day counts, in whatever order rows arrive.  Sold-out offers have no row.
    """
    table = KeyedTable(out_dir, latest_offers)
    table.start(offer_rows(stream_table(spark, root, "seller_inventory_daily")), mode="append").awaitTermination()
    return table.read(spark).filter("offer IS NOT NULL").groupBy("sku_id", "seller_id", "date_et").agg(
        F.min("offer.price_usd").alias("price_usd"), F.sum("offer.quantity").alias("quantity"))


def run_current_offers(spark: SparkSession, root: str) -> DataFrame:
    return current_offers(spark, root, _run_dir(spark, "current_offers", root))


# Funnel sessions -------------------------------------------------------------------------------

def funnel_event_log(funnel_events: DataFrame, cart_adds: DataFrame) -> DataFrame:
    """Funnel and cart events of known users in one log keyed by arrival time.

    A NULL or blank user id marks an anonymous event; those are dropped rather than
    sessionised together as if they came from one user.
    """
    funnel = funnel_events.select("id", "user_id", F.col("event_name").alias("kind"), "received_at")
    carts = cart_adds.select("id", "user_id", F.lit("cart_add").alias("kind"), "received_at")
    return funnel.unionByName(carts).filter(F.trim(F.col("user_id")) != "")


def _session_measures() -> list[Column]:
    kind = F.col("kind")
    return [
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(kind == "marketplace_filter_selected", 1).otherwise(0)).alias("filter_events"),
        F.sum(F.when(kind == "cart_add", 1).otherwise(0)).alias("cart_events"),
        F.sum(F.when(kind == "order_submitted", 1).otherwise(0)).alias("order_events"),
    ]


def _session_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "user_id", F.col("session.start").cast("timestamp_ntz").alias("session_start"),
        F.col("session.end").cast("timestamp_ntz").alias("session_end"), "events", "filter_events", "cart_events",
        "order_events", F.when(F.col("order_events") > 0, 1).otherwise(0).alias("converted"))


def funnel_sessions(log: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Per user session (events no more than ``gap`` apart): counts and a converted flag."""
    dedup = log.dropDuplicates(["id"])
    return _session_columns(dedup.groupBy("user_id", F.session_window("received_at", gap)
                                          .alias("session")).agg(*_session_measures()))


def funnel_session_stream(log: DataFrame, gap: str = SESSION_GAP,
                          watermark: str = SESSION_WATERMARK) -> DataFrame:
    """The streaming form: closed sessions once the watermark passes their end.

    Watermarks need a zoned timestamp, so the wall-clock arrival time is read in the
    session time zone for the stream and the session bounds are turned back after.
    """
    dedup = log.withColumn("received_at", F.col("received_at").cast("timestamp")) \
        .withWatermark("received_at", watermark).dropDuplicatesWithinWatermark(["id"])
    return _session_columns(dedup.groupBy("user_id", F.session_window("received_at", gap)
                                          .alias("session")).agg(*_session_measures()))


def start_funnel_session_stream(spark: SparkSession, root: str, out_dir: str,
                                available_now: bool = True):
    """Append closed sessions from the two logs under ``root`` to ``<out_dir>/sessions``."""
    log = funnel_event_log(stream_table(spark, root, "funnel_events"),
                           stream_table(spark, root, "cart_adds"))
    writer = (funnel_session_stream(log).writeStream.outputMode("append").format("parquet")
              .option("path", f"{out_dir}/sessions")
              .option("checkpointLocation", f"{out_dir}/_checkpoints/sessions"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def streaming_funnel_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions over the whole logs, computed with the same transformation in batch."""
    t = Tables(spark, root)
    return funnel_sessions(funnel_event_log(t.funnel_events, t.cart_adds))


# Approximate distinct viewers -------------------------------------------------------------

def approx_distinct_viewers(t: Tables, precision: int = 14) -> DataFrame:
    """Estimated distinct viewers per product and Monday week.

    Sketches merge across tasks and have a fixed greatest size, so memory does not grow with the
    number of viewers.  They start small, since most products have few viewers in a week.
    ``precision`` is the binary logarithm of that size; 14 gives a standard error under 1 %.
    """
    views = t.product_views.withColumn("viewer", viewer_id())
    return views.groupBy("product_id", F.trunc(F.to_date("timestamp"), "week").alias("week_start_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("viewer", F.lit(precision))).alias("approx_viewers"))


def run_approx_distinct_viewers(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_viewers(Tables(spark, root))


STREAMING_VIEW_COUNTS_SQL = """
SELECT product_id, date_trunc('hour', timestamp) AS hour, count(DISTINCT id) AS views,
  count(DISTINCT coalesce(nullif(user_id, ''), anonymous_id)) AS viewers
FROM product_views GROUP BY 1, 2
"""

STREAMING_INVENTORY_FLOOR_SQL = """
SELECT sku_id, date_et, min(price_usd) AS floor_price, count(DISTINCT seller_id) AS sellers
FROM seller_inventory_daily
WHERE quantity > 0 AND price_usd > 0 AND channel = 'Marketplace'
GROUP BY 1, 2
"""

CURRENT_OFFERS_SQL = """
WITH latest AS (
  SELECT DISTINCT * FROM seller_inventory_daily
  QUALIFY date_et = max(date_et) OVER (PARTITION BY sku_id, seller_id)
)
SELECT sku_id, seller_id, date_et, min(price_usd) AS price_usd, sum(quantity)::BIGINT AS quantity FROM latest
WHERE quantity > 0 AND price_usd > 0 AND channel = 'Marketplace' AND is_seller_live GROUP BY ALL
"""
