"""Behaviour that an SQL statement cannot show: reruns, restarts, approximations, plans.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from deckhand.functions.columns import viewer_id
from deckhand.plans.competition import demand_competition_panel
from deckhand.plans.pricing import approx_price_quartiles
from deckhand.sources import SCHEMAS, Tables
from deckhand.sources.loads import load_order_facts, validate_order_facts
from deckhand.streaming.events import (
    approx_distinct_viewers, funnel_event_log, funnel_session_stream, funnel_sessions,
    run_view_count_streams, view_counts_result,
)

TS = dt.datetime(2025, 3, 1, 10, 0)


def _frame(spark, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _order_tables(spark):
    checkouts = _frame(spark, "checkouts", [
        {"id": 1, "buyer_id": 7, "ordered_at_et": TS}, {"id": 2, "buyer_id": 7, "ordered_at_et": TS},
        {"id": 2, "buyer_id": 8, "ordered_at_et": TS}, {"id": None, "ordered_at_et": TS},
    ])
    seller_orders = _frame(spark, "seller_orders", [
        {"id": 10, "order_id": 1, "seller_id": 5, "ordered_at_et": TS, "order_number": "a"},
        {"id": 11, "order_id": 99, "seller_id": 5, "ordered_at_et": TS, "order_number": "b"},
        {"id": 12, "order_id": 2, "seller_id": 5, "ordered_at_et": TS, "order_number": "c"},
    ])
    items = _frame(spark, "order_items", [
        {"id": 100, "order_id": 1, "seller_order_id": 10, "ordered_at_et": TS, "quantity": 1},
        {"id": 101, "order_id": 2, "seller_order_id": 10, "ordered_at_et": TS, "quantity": 1},
        {"id": 102, "order_id": 1, "seller_order_id": 77, "ordered_at_et": TS, "quantity": 1},
        {"id": 103, "order_id": 2, "seller_order_id": 12, "ordered_at_et": TS, "quantity": 1},
        {"id": 103, "order_id": 2, "seller_order_id": 12, "ordered_at_et": TS, "quantity": 1},
    ])
    return Tables.of(spark, checkouts=checkouts, seller_orders=seller_orders, order_items=items)


def test_order_fact_reasons(spark):
    checked = validate_order_facts(_order_tables(spark))
    def order(x):
        return (x[0] is None, x[0] or 0, str(x[1]))

    reasons = {name: sorted(((r["id"], r["reject_reason"]) for r in df.select("id", "reject_reason")
                             .collect()), key=order) for name, df in checked.items()}
    assert reasons["checkouts"] == [(1, None), (2, "repeated_id"), (2, "repeated_id"),
                                    (None, "null_id")]
    assert reasons["seller_orders"] == [(10, None), (11, "unknown_checkout"), (12, None)]
    assert reasons["order_items"] == [(100, None), (101, "order_mismatch"),
                                      (102, "unknown_seller_order"), (103, "repeated_id"),
                                      (103, "repeated_id")]


def test_order_fact_load_rerun_gives_same_tables(spark, tmp_path):
    t = _order_tables(spark)
    out = str(tmp_path / "facts")
    first = sorted(tuple(r) for r in load_order_facts(t, out).collect())
    tables = {n: sorted(tuple(r) for r in spark.read.parquet(f"{out}/{n}").collect())
              for n in ("checkouts", "order_items_quarantine")}
    second = sorted(tuple(r) for r in load_order_facts(t, out).collect())
    assert first == second == [("checkouts", 4, 1, 3), ("order_items", 5, 1, 4), ("seller_orders", 3, 2, 1)]
    for n, rows in tables.items():
        assert sorted(tuple(r) for r in spark.read.parquet(f"{out}/{n}").collect()) == rows


def _write_views(path, rows):
    cols = {"id": pa.string(), "user_id": pa.string(), "anonymous_id": pa.string(),
            "product_id": pa.int64(), "timestamp": pa.timestamp("us"),
            "received_at": pa.timestamp("us")}
    data = {c: [r.get(c) for r in rows] for c in cols}
    pq.write_table(pa.table(data, schema=pa.schema(list(cols.items()))), path)


def test_view_count_stream_restart_neither_loses_nor_double_counts(spark, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    os.makedirs(src)
    h = dt.datetime(2025, 4, 1, 9, 15)
    first = [{"id": f"e{i}", "user_id": f"u{i % 3}", "product_id": 1, "timestamp": h,
              "received_at": h} for i in range(6)]
    _write_views(src / "product_views-1.parquet", first)
    for q in run_view_count_streams(spark, str(src), out):
        q.awaitTermination()
    # A second file: repeated deliveries of the first, a late event for the same hour,
    # a NULL product and an anonymous viewer with a blank user id.
    late = first[:3] + [
        {"id": "late", "user_id": "u9", "product_id": 1, "timestamp": h, "received_at": h + dt.timedelta(days=3)},
        {"id": "np", "user_id": "", "anonymous_id": "a1", "product_id": None, "timestamp": h, "received_at": h},
    ]
    _write_views(src / "product_views-2.parquet", late)
    for q in run_view_count_streams(spark, str(src), out):
        q.awaitTermination()
    got = sorted((r["product_id"] or -1, r["views"], r["viewers"])
                 for r in view_counts_result(spark, out).collect())
    assert got == [(-1, 1, 1), (1, 7, 4)]


def test_sessions_leave_out_anonymous_events(spark):
    base = dt.datetime(2025, 5, 1, 8, 0)
    funnel = _frame(spark, "funnel_events", [
        {"id": "a", "event_name": "order_submitted", "user_id": "", "received_at": base},
        {"id": "b", "event_name": "order_submitted", "user_id": "  ", "received_at": base},
        {"id": "c", "event_name": "order_submitted", "user_id": None, "received_at": base},
        {"id": "d", "event_name": "order_submitted", "user_id": "u", "received_at": base},
    ])
    carts = _frame(spark, "cart_adds", [
        {"id": "e", "cart_source": "marketplace_search", "user_id": "",
         "received_at": base, "timestamp": base},
    ])
    rows = funnel_sessions(funnel_event_log(funnel, carts)).collect()
    assert [(r["user_id"], r["events"]) for r in rows] == [("u", 1)]


def test_session_stream_matches_batch_for_closed_sessions(spark, tmp_path):
    base = dt.datetime(2025, 5, 1, 8, 0)
    funnel = _frame(spark, "funnel_events", [
        {"id": "f1", "event_name": "marketplace_filter_selected", "user_id": "u", "received_at": base},
        {"id": "o1", "event_name": "order_submitted", "user_id": "u", "received_at": base + dt.timedelta(minutes=20)},
        {"id": "o1", "event_name": "order_submitted", "user_id": "u", "received_at": base + dt.timedelta(minutes=20)},
        {"id": "f2", "event_name": "marketplace_filter_selected", "user_id": "u", "received_at": base + dt.timedelta(hours=3)},
        {"id": "late", "event_name": "order_submitted", "user_id": "v", "received_at": base + dt.timedelta(days=5)},
    ])
    carts = _frame(spark, "cart_adds", [
        {"id": "c1", "cart_source": "marketplace_search", "user_id": "u",
         "received_at": base + dt.timedelta(minutes=5), "timestamp": base},
    ])
    batch = funnel_sessions(funnel_event_log(funnel, carts))
    rows = sorted((r["user_id"], r["session_start"], r["events"], r["converted"]) for r in batch.collect())
    assert rows[0] == ("u", base, 3, 1)
    assert rows[1][0] == "u" and rows[1][2] == 1 and rows[1][3] == 0
    src = tmp_path / "ev"
    funnel.write.parquet(str(src / "funnel"))
    carts.write.parquet(str(src / "carts"))
    stream = funnel_session_stream(funnel_event_log(
        spark.readStream.schema(funnel.schema).parquet(str(src / "funnel")),
        spark.readStream.schema(carts.schema).parquet(str(src / "carts"))))
    q = (stream.writeStream.outputMode("append").format("memory").queryName("sessions_check")
         .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    closed = spark.table("sessions_check").collect()
    whole = {(r["user_id"], r["session_start"], r["events"]) for r in batch.collect()}
    assert {(r["user_id"], r["session_start"], r["events"]) for r in closed} <= whole
    assert len(closed) == 2


def test_approx_distinct_viewers_within_bounds(spark, root):
    t = Tables(spark, root)
    exact = t.product_views.withColumn("viewer", viewer_id()).groupBy(
        "product_id", F.trunc(F.to_date("timestamp"), "week").alias("week_start_date")).agg(
        F.countDistinct("viewer").alias("exact"))
    approx = approx_distinct_viewers(t).alias("a")
    joined = approx.join(exact.alias("e"), F.col("a.product_id").eqNullSafe(F.col("e.product_id"))
                         & (F.col("a.week_start_date") == F.col("e.week_start_date")))
    bad = joined.filter(
        ((F.col("exact") >= 100) & (F.abs(F.col("approx_viewers") - F.col("exact")) > 0.05 * F.col("exact")))
        | ((F.col("exact") < 100) & (F.abs(F.col("approx_viewers") - F.col("exact")) > 5)))
    assert joined.count() == approx_distinct_viewers(t).count() > 0
    assert bad.count() == 0


def test_approx_quartiles_are_listing_prices_within_rank_error(spark, root):
    t = Tables(spark, root)
    approx = approx_price_quartiles(t)
    prices = t.seller_inventory_daily.filter((F.col("quantity") > 0) & (F.col("price_usd") > 0)) \
        .select("sku_id", "date_et", F.col("price_usd").cast("double").alias("p"))
    groups = prices.groupBy("sku_id", "date_et").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    rows = approx.join(groups, ["sku_id", "date_et"]).collect()
    assert rows
    for r in rows:
        ps, n = r["ps"], len(r["ps"])
        for value, target in ((r["q1_price"], 0.25), (r["median_price"], 0.5), (r["q3_price"], 0.75)):
            assert value in ps
            # The value covers cumulative ranks (first - 1, last]; the target rank must lie
            # within 1% of n of that span.
            first = ps.index(value) + 1
            last = n - ps[::-1].index(value)
            goal = target * n
            assert max(first - 1 - goal, goal - last, 0.0) <= 0.01 * n + 1e-9


def test_demand_panel_counts_competitors_before_the_cut(spark):
    day = dt.date(2025, 7, 1)
    inv = _frame(spark, "seller_inventory_daily", [
        {"date_et": day, "sku_id": 9, "seller_id": s, "quantity": q, "price_usd": Decimal(p),
         "channel": "Marketplace", "product_line": "Magic", "reserve_quantity": 0}
        for s, q, p in [(1, 2, "5.00"), (1, 5, "7.00"), (2, 1, "5.00"), (3, 1, "9.00"), (3, 1, "9.00")]
    ])
    sellers = _frame(spark, "sellers", [{"id": s, "key": f"k{s}", "is_direct": s == 2} for s in (1, 2, 3)])
    roster = _frame(spark, "program_roster", [{"seller_key": "k1", "wpn_activation_date": None}])
    orders = _frame(spark, "seller_orders", [{"id": 50, "order_id": 1, "seller_id": 2, "ordered_at_et": TS,
                                              "order_number": "x"}])
    items = _frame(spark, "order_items", [{"id": 1, "order_id": 1, "seller_order_id": 50,
                                           "product_condition_id": 9, "quantity": 2, "product_line": "Magic",
                                           "total_usd": Decimal("10.00"),
                                           "ordered_at_et": dt.datetime(2025, 7, 1, 12)}])
    t = Tables.of(spark, seller_inventory_daily=inv, sellers=sellers, program_roster=roster,
                  seller_orders=orders, order_items=items)
    out = demand_competition_panel(t, start=day, end=day, top_n=2).orderBy("price_rank").collect()
    # Seller 1 keeps its larger listing (7.00); seller 3 is cut but still counted.
    assert [(r["seller_id"], r["price_rank"], r["competitors"], r["is_lowest"]) for r in out] == [
        (2, 1, 3, 1), (1, 2, 3, 0)]
    assert out[1]["price_usd"] == Decimal("7.00") and out[1]["quantity"] == 5
    assert out[1]["is_wpn"] == 1 and out[0]["is_direct"] == 1 and out[0]["gmv_share"] == 1.0
    assert out[1]["seller_gmv"] == Decimal("0.00") and out[1]["sku_day_gmv"] == Decimal("10.00")
