"""Totals and reruns that a repeated row, an overlap or a folder of files must not change.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from deckhand.plans.demand_model import FEATURES, carried_forward
from deckhand.plans.pricing import repurchase_pairs
from deckhand.plans.program import pre_post_summary, program_daily_sales
from deckhand.sources import SCHEMAS, Tables, stream_table
from deckhand.sources.loads import load_order_facts

AT = dt.datetime(2025, 6, 20, 10, 0)


def frame(spark, name, *rows):
    def value(row, field):
        found = row.get(field.name)
        return Decimal(found) if found is not None and field.dataType.typeName() == "decimal" else found

    return spark.createDataFrame([tuple(value(r, f) for f in SCHEMAS[name].fields) for r in rows], SCHEMAS[name])


@pytest.fixture(scope="module")
def shop(spark):
    """A rostered seller, listed twice, with an order at the cutover and one on the last evening of 2025."""
    late = dt.datetime(2025, 12, 31, 21, 0)
    cutover = dt.datetime(2025, 6, 1)
    orders = [{"id": i, "order_id": i, "order_number": str(i), "seller_id": 1, "buyer_id": 7, "ordered_at_et": at,
               "seller_order_status": "Complete", "is_complete": True, "order_amount_usd": 10,
               "product_amount_usd": 10} for i, at in enumerate((AT, late, cutover), 1)]
    items = [{"id": o["id"], "order_id": o["id"], "seller_order_id": o["id"], "product_id": 5,
              "product_condition_id": 6, "quantity": 2, "product_line": "Magic", "product_name": "Made-up card",
              "ordered_at_et": o["ordered_at_et"], "unit_price_usd": 5, "total_usd": 10} for o in orders]
    listed = {"seller_key": "0000000a", "wpn_activation_date": "2025-06-11"}
    return Tables.of(spark, seller_orders=frame(spark, "seller_orders", *orders),
                     order_items=frame(spark, "order_items", *items),
                     sellers=frame(spark, "sellers", {"id": 1, "key": "0000000a"}),
                     program_roster=frame(spark, "program_roster", listed, listed))


def test_repeated_roster_rows_count_sales_once(shop):
    assert {r["period"]: int(r["total_gmv"]) for r in pre_post_summary(shop).collect()} == {
        "post_3_months": 10, "pre_3_months": 10}


def test_daily_sales_hold_the_last_evening(shop):
    assert dt.date(2025, 12, 31) in {r["order_date"] for r in program_daily_sales(shop).collect()}


def test_item_at_the_cutover_is_no_earlier_purchase(shop):
    assert repurchase_pairs(shop).count() == 0


def test_corrected_rows_move_on_reload(spark, tmp_path):
    order = {"id": 10, "order_id": 1, "order_number": "a", "seller_id": 5, "ordered_at_et": AT}
    rows = {"seller_orders": frame(spark, "seller_orders", order), "order_items": frame(spark, "order_items")}
    for checkouts, good in ((frame(spark, "checkouts"), 0),
                            (frame(spark, "checkouts", {"id": 1, "ordered_at_et": AT}), 1)):
        report = load_order_facts(Tables.of(spark, checkouts=checkouts, **rows), str(tmp_path))
        assert {tuple(r)[1:] for r in report.collect() if r["table_name"] == "seller_orders"} == {(1, good, 1 - good)}


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_files_and_folders(spark, root, tmp_path, parts):
    rows = spark.read.schema(SCHEMAS["product_views"]).parquet(f"{root}/product_views.parquet")
    rows.repartition(parts).write.parquet(f"{tmp_path}/product_views.parquet")
    name = f"views_{parts}"
    stream_table(spark, str(tmp_path), "product_views").writeStream.format("memory").queryName(name).trigger(
        availableNow=True).option("checkpointLocation", f"{tmp_path}/checkpoint").start().awaitTermination()
    assert spark.table(name).count() == rows.count()


def test_products_without_a_last_week_are_carried_forward(spark):
    week = dt.date(2025, 6, 2)
    rows = [("a", week, *[3.0] * len(FEATURES)), ("b", week - dt.timedelta(days=14), *[2.0] * len(FEATURES))]
    data = spark.createDataFrame(rows, ["product_key", "week_start_date", *FEATURES])
    got = {r["product_key"]: r for r in carried_forward(data, week).collect()}
    assert got["a"]["weekly_units_sold"] == 3 and got["b"]["weekly_units_sold"] == 0
    assert got["b"]["units_lag_1w"] == 2 and got["b"]["week_start_date"] == week
