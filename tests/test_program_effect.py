"""Program effect against a direct computation, with cohorts close together and at ends of months."""

from __future__ import annotations

import datetime as dt
import random

import duckdb

from deckhand.plans.program_effect import PROGRAM_EFFECT_SQL, program_effect
from deckhand.sources import Tables
from tests.compare import assert_same_rows


def test_overlapping_cohorts_match_a_direct_computation(spark, tmp_path):
    rng = random.Random(3)
    # Made-up sellers, some on the roster, some test accounts.
    sellers = [(i, f"{i:08x}", rng.choice(["Hobbyist", " Hobbyist", "", None, "Enterprise"]), rng.random() < 0.05, None,
                None) for i in range(120)]
    days = [dt.date(2024, 11, 30) + dt.timedelta(days=d) for d in (0, 1, 2, 30, 31, 60, 89, 90, 91, 92, 120, 200, 420)]
    roster = [(f" {i:X}", rng.choice([*map(str, days), f"{days[3]:%m/%d/%Y}", "N/A", None])) for i in range(50)]
    roster += [(f"{i:08x}", str(rng.choice(days))) for i in range(0, 50, 7)] + [("ffffffff", str(days[0])), (None, None)]
    start = dt.datetime(2024, 7, 1)
    orders = [(n, rng.randrange(125), start + dt.timedelta(hours=rng.randrange(24 * 500)),
               *(rng.random() < 0.97 for _ in range(2)), rng.choice([None, False, False, True]),
               rng.choice([None, True, True, False]), rng.choice([None, rng.randrange(100)]),
               rng.choice([None, rng.randrange(100)])) for n in range(1500)]
    frames = {
        "sellers": spark.createDataFrame(sellers, "id long, key string, seller_segment string, is_test_seller boolean, "
                                         "is_internal_seller boolean, is_employee boolean"),
        "program_roster": spark.createDataFrame(roster, "seller_key string, wpn_activation_date string"),
        "seller_orders": spark.createDataFrame(
            orders, "id long, seller_id long, ordered_at_et timestamp_ntz, is_complete boolean, "
            "is_marketplace_order boolean, is_internal_seller boolean, has_buyer_paid boolean, "
            "net_order_sales_usd int, order_amount_usd int").selectExpr(
            "* EXCEPT (net_order_sales_usd, order_amount_usd)",
            *(f"CAST({c} AS DECIMAL(18,2)) AS {c}" for c in ("net_order_sales_usd", "order_amount_usd"))),
    }
    con = duckdb.connect()
    for name, frame in frames.items():
        frame.write.parquet(f"{tmp_path}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}/*.parquet')")
    found = program_effect(Tables.of(spark, **frames))
    assert_same_rows(found, con, PROGRAM_EFFECT_SQL)
    assert found.filter("comparison_sellers > 0").count() > 10
