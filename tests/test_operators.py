"""Hand-built rows for the shared operators: ties, NULLs, boundaries and odd values.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from deckhand.functions.columns import (
    device_class, normalise_key, parse_loose_date, product_key, product_type_group,
    ratio_half_up, viewer_id,
)
from deckhand.operators.history import add_history, trailing_median
from deckhand.operators.intervals import label_intervals
from deckhand.operators.topk import top_k_share_pivot


def test_product_type_group_first_match_wins(spark):
    rows = [("Sealed Singles",), ("SUPPLIES",), ("Cards",), ("cards",), ("Card",), (None,),
            ("Miniatures",), ("sealed products",)]
    df = spark.createDataFrame(rows, "product_type string")
    got = [r[0] for r in df.select(product_type_group()).collect()]
    assert got == ["Singles", "Supplies", "Singles", "Other", "Singles", "Other", "Other", "Sealed"]


def test_product_key_needs_both_parts(spark):
    df = spark.createDataFrame([(" Magic ", "Black Lotus  "), (None, "x"), ("Pokemon", None)],
                               "product_line string, product_name string")
    assert [r[0] for r in df.select(product_key()).collect()] == ["magic|black lotus", None, None]


def test_loose_dates_and_keys(spark):
    rows = [("2024-06-05", " AFF0F2B5 "), ("6/8/2024", "766c8c"), ("N/A", None), ("", "123456789"),
            (None, "abc"), ("2024-6-5", "ABCDEF12")]
    df = spark.createDataFrame(rows, "d string, k string")
    got = df.select(parse_loose_date("d"), normalise_key("k")).collect()
    assert [r[0] for r in got] == [dt.date(2024, 6, 5), dt.date(2024, 6, 8), None, None, None, None]
    assert [r[1] for r in got] == ["aff0f2b5", "00766c8c", None, "12345678", "00000abc", "abcdef12"]


def test_viewer_and_device(spark):
    rows = [("", "anon", "Mozilla iPhone"), (None, "anon2", "iPad tablet Mobile"), ("u1", None, ""),
            (None, None, None), ("u2", "a", "Windows NT")]
    df = spark.createDataFrame(rows, "user_id string, anonymous_id string, user_agent string")
    got = df.select(viewer_id(), device_class()).collect()
    assert [r[0] for r in got] == ["anon", "anon2", "u1", None, "u2"]
    assert [r[1] for r in got] == ["mobile", "mobile", "unknown", "unknown", "desktop"]


def test_ratio_half_up_rounds_once(spark):
    rows = [(Decimal("55.33"), Decimal("705.29")), (Decimal("1.00"), Decimal("8.00")),
            (Decimal("0.00"), Decimal("0.00")), (Decimal("1.00"), Decimal("20000.00")),
            (Decimal("2.00"), Decimal("3.00"))]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 4)).collect()]
    assert got == [0.0784, 0.125, None, 0.0001, 0.6667]


def test_top_k_pivot_ranks_ties_nulls_and_rest(spark):
    rows = [
        (1, "A", Decimal("10.00"), 1), (1, "B", Decimal("10.00"), 2), (1, None, Decimal("10.00"), 2),
        (1, "C", Decimal("5.00"), 1), (1, "D", Decimal("1.00"), 1), (1, "E", None, 3),
        (2, "A", Decimal("0.00"), 1),
    ]
    members = spark.createDataFrame(rows, "g long, line string, gmv decimal(28,2), orders long")
    out = top_k_share_pivot(
        members, "g", "line", ["gmv", "orders"],
        [F.col("gmv").desc_nulls_last(), F.col("orders").desc_nulls_last(),
         F.col("line").asc_nulls_last()],
        ["dominant", "secondary", "third"]).orderBy("g").collect()
    one, two = out
    assert (one["dominant_line"], one["secondary_line"], one["third_line"]) == ("B", None, "A")
    assert one["total_gmv"] == Decimal("36.00") and one["total_orders"] == 10
    assert one["rest_gmv"] == Decimal("6.00") and one["rest_orders"] == 5
    assert one["dominant_gmv"] + one["secondary_gmv"] + one["third_gmv"] + one["rest_gmv"] == one["total_gmv"]
    assert one["distinct_lines"] == 5
    assert one["dominant_gmv_pct"] == 0.2778
    assert two["dominant_gmv_pct"] is None and two["rest_gmv"] == Decimal("0.00")
    assert two["secondary_line"] is None and two["secondary_gmv"] is None


def test_history_skips_gaps_and_never_sees_current_row(spark):
    rows = [("p", dt.date(2025, 1, 6), 4), ("p", dt.date(2025, 1, 13), 8), ("p", dt.date(2025, 2, 3), 6),
            ("q", dt.date(2025, 1, 6), 1)]
    df = spark.createDataFrame(rows, "k string, week date, units long")
    out = add_history(df, "k", [F.col("week")], "units", "u", "w", lags=(1, 2), means=(2,), stds=(2,))
    got = {(r["k"], r["week"]): r for r in out.collect()}
    third = got[("p", dt.date(2025, 2, 3))]
    assert third["u_lag_1w"] == 8 and third["u_lag_2w"] == 4
    assert third["u_roll_mean_2w"] == 6.0
    assert got[("p", dt.date(2025, 1, 13))]["u_roll_std_2w"] is None
    assert got[("q", dt.date(2025, 1, 6))]["u_lag_1w"] is None


def test_trailing_median_counts_calendar_quarters(spark):
    rows = [("k", 2023, 1, 1.0), ("k", 2023, 2, 3.0), ("k", 2025, 1, 10.0), ("k", 2025, 2, 20.0)]
    df = spark.createDataFrame(rows, "k string, y int, q int, p double")
    med = trailing_median("p", "k", F.col("y") * 4 + F.col("q"), 8)
    got = {(r["y"], r["q"]): r["m"] for r in df.withColumn("m", med).collect()}
    assert got[(2023, 1)] is None
    assert got[(2023, 2)] == 1.0
    assert got[(2025, 1)] == 2.0
    assert got[(2025, 2)] == 6.5


def test_interval_label_is_half_open_and_keeps_overlaps(spark):
    ev = spark.createDataFrame([
        (1, dt.datetime(2025, 5, 16, 12, 59)), (2, dt.datetime(2025, 5, 16, 13, 0)),
        (3, dt.datetime(2025, 5, 17, 3, 0)), (4, dt.datetime(2025, 5, 16, 23, 0)),
    ], "id int, ts timestamp_ntz")
    promos = spark.createDataFrame([
        ("a", dt.datetime(2025, 5, 16, 13, 0), dt.datetime(2025, 5, 17, 3, 0)),
        ("b", dt.datetime(2025, 5, 16, 22, 0), dt.datetime(2025, 5, 18, 0, 0)),
    ], "name string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = sorted((r["id"], r["name"]) for r in label_intervals(ev, "ts", promos).collect())
    assert got == [(1, None), (2, "a"), (3, "b"), (4, "a"), (4, "b")]


def test_roster_csv_keeps_loose_text(spark, tmp_path):
    from deckhand.sources import read_csv_table

    path = tmp_path / "roster.csv"
    path.write_text("seller_key,wpn_activation_date,wpn_deactivation_date,test_group\n"
                    " AFF0F2B5 ,6/8/2024,N/A,A\n00766c8c,2024-06-05,,\n")
    rows = read_csv_table(spark, str(path), "program_roster").collect()
    assert [r["wpn_activation_date"] for r in rows] == ["6/8/2024", "2024-06-05"]
    assert rows[0]["seller_key"] == " AFF0F2B5 " and rows[1]["wpn_deactivation_date"] is None
