"""Invariants of the analyses on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deckhand.plans import affinity, sellers
from deckhand.sources import Tables


def test_top_three_plus_rest_is_the_total(spark, root):
    out = affinity.buyer_affinity_by_gmv(Tables(spark, root))
    parts = sum((F.coalesce(F.col(f"{s}_gmv"), F.lit(0)) for s in ("dominant", "secondary", "third")),
                F.col("rest_gmv"))
    orders = sum((F.coalesce(F.col(f"{s}_orders"), F.lit(0)) for s in ("dominant", "secondary", "third")),
                 F.col("rest_orders"))
    assert out.filter((parts != F.coalesce(F.col("total_gmv"), F.lit(0)))
                      | (orders != F.col("total_orders"))).count() == 0


def test_results_do_not_depend_on_partition_count(spark, root):
    t = Tables(spark, root)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = affinity.buyer_affinity_by_orders(t).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = affinity.buyer_affinity_by_orders(t).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, few), key=repr) == sorted(map(tuple, many), key=repr)


def test_profile_splits_never_exceed_the_total(spark, root):
    out = sellers.seller_profile(Tables(spark, root))
    assert out.count() == out.select("seller_id").distinct().count()
    assert out.filter(F.col("singles_gmv") + F.col("sealed_product_gmv") > F.col("total_gmv")).count() == 0
    assert out.filter(~F.col("is_wpn_seller").isin("Y", "N")).count() == 0
