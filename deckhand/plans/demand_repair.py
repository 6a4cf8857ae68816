"""The stored weekly demand table, repaired when items arrive late.

Job
---
``weekly_demand_repair``  bring the stored table up to date and return the rows that changed.

A late item changes its own week and, through lags and trailing means, later weeks of the same
product.  So only the weeks of products that late items fall into are added up again.  Their
other weeks come from the stored table, and only these products get new trailing values.

Every repair is a load with a number, and the table holds ``load=<n>/week_start_date=<week>``
folders.  A load writes each week it changes whole, and the latest load of a week counts.  No
load touches an earlier one, so readers never see half a repair, and a rerun after a stop
finds the table as it was and writes the same rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckhand.operators.joins import null_safe_join
from deckhand.operators.membership import bounded_broadcast
from deckhand.plans.forecast import (
    HISTORY_WEEK, PRODUCT_WEEK, WEEK_END, WEEK_START, WEEKLY_DEMAND_COLUMNS, demand_aggregate, items_by_week,
    product_history, weekly_demand_features,
)
from deckhand.session import output_dir, shared_dir
from deckhand.sources import Tables

LOADED_UNTIL = dt.datetime(2026, 1, 5)
COLUMNS = [*WEEKLY_DEMAND_COLUMNS, *HISTORY_WEEK]


def _write_load(rows: DataFrame, table_dir: str, load: int) -> None:
    (rows.hint("rebalance", "week_start_date").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("week_start_date").parquet(f"{table_dir}/load={load}"))


def store_weekly_demand(t: Tables, table_dir: str, start: dt.date = WEEK_START, end: dt.date = WEEK_END) -> None:
    """Write the weekly demand table of all given items as load 0."""
    _write_load(weekly_demand_features(t, start, end).withColumn("change", F.lit(None).cast("string")), table_dir, 0)


def stored_weekly_demand(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The table as of its latest load, or as it was ``before`` one."""
    rows = spark.read.parquet(table_dir)
    if before is not None:
        rows = rows.filter(F.col("load") < before)
    # Loads and weeks are folder names: this lists a few thousand pairs.
    latest = rows.groupBy("week_start_date").agg(F.max("load").alias("load"))
    return rows.join(F.broadcast(latest), ["week_start_date", "load"]).select(*COLUMNS)


def _differs(new: str, old: str, kind: str) -> Column:
    """Whether two values differ, by more than rounding if they are floating-point numbers."""
    same = F.col(new).eqNullSafe(F.col(old))
    if kind == "double":
        size = F.greatest(F.abs(new), F.abs(old))
        same = same | F.coalesce(F.abs(F.col(new) - F.col(old)) <= 1e-9 * size, F.lit(False))
    return ~same


def repair_weekly_demand(t: Tables, late: DataFrame, table_dir: str, load: int, start: dt.date = WEEK_START,
                         end: dt.date = WEEK_END) -> DataFrame:
    """Add ``late`` items to the table of ``[start, end)`` and return its new and changed rows.

    ``t`` has all items, the late ones too.  ``load`` is the number of this repair, one more
    than that of the last one.  ``change`` says whether a row is ``new`` or ``changed``.
    """
    shared_dir(t.spark)
    arrived = bounded_broadcast(items_by_week(Tables.of(t.spark, order_items=late), start, end).select(
        "product_id", "week_start_date").distinct())
    touched = ["product_id", "week_start_date"]
    stored = stored_weekly_demand(t.spark, table_dir, before=load)
    summed = demand_aggregate(items_by_week(t, start, end).join(arrived, touched, "left_semi"),
                              PRODUCT_WEEK, "weekly_units_sold", with_promos=False)
    others = stored.select(*summed.columns).join(arrived.select("product_id").distinct(), "product_id", "left_semi").join(
        arrived, touched, "left_anti")
    now = product_history(summed.unionByName(others)).select(*COLUMNS)

    values = [c for c in COLUMNS if c not in PRODUCT_WEEK]
    old = stored.select(*PRODUCT_WEEK, *(F.col(c).alias(f"old_{c}") for c in values), F.lit(True).alias("known"))
    kinds = dict(now.dtypes)
    changed = reduce(Column.__or__, (_differs(c, f"old_{c}", kinds[c]) for c in values))
    changes = null_safe_join(now, old, PRODUCT_WEEK, "left").withColumn(
        "change", F.when(F.col("known").isNull(), "new").when(changed, "changed")).filter(
        "change IS NOT NULL").select(*COLUMNS, "change").checkpoint()

    weeks = F.broadcast(changes.select("week_start_date").distinct())
    kept = stored.join(weeks, "week_start_date", "left_semi")
    same_row = reduce(Column.__and__, (kept[c].eqNullSafe(changes[c]) for c in PRODUCT_WEEK))
    kept = kept.join(changes, same_row, "left_anti").withColumn("change", F.lit(None).cast("string"))
    _write_load(kept.unionByName(changes), table_dir, load)
    return changes


def weekly_demand_repair(t: Tables, table_dir: str, start: dt.date = WEEK_START, end: dt.date = WEEK_END,
                         loaded_until: dt.datetime = LOADED_UNTIL) -> DataFrame:
    """Store the table of the items known at ``loaded_until``, then repair it with all later ones."""
    is_late = F.coalesce(F.col("updated_at_et") >= F.lit(loaded_until), F.lit(False))
    store_weekly_demand(Tables.of(t.spark, order_items=t.order_items.filter(~is_late)), table_dir, start, end)
    return repair_weekly_demand(t, t.order_items.filter(is_late), table_dir, 1, start, end)


def run_weekly_demand_repair(spark: SparkSession, root: str) -> DataFrame:
    return weekly_demand_repair(Tables(spark, root), output_dir(spark, "tables", "weekly_demand", root))
