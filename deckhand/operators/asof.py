"""Backward as-of join: each event with the latest value known at its time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_of(at: Column) -> Column:
    return F.trunc(at, "month")


def last_known(events: DataFrame, values: DataFrame, keys: Sequence[str], at: str, value: str,
               slot: Callable[[Column], Column] = month_of) -> DataFrame:
    """Add to each event the ``value`` of its keys that is latest at or before its time ``at``.

    Both sides have the ``keys`` and ``at``.  Events without an earlier value get NULL, as do
    events whose keys or time are NULL.  Of values at one time, the greatest counts.

    Time is cut into slots (months by default), so that a key with very many events is spread
    over tasks.  Within a slot, values are carried forward in order of time.  What a slot opens
    with is the last value of an earlier one, which takes a row for each key and slot.
    """
    place = [*keys, "_slot"]
    known = values.select(*keys, F.col(at), F.col(value).alias("_value"), slot(F.col(at)).alias("_slot")).dropna()
    asked = events.withColumn("_slot", slot(F.col(at)))
    event = F.struct(*(F.col(f"`{c}`") for c in events.columns))

    closing = known.groupBy(*place).agg(F.max(F.struct(at, "_value"))["_value"].alias("_closing"))
    none = F.lit(None).cast(dict(values.dtypes)[value])
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.unionByName(asked.select(*place).distinct().withColumn("_closing", none)).groupBy(*place).agg(
        F.max("_closing").alias("_closing")).select(
        *place, F.last("_closing", ignorenulls=True).over(earlier).alias("_opening"))

    # Values come before events of the same time.
    timeline = known.select(*place, F.col(at).alias("_at"), "_value", F.lit(None).cast(
        events.select(event.alias("e")).schema["e"].dataType).alias("_event")).unionByName(
        asked.select(*place, F.col(at).alias("_at"), none.alias("_value"), event.alias("_event")))
    so_far = Window.partitionBy(*place).orderBy("_at", F.col("_event").isNotNull(), "_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).filter("_event IS NOT NULL")
    return found.join(opening, place, "left").select("_event.*", F.coalesce("_value", "_opening").alias(value))
