"""Quantile sketches that are built once a day and merged for any period.

A day's sketch is small whatever the number of its rows, so a table of them can be stored
and answers questions about longer periods without reading the rows again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values that a sketch keeps near its middle.  Up to about this many rows it is exact, and with
# more the rank of a quantile is off by 0.3 % of the rows.
SKETCH_SIZE = 1000


def daily_sketches(rows: DataFrame, keys: Sequence[str], day: str, value: Column) -> DataFrame:
    """``keys``, ``day``, ``values`` (how many) and ``sketch`` of the non-NULL values."""
    return rows.withColumn("_value", value.cast("double")).groupBy(*keys, day).agg(
        F.count("_value").alias("values"), F.kll_sketch_agg_double("_value", SKETCH_SIZE).alias("sketch"))


def merged(sketch: str = "sketch") -> Column:
    """One sketch for those of a group or window."""
    return F.kll_merge_agg_double(sketch, SKETCH_SIZE)


def period_quantiles(sketches: DataFrame, keys: Sequence[str], day: str, start: dt.date, end: dt.date,
                     shares: Sequence[float]) -> DataFrame:
    """``keys``, ``values`` and the array ``quantiles`` at ``shares``, for the days in ``[start, end)``."""
    days = sketches.filter((F.col(day) >= F.lit(start)) & (F.col(day) < F.lit(end)) & (F.col("values") > 0))
    return days.groupBy(*keys).agg(F.sum("values").alias("values"), merged().alias("_all")).select(
        *keys, "values",
        F.kll_sketch_get_quantile_double("_all", F.array(*map(F.lit, shares))).alias("quantiles"))
