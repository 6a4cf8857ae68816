"""Per-entity history over periods: lags, trailing means and deviations, rolling medians.

Frames always end one row (or one period) before the current one, so a feature
never sees the value it will be used to predict.  Periods with no rows are
skipped, not zero-filled: a lag of 1 is the previous row that exists.

All windows of one call share a single ``Window.partitionBy(entity).orderBy(...)``
spec, so Spark sorts each entity's rows once and evaluates every frame in that one
pass.  An entity holds one row per period (weeks or quarters), which stays small
however hot the entity is, because the rows were aggregated before the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_history(
    df: DataFrame,
    entity: Sequence[str] | str,
    order_by: Sequence[Column],
    value: str,
    prefix: str,
    suffix: str,
    lags: Sequence[int] = (),
    means: Sequence[int] = (),
    stds: Sequence[int] = (),
) -> DataFrame:
    """Add ``<prefix>_lag_<n><suffix>``, ``_roll_mean_`` and ``_roll_std_`` columns of ``value``."""
    keys = [entity] if isinstance(entity, str) else list(entity)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    cols = {}
    for n in lags:
        cols[f"{prefix}_lag_{n}{suffix}"] = F.lag(value, n).over(w)
    for n in means:
        cols[f"{prefix}_roll_mean_{n}{suffix}"] = F.avg(value).over(w.rowsBetween(-n, -1))
    for n in stds:
        cols[f"{prefix}_roll_std_{n}{suffix}"] = F.stddev_samp(value).over(w.rowsBetween(-n, -1))
    return df.withColumns(cols)


def trailing_median(value: str, entity: Sequence[str] | str, period_index: Column,
                    periods: int) -> Column:
    """Exact interpolated median of ``value`` over the previous ``periods`` calendar periods.

    ``period_index`` must number periods densely (e.g. ``year * 4 + quarter``) so the
    range frame counts calendar periods, not rows; the current period is excluded.
    """
    keys = [entity] if isinstance(entity, str) else list(entity)
    w = Window.partitionBy(*keys).orderBy(period_index).rangeBetween(-periods, -1)
    return F.percentile(F.col(value), F.lit(0.5)).over(w)
