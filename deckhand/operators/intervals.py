"""Point-in-interval left join: label each event with the intervals that contain it.

A range predicate alone plans as a nested-loop join (every event against every
interval).  Instead each interval is expanded into the calendar days it touches,
the events join it on the day (a hash equi-join), and the exact half-open range
``[start_ts, end_ts)`` is checked as a residual predicate.  Work is then linear in
the events; the expanded interval table is small (intervals x days) and is
broadcast behind a row-count check.

An event inside two overlapping intervals yields two rows, as an SQL range join
does; callers that count rows see both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckhand.operators.membership import bounded_broadcast


def label_intervals(events: DataFrame, ts: str, intervals: DataFrame,
                    start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """``events`` left-joined to ``intervals`` where ``start <= events[ts] < end``."""
    by_day = intervals.withColumn(
        "_day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))
    by_day = bounded_broadcast(by_day)
    ev = events.withColumn("_day", F.to_date(ts))
    cond = (
        (ev["_day"] == by_day["_day"])
        & (ev[ts] >= by_day[start]) & (ev[ts] < by_day[end])
    )
    return ev.join(by_day, cond, "left").drop(by_day["_day"]).drop(ev["_day"])
