"""Top-k pivot: the k best members of each group as columns, plus the rest.

The group's member rows are ranked with ``row_number`` over a window partitioned
by the group key, then folded into one row per group with conditional ``max``
and ``sum`` aggregates.  The window and the fold share one hash partitioning by
the group key, so the pivot costs a single shuffle of the (already aggregated)
member rows.  Each group holds one row per member (for affinity: per product
line), which is small and bounded by the number of distinct members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deckhand.functions.columns import ratio_half_up


def top_k_share_pivot(
    members: DataFrame,
    group: str,
    member: str,
    measures: Sequence[str],
    order_by: Sequence[Column],
    slot_names: Sequence[str],
    share_scale: int = 4,
) -> DataFrame:
    """Pivot the top ``len(slot_names)`` members of each ``group``.

    ``members`` has one row per (group, member) with the ``measures``.  The output has
    one row per group: ``total_<m>`` per measure, then for each slot the member, its
    measures and ``<m>_pct`` shares of the totals (half-up to ``share_scale``
    decimals, NULL when the total is 0), then ``rest_<m>`` (0 when absent) with its
    shares, then ``distinct_<member>s`` counting non-NULL members.
    """
    types = {f.name: f.dataType.simpleString() for f in members.schema.fields}
    w = Window.partitionBy(group).orderBy(*order_by)
    ranked = members.withColumn("_rank", F.row_number().over(w))

    aggs: list[Column] = [F.sum(m).cast(types[m]).alias(f"total_{m}") for m in measures]
    for i, slot in enumerate(slot_names, start=1):
        hit = F.col("_rank") == i
        aggs.append(F.max(F.when(hit, F.col(member))).alias(f"{slot}_{member}"))
        for m in measures:
            aggs.append(F.max(F.when(hit, F.col(m))).alias(f"{slot}_{m}"))
    rest = F.col("_rank") > len(slot_names)
    for m in measures:
        aggs.append(F.coalesce(F.sum(F.when(rest, F.col(m))), F.lit(0)).cast(types[m]).alias(f"rest_{m}"))
    aggs.append(F.count(member).alias(f"distinct_{member}s"))

    folded = ranked.groupBy(group).agg(*aggs)

    cols: list[Column] = [F.col(group)] + [F.col(f"total_{m}") for m in measures]
    for slot in list(slot_names) + ["rest"]:
        if slot != "rest":
            cols.append(F.col(f"{slot}_{member}"))
        for m in measures:
            cols.append(F.col(f"{slot}_{m}"))
        for m in measures:
            cols.append(ratio_half_up(F.col(f"{slot}_{m}"), F.col(f"total_{m}"), share_scale)
                        .alias(f"{slot}_{m}_pct"))
    cols.append(F.col(f"distinct_{member}s"))
    return folded.select(*cols)
