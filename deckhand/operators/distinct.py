"""Exact distinct counts of many overlapping groups from one row per id.

Counting ids separately for every label and period copies each fact row once per count.
Here each id gets a number whose bits say in which of the groups it occurs.  Bits are
combined with OR before and after the shuffle, so that an id with very many rows
costs no more than any other, and counting is a sum over bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_ids_by_bit(rows: DataFrame, keys: Sequence[str], id_col: str, bits: str,
                     masks: Sequence[int]) -> DataFrame:
    """``keys`` and an array with, for each of ``masks``, the ids that have one of its bits in ``bits``.

    The array is named ``id_col``.  A NULL id isn't counted, but its keys are returned.
    """
    def count(mask: int) -> Column:
        return F.count(F.when(F.col(id_col).isNotNull() & (F.col("_bits").bitwiseAND(F.lit(mask)) != 0), 1))

    return (rows.groupBy(*keys, id_col).agg(F.bit_or(bits).alias("_bits"))
            .groupBy(*keys).agg(F.array(*map(count, masks)).alias(id_col)))
